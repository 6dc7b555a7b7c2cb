"""Mix overlapping sources to target weights by min-cost flow over membership patterns.

Documents are aggregated by the set of sources they belong to. That small network is
solved exactly: tokens flow from patterns to source quotas, and every further repetition
of a pattern costs more than the one before. Documents are then taken in seeded order
until each pattern has given what the flow asks of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from newsweave.llm.common import WORD_PATTERN, cut
from newsweave.sources.tables import bounded_rows

MAX_PATTERNS = 50_000
SLOT_DOCS = 1000


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, with no share above ``most`` times its size; what a full
    source can't hold goes to the others by weight."""
    out, left, open_ = [0.0] * len(sizes), float(total), [k for k, s in enumerate(sizes) if s > 0]
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit > most * sizes[k]]
        for k in full or open_:
            out[k] = most * sizes[k] if full else weights[k] * unit
            left -= out[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return out


def repetition_flow(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], most: int) -> list[int]:
    """Tokens to take of each pattern (sources, size) so that the quotas are met at the
    least cost, where the r-th repetition of a pattern costs r per token.

    Successive shortest paths: each source fills its quota from the cheapest pattern that
    it reaches, also by moving another source's tokens to a pattern that is free."""
    taken = [0] * len(patterns)
    flow: dict[tuple[int, int], int] = {}
    members: list[list[int]] = [[] for _ in quotas]
    for p, (sources, size) in enumerate(patterns):
        for s in sources if size else ():
            members[s].append(p)
    used_by: list[set[int]] = [set() for _ in patterns]
    for start, quota in enumerate(quotas):
        need = quota
        while need > 0:
            seen, came, line, end = {start}, {}, [start], None
            options: list[tuple[int, int]] = []
            while line:
                s = line.pop()
                for p in members[s]:
                    if p not in came:
                        came[p] = s
                        if taken[p] < most * patterns[p][1]:
                            heapq.heappush(options, (taken[p] // patterns[p][1], p))
                        for other in used_by[p]:
                            if other not in seen:
                                seen.add(other)
                                came[("s", other)] = p
                                line.append(other)
            if not options:
                break
            level, end = options[0]
            amount, p, path = min(need, (level + 1) * patterns[end][1] - taken[end]), end, []
            while True:
                s = came[p]
                path.append((s, p, 1))
                if s == start:
                    break
                p = came[("s", s)]
                path.append((s, p, -1))
                amount = min(amount, flow[s, p])
            for s, p, sign in path:
                flow[s, p] = flow.get((s, p), 0) + sign * amount
                (used_by[p].add if flow[s, p] else used_by[p].discard)(s)
            taken[end] += amount
            need -= amount
    return taken


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sources: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """Choose how often each document is taken so that sources come near target sizes.

    ``sources`` names a string column or an array column of the sources that a document
    belongs to; null is a source of its own. A document's size is its number of words, 0
    for null. Sources in order of code point, null last, weigh ``weights``, repeating. They
    share ``share`` times all sizes, none above ``most`` times its own. Returns one row per
    input row: id_col, size, source_size and target (sums over the document's sources),
    taken (its words times the copies taken). The seeded order depends on ids and sizes
    only, so reruns agree. Other columns of ``docs`` are not read.
    """
    array = dict(docs.dtypes)[sources].startswith("array")
    named = F.coalesce(F.sort_array(F.array_distinct(F.col(sources))), F.array(F.lit(None).cast("string"))) if array \
        else F.array(F.col(sources).cast("string"))
    sized = cut(docs.select(F.col(id_col).alias("id"), named.alias("pattern"),
                            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
                .withColumn("place", F.xxhash64(F.lit(seed), "id", "size")))
    groups = bounded_rows(sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("n")),
                          "the table of source combinations", MAX_PATTERNS)
    names = sorted({s for g in groups for s in g.pattern}, key=lambda s: (s is None, s or ""))
    number = {s: k for k, s in enumerate(names)}
    sizes = [0] * len(names)
    for g in groups:
        for s in g.pattern:
            sizes[number[s]] += g.size
    targets = water_fill(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(g.size for g in groups), most)
    taken = repetition_flow([([number[s] for s in g.pattern], g.size) for g in groups], [round(t) for t in targets], most)
    plan = docs.sparkSession.createDataFrame(
        [(g.pattern, sum(sizes[number[s]] for s in g.pattern), float(sum(targets[number[s]] for s in g.pattern)),
          t // g.size if g.size else 0, t % g.size if g.size else 0, g.n // SLOT_DOCS + 1) for g, t in zip(groups, taken)],
        "pattern array<string>, source_size long, target double, whole long, rest long, slots long")
    placed = sized.join(F.broadcast(plan), sized["pattern"].eqNullSafe(plan["pattern"])).drop(sized["pattern"]).withColumn(
        "slot", F.pmod("place", "slots"))
    slots = placed.groupBy("pattern", "slot", "rest").agg(F.sum("size").alias("held"))
    upto = F.sum("held").over(W.partitionBy("pattern").orderBy("slot"))
    slots = slots.select("pattern", "slot", (F.col("rest") - upto + F.col("held")).alias("budget"), "held")
    slots = slots.select(F.col("pattern").alias("of"), F.col("slot").alias("at"), "budget", (F.col("budget") >= F.col("held")).alias("all"))
    dealt = placed.join(slots, F.col("pattern").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
    columns = ["id", "size", "source_size", "target", "whole"]
    out = "id {}, size long, source_size long, target double, whole long, once boolean".format(dict(sized.dtypes)["id"])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        """In seeded order, take each document that still fits the slot's budget."""
        rows = rows.sort_values(["place", "id"], na_position="last")
        left, once = int(rows["budget"].iloc[0]), []
        for size in rows["size"]:
            once.append(size <= left)
            left -= size * once[-1]
        return rows[columns].assign(once=once)

    edge = dealt.where("not all and budget > 0").groupBy("pattern", "slot").applyInPandas(fill, out)
    rest = dealt.where("all or budget <= 0").select(*columns, F.col("all").alias("once"))
    return rest.unionByName(edge).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("once").cast("long"))).alias("taken"))
