"""Personal data in texts: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from newsweave.llm.bpe import _slices
from newsweave.llm.common import cut

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Addresses written to hide from programs, such as "ann (at) example [dot] com".
HIDDEN_AT = re.compile(r"\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?", re.I)
HIDDEN_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?)[A-Za-z0-9-]+)+", re.I)
SEPARATORS = frozenset(" ().-/")
MOST_GROUPS = 7
CUES = [re.compile(p, re.I) for p in (r"mail|contact|write|kontakt|correo", r"\bip\b|server|host|addr", r"card|visa|credit|karte|carte|tarjeta",
                                      r"phone|\btel|call|mobile|fax|anruf|llama")]
CUE_WIDTH = 30
PRECISION = 0.99
SCORE_STEPS = 10_000
SPAN = "kind: int, start: int, end: int"
RESULT = f"base array<struct<{SPAN}>>, candidates array<struct<{SPAN}, free: boolean, label: int, features: array<double>>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: str, text: str) -> bool:
    """Whether the value could be of its kind, wherever it stands."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    return kind == "email" or kind == "phone" and 10 <= len(digits) <= 15 or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)


def _local_start(text: str, end: int, floor: int) -> int:
    while end > floor and text[end - 1] in LOCAL:
        end -= 1
    return end


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of values in their usual form, leftmost first for each kind.

    An address is sought from its @, so that long words cost no more than short ones."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _local_start(text, at, last), DOMAIN.match(text, at + 1)
        if domain and start < at:
            last = domain.end()
            found.append((start, 0, last))
        at = text.find("@", at + 1)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _valid(KINDS[kind], m[0])]
    return sorted(found)


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Groups of digits with at most three separators between neighbours."""
    chain: list[tuple[int, int]] = []
    for m in re.finditer("[0-9]+", text):
        if chain and not (m.start() - chain[-1][1] <= 3 and SEPARATORS.issuperset(text[chain[-1][1]:m.start()])):
            yield chain
            chain = []
        chain.append(m.span())
    if chain:
        yield chain


def proposed_spans(text: str) -> Iterator[tuple[int, int, int, int, bool]]:
    """All that might be personal data, overlaps included: start, kind, end, the number of digit
    groups, and whether more digits stand beside it."""
    for m in HIDDEN_AT.finditer(text):
        start, domain = _local_start(text, m.start(), max(0, m.start() - 64)), HIDDEN_DOMAIN.match(text, m.end())
        if domain and start < m.start():
            yield start, 0, domain.end(), 0, False
    at = text.find("@")
    while at >= 0:
        start, domain = _local_start(text, at, 0), HIDDEN_DOMAIN.match(text, at + 1)
        if domain and start < at:
            yield start, 0, domain.end(), 0, False
        at = text.find("@", at + 1)
    for chain in _chains(text):
        for i in range(len(chain)):
            total = 0
            for j in range(i, min(len(chain), i + MOST_GROUPS)):
                total += chain[j][1] - chain[j][0]
                (start, _), end, groups, beside = chain[i], chain[j][1], j - i + 1, i > 0 or j + 1 < len(chain)
                if groups == 4 and all(text[chain[k][1]:chain[k + 1][0]] == "." for k in range(i, j)):
                    yield start, 1, end, 4, beside
                if total > 19:
                    break
                if total >= 13:
                    yield start, 2, end, groups, beside
                if 9 <= total <= 15:
                    while start and text[start - 1] in "+(" and chain[i][0] - start < 2:
                        start -= 1
                    yield start, 3, end, groups, beside


def _features(text: str, start: int, kind: int, end: int, groups: int, beside: bool) -> list[float]:
    """Format of a span and what stands around it."""
    value, before = text[start:end], text[max(0, start - CUE_WIDTH):start]
    digits = _digits(value)
    return [kind, len(value), len(digits), groups, beside and groups > 1, kind == 2 and luhn(digits), value[0] == "+", len(SEPARATORS.intersection(value)),
            kind == 1 and _valid("ip", value), before[-1:].isalnum(), text[end:end + 1].isalnum(), text[end:end + 1] in SEPARATORS and end < len(text),
            bool(CUES[kind].search(before)), any(c.search(before) for k, c in enumerate(CUES) if k != kind), before.rstrip()[-1:] in ("=", ":", "#"),
            len(set(digits)), value.count("."), kind == 0 and value[-1].isalpha()]


def candidates_of(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Proposed spans with their features, and a label where the plain forms decide.

    Label 1: a span in its usual form. 0: part of other personal data, an impossible value, a bare
    number taken for a phone, or a few groups out of a longer row of numbers. Null: a possible
    value in an unusual form or place, for the model to judge."""
    known, rows, nearest = set(base), [], 0
    by_end = sorted((end, start) for start, _, end in base)
    for start, kind, end, groups, beside in sorted(set(proposed_spans(text))):
        while nearest < len(by_end) and by_end[nearest][0] <= start:
            nearest += 1
        free = not any(s < end for _, s in by_end[nearest:nearest + 2 * len(KINDS)])
        value = text[start:end]
        if (start, kind, end) in known:
            label = 1
        elif not free or not _valid(KINDS[kind], value) or kind == 3 and groups == 1 and value[0] != "+" or beside and groups > 1:
            label = 0
        else:
            label = None
        rows.append({"kind": kind, "start": start, "end": end, "free": free, "label": label,
                     "features": [float(f) for f in _features(text, start, kind, end, groups, beside)]})
    return rows


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Plain spans and proposed ones of each text: id, base, candidates."""
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    candidate = [*span, ("free", pa.bool_()), ("label", pa.int32()), ("features", pa.list_(pa.float64()))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                base = [plain_spans(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([[{"kind": k, "start": s, "end": e} for s, k, e in b] for b in base], pa.list_(pa.struct(span))),
                    pa.array([candidates_of(t, b) for t, b in zip(texts, base)], pa.list_(pa.struct(candidate)))], ["id", "base", "candidates"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(find, f"id {kind}, {RESULT}")


@dataclass
class SpanModel:
    """Boosted trees over span features, and the least score that counts for each kind."""

    trees: GBTClassificationModel
    least: dict[int, float]

    def score(self, spans: DataFrame) -> DataFrame:
        """Add ``score``, the trees' probability that a span is personal data."""
        scored = self.trees.transform(spans.withColumn("features", array_to_vector("features")))
        return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def fit_spans(spans: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Learn from all labelled spans (kind, features, label) what personal data look like.

    Three quarters of them, chosen by hash, train the trees. The rest set each kind's threshold:
    the lowest score, in SCORE_STEPS steps, above which the wanted share is right. They are counted
    per step, so what reaches the driver doesn't grow with the spans. A kind without such a score
    adds nothing. Without both labels there is no model."""
    check = F.pmod(F.xxhash64("row", "start", "end", "kind"), F.lit(4)) == 0
    labelled = cut(spans.where(F.col("label").isNotNull()).select("kind", "label", "features", check.alias("check")))
    training = labelled.where(~F.col("check"))
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=7).fit(
        training.select("label", array_to_vector("features").alias("features")))
    model, least = SpanModel(trees, {}), {}
    steps = model.score(labelled.where("check")).groupBy("kind", F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.sum("label").alias("right"), F.count("*").alias("n")).toPandas().sort_values("step", ascending=False)
    for kind, part in steps.groupby("kind"):
        good = part["step"][part["right"].cumsum() >= precision * part["n"].cumsum()]
        if len(good):
            least[int(kind)] = max(0.5, int(good.min()) / SCORE_STEPS)
    model.least = least
    return model


@F.udf(ArrayType(StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")])), useArrow=True)
def _best_apart(spans):
    """The best-scored spans of a text that don't overlap; of equal ones the longer, then the first."""
    taken: list[tuple[int, int, int]] = []
    for s in sorted(spans, key=lambda s: (-s["score"], s["start"] - s["end"], s["start"], s["kind"])):
        at = bisect(taken, (s["start"], s["end"]))
        if (at == 0 or taken[at - 1][1] <= s["start"]) and (at == len(taken) or s["end"] <= taken[at][0]):
            taken.insert(at, (s["start"], s["end"], s["kind"]))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in taken]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = PRECISION) -> DataFrame:
    """Find personal data in texts: id_col and spans, an array of (start, kind, end, plain).

    Values in their usual form always count (``plain`` is true). Boosted trees that learn from
    these, and from numbers that can't be personal data, add values in other forms and places:
    a card number beside another number, a phone number without a plus, an address with its @
    spelt out. Positions are in characters, the end excluded; spans are sorted by start, then by
    the order of ``KINDS``. A null text counts as empty. Rows stay as they are, repeated ones too;
    other columns are not read."""
    rows = cut(find_candidates(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    spans = rows.select("row", F.inline("candidates"))
    model = fit_spans(spans, precision)
    plain = F.transform("base", lambda s: F.struct(s["start"], s["kind"], s["end"], F.lit(True).alias("plain")))
    if model and model.least:
        enough = F.lit(False)
        for kind, least in model.least.items():
            enough |= (F.col("kind") == kind) & (F.col("score") >= least)
        added = (model.score(spans.where("free and label is null")).where(enough)
                 .groupBy("row").agg(_best_apart(F.collect_list(F.struct("score", "kind", "start", "end"))).alias("more")))
        rows = rows.select("row", "id", "base").join(added, "row", "left")
        more = F.transform("more", lambda s: F.struct(s["start"], s["kind"], s["end"], F.lit(False).alias("plain")))
        plain = F.when(F.col("more").isNull(), plain).otherwise(F.array_sort(F.concat(plain, more)))
    named = F.transform(plain, lambda s: s.withField("kind", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)))
    return rows.select(F.col("id").alias(id_col), named.alias("spans"))


@F.pandas_udf(StringType())
def redact(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The text with each span replaced by its kind in brackets; null stays null."""
    def one(text, spans):
        parts, done = [], 0
        for s in [] if text is None or spans is None else spans:
            if s["start"] >= done:
                parts += [text[done:s["start"]], f"[{s['kind']}]"]
            done = max(done, s["end"])
        return text if not parts else "".join(parts) + text[done:]

    return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)
