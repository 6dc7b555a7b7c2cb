"""Drop lines whose template recurs across documents, by a log-template tree.

Lines are parsed to a fixed depth: first by their number of tokens, then by their leading
tokens. Tokens with digits are variable fields from the start. In a leaf, a line joins the
template of the earliest line that has enough equal tokens in the same places; the others
are variable fields. A line that recurs stays in the first document that has its template
and goes everywhere else.

Few lines share a leaf with a different one, so all lines are first reduced to 64-bit keys,
and only the tokens of those few are read again and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsweave.llm.common import cut

FIELD = "<*>"
NEIGHBOURS = 16
ORDERS = 8
BLANKS = " \t\x0b\f\r"
COMMON_SHARE = 1000


def tokens_of(line: Column) -> Column:
    """The line's tokens, those with digits as variable fields."""
    plain = F.split(F.btrim(line, F.lit(BLANKS)), r"\s+")
    return F.when(line.rlike(r"\d"), F.transform(plain, lambda t: F.when(t.rlike(r"\d"), FIELD).otherwise(t))).otherwise(plain)


def agree(a: Column, b: Column, percent: int) -> Column:
    """Whether two lines of one length have percent / 100 of their tokens equal, place by place."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) * 100 >= F.size(a) * percent


def earlier_alike(forms: DataFrame, depth: int, percent: int) -> DataFrame:
    """(whole, earliest) of each line that agrees with one of an earlier document in its leaf.

    ``forms`` has distinct lines: leaf, whole, first (their first document) and tokens. Up to
    NEIGHBOURS + 1 lines of a leaf are all compared with each other. A larger leaf is sorted
    ORDERS times, by the tokens from another place on, and each line is compared with its
    NEIGHBOURS on both sides. Who has joined a template leaves, and the rest of a large leaf
    meets again until nobody joins. Who is left then is compared with every line that could agree
    (see ``exactly_alike``), so no line is missed.
    """
    joined, every = None, forms
    while True:
        sizes = forms.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
        large = F.col("n") > NEIGHBOURS + 1
        length = F.size("tokens")
        start = (F.lit(depth) + F.floor((length - depth) * F.col("order") / ORDERS)).cast("int")
        turned = F.concat(F.slice("tokens", start + 1, length), F.slice("tokens", 1, start))
        near = Window.partitionBy("leaf", "order").orderBy("turned", "whole").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
        seen = (forms.join(sizes, "leaf")
                .withColumn("order", F.explode(F.when(large, F.sequence(F.lit(0), F.lit(ORDERS - 1))).otherwise(F.array(F.lit(0)))))
                .withColumn("turned", turned).withColumn("near", F.collect_list(F.struct("first", "tokens")).over(near)))
        alike = F.filter("near", lambda x: F.when(x["first"] < F.col("first"), agree(x["tokens"], F.col("tokens"), percent)).otherwise(False))
        found = cut(seen.select("leaf", "whole", large.alias("large"), F.array_min(F.transform(alike, lambda x: x["first"])).alias("earliest"))
                    .where("earliest is not null").groupBy("leaf", "whole", "large").agg(F.min("earliest").alias("earliest")))
        pairs = found.select("whole", "earliest")
        joined = pairs if joined is None else joined.unionByName(pairs)
        again = found.where("large").select("leaf").distinct()
        if again.isEmpty():
            break
        forms = cut(forms.join(again, "leaf", "semi").join(pairs, "whole", "anti"))
    sizes = every.groupBy("leaf").agg(F.count("*").alias("n"), F.min("first").alias("low")).where(F.col("n") > NEIGHBOURS + 1)
    left = cut(every.join(sizes, "leaf").where("first > low").join(joined, "whole", "anti").select(*every.columns))
    return joined.unionByName(exactly_alike(left, every.join(left.select("leaf").distinct(), "leaf", "semi"), percent))


def exactly_alike(lines: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """(whole, earliest) of each of ``lines`` that agrees with one of an earlier document in ``others``.

    Two lines that may differ in d places share one of their d + 1 rarest tokens, wherever tokens
    are put in one order of frequency. So lines are compared only if they share such a token."""
    placed = others.select("leaf", "whole", F.size("tokens").alias("length"), F.posexplode("tokens").alias("at", "token"))
    counts = placed.groupBy("leaf", "at", "token").agg(F.count("*").alias("n"))
    differ = F.floor(F.col("length") * (100 - percent) / 100).cast("int")
    ranked = placed.join(counts, ["leaf", "at", "token"]).groupBy("leaf", "whole", "length").agg(F.sort_array(F.collect_list(F.struct("n", "at", "token"))).alias("order"))
    rare = cut(ranked.select("whole", F.explode(F.slice("order", F.lit(1), differ + 1)).alias("key")).join(others, "whole"))
    mine = rare.join(lines.select("whole"), "whole", "semi").select("leaf", "key", "whole", F.col("first").alias("own"), F.col("tokens").alias("words"))
    theirs = rare.select(F.col("leaf").alias("in"), F.col("key").alias("by"), "first", "tokens")
    alike = (F.col("first") < F.col("own")) & agree(F.col("words"), F.col("tokens"), percent)
    near = mine.join(theirs, (F.col("leaf") == F.col("in")) & (F.col("key") == F.col("by")) & alike)
    return near.groupBy("whole").agg(F.min("first").alias("earliest"))


def with_first(keyed: DataFrame, again: DataFrame, most: int) -> DataFrame:
    """Lines that recur, with the first document of their template.

    A line found more than ``most`` times is joined by broadcast, so that it doesn't meet in one
    task. With a thousandth of all lines as ``most``, there are fewer than a thousand of those."""
    common = F.broadcast(again.where(F.col("n") > most).select("whole", "first"))
    rest = keyed.join(common, "whole", "anti").join(again.where(F.col("n") <= most).select("whole", "first"), "whole")
    return keyed.join(common, "whole").unionByName(rest)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3,
                         percent: int = 70) -> DataFrame:
    """Remove every line that an earlier document, by id, has in the same template.

    ``depth`` leading tokens choose a leaf; of all tokens, ``percent`` in a hundred must be equal.
    Returns one row per input row: id_col, text_col without those lines, n_dropped. Blank
    lines and line order stay, and so does a line repeated inside one document only. A null
    text stays null; rows without an id stay as they are. Other columns are not read.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("version"))
    lines = own.where("id is not null").select("id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.btrim("line", F.lit(BLANKS)) != "")
    keyed = cut(lines.select("id", "version", "at", tokens_of(F.col("line")).alias("tokens")).select(
        "id", "version", "at", F.xxhash64("tokens").alias("whole"), F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth)).alias("leaf")))
    forms = cut(keyed.groupBy("leaf", "whole").agg(F.min(F.struct("id", "version", "at")).alias("place"), F.max("id").alias("last"), F.count("*").alias("n")))
    shared = forms.groupBy("leaf").agg(F.min("place.id").alias("low"), F.max("place.id").alias("high")).where("low < high").select("leaf")
    wanted = forms.join(shared, "leaf").groupBy("place.id", "place.version").agg(F.collect_list(F.struct("place.at", "leaf", "whole")).alias("wanted"))
    # The lines are picked before the explode, so that no row carries the whole document.
    picked = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform("wanted", lambda w: F.struct(w["leaf"].alias("leaf"), w["whole"].alias("whole"), lines[w["at"]].alias("line"))))
    read = (own.join(wanted, ["id", "version"]).select("id", F.explode(picked[0]).alias("w"))
            .select("w.leaf", "w.whole", F.col("id").alias("first"), tokens_of(F.col("w.line")).alias("tokens")))
    alike = earlier_alike(cut(read.withColumn("tokens", F.transform("tokens", lambda t: F.hash(t))).dropDuplicates(["whole"])), depth, percent)
    again = cut(forms.join(alike.groupBy("whole").agg(F.min("earliest").alias("earliest")), "whole", "left")
                .select("whole", "last", "n", F.coalesce("earliest", "place.id").alias("first")).where("first != last").drop("last"))
    gone = (with_first(keyed, again, keyed.count() // COMMON_SHARE).where("id != first")
            .groupBy("id", "version").agg(F.collect_set("at").alias("gone")))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    return own.join(gone, ["id", "version"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_col),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))
