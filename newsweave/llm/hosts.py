"""URL filter: explicit rules first, then host reputation by empirical Bayes.

Judged pages give every host its counts of good and bad outcomes. A host with few of them
leans on its registered domain, the domain on its suffix and the suffix on all pages. How
strongly each level leans is estimated from how much the level's rates differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsweave.llm.common import cut, lower_ascii

Rule = tuple[str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest of the rules (verdict, ``host/path``) that fits, or null. A rule fits its
    host and all subdomains, on paths that start with its own."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        of, slash, start = rule.partition("/")
        found = F.when(((host == of) | host.endswith("." + of)) & path.startswith(slash + start), rule).otherwise(found)
    return found


def leaning(groups: DataFrame) -> tuple[float, float]:
    """Mean rate of bad outcomes over groups (n, bad), and the weight, in pages, of the
    beta-binomial prior that explains how much the groups' rates differ."""
    groups = groups.where("n > 0")
    t = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("g"), F.sum(F.col("n") * F.col("n")).alias("nn")).first()
    if not t.n:
        return 0.0, 1.0
    mean = t.bad / t.n
    if t.g < 2 or mean in (0, 1):
        return mean, 1.0
    spread = groups.agg(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - mean, 2))).first()[0] / (t.g - 1)
    typical = (t.n - t.nn / t.n) / (t.g - 1)
    within = mean * (1 - mean)
    share = (spread - within) / max((typical - 1) * within, 1e-9)
    return mean, min(max(1 / max(share, 1e-4) - 1, 0.5), 10_000.0)


def suffix_size(parts: Column, suffixes: Sequence[str]) -> Column:
    """How many labels of a host its suffix has: those of the longest listed one that fits, else 1."""
    size = F.lit(1)
    for labels in sorted({name.count(".") + 1 for name in suffixes}):
        names = [name for name in suffixes if name.count(".") + 1 == labels]
        fits = F.when(F.size(parts) >= labels, F.array_join(F.slice(parts, -labels, labels), ".").isin(names)).otherwise(False)
        size = F.when(fits, labels).otherwise(size)
    return size


def host_reputation(pages: DataFrame, deviations: float = 1.64, suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior of bad outcomes for every host of ``pages`` (host, bad: boolean, null if not judged).

    Returns host, n, bad_rate (posterior mean) and bad_bound, which the true rate exceeds
    with a probability of about 95% at 1.64 deviations. ``suffixes`` lists public suffixes of
    several labels, such as ``co.uk``; a registered domain has one label more than its suffix."""
    parts = F.split("host", r"\.")
    size = suffix_size(parts, suffixes)
    last = lambda n: F.array_join(F.slice(parts, -n, n), ".")
    hosts = cut(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
                .withColumn("suffix", last(size))
                .withColumn("domain", F.when(F.size(parts) > size, last(size + 1)).otherwise(F.col("host"))))
    total = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes, domains = total("suffix"), total("suffix", "domain")
    mean, k = leaning(suffixes)
    lean = lambda rate, k: (F.col("bad") + k * rate) / (F.col("n") + k)
    suffixes = suffixes.select("suffix", lean(F.lit(mean), k).alias("of_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", lean(F.col("of_suffix"), leaning(domains)[1]).alias("of_domain"))
    k = leaning(hosts)[1]
    rate = lean(F.col("of_domain"), k)
    return hosts.join(domains, "domain").select("host", "n", rate.alias("bad_rate"), (
        rate - deviations * F.sqrt(rate * (1 - rate) / (F.col("n") + k + 1))).alias("bad_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               bad_col: str | None = None, most_bad: float = 0.5, suffixes: Sequence[str] = ()) -> DataFrame:
    """Allow or block every URL.

    A fitting rule decides. Other pages are blocked if their host's rate of bad outcomes
    surely exceeds ``most_bad``. Outcomes come from ``bad_col`` (boolean or null); without
    it, a page that a rule blocks is a bad one and every other page a good one. ``suffixes`` as in
    host_reputation. Returns one row per input row: id_col, host, path, rule, verdict, bad_rate. A null URL or one without ``://`` has an
    empty host and path and is judged as the host '' is. Other columns are not read.
    """
    outcome = F.col(bad_col) if bad_col else F.lit(None).cast("boolean")
    split = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), outcome.alias("bad"))
    ruled = split.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    said = F.lit(None).cast("string")
    for verdict, rule in rules:
        said = F.when(F.col("rule") == rule, verdict).otherwise(said)
    ruled = ruled.withColumn("said", said)
    if not bad_col:
        ruled = ruled.withColumn("bad", F.col("said").eqNullSafe("block"))
    known = host_reputation(ruled, suffixes=suffixes)
    return ruled.join(known, "host").select(
        id_col, "host", "path", "rule",
        F.coalesce("said", F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")).alias("verdict"), "bad_rate")
