"""How well scores separate two classes, and the threshold of the best F1.

Scores are rounded, counted per distinct value and put into narrow bands. A running count
over the bands and one inside each band replace a sort of all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsweave.functions.text import ratio

DIGITS = 9
BANDS_PER_UNIT = 10_000


def _f1(tp, fp, positives):
    return ratio(2 * tp, tp + fp + positives)


def threshold_report(scored: DataFrame, group: str = "model", label: str = "label", score: str = "score") -> DataFrame:
    """(group, n_rows, auc, current_f1, best_f1, threshold) from rows labelled 0 or 1.

    A row is predicted 1 when its score is above the threshold; current_f1 is that of 0.
    auc counts equal scores half and is null if a class is missing. Of several best
    thresholds the lowest is given, half a rounding step above a score that occurs."""
    value = F.round(score, DIGITS)
    counts = scored.groupBy(group, value.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).withColumn(
        "band", F.floor(F.col("s") * BANDS_PER_UNIT))
    bands = counts.groupBy(group, "band").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"), F.min("s").alias("low"))
    every, below = Window.partitionBy(group), Window.partitionBy(group).orderBy("band")
    bands = bands.select(
        group, "band", (F.sum("bp").over(below) - F.col("bp")).alias("p0"), (F.sum("bn").over(below) - F.col("bn")).alias("n0"),
        F.sum("bp").over(every).alias("all_p"), F.sum("bn").over(every).alias("all_n"), F.min("low").over(every).alias("least"))
    inside = Window.partitionBy(group, "band").orderBy("s")
    upto = counts.join(bands, [group, "band"]).withColumns({
        "pc": F.col("p0") + F.sum("p").over(inside), "nc": F.col("n0") + F.sum("n").over(inside)})
    c = F.col
    f1 = _f1(c("all_p") - c("pc"), c("all_n") - c("nc"), c("all_p"))
    option = F.struct(f1.alias("f1"), (-(c("s") + 0.5 * 10 ** -DIGITS)).alias("t"))
    pairs_won = c("p").cast("double") * (c("nc") - c("n") / 2)
    total = upto.groupBy(group).agg(
        F.max("all_p").alias("all_p"), F.max("all_n").alias("all_n"), F.min("least").alias("least"), F.sum(pairs_won).alias("won"), F.max(option).alias("best"),
        F.sum(F.when(c("s") > 0, c("p")).otherwise(0)).alias("tp"), F.sum(F.when(c("s") > 0, c("n")).otherwise(0)).alias("fp"))
    # Below the least score every row is predicted 1.
    best = F.greatest("best", F.struct(_f1(c("all_p"), c("all_n"), c("all_p")).alias("f1"), (1 - c("least")).alias("t")))
    return total.withColumn("best", best).select(
        group, (c("all_p") + c("all_n")).cast("long").alias("n_rows"), F.try_divide(c("won"), c("all_p").cast("double") * c("all_n")).alias("auc"),
        _f1(c("tp"), c("fp"), c("all_p")).alias("current_f1"), c("best.f1").alias("best_f1"), (-c("best.t")).alias("threshold"))
