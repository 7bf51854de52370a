"""Classification quality measures computed with Spark aggregates.

``roc_auc`` is exact (ties count half): AUC = sum over distinct scores s of
pos(s) * (neg below s + neg(s) / 2), divided by P * N.  The prefix sums of
negatives are computed in two levels so that no single task sees every score:
scores are first bucketed into equal-width ranges, prefix sums run within a
bucket, and bucket offsets come from a prefix over the (few) bucket totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKETS = 1024


def roc_auc(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group ``by``; null when a class is missing.

    ``score`` must lie in [0, 1] (a probability); values outside are clamped
    into the end buckets, which keeps the result exact.
    """
    by = by or []
    counts = df.groupBy(*by, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("_neg"))
    counts = counts.withColumn(
        "_b", F.least(F.greatest(F.floor(F.col("_s") * BUCKETS), F.lit(0)), F.lit(BUCKETS - 1)))
    inner = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(inner), F.lit(0.0)))
    buckets = counts.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    outer = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_offset", F.coalesce(F.sum("_bneg").over(outer), F.lit(0.0)))
    joined = counts.join(buckets.select(*by, "_b", "_offset"), [*by, "_b"])
    area = F.sum(F.col("_pos") * (F.col("_offset") + F.col("_neg_before") + F.col("_neg") / 2))
    agg = joined.groupBy(*by).agg(area.alias("_area"), F.sum("_pos").alias("_p"),
                                  F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_area") / (F.col("_p") * F.col("_n")))
    return agg.select(*by, auc.alias("auc"))
