"""Score-quality metrics computed as distributed aggregates.

Curves need a running count of positives and negatives over all distinct
scores in descending order.  Rather than one window over the whole table
(which runs in a single task), scores are cut into ranges by approximate
quantiles; each range takes a running sum inside its own partition and adds
the totals of the higher ranges, read from a table with one row per range.

Step-wise average precision needs no previous-row lookup:
AP = (1 / P) * sum over thresholds of (positives at the threshold x precision),
and the trapezoid ROC area is sum(negatives_i x (2 tp_i - positives_i)) / (2 P N).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def _score_ranges(grouped: DataFrame, score: str) -> list[float]:
    qs = [i / RANGES for i in range(1, RANGES)]
    found = grouped.agg(F.percentile_approx(score, qs, 10000).alias("q")).first()["q"] or []
    cuts = sorted({float(v) for v in found if v is not None})
    return [float("-inf")] + (cuts or [0.0]) + [float("inf")]


def threshold_counts(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """One row per group and distinct score: positives and negatives at that
    score, and cumulative true and false positives at threshold = score."""
    by = list(by or [])
    grouped = df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("threshold")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    splits = _score_ranges(grouped, "threshold")
    ranged = Bucketizer(splits=splits, inputCol="threshold", outputCol="__range").transform(grouped)
    totals = ranged.groupBy(*by, "__range").agg(F.sum("pos").alias("__rp"), F.sum("neg").alias("__rn"))
    higher = Window.partitionBy(*by).orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "__range",
        F.coalesce(F.sum("__rp").over(higher), F.lit(0)).alias("__op"),
        F.coalesce(F.sum("__rn").over(higher), F.lit(0)).alias("__on"),
        F.sum("__rp").over(whole).alias("P"),
        F.sum("__rn").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*by, "__range").orderBy(F.desc("threshold")) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(offsets), by + ["__range"]).select(
        *by, "threshold", "pos", "neg", "P", "N",
        (F.col("__op") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("__on") + F.sum("neg").over(inside)).alias("fp"),
    )


def _attach(rows: DataFrame, summary: DataFrame, by: list[str]) -> DataFrame:
    """Join a per-group summary (one row per group) onto the curve rows."""
    if by:
        return rows.join(F.broadcast(summary), by)
    one = F.lit(1).alias("__all")
    return rows.select("*", one).join(F.broadcast(summary.select("*", one)), "__all").drop("__all")


def pr_curve(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Precision and recall at every distinct score, with step-wise AP and the
    positive rate on every row."""
    by = list(by or [])
    t = threshold_counts(df, score, label, by).withColumns({
        "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
        "recall": F.when(F.col("P") > 0, F.col("tp") / F.col("P")),
    })
    summary = t.groupBy(*by).agg(
        F.when(F.max("P") > 0, F.sum(F.col("pos") * F.col("precision")) / F.max("P")).alias("ap"),
        (F.max("P") / (F.max("P") + F.max("N"))).alias("baseline"),
    )
    return _attach(t, summary, by).select(*by, "threshold", "precision", "recall", "ap", "baseline")


def average_precision(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Step-wise average precision per group (null for a group without positives)."""
    by = list(by or [])
    t = threshold_counts(df, score, label, by)
    return t.groupBy(*by).agg(
        F.when(F.max("P") > 0,
               F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))) / F.max("P")).alias("ap"),
        F.max("P").alias("positives"),
        F.max("N").alias("negatives"),
    )


def ap_within(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """Step-wise average precision (``ap``) of many small groups, such as races; null without positives.

    A group is ranked in one task; for large groups see :func:`average_precision`."""
    at_least = Window.partitionBy(*by).orderBy(F.desc(score))      # equal scores share a threshold
    precision = F.avg(F.col(label).cast("double")).over(at_least)
    return df.select(*by, F.when(F.col(label) == 1, precision).alias("precision")) \
        .groupBy(*by).agg(F.avg("precision").alias("ap"))


def roc_curve(df: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """False and true positive rates at every distinct score, with the
    trapezoid area from (0, 0) to (1, 1) on every row."""
    by = list(by or [])
    t = threshold_counts(df, score, label, by)
    rates = t.withColumns({
        "fpr": F.when(F.col("N") > 0, F.col("fp") / F.col("N")),
        "tpr": F.when(F.col("P") > 0, F.col("tp") / F.col("P")),
    })
    area = t.groupBy(*by).agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0),
               F.sum(F.col("neg") * (2 * F.col("tp") - F.col("pos")))
               / (2.0 * F.max("P") * F.max("N"))).alias("auc")
    )
    return _attach(rates, area, by).select(*by, "threshold", "fpr", "tpr", "auc")


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, score: str, label: str, threshold: float = 0.5,
                          by: list[str] | None = None) -> DataFrame:
    """Confusion counts and accuracy, precision, recall and F1 at a threshold
    (a ratio with a zero denominator is 0.0)."""
    by = list(by or [])
    pred = F.col(score) >= threshold
    truth = F.col(label) == 1
    counts = df.groupBy(*by).agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(~pred & truth).alias("fn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.withColumns({
        "accuracy": _ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")),
        "precision": precision,
        "recall": recall,
    }).withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def fit_calibration(df: DataFrame, score: str, label: str, weight: str | None = None):
    """Weighted non-decreasing map from score to podium rate (isotonic fit)."""
    iso = IsotonicRegression(featuresCol=score, labelCol=label, predictionCol="calibrated",
                             isotonic=True)
    if weight:
        iso = iso.setWeightCol(weight)
    data = df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label),
        *([F.col(weight).cast("double").alias(weight)] if weight else []),
    )
    return iso.fit(data)


def calibration_table(df: DataFrame, score: str, label: str, weight: str | None = None) -> DataFrame:
    """One row per distinct score with its calibrated value."""
    model = fit_calibration(df, score, label, weight)
    scores = df.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias(score)).distinct()
    return model.transform(scores).select(F.col(score).alias("score"), "calibrated")


def blend(df: DataFrame, a: str, b: str, weight_a: F.Column, weight_b: F.Column) -> F.Column:
    """Weighted mean of two member scores; the plain mean when both weights are 0."""
    total = weight_a + weight_b
    return F.when(total > 0, (weight_a * F.col(a) + weight_b * F.col(b)) / total) \
        .otherwise((F.col(a) + F.col(b)) / 2.0)
