"""Podium models: two boosted-tree members, race-ordered validation, seeded
search, isotonic calibration, a precision-weighted blend and a saved bundle.

Every fit is a distributed ``pyspark.ml`` fit over the cached training rows.
Independent fits (trials x folds) are submitted from a small thread pool so
the cluster runs several at once; each fit's own work is spread over the
executors by MLlib.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import FEATURES, MemberSettings, TrainingPlan
from paddock.operators.folds import race_positions
from paddock.operators.metrics import average_precision, fit_calibration
from paddock.sources.store import path_exists

RACE = ["series_id", "year", "round"]
KEY = RACE + ["driver_abbr"]
LABEL = "top3_finish"
MEMBERS = ("ratio_weighted", "balanced")

# Search ranges per member: (low, high) for each setting; ``step`` is drawn
# on a log scale.
SEARCH_SPACE = {
    "ratio_weighted": {"trees": (200, 800), "depth": (3, 7), "step": (0.01, 0.15),
                       "row_sampling": (0.6, 1.0), "feature_sampling": (0.5, 1.0), "min_node": (1, 10)},
    "balanced": {"trees": (200, 800), "depth": (3, 7), "step": (0.01, 0.15),
                 "row_sampling": (0.6, 1.0), "feature_sampling": (0.5, 1.0), "min_node": (5, 40)},
}

MEMBER_SEEDS = {"ratio_weighted": 42, "balanced": 7}
PRESET = MemberSettings()
BALANCED_PRESET = MemberSettings(step=0.05, min_node=5, seed=MEMBER_SEEDS["balanced"])
FIT_ROWS = 100_000     # rows of a training partition


def class_counts(rows: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of the rows; two numbers reach the driver."""
    got = rows.agg(F.count_if(F.col(LABEL) == 1).alias("p"), F.count_if(F.col(LABEL) == 0).alias("n")).first()
    return int(got["p"] or 0), int(got["n"] or 0)


def member_weight(pos: int, neg: int, member: str) -> F.Column:
    """Row weight of a member fitted on rows with so many positives and negatives.

    ratio_weighted: sample_weight, times negatives / positives for positives
    (5.0 without positives).  balanced: sample_weight x n / (2 x class rows).
    """
    w = F.col("sample_weight").cast("double")
    is_pos = F.col(LABEL) == 1
    if member == "ratio_weighted":
        ratio = neg / pos if pos > 0 else 5.0
        return F.when(is_pos, w * F.lit(ratio)).otherwise(w)
    n = pos + neg
    wp = n / (2.0 * pos) if pos else 0.0
    wn = n / (2.0 * neg) if neg else 0.0
    return F.when(is_pos, w * F.lit(wp)).otherwise(w * F.lit(wn))


def _estimator(member: str, settings: MemberSettings, plan: TrainingPlan,
               features: tuple[str, ...] = FEATURES) -> Pipeline:
    vec, prob = f"__vec_{member}", f"__prob_{member}"
    frac = settings.feature_sampling
    strategy = "all" if frac >= 1.0 else f"{frac:.6f}"
    gbt = GBTClassifier(
        featuresCol=vec, labelCol="__label", weightCol="__w",
        predictionCol=f"__pred_{member}",
        maxIter=plan.trees(settings.trees), maxDepth=settings.depth, stepSize=settings.step,
        subsamplingRate=settings.row_sampling, featureSubsetStrategy=strategy,
        minInstancesPerNode=max(1, int(round(settings.min_node))), lossType="logistic",
        seed=settings.seed,
    )
    gbt.setRawPredictionCol(f"__raw_{member}").setProbabilityCol(prob)
    assembler = VectorAssembler(inputCols=list(features), outputCol=vec, handleInvalid="keep")
    return Pipeline(stages=[assembler, gbt])


def fit_member(rows: DataFrame, member: str, settings: MemberSettings,
               plan: TrainingPlan = TrainingPlan(), features: tuple[str, ...] = FEATURES) -> PipelineModel:
    """Fit one member on ``rows`` with its class weighting.

    Rows are dealt and sorted by race and driver first, so that the row sampling,
    and with it the model, does not depend on how the rows came to be stored.
    """
    pos, neg = class_counts(rows)
    data = rows.select(*KEY, *features, member_weight(pos, neg, member).alias("__w"), F.col(LABEL).cast("double").alias("__label")) \
        .repartition(1 + (pos + neg) // FIT_ROWS, *KEY).sortWithinPartitions(*KEY).persist()     # a fit reads its rows several times
    try:
        return _estimator(member, settings, plan, features).fit(data)
    finally:
        data.unpersist()


def member_probability(model: PipelineModel, rows: DataFrame, member: str, out: str) -> DataFrame:
    """Rows with the member's podium probability in column ``out``."""
    scored = model.transform(rows)
    return scored.withColumn(out, vector_to_array(f"__prob_{member}")[1]).drop(
        f"__vec_{member}", f"__raw_{member}", f"__prob_{member}", f"__pred_{member}"
    )


def draw_settings(member: str, trials: int, seed: int = 42, plan: TrainingPlan = TrainingPlan()) -> list[MemberSettings]:
    """Seeded random settings within the member's search space, with the trees that ``plan`` lets a fit have."""
    space = SEARCH_SPACE[member]
    rng = np.random.default_rng(seed + (0 if member == "ratio_weighted" else 1000))
    out = []
    for _ in range(trials):
        lo, hi = space["step"]
        out.append(MemberSettings(
            trees=plan.trees(int(rng.integers(space["trees"][0], space["trees"][1] + 1))),
            depth=int(rng.integers(space["depth"][0], space["depth"][1] + 1)),
            step=float(math.exp(rng.uniform(math.log(lo), math.log(hi)))),
            row_sampling=float(rng.uniform(*space["row_sampling"])),
            feature_sampling=float(rng.uniform(*space["feature_sampling"])),
            min_node=float(rng.integers(space["min_node"][0], space["min_node"][1] + 1)),
            seed=MEMBER_SEEDS[member],
        ))
    return out


def fold_ids(folds: DataFrame) -> list[int]:
    """The fold numbers (at most k of them reach the driver)."""
    return sorted(r["fold"] for r in folds.select("fold").distinct().collect())


def fold_sizes(folds: DataFrame) -> DataFrame:
    return folds.groupBy("fold").agg(
        F.count_if(F.col("role") == "train").cast("int").alias("train_races"),
        F.count_if(F.col("role") == "test").cast("int").alias("test_races"),
    )


def _with_folds(features: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows of the folds' races, with the folds that train on and test each in ``__train`` and ``__test``."""
    races = folds.groupBy(*RACE).agg(*[
        F.collect_set(F.when(F.col("role") == role, F.col("fold"))).alias(f"__{role}") for role in ("train", "test")])
    return features.join(races, RACE)


def cross_validate(features: DataFrame, folds: DataFrame, member: str,
                   settings_list: list[MemberSettings], plan: TrainingPlan = TrainingPlan(),
                   keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> tuple[DataFrame, DataFrame]:
    """Fit every (trial, fold) on the fold's train races and score its test
    races.  Returns ``(fold_scores, oof)``: AP per trial and fold (only folds
    whose test rows hold both classes) and the out-of-fold probabilities.
    ``keep`` may store the latter, so that later steps need not score again."""
    spark = features.sparkSession
    ids = fold_ids(folds)
    jobs = [(t, f) for t in range(len(settings_list)) for f in ids]
    placed = _with_folds(features, folds).cache()

    def run(job):
        trial, fold = job
        train, test = (placed.where(F.array_contains(f"__{role}", fold)) for role in ("train", "test"))
        model = fit_member(train, member, settings_list[trial], plan)
        return member_probability(model, test, member, "probability").select(
            *KEY, LABEL, "sample_weight", F.lit(trial + 1).alias("trial"), F.lit(fold).alias("fold"),
            "probability",
        )

    with ThreadPoolExecutor(max_workers=max(1, plan.parallelism)) as pool:
        parts = list(pool.map(run, jobs))
    if not parts:
        schema = "trial int, fold int, ap double"
        return spark.createDataFrame([], schema), None
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    oof = keep(oof)
    ap = average_precision(oof, "probability", LABEL, by=["trial", "fold"])
    scores = ap.where((F.col("positives") > 0) & (F.col("negatives") > 0)).select(
        F.col("trial").cast("int"), F.col("fold").cast("int"), "ap"
    )
    return scores, oof


def tune(features: DataFrame, folds: DataFrame, member: str, plan: TrainingPlan,
         settings_list: list[MemberSettings] | None = None,
         keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Seeded random search.  Returns ``(trials, fold_scores, oof)`` where
    ``trials`` has one row per trial with its settings, mean AP and ``best``."""
    spark = features.sparkSession
    settings_list = settings_list or draw_settings(member, plan.trials, plan.seed, plan)
    scores, oof = cross_validate(features, folds, member, settings_list, plan, keep)
    settings_rows = [(i + 1, {k: float(v) for k, v in s.as_map().items()}) for i, s in enumerate(settings_list)]
    settings_df = spark.createDataFrame(
        settings_rows, T.StructType([T.StructField("trial", T.IntegerType()),
                                     T.StructField("settings", T.MapType(T.StringType(), T.DoubleType()))]))
    means = scores.groupBy("trial").agg(F.avg("ap").alias("mean_ap"), F.stddev_pop("ap").alias("ap_std"))
    trials = settings_df.join(means, "trial", "left").select(
        F.lit(member).alias("member"), "trial", "settings",
        F.coalesce(F.col("mean_ap"), F.lit(0.0)).alias("mean_ap"), "ap_std",
    )
    best = F.row_number().over(Window.partitionBy("member").orderBy(F.desc("mean_ap"), "trial")) == 1
    return trials.withColumn("best", best), scores, oof


def blended(columns: dict[str, str], weights: dict[str, float]) -> F.Column:
    """Mean of the members' probabilities by weight, or the plain mean when all weights are 0."""
    total = sum(weights.get(m, 0.0) for m in columns)
    shares = {m: weights.get(m, 0.0) / total if total > 0 else 1 / len(columns) for m in columns}
    mean = sum(F.col(c) * F.lit(shares[m]) for m, c in columns.items())
    return F.least(F.greatest(mean, F.lit(0.0)), F.lit(1.0))


def unseen_probabilities(held_out: dict[str, DataFrame], weights: dict[str, float]) -> DataFrame:
    """Blended probability of each test row after the first fold.

    ``held_out`` has each member's scores of test rows, by a model fitted on the
    fold's train races; they are calibrated on the test rows of earlier folds only.
    """
    parts = []
    for fold in fold_ids(next(iter(held_out.values())))[1:]:
        rows = None
        for member, scores in held_out.items():
            calibration = fit_calibration(scores.where(F.col("fold") < fold), "probability", LABEL, "sample_weight")
            part = calibration.transform(scores.where(F.col("fold") == fold)) \
                .select(*KEY, LABEL, F.col("calibrated").alias(member))
            rows = part if rows is None else rows.join(part.drop(LABEL), KEY)
        parts.append(rows.select(*KEY, LABEL, blended({m: m for m in held_out}, weights).alias("probability")))
    return reduce(DataFrame.unionByName, parts)


class Bundle:
    """Fitted members, their calibration maps and blend weights."""

    def __init__(self, members: dict[str, PipelineModel], calibrations: dict[str, IsotonicRegressionModel],
                 weights: dict[str, float], summary: DataFrame | None = None):
        self.members = members
        self.calibrations = calibrations
        self.weights = weights
        self.summary = summary

    def score(self, rows: DataFrame, out: str = "podium_probability") -> DataFrame:
        """Blended calibrated podium probability of every row."""
        scored = rows
        for name, model in self.members.items():
            scored = member_probability(model, scored, name, f"__p_{name}")
            cal = self.calibrations.get(name)
            if cal is not None:
                cal = cal.copy({cal.featuresCol: f"__p_{name}", cal.predictionCol: f"__c_{name}"})
                scored = cal.transform(scored)
            else:
                scored = scored.withColumn(f"__c_{name}", F.col(f"__p_{name}"))
        drop = [c for n in self.members for c in (f"__p_{n}", f"__c_{n}")]
        return scored.withColumn(out, blended({n: f"__c_{n}" for n in self.members}, self.weights)).drop(*drop)

    def save(self, spark: SparkSession, path: str) -> None:
        for name, model in self.members.items():
            model.write().overwrite().save(os.path.join(path, name, "model"))
            if name in self.calibrations:
                self.calibrations[name].write().overwrite().save(os.path.join(path, name, "calibration"))
        if self.summary is not None:
            self.summary.write.mode("overwrite").parquet(os.path.join(path, "members"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        summary = spark.read.parquet(os.path.join(path, "members"))
        rows = summary.select("member", "blend_weight").collect()
        members, cals, weights = {}, {}, {}
        for r in rows:
            members[r["member"]] = PipelineModel.load(os.path.join(path, r["member"], "model"))
            cal_path = os.path.join(path, r["member"], "calibration")
            if path_exists(spark, cal_path):
                cals[r["member"]] = IsotonicRegressionModel.load(cal_path)
            weights[r["member"]] = float(r["blend_weight"])
        return Bundle(members, cals, weights, summary)

    def importances(self, spark: SparkSession, features: tuple[str, ...] = FEATURES) -> DataFrame:
        """One row per member and feature; a feature never split on scores 0."""
        rows = []
        for name, model in self.members.items():
            imp = model.stages[-1].featureImportances.toArray()
            for i, f in enumerate(features):
                rows.append((name, f, float(imp[i]) if i < len(imp) else 0.0))
        return spark.createDataFrame(rows, "member string, feature string, importance double")


def train_ensemble(features: DataFrame, folds: DataFrame, plan: TrainingPlan,
                   keep: Callable[[str, DataFrame], DataFrame]) -> tuple[Bundle, DataFrame, DataFrame]:
    """Tune both members, refit each on all rows, calibrate each on its best
    trial's out-of-fold scores, and weight the blend by cross-validated AP.
    Returns the bundle, the trials table and the best trials' AP by fold.
    ``keep`` stores a table under a name and reads it back; ``held_out/<member>``
    has the best trial's out-of-fold scores."""
    spark = features.sparkSession
    members, cals, stats, all_trials, curves = {}, {}, [], None, []
    for member in MEMBERS:
        trials, scores, oof = tune(features, folds, member, plan, keep=partial(keep, f"trial_scores/{member}"))
        trials = trials.cache()
        best = trials.where("best").first()
        settings = MemberSettings.from_map(best["settings"], seed=MEMBER_SEEDS[member])
        members[member] = fit_member(features, member, settings, plan)
        if oof is not None:
            best_oof = keep(f"held_out/{member}", oof.where(F.col("trial") == best["trial"]))
            curves.append(scores.where(F.col("trial") == best["trial"]).select(F.lit(member).alias("member"), "fold", "ap"))
            if best_oof.limit(1).count():
                cals[member] = fit_calibration(best_oof, "probability", LABEL, "sample_weight")
        stats.append((member, float(best["mean_ap"] or 0.0),
                      float(best["ap_std"]) if best["ap_std"] is not None else None,
                      plan.trials))
        all_trials = trials if all_trials is None else all_trials.unionByName(trials)
    total = sum(s[1] for s in stats)
    weights = {s[0]: (s[1] / total if total > 0 else 1.0 / len(stats)) for s in stats}
    summary = spark.createDataFrame(
        [(m, ap, std, weights[m], n) for m, ap, std, n in stats],
        "member string, cv_ap double, cv_ap_std double, blend_weight double, trials int",
    )
    return Bundle(members, cals, weights, summary), all_trials, reduce(DataFrame.unionByName, curves)


def fold_metrics(features: DataFrame, folds: DataFrame, member: str, settings: MemberSettings,
                 plan: TrainingPlan) -> tuple[DataFrame, DataFrame]:
    """Per fold with both classes in its test rows: sizes, AP, AUC and the
    classification report at 0.5.  Also returns the out-of-fold scores."""
    from paddock.operators.metrics import classification_report, roc_curve

    scores, oof = cross_validate(features, folds, member, [settings], plan)
    if oof is None:
        return scores, None
    auc = roc_curve(oof, "probability", LABEL, by=["fold"]).groupBy("fold").agg(F.max("auc").alias("auc"))
    report = classification_report(oof, "probability", LABEL, 0.5, by=["fold"])
    sizes = fold_sizes(folds)
    rows = oof.groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows"))
    out = (
        scores.join(sizes, "fold").join(rows, "fold").join(auc, "fold").join(report, "fold")
        .select("fold", "train_races", "test_races", "test_rows", "ap", "auc",
                "accuracy", "precision", "recall", "f1")
    )
    return out, oof


def race_count(features: DataFrame) -> int:
    got = race_positions(features).agg(F.max("R")).first()[0]
    return int(got or 0)
