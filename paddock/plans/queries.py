"""Ready-to-run jobs: each takes a session and an input folder and returns
its result as a DataFrame (storing what the job is meant to store).

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`paddock.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, FEATURES, LEAKAGE_COLUMNS, MemberSettings
from paddock.functions.columns import round_half_even
from paddock.operators import asof, folds, grids, ingest, models, ranking, reports, uploads
from paddock.operators import features as feat
from paddock.plans import intake
from paddock.plans.workspace import Workspace, preset_plan, training_plan
from paddock.session import checkpoint_dir

RACE = ["series_id", "year", "round"]
KEY = RACE + ["driver_abbr"]


# -- sessions to entries ------------------------------------------------------
def lap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest race lap, pit stops and laps per driver and race."""
    return ingest.lap_stats(Workspace(spark, data_dir).raw.laps)


def quali_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best qualifying lap per driver and its gap to pole."""
    return ingest.quali_gap(Workspace(spark, data_dir).raw.laps)


def conform_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed session results; rejected rows are stored as a quarantine table."""
    ws = Workspace(spark, data_dir)
    typed, quarantine = ingest.conform_results(ws.raw.session_results, ws.raw.calendar, ws.rules)
    quarantine.write.mode("overwrite").parquet(ws.store.path("results_quarantine"))
    return typed


def completed_events(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RULES.as_of) -> DataFrame:
    return ingest.completed_events(Workspace(spark, data_dir).raw.calendar, as_of)


def upcoming_events(spark: SparkSession, data_dir: str, as_of_date: str = "2026-07-01") -> DataFrame:
    return ingest.upcoming_events(Workspace(spark, data_dir).raw.calendar, as_of_date)


def build_entries(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Build and store the fact table of all completed races, by year."""
    return Workspace(spark, data_dir).build_entries(as_of)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-race counts of input problems, stored beside the entries."""
    ws = Workspace(spark, data_dir)
    ws.entries()
    return ws.store.read_table("data_quality")


def rebuild_season(spark: SparkSession, data_dir: str, year: int = 2025,
                   as_of: str | None = None) -> DataFrame:
    """Rebuild one season from the raw sessions and replace only that season."""
    return Workspace(spark, data_dir).rebuild_season(year, as_of)


def load_seasons(spark: SparkSession, data_dir: str, years: list[int] | None = None,
                 for_training: bool = False) -> DataFrame:
    """Stored entries of the requested seasons (all when none are given)."""
    ws = Workspace(spark, data_dir)
    ws.entries()
    rows = ws.store.read_entries(years)
    if for_training and rows.isEmpty():
        raise ValueError(f"no stored entries for seasons {years}")
    return rows


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, races, seasons, teams and drivers per series and overall."""
    e = Workspace(spark, data_dir).entries()
    return e.rollup("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("series_id", "year", "round").alias("races"),
        F.sort_array(F.collect_set("year")).alias("seasons"),
        F.count_distinct("series_id", "team").alias("teams"),
        F.count_distinct("series_id", "driver_abbr").alias("drivers"),
    )


def race_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.race_weather(Workspace(spark, data_dir).raw.weather)


def grid_from_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return ingest.grid_from_qualifying(ws.raw.session_results, ws.raw.laps).drop("quali_position")


# -- grids --------------------------------------------------------------------
def conform_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of valid submissions; rejects are stored with their reason."""
    ws = Workspace(spark, data_dir)
    valid, rejects = grids.conform_grids(ws.raw.grids)
    rejects.write.mode("overwrite").parquet(ws.store.path("grid_rejects"))
    return valid


def resolve_round(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return grids.resolve_round(ws.raw.grids, ws.raw.calendar)


def next_round(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return grids.next_round(ws.raw.grids, ws.entries())


# -- training features ----------------------------------------------------------
def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with weather off; stored, and recorded in the run log."""
    return Workspace(spark, data_dir).build_features(weather=False)


def build_features_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).build_features(weather=True)


def rolling_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.rolling_form(e).select(*KEY, "rolling_avg_finish_3")


def rolling_dnf_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.rolling_form(e).select(*KEY, "rolling_dnf_rate_3")


def form_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.form_backfill(e).select(*KEY, "rolling_avg_finish_3", "rolling_dnf_rate_3")


def team_points_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.team_points_before(Workspace(spark, data_dir).entries())


def constructor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.constructor_rank(e).select(*KEY, "team", "constructor_rank")


def circuit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    races = ws.entries().groupBy(*RACE).agg(F.any_value("event_name").alias("event_name"))
    return feat.circuit_features(races, ws.raw.circuits, ws.rules).select(
        *RACE, "event_name", F.col("circuit_type").cast("int"), "overtake_difficulty"
    )


def adaptation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.adaptation_score(feat.form_backfill(e)).select(*KEY, "adaptation_score")


def driver_circuit_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return feat.driver_circuit_avg(e).select(*KEY, "event_name", "driver_circuit_avg_pos")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return feat.median_impute_report(feat.unfilled_features(ws.entries(), ws.raw.circuits))


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Series medians by quantile sketch, for feature tables too large for exact ones."""
    ws = Workspace(spark, data_dir)
    unfilled = feat.unfilled_features(ws.entries(), ws.raw.circuits)
    long = _long_features(unfilled, ["series_id"])
    return long.groupBy("series_id", "feature").agg(
        F.percentile_approx("value", 0.5, accuracy).cast("double").alias("median"),
        F.count_if(F.col("value").isNull()).cast("long").alias("filled"),
    )


def _long_features(df: DataFrame, keys: list[str], names=FEATURES) -> DataFrame:
    return df.unpivot(keys, list(names), "feature", "value")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per feature, 3 decimals."""
    long = _long_features(Workspace(spark, data_dir).features(), [])
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("value").alias("max"),
    )
    def r(c):
        return round_half_even(c, 3)

    return stats.select(
        "feature", "count", r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
        r(F.col("min")).alias("min"), r(F.col("q")[0]).alias("p25"), r(F.col("q")[1]).alias("p50"),
        r(F.col("q")[2]).alias("p75"), r(F.col("max")).alias("max"),
    )


def approx_feature_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    long = _long_features(Workspace(spark, data_dir).features(), [])
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("value").alias("max"),
    )
    return stats.select("feature", "count", "mean", "std", "min",
                        F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
                        F.col("q")[2].cast("double").alias("p75"), "max")


# -- analysis reports -------------------------------------------------------------
def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.driver_standings(Workspace(spark, data_dir).entries())


def era_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.era_correlation(Workspace(spark, data_dir).entries())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_matrix(Workspace(spark, data_dir).entries())


def feature_signal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_signal_rank(reports.correlation_matrix(Workspace(spark, data_dir).entries()))


def classified_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.classified_form(Workspace(spark, data_dir).entries())


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leakage_audit(reports.classified_form(Workspace(spark, data_dir).entries()))


def top_drivers_form(spark: SparkSession, data_dir: str) -> DataFrame:
    e = Workspace(spark, data_dir).entries()
    return reports.top_drivers_form(e, reports.classified_form(e))


def constructor_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.constructor_rank_shift(Workspace(spark, data_dir).entries())


# -- folds ------------------------------------------------------------------------
def race_time_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return folds.race_time_folds(Workspace(spark, data_dir).features(), k)


def tail_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.tail_holdout(Workspace(spark, data_dir).features())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.class_balance(Workspace(spark, data_dir).features())


# -- as-of scoring features -----------------------------------------------------------
def _of_series(rows: DataFrame, targets: DataFrame) -> DataFrame:
    return rows.join(targets.select("series_id").distinct(), "series_id", "left_semi")


def grid_inputs(ws: Workspace, grid_rows: DataFrame | None = None, entries: DataFrame | None = None):
    """Lines and targets of the submissions, and the entries of their series
    (of the stored ones unless given).

    Every lookup starts from the lines and targets, so they are worked out once.
    """
    checkpoint_dir(ws.spark)
    found = grids.scoring_targets(ws.raw.grids if grid_rows is None else grid_rows, ws.raw.calendar)
    lines, targets = (f.checkpoint() for f in found)
    return lines, targets, _of_series(ws.entries() if entries is None else entries, targets)


def _adaptation_scores(ws: Workspace, targets: DataFrame) -> DataFrame:
    return _of_series(ws.features().select(*KEY, "team", "adaptation_score"), targets)


def form_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    _, targets, history = grid_inputs(ws)
    lines = ws.raw.grids.select(F.col("grid_id").alias("target_id"), "driver_abbr")
    return asof.form_as_of(targets, lines, history, ws.rules).withColumnRenamed("target_id", "grid_id")


def constructor_rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    _, targets, history = grid_inputs(ws)
    return asof.constructor_rank_as_of(targets, history).withColumnRenamed("target_id", "grid_id")


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    _, targets, history = grid_inputs(ws)
    return asof.circuit_history(targets, history).withColumnRenamed("target_id", "grid_id")


def latest_adaptation(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    _, targets, history = grid_inputs(ws)
    scores = _adaptation_scores(ws, targets)
    return asof.latest_adaptation(targets, scores, history, ws.rules).withColumnRenamed("target_id", "grid_id")


def _scoring_features(ws: Workspace) -> DataFrame:
    lines, targets, history = grid_inputs(ws)
    scores = _adaptation_scores(ws, targets)
    return asof.scoring_features(lines, targets, history, ws.raw.circuits, scores, ws.rules)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scoring_features(Workspace(spark, data_dir)).withColumnRenamed("target_id", "grid_id")


def race_targets(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every stored race as a target; its entries, in grid order, as lines."""
    target_id = F.struct(*[F.col(c) for c in RACE])
    targets = entries.groupBy(*RACE).agg(F.any_value("event_name").alias("event_name")) \
        .withColumn("target_id", target_id)
    order = Window.partitionBy(*RACE).orderBy(F.col("grid_position").asc_nulls_last(), "driver_abbr")
    lines = entries.select(
        *RACE, "driver_abbr", "team", "grid_position", "gap_to_pole_s", "top3", "final_position",
        F.row_number().over(order).alias("line_no"),
    ).withColumn("target_id", target_id)
    return targets, lines


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free features for every stored entry: each value uses only races
    strictly before the entry's race.

    Pit stops are the mean of the driver's last three entries.  A gap takes the
    median of the series' rows of earlier races, and is null without any."""
    ws = Workspace(spark, data_dir)
    entries = ws.entries()
    targets, lines = race_targets(entries)
    scores = asof.point_in_time_adaptation(entries, ws.rules)
    f = asof.scoring_features(lines, targets, entries, ws.raw.circuits, scores, ws.rules,
                              point_in_time=True, fill=None).drop("pit_stop_count")
    labels = lines.select("target_id", "line_no", *RACE, "top3")
    last = Window.partitionBy("series_id", "driver_abbr").orderBy("year", "round").rowsBetween(-ws.rules.form_window, -1)
    stops = entries.select(*KEY, F.avg("pit_stop_count").over(last).alias("pit_stop_count"))
    checkpoint_dir(spark)
    rows = f.join(labels, ["target_id", "line_no"]).join(stops, KEY, "left").checkpoint()
    return asof.fill_with_earlier_medians(rows, list(FEATURES)).select(
        *RACE, "driver_abbr", "team", *FEATURES,
        F.col("top3").alias("top3_finish"),
    )


# -- models -------------------------------------------------------------------------
def _folds(ws: Workspace, features: DataFrame, k: int) -> DataFrame:
    return folds.race_time_folds(features, k).cache()


def _fit_report(ws: Workspace, member: str, settings: MemberSettings) -> DataFrame:
    plan = preset_plan(ws.spark)
    rows = ws.features().cache()
    model = models.fit_member(rows, member, settings, plan)
    model.write().overwrite().save(ws.store.path(f"models/{member}"))
    return models.member_probability(model, rows, member, "probability").select(*KEY, "probability")


def fit_ratio_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first member with its preset settings; the model is saved."""
    return _fit_report(Workspace(spark, data_dir), "ratio_weighted", models.PRESET)


def fit_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the second member with its own preset settings; the model is saved."""
    return _fit_report(Workspace(spark, data_dir), "balanced", models.BALANCED_PRESET)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Test AP per member and race-ordered fold, with the fold sizes."""
    ws = Workspace(spark, data_dir)
    plan = training_plan(spark)
    rows = ws.features().cache()
    fs = _folds(ws, rows, k)
    sizes = models.fold_sizes(fs)
    out = None
    for member in models.MEMBERS:
        settings = models.PRESET if member == "ratio_weighted" else models.BALANCED_PRESET
        scores, _ = models.cross_validate(rows, fs, member, [settings], plan)
        part = scores.join(sizes, "fold").select(
            F.lit(member).alias("member"), "fold", "train_races", "test_races", "ap"
        )
        out = part if out is None else out.unionByName(part)
    return out


def tune_members(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    plan = training_plan(spark)
    rows = ws.features().cache()
    fs = _folds(ws, rows, plan.folds)
    out = None
    for member in models.MEMBERS:
        trials, _, _ = models.tune(rows, fs, member, plan)
        part = trials.select("member", "trial", "settings", "mean_ap", "best")
        out = part if out is None else out.unionByName(part)
    return out


def ensure_bundle(ws: Workspace) -> models.Bundle:
    plan = training_plan(ws.spark)
    path = ws.bundle_path(plan)
    if not ws.has_bundle(plan):
        _train(ws, plan)
    return models.Bundle.load(ws.spark, path)


def _train(ws: Workspace, plan) -> DataFrame:
    spark = ws.spark
    rows = ws.features().cache()
    fs = _folds(ws, rows, plan.folds)
    path = ws.bundle_path(plan)

    def keep(name: str, frame: DataFrame) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    bundle, trials, fold_scores = models.train_ensemble(rows, fs, plan, keep)
    bundle.save(spark, path)
    bundle.importances(spark).write.mode("overwrite").parquet(ws.store.path("feature_importance"))
    best = trials.where("best").collect()
    settings = {r["member"]: {k: float(v) for k, v in r["settings"].items()} for r in best}
    # Learning curve of the blend's first member at its best setting.
    fold_scores.where("member = 'ratio_weighted'").join(models.fold_sizes(fs), "fold").select(
        "fold", F.col("train_races").alias("race_number"), F.col("ap").alias("ap_score")
    ).write.mode("overwrite").parquet(ws.store.path("learning_curve"))
    balance = folds.class_balance(rows).first()
    ws.mark_bundle(plan)
    summary = bundle.summary.collect()
    ws.log_run(
        "train",
        features=list(FEATURES),
        num_samples=int(balance["positives"] + balance["negatives"]),
        num_races=models.race_count(rows),
        years=sorted(r["year"] for r in rows.select("year").distinct().collect()),
        settings=settings,
        metrics={f"{r['member']}_cv_ap": float(r["cv_ap"]) for r in summary},
        class_balance={k: float(balance[k]) for k in ("positives", "negatives", "positive_rate", "ratio")},
    )
    return bundle.summary


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit, calibrate and blend both members; save the bundle, the
    importances, the learning curve and a run record."""
    ws = Workspace(spark, data_dir)
    plan = training_plan(spark)
    _train(ws, plan)
    return spark.read.parquet(f"{ws.bundle_path(plan)}/members")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    imp = bundle.importances(spark)
    imp.write.mode("overwrite").parquet(ws.store.path("feature_importance"))
    return ws.store.read_table("feature_importance").orderBy("member", F.desc("importance"))


def _score_lines(bundle: models.Bundle, features: DataFrame, field: list[str],
                 tie_break) -> DataFrame:
    scored = bundle.score(features)
    return ranking.rank_field(scored, field, "podium_probability", tie_break)


def submission_forecasts(lines: DataFrame, scored: DataFrame, *extra: str) -> DataFrame:
    """Ranked forecast of each submitted grid line; ``extra`` columns come from ``scored``."""
    ranked = ranking.rank_field(scored, ["target_id"])
    out = ranked.join(lines.select("target_id", "line_no", "grid_id", "series_id", "year", "round",
                                   F.col("grid_position").alias("__grid")), ["target_id", "line_no"])
    return ranking.round_probabilities(out).select(
        "grid_id", "line_no", "series_id", "year", "round", F.col("driver_abbr").alias("driver"), "team",
        F.col("__grid").alias("grid_position"), "podium_probability", "win_probability",
        "predicted_position", "ci_lower", "ci_upper", *extra,
    )


def score_submissions(ws: Workspace, bundle: models.Bundle, grid_rows: DataFrame) -> DataFrame:
    """Prediction rows of every valid, resolved submission in ``grid_rows``.

    A submission's rows depend only on its own lines, the stored history and
    the bundle, so any split of the submissions gives the same rows.
    """
    lines, targets, history = grid_inputs(ws, grid_rows)
    f = asof.scoring_features(lines, targets, history, ws.raw.circuits, _adaptation_scores(ws, targets), ws.rules)
    return submission_forecasts(lines, bundle.score(f))


def predict_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid, resolved grid submission with the saved bundle."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    return ws.store.write_table("predictions", score_submissions(ws, bundle, ws.raw.grids))


def backtest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored race as of its start, to set against its result."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    entries = ws.entries()
    targets, lines = race_targets(entries)
    scores = asof.point_in_time_adaptation(entries, ws.rules)
    f = asof.scoring_features(lines, targets, entries, ws.raw.circuits, scores, ws.rules, point_in_time=True)
    ranked = _score_lines(bundle, f, ["target_id"], [F.col("line_no")])
    out = ranked.join(lines.select("target_id", "line_no", *RACE, "top3"), ["target_id", "line_no"]).select(
        *RACE, "driver_abbr", "podium_probability", "predicted_position", "top3"
    )
    return ws.store.write_table("backtest", out)


def predict_from_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each race with a qualifying session, its grid built from it."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    entries = ws.entries()
    grid = ingest.grid_from_qualifying(ws.raw.session_results, ws.raw.laps)
    order = Window.partitionBy(*RACE).orderBy(F.col("quali_position").asc_nulls_last(), "driver_abbr")
    target_id = F.struct(*[F.col(c) for c in RACE])
    lines = grid.withColumns({"line_no": F.row_number().over(order), "target_id": target_id})
    names = ingest.unique_calendar(ws.raw.calendar).select(*RACE, "event_name")
    targets = lines.select(*RACE).distinct().join(names, RACE, "left").withColumn("target_id", target_id)
    scores = asof.point_in_time_adaptation(entries, ws.rules)
    f = asof.scoring_features(lines, targets, entries, ws.raw.circuits, scores, ws.rules, point_in_time=True)
    ranked = _score_lines(bundle, f, ["target_id"], [F.col("line_no")])
    out = ranked.join(lines.select("target_id", "line_no", *RACE, F.col("grid_position").alias("__grid")),
                      ["target_id", "line_no"])
    result = ranking.round_probabilities(out).select(
        *RACE, "driver_abbr", "team", F.col("__grid").alias("grid_position"), "podium_probability",
        "win_probability", "predicted_position", "ci_lower", "ci_upper",
    )
    return ws.store.write_table("qualifying_predictions", result)


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model's forecasts of the stored races compare with their results.

    One row per race; it is stored as the accuracy log."""
    ws = Workspace(spark, data_dir)
    forecasts = backtest_races(spark, data_dir)
    entries = ws.entries()
    results = entries.select(*KEY, "team", "final_position")
    replay = reports.backtest_accuracy(forecasts.drop("top3").join(results, KEY), entries, ws.rules)
    return ws.store.write_table("accuracy_log", replay)


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast against actual podium rate in ten probability bands, on races
    that neither the models nor their calibration had seen."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    path = ws.bundle_path(training_plan(spark))
    held_out = {m: spark.read.parquet(f"{path}/held_out/{m}") for m in models.MEMBERS}
    rows = models.unseen_probabilities(held_out, bundle.weights)
    return ws.store.write_table("calibration_check", reports.probability_bands(rows, "probability", models.LABEL))


def import_grid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of uploaded grid files; rejected files are stored with their reasons."""
    ws = Workspace(spark, data_dir)
    lines, rejects = uploads.read_uploads(ws.raw.grid_uploads)
    rejects.write.mode("overwrite").parquet(ws.store.path("upload_rejects"))
    return lines


def predict_grid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the race of each uploaded grid file from the seasons its user chose.

    Values that a file gives for features replace the computed ones."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    files = ws.raw.grid_uploads
    given = import_grid_uploads(spark, data_dir)
    events = ingest.unique_calendar(ws.raw.calendar).select(*RACE, "event_name")
    lines, targets, history = uploads.scoring_inputs(files, given, events, ws.entries())
    scores = feat.adaptation_score(feat.form_backfill(history, ws.rules), ws.rules) \
        .select(*KEY, "team", "adaptation_score")
    f = asof.scoring_features(lines, targets, history, ws.raw.circuits, scores, ws.rules)
    own = given.select(F.col("upload_id").alias("target_id"), "line_no", *RACE,
                       *[F.col(c).alias(f"__own_{c}") for c in uploads.OWN_FEATURES])
    f = f.join(own, ["target_id", "line_no"]).withColumns(
        {c: F.coalesce(f"__own_{c}", c) for c in uploads.OWN_FEATURES})
    ranked = _score_lines(bundle, f, ["target_id"], [F.col("line_no")])
    out = ranking.round_probabilities(ranked).select(
        F.col("target_id").alias("upload_id"), "line_no", *RACE, F.col("driver_abbr").alias("driver"), "team",
        "grid_position", "podium_probability", "win_probability", "predicted_position", "ci_lower", "ci_upper",
        "rolling_avg_finish_3", "constructor_rank", "driver_circuit_avg_pos",
    )
    return ws.store.write_table("upload_predictions", out)


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The races of each season, from the stored results where it has no schedule."""
    ws = Workspace(spark, data_dir)
    return ingest.race_calendar(ws.raw.calendar, ws.results()).orderBy(*RACE, "event_name")


def winner_top_features(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per scored grid: the favourite and the five features that carry the
    most weight in the blended model (importance weighted by blend share)."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    preds = predict_races(spark, data_dir)
    fav = preds.groupBy("grid_id").agg(
        F.min_by(F.struct("driver", "team", "podium_probability"),
                 F.struct(F.col("predicted_position"))).alias("fav")
    )
    weights = spark.createDataFrame(list(bundle.weights.items()), "member string, weight double")
    imp = bundle.importances(spark).join(weights, "member").groupBy("feature").agg(
        F.sum(F.col("importance") * F.col("weight")).alias("importance")
    )
    ranked_imp = imp.withColumn(
        "feature_rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    ).where(F.col("feature_rank") <= top).withColumn("__all", F.lit(1))
    return fav.withColumn("__all", F.lit(1)).join(F.broadcast(ranked_imp), "__all").select(
        "grid_id", F.col("fav.driver").alias("driver"), F.col("fav.team").alias("team"),
        F.col("fav.podium_probability").alias("podium_probability"), "feature_rank", "feature", "importance",
    )


def refresh_after_race(spark: SparkSession, data_dir: str, series_id: int | None = None,
                       year: int | None = None, race=None, k: int = 5) -> DataFrame:
    """Take in a race if absent, rebuild the features, cross-validate and refit
    the preset first member, save it and record the run.

    Learns from the results as they stood with that race; without one given, the
    race that landed first is taken."""
    ws = Workspace(spark, data_dir)
    versions = ws.landed_versions()
    if series_id is None:
        series_id, year, race = versions.orderBy("landed_at", "file_name", *RACE).select(*RACE).first()
    race = intake.round_of(ws.raw.calendar, series_id, year, race)
    entries = intake.results_up_to(ws.entries(), versions, series_id, year, race)
    rows = ws.store.write_table("refresh/features", feat.build_features(entries, ws.raw.circuits, None, FEATURES, ws.rules)).cache()
    plan = training_plan(spark)
    fs = _folds(ws, rows, k)
    table, _ = models.fold_metrics(rows, fs, "ratio_weighted", models.PRESET, plan)
    model = models.fit_member(rows, "ratio_weighted", models.PRESET, preset_plan(spark))
    model.write().overwrite().save(ws.store.path("refresh/models/ratio_weighted"))
    table = ws.store.write_table("refresh/metrics", table)
    ws.log_run("refresh", features=list(FEATURES), num_samples=rows.count(), settings={"ratio_weighted": models.PRESET.as_map()},
               last_race={"series_id": int(series_id), "year": int(year), "round": race})
    rows.unpersist()
    fs.unpersist()
    return table


def latest_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recorded value of each run-log field, with defaults."""
    ws = Workspace(spark, data_dir)
    log = ws.run_log()
    if log.isEmpty():
        ws.features()
        log = ws.run_log()
    def latest(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("run_id")))

    feats = F.array(*[F.lit(f) for f in FEATURES])
    return log.agg(
        F.max("run_id").alias("run_id"),
        F.coalesce(latest("features"), feats).alias("features"),
        latest("feature_types").alias("feature_types"),
        F.coalesce(latest("leakage_cols"), F.array(*[F.lit(c) for c in LEAKAGE_COLUMNS])).alias("leakage_cols"),
        F.coalesce(latest("num_samples"), F.lit(0).cast("long")).alias("num_samples"),
        latest("num_races").alias("num_races"),
        latest("settings").alias("settings"),
        F.coalesce(latest("metrics"), F.create_map().cast("map<string,double>")).alias("metrics"),
        latest("class_balance").alias("class_balance"),
        latest("last_race").alias("last_race"),
    )


def append_new_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in every race that landed since; returns the results, each race as first known."""
    return Workspace(spark, data_dir).results()
