"""Trials on the season under way: whether refitting after every race pays, and how much
earlier seasons should count.

Models are fitted on all series together, so their number depends on the rounds of a
season or the weightings tried, not on the number of series.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, FEATURES, Rules, TrainingPlan
from paddock.functions.columns import weight_by_year
from paddock.operators import metrics, models, ranking, reports
from paddock.operators import features as feat
from paddock.plans.queries import RACE, race_targets
from paddock.plans.season import inputs_at_start
from paddock.plans.workspace import Workspace, preset_plan, training_plan

MEMBER = "ratio_weighted"
LABEL = models.LABEL
Keep = Callable[[str, DataFrame], DataFrame]


def season_inputs(entries: DataFrame, circuits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What a forecast made at the start of each race of the season would be scored on,
    with the finish and the label to set against it."""
    season = entries.where(F.col("year") == rules.reset_year)
    targets, lines = race_targets(season)
    podium = F.when(F.col("final_position") <= rules.podium_size, 1).otherwise(0)
    finish = lines.select(*RACE, "line_no", "final_position", podium.alias(LABEL))
    return inputs_at_start(targets, lines, entries, circuits, rules) \
        .join(finish, [*RACE, "line_no"]).join(targets.select(*RACE, "event_name"), RACE)


def _forecast(model: PipelineModel | None, inputs: DataFrame, name: str, value: str) -> DataFrame:
    """Ranked forecasts of the races in ``inputs``, named in column ``name``; none without a model."""
    if model:
        scored = models.member_probability(model, inputs, MEMBER, "podium_probability")
    else:
        scored = inputs.where(F.lit(False)).withColumn("podium_probability", F.lit(0.0))
    position = ranking.predicted_position("podium_probability", RACE, [F.col("line_no")]).cast("int")
    return scored.select(*RACE, "event_name", "driver_abbr", "team", "final_position", LABEL, "podium_probability",
                         position.alias("predicted_position"), F.lit(value).alias(name))


def walk_forward(entries: DataFrame, circuits: DataFrame, plan: TrainingPlan, keep: Keep,
                 rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Forecast each round of the season by a model that knows only what was run before it.

    Returns the forecasts, by the model refitted for the round (``model`` is ``refitted``)
    and by the season's first one (``first``), and per round the races and rows that the
    refitted model learned from.  A round with no race before it is not forecast.
    ``keep(name, frame)`` stores a table and reads it back.
    """
    inputs = keep("inputs", season_inputs(entries, circuits, rules))
    year, number = F.col("year"), F.col("round")
    rounds = sorted(r["round"] for r in entries.where(year == rules.reset_year).select("round").distinct().collect())

    def refit(round_: int) -> tuple[int, int, int, PipelineModel] | None:
        past = entries.where((year < rules.reset_year) | ((year == rules.reset_year) & (number < round_)))
        rows = keep(f"features/before_{round_}", feat.build_features(past, circuits, None, FEATURES, rules))
        learned = rows.count()
        return (round_, models.race_count(rows), learned, models.fit_member(rows, MEMBER, models.PRESET, plan)) if learned else None

    with ThreadPoolExecutor(max_workers=max(1, plan.parallelism)) as pool:
        fits = [fit for fit in pool.map(refit, rounds) if fit]
    parts = [_forecast(model, inputs.where(number == round_), "model", "refitted") for round_, _, _, model in fits]
    start, first = (fits[0][0], fits[0][3]) if fits else (0, None)
    parts.append(_forecast(first, inputs.where(number >= start), "model", "first"))
    sizes = entries.sparkSession.createDataFrame([fit[:3] for fit in fits], "round int, train_races int, train_rows long")
    return keep("forecasts", reduce(DataFrame.unionByName, parts)), sizes


def compare_refits(forecasts: DataFrame, sizes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per race: its podium, and how the refitted and the first model did."""
    def replay(model: str) -> DataFrame:
        rows = forecasts.where(F.col("model") == model)
        top5 = reports.race_top5(rows)
        return reports.race_replay(top5, reports.top5_accuracy(top5, rows), rules) \
            .join(metrics.ap_within(rows, "podium_probability", LABEL, RACE), RACE)

    first = replay("first").select(*RACE, F.col("predicted_podium").alias("first_podium"),
                                   F.col("top5_accuracy").alias("first_accuracy"), F.col("ap").alias("first_ap"))
    return replay("refitted").join(sizes, "round").join(first, RACE).select(
        *RACE, "event_name", "train_races", "train_rows", "actual_podium", "predicted_podium", "top5_accuracy", "ap",
        "first_podium", "first_accuracy", "first_ap")


def season_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relive the season under way: refit before each round, forecast it, and compare
    with its result and with the model that was never refitted.

    Stores the forecasts, the accuracy log and a learning curve with one point per refit."""
    ws = Workspace(spark, data_dir)
    keep = lambda name, frame: ws.store.write_table(f"walk_forward/{name}", frame)
    entries = keep("entries", ws.results(corrected=True))
    forecasts, sizes = walk_forward(entries, ws.raw.circuits, training_plan(spark), keep, ws.rules)
    log = keep("accuracy_log", compare_refits(forecasts, sizes, ws.rules))
    keep("learning_curve", log.groupBy("round").agg(F.first("train_races").alias("race_number"), F.avg("ap").alias("ap_score")))
    return log


def later_half(entries: DataFrame, year: int) -> DataFrame:
    """The races of each series' second half of a season; the middle one of an odd number is not among them."""
    races = entries.where(F.col("year") == year).select(*RACE).distinct()
    season = Window.partitionBy("series_id")
    return races.withColumns({"left": F.row_number().over(season.orderBy(F.desc("round"))), "races": F.count("*").over(season)}) \
        .where(F.col("left") <= F.floor(F.col("races") / 2)).select(*RACE)


def weightings(rules: Rules = DEFAULT_RULES) -> dict[str, F.Column]:
    """The weight of a training row under each weighting; rows with a null are not learned from."""
    now = F.col("year") == rules.reset_year
    return {
        "equal": F.lit(1.0),
        "flat": F.when(now, rules.reset_year_weight).otherwise(rules.other_year_weight),
        "decay": weight_by_year("year", rules.recency_weights, rules.recency_default),
        "reset": F.when(now, 1.0),
    }


def weight_trial(entries: DataFrame, circuits: DataFrame, plan: TrainingPlan, keep: Keep,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit one model per weighting on all races but each series' later half of the season,
    and test it on those.

    A weighting that leaves no rows to learn from makes no forecasts and has null scores."""
    held_back = keep("held_back", later_half(entries, rules.reset_year))
    tested = keep("inputs", season_inputs(entries, circuits, rules).join(held_back, RACE, "left_semi"))
    rows = keep("features", feat.build_features(entries.join(held_back, RACE, "left_anti"), circuits, None, FEATURES, rules))

    def fit(item: tuple[str, F.Column]) -> tuple[str, int, float, DataFrame]:
        name, weight = item
        learned = rows.withColumn("sample_weight", weight.cast("double")).where("sample_weight is not null")
        n, total = learned.agg(F.count("*"), F.coalesce(F.sum("sample_weight"), F.lit(0.0))).first()
        model = models.fit_member(learned, MEMBER, models.PRESET, plan) if n else None
        return name, n, total, _forecast(model, tested, "weighting", name)

    with ThreadPoolExecutor(max_workers=max(1, plan.parallelism)) as pool:
        fits = list(pool.map(fit, weightings(rules).items()))
    forecasts = keep("forecasts", reduce(DataFrame.unionByName, [part for *_, part in fits]))
    races, count, podiums = tested.agg(F.count_distinct(*RACE), F.count("*"), F.coalesce(F.sum(LABEL), F.lit(0))).first()
    trials = entries.sparkSession.createDataFrame([(*fit_[:3], races, count, podiums) for fit_ in fits],
                                                  "weighting string, train_rows long, train_weight double, "
                                                  "test_races int, test_rows long, podiums long")
    by = ["weighting"]
    scores = metrics.average_precision(forecasts, "podium_probability", LABEL, by).select("weighting", "ap")
    areas = metrics.roc_curve(forecasts, "podium_probability", LABEL, by).groupBy("weighting").agg(F.first("auc").alias("auc"))
    place = F.row_number().over(Window.partitionBy("weighting", *RACE).orderBy(F.col("final_position").asc_nulls_last(), "driver_abbr"))
    accuracy = forecasts.withColumn("place", place).groupBy("weighting", *RACE).agg(
        (F.count_if((F.col("place") <= 5) & (F.col("predicted_position") <= 5)) / 5.0).alias("accuracy")
    ).groupBy("weighting").agg(F.avg("accuracy").alias("mean_accuracy"))
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("ap"), "weighting")) == 1
    return trials.join(scores, "weighting", "left").join(areas, "weighting", "left").join(accuracy, "weighting", "left") \
        .withColumn("best", best & F.col("ap").isNotNull())


def season_weight_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discounting the seasons before a rule change, flatly or by age, forecasts
    the season's later races better than weighting all alike, or than leaving them out."""
    ws = Workspace(spark, data_dir)
    keep = lambda name, frame: ws.store.write_table(f"weight_trial/{name}", frame)
    entries = keep("entries", ws.results(corrected=True))
    return keep("result", weight_trial(entries, ws.raw.circuits, preset_plan(spark), keep, ws.rules))
