"""Season, race and accuracy reports over entries and predictions.

Predictions here are rows ``(series_id, year, round, driver_abbr, team,
final_position, grid_position, podium_probability, predicted_position,
win_probability)``: a backtest of the saved models, or any other scorer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, Rules
from paddock.functions.columns import pearson, round_half_even

RACE = ["series_id", "year", "round"]

# The nine result columns the correlation study compares, in report order.
RESULT_COLUMNS = (
    "grid_position",
    "final_position",
    "points",
    "is_dnf",
    "fastest_lap_s",
    "pit_stop_count",
    "quali_best_lap_s",
    "gap_to_pole_s",
    "top3",
)

# Columns known before the start, checked for signal against the podium label.
SAFE_COLUMNS = ("grid_position", "pit_stop_count", "quali_best_lap_s", "gap_to_pole_s")


def driver_standings(entries: DataFrame) -> DataFrame:
    """Season points per driver and the standings position (ties by code)."""
    pts = entries.groupBy("series_id", "year", "driver_abbr").agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points")
    )
    order = Window.partitionBy("series_id", "year").orderBy(F.desc("points"), "driver_abbr")
    return pts.withColumn("position", F.row_number().over(order).cast("int"))


def predicted_champion(predictions: DataFrame) -> DataFrame:
    """Per series-season, the driver with the largest summed win share."""
    totals = predictions.groupBy("series_id", "year", "driver_abbr").agg(
        F.sum("win_probability").alias("win_share_total")
    )
    order = Window.partitionBy("series_id", "year").orderBy(F.desc("win_share_total"), "driver_abbr")
    return totals.withColumn("__r", F.row_number().over(order)).where("__r = 1").drop("__r")


def race_top5(predictions: DataFrame, places: int = 5) -> DataFrame:
    """The first five by actual finish and by predicted position, per race."""
    cols = ["driver_abbr", "team", "final_position", "podium_probability"]
    actual_order = Window.partitionBy(*RACE).orderBy(F.col("final_position").asc_nulls_last(), "driver_abbr")
    actual = predictions.withColumn("place", F.row_number().over(actual_order)) \
        .where(F.col("place") <= places).select(*RACE, F.lit("actual").alias("side"), "place", *cols)
    predicted = predictions.where(F.col("predicted_position") <= places).select(
        *RACE, F.lit("predicted").alias("side"), F.col("predicted_position").alias("place"), *cols
    )
    return actual.unionByName(predicted).withColumn("place", F.col("place").cast("int"))


def _podiums(top5: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    podium = top5.where(F.col("place") <= rules.podium_size)
    actual = podium.where(F.col("side") == "actual").select(*RACE, "driver_abbr")
    predicted = podium.where(F.col("side") == "predicted").select(*RACE, "driver_abbr")
    return actual, predicted


def podium_hits(top5: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    actual, predicted = _podiums(top5, rules)
    return predicted.join(actual, RACE + ["driver_abbr"], "left_semi")


def podium_misses(top5: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    actual, predicted = _podiums(top5, rules)
    return predicted.join(actual, RACE + ["driver_abbr"], "left_anti")


def top5_accuracy(top5: DataFrame, entries: DataFrame, places: int = 5) -> DataFrame:
    """Overlap of the predicted and actual top five per race, over five."""
    actual = top5.where(F.col("side") == "actual").select(*RACE, "driver_abbr")
    predicted = top5.where(F.col("side") == "predicted").select(*RACE, "driver_abbr", F.lit(1).alias("__hit"))
    hits = actual.join(predicted, RACE + ["driver_abbr"]).groupBy(*RACE).agg(F.count(F.lit(1)).alias("hits"))
    races = entries.groupBy(*RACE).agg(F.any_value("event_name").alias("event_name"))
    return races.join(hits, RACE, "left").select(
        *RACE, "event_name",
        F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("hits"),
        (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(places))).alias("accuracy"),
    )


def race_replay(top5: DataFrame, accuracy: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per race: both podiums in place order, hits and misses (sorted),
    and the top-five accuracy."""
    podium = top5.where(F.col("place") <= rules.podium_size)

    def ordered(side: str, name: str) -> DataFrame:
        return podium.where(F.col("side") == side).groupBy(*RACE).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("place", "driver_abbr"))),
                        lambda s: s["driver_abbr"]).alias(name)
        )

    hits = podium_hits(top5, rules).groupBy(*RACE).agg(F.sort_array(F.collect_list("driver_abbr")).alias("hits"))
    misses = podium_misses(top5, rules).groupBy(*RACE).agg(
        F.sort_array(F.collect_list("driver_abbr")).alias("misses")
    )
    empty = F.array().cast("array<string>")
    return (
        accuracy.drop("hits").join(ordered("actual", "actual_podium"), RACE, "left")
        .join(ordered("predicted", "predicted_podium"), RACE, "left")
        .join(hits, RACE, "left")
        .join(misses, RACE, "left")
        .select(
            *RACE, "event_name",
            F.coalesce("actual_podium", empty).alias("actual_podium"),
            F.coalesce("predicted_podium", empty).alias("predicted_podium"),
            F.coalesce("hits", empty).alias("hits"),
            F.coalesce("misses", empty).alias("misses"),
            F.col("accuracy").alias("top5_accuracy"),
        )
    )


def accuracy_trend(accuracy: DataFrame, good: float = 0.6, span: int = 3) -> DataFrame:
    """Rolling mean over this race and up to two before it in the series; null
    for a series with fewer than three races.  Races at ``good`` or better
    are flagged."""
    series = Window.partitionBy("series_id")
    ordered = series.orderBy("year", "round")
    return accuracy.select(
        *RACE, "accuracy",
        (F.col("accuracy") >= good).alias("good"),
        F.when(F.count(F.lit(1)).over(series) >= span,
               F.avg("accuracy").over(ordered.rowsBetween(-(span - 1), 0))).alias("trend"),
    )


def season_accuracy(accuracy: DataFrame) -> DataFrame:
    """Mean accuracy per season, the latest race's accuracy and its change
    from the race before (0.0 with one race)."""
    ordered = Window.partitionBy("series_id", "year").orderBy("round")
    with_prev = accuracy.withColumn("__prev", F.lag("accuracy").over(ordered))
    return with_prev.groupBy("series_id", "year").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.max_by("accuracy", "round").alias("latest_accuracy"),
        F.max_by(F.coalesce(F.col("accuracy") - F.col("__prev"), F.lit(0.0)), "round").alias("change"),
    )


def backtest_accuracy(predictions: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each race's replay with the trend of the accuracy, its season mean and its
    change from the season's race before (0.0 for the first)."""
    top5 = race_top5(predictions)
    accuracy = top5_accuracy(top5, entries)
    season = Window.partitionBy("series_id", "year")
    before = F.lag("top5_accuracy").over(season.orderBy("round"))
    return race_replay(top5, accuracy, rules).join(accuracy_trend(accuracy).drop("accuracy"), RACE).withColumns({
        "season_mean": F.avg("top5_accuracy").over(season),
        "change": F.coalesce(F.col("top5_accuracy") - before, F.lit(0.0)),
    })


def probability_bands(rows: DataFrame, probability: str, label: str, bands: int = 10) -> DataFrame:
    """Mean forecast and actual rate per band of equal width; empty bands have nulls."""
    p = F.col(probability)
    band = sum((p >= b / bands).cast("int") for b in range(1, bands))
    found = rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col(label) == 1).alias("podiums"), F.avg(p).alias("mean_probability"))
    rate = F.col("podiums") / F.col("entries")
    limits = rows.sparkSession.range(bands).select(
        F.col("id").cast("int").alias("band"), (F.col("id") / bands).alias("lower"), ((F.col("id") + 1) / bands).alias("upper"))
    return limits.join(found, "band", "left").select(
        "band", "lower", "upper", F.coalesce("entries", F.lit(0)).alias("entries"), F.coalesce("podiums", F.lit(0)).alias("podiums"),
        "mean_probability", rate.alias("podium_rate"), (rate - F.col("mean_probability")).alias("gap"))


def championship_summary(entries: DataFrame, champion: DataFrame, season: DataFrame,
                         year: int = DEFAULT_RULES.reset_year) -> DataFrame:
    """Points leader, predicted champion and season accuracy per series."""
    leader = driver_standings(entries.where(F.col("year") == year)).where("position = 1").select(
        "series_id", F.col("driver_abbr").alias("leader"),
        F.col("points").cast("long").alias("leader_points"),
    )
    champ = champion.where(F.col("year") == year).select(
        "series_id", F.col("driver_abbr").alias("champion"), "win_share_total"
    )
    acc = season.where(F.col("year") == year).select("series_id", "mean_accuracy", "latest_accuracy", "change")
    return leader.join(champ, "series_id", "left").join(acc, "series_id", "left")


def era_correlation(entries: DataFrame, reset_year: int = DEFAULT_RULES.reset_year,
                    first_year: int = 2022) -> DataFrame:
    """Grid-to-finish correlation before and in the reset season, per series."""
    pairs = entries.where(F.col("grid_position").isNotNull() & F.col("final_position").isNotNull())
    before = (F.col("year") >= first_year) & (F.col("year") < reset_year)
    now = F.col("year") == reset_year
    r = pairs.groupBy("series_id").agg(
        pearson(F.when(before, F.col("grid_position")), F.when(before, F.col("final_position"))).alias("a"),
        pearson(F.when(now, F.col("grid_position")), F.when(now, F.col("final_position"))).alias("b"),
    )
    return r.select(
        "series_id",
        round_half_even("a", 4).alias("r_2022_2025"),
        round_half_even("b", 4).alias("r_2026"),
        round_half_even(F.col("b") - F.col("a"), 4).alias("change"),
    )


def correlation_matrix(entries: DataFrame, columns=RESULT_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of the result columns per series, over
    rows with none of them missing, to 2 decimals."""
    cols = list(columns)
    complete = entries.select("series_id", *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(
        "any", subset=cols
    )
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            aggs.append(round_half_even(pearson(x, y), 2).alias(f"{x}|{y}"))
    wide = complete.groupBy("series_id").agg(*aggs)
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            name = f"{x}|{y}" if i <= j else f"{y}|{x}"
            pairs.append(f"'{x}', '{y}', `{name}`")
    return wide.selectExpr("series_id", f"stack({len(pairs)}, {', '.join(pairs)}) as (x, y, r)")


def feature_signal_rank(matrix: DataFrame, safe=SAFE_COLUMNS, threshold: float = 0.3) -> DataFrame:
    """Safe columns ranked by |r| with the podium label, per series."""
    order = F.create_map(*[x for i, c in enumerate(safe) for x in (F.lit(c), F.lit(i))])
    rows = matrix.where((F.col("y") == "top3") & F.col("x").isin(*safe)).select(
        "series_id", F.col("x").alias("feature"), F.abs("r").alias("abs_r"),
        order[F.col("x")].alias("__order"),
    )
    w = Window.partitionBy("series_id").orderBy(F.col("abs_r").desc_nulls_last(), "__order")
    return rows.select(
        "series_id", "feature", "abs_r",
        F.row_number().over(w).cast("int").alias("rank"),
        F.coalesce(F.col("abs_r") > threshold, F.lit(False)).alias("strong"),
    )


def classified_form(entries: DataFrame, window: int = 3) -> DataFrame:
    """Rolling finish over the previous classified results of the season."""
    classified = entries.where(F.col("final_position").isNotNull())
    frame = Window.partitionBy("series_id", "driver_abbr", "year").orderBy("round").rowsBetween(-window, -1)
    return classified.select(*RACE, "driver_abbr", "final_position",
                             F.avg("final_position").over(frame).alias("classified_form"))


def leakage_audit(form: DataFrame, year: int = DEFAULT_RULES.reset_year, limit: float = 0.5) -> DataFrame:
    """Share of a round's classified rows whose form equals the finish."""
    equal = F.coalesce(F.col("classified_form") == F.col("final_position"), F.lit(False))
    return form.where(F.col("year") == year).groupBy("series_id", "round").agg(
        F.avg(equal.cast("double")).alias("share")
    ).withColumn("suspicious", F.col("share") > limit)


def top_drivers_form(entries: DataFrame, form: DataFrame, year: int = DEFAULT_RULES.reset_year,
                     top: int = 8) -> DataFrame:
    """Classified form of each series' highest-scoring drivers of a season."""
    standings = driver_standings(entries.where(F.col("year") == year)).where(F.col("position") <= top)
    return form.where((F.col("year") == year) & F.col("classified_form").isNotNull()) \
        .join(standings.select("series_id", "driver_abbr"), ["series_id", "driver_abbr"], "left_semi") \
        .select("series_id", "driver_abbr", "round", "classified_form")


def constructor_rank_shift(entries: DataFrame, old: int = 2025, new: int = 2026) -> DataFrame:
    """Team championship rank in two seasons and the move between them."""
    pts = entries.where(F.col("year").isin(old, new) & F.col("team").isNotNull()) \
        .groupBy("series_id", "year", "team").agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    ranked = pts.withColumn("rank", F.row_number().over(
        Window.partitionBy("series_id", "year").orderBy(F.desc("points"), "team")).cast("int"))
    a = ranked.where(F.col("year") == old).select("series_id", "team", F.col("rank").alias("rank_2025"))
    b = ranked.where(F.col("year") == new).select("series_id", "team", F.col("rank").alias("rank_2026"))
    delta = F.col("rank_2025") - F.col("rank_2026")
    return a.join(b, ["series_id", "team"]).select(
        "series_id", "team", "rank_2025", "rank_2026", delta.cast("int").alias("delta"),
        F.when(delta > 0, "risen").when(delta < 0, "dropped").otherwise("unchanged").alias("direction"),
    )


# Features whose lower values are better, explained for the favourite.
SIGNAL_FEATURES = (
    "grid_position",
    "quali_gap_to_pole",
    "rolling_avg_finish_3",
    "rolling_dnf_rate_3",
    "constructor_rank",
)


def winner_signals(features: DataFrame, probs: DataFrame, key: str = "grid_id",
                   names=SIGNAL_FEATURES) -> DataFrame:
    """For each field's favourite: each feature's min-max position in the
    field (0.5 when constant), clamped and inverted so that higher is better."""
    stacked = features.selectExpr(
        key, "line_no",
        f"stack({len(names)}, {', '.join(f'{chr(39)}{n}{chr(39)}, cast(`{n}` as double)' for n in names)})"
        " as (feature, value)",
    )
    field = Window.partitionBy(key, "feature")
    ranged = stacked.withColumns({"__min": F.min("value").over(field), "__max": F.max("value").over(field)})
    fav = probs.groupBy(key).agg(
        F.min_by("line_no", F.struct(F.negative("podium_probability"), F.col("line_no"))).alias("line_no")
    )
    chosen = ranged.join(fav, [key, "line_no"], "left_semi")
    scaled = F.when(F.col("__max") == F.col("__min"), F.lit(0.5)).otherwise(
        (F.col("value") - F.col("__min")) / (F.col("__max") - F.col("__min"))
    )
    clamped = F.when(scaled < 0, 0.0).when(scaled > 1, 1.0).otherwise(scaled)
    return chosen.select(key, "feature", "line_no", "value", (1.0 - clamped).alias("signal"))


def feature_skew(training: DataFrame, scoring: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per series and feature, how the values of the same entries differ between two tables."""
    pairs = training.select(*RACE, "driver_abbr", *[F.col(c).alias(f"__{c}") for c in features]) \
        .join(scoring.select(*RACE, "driver_abbr", *features), RACE + ["driver_abbr"])

    def compared(name: str):
        off = F.abs(F.col(f"__{name}") - F.col(name))
        return F.struct(F.lit(name).alias("feature"), F.count(F.lit(1)).alias("entries"),
                        F.avg(F.when(off <= 1e-9, 1.0).otherwise(0.0)).alias("equal_share"),
                        F.avg(f"__{name}").alias("mean_training"), F.avg(name).alias("mean_scoring"),
                        F.avg(off).alias("mean_abs_diff"), F.max(off).alias("max_abs_diff")).alias(name)

    return pairs.groupBy("series_id").agg(*map(compared, features)).select("series_id", F.inline(F.array(*features)))


def season_outlook(forecasts: DataFrame, standings: DataFrame) -> DataFrame:
    """Total each driver's win share over a season's events, run or still to come.

    ``forecasts`` has one row per event and driver with ``win_share`` and
    ``stored``; ``standings`` has the drivers' ``points`` so far.
    """
    run = F.col("stored")
    share = lambda when: F.coalesce(F.sum(F.when(when, F.col("win_share"))), F.lit(0.0))
    totals = forecasts.groupBy("series_id", "driver_abbr").agg(
        F.count_if(run).cast("int").alias("races_run"), F.count_if(~run).cast("int").alias("races_to_come"),
        share(run).alias("win_share_run"), share(~run).alias("win_share_to_come"), F.sum("win_share").alias("win_share_total"))
    order = Window.partitionBy("series_id").orderBy(F.desc("win_share_total"), "driver_abbr")
    return totals.join(standings.select("series_id", "driver_abbr", "points"), ["series_id", "driver_abbr"], "left").select(
        "series_id", "driver_abbr", F.coalesce("points", F.lit(0.0)).alias("points"), "races_run", "races_to_come",
        "win_share_run", "win_share_to_come", "win_share_total", F.row_number().over(order).cast("int").alias("predicted_rank"))
