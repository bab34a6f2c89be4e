"""Training features over the driver-race fact table.

Each feature is a window over a small, bounded partition (a driver's season,
a team's season, a race, a driver's visits to one event) or a per-series
aggregate joined back, so no task ever holds a whole series or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, FEATURES, LEAKAGE_COLUMNS, Rules
from paddock.functions.columns import floor_at_zero, weight_by_year
from paddock.sources.tables import small_dimension

RACE = ["series_id", "year", "round"]
ENTRY_KEY = RACE + ["driver_abbr"]
DRIVER = ["series_id", "driver_abbr"]


def _driver_season(window: int | None = None):
    w = Window.partitionBy(*DRIVER, "year").orderBy("round")
    return w.rowsBetween(-window, -1) if window else w


def rolling_form(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``rolling_avg_finish_3`` and ``rolling_dnf_rate_3``: means over the
    driver's previous entries of the same season (up to ``form_window``).

    A null finish takes a slot but is not averaged; a missed round takes no
    slot; a null retirement flag counts as 0.
    """
    frame = _driver_season(rules.form_window)
    return entries.withColumns({
        "rolling_avg_finish_3": F.avg("final_position").over(frame),
        "rolling_dnf_rate_3": F.avg(F.coalesce(F.col("is_dnf"), F.lit(0)).cast("double")).over(frame),
    })


def series_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median (middle values averaged) of each column per series, with
    the count of nulls per column as ``<column>__nulls``.

    The median aggregate keeps one counter per distinct value and merges
    partial results, so its memory follows the number of distinct values,
    not rows.
    """
    aggs = []
    for c in columns:
        aggs.append(F.median(c).alias(c))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    return df.groupBy("series_id").agg(*aggs)


def fill_with_series_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    medians = series_medians(df, columns).select(
        "series_id", *[F.col(c).alias(f"{c}__median") for c in columns]
    )
    out = df.join(medians, "series_id", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__median")) for c in columns}) \
        .drop(*[f"{c}__median" for c in columns])


def form_backfill(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rolling form with gaps filled: first by the driver's season mean of
    that feature, then by the series median after that first fill."""
    season = Window.partitionBy(*DRIVER, "year")
    form = rolling_form(entries, rules)
    cols = ["rolling_avg_finish_3", "rolling_dnf_rate_3"]
    form = form.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(season)) for c in cols})
    return fill_with_series_medians(form, cols)


def team_points_before(entries: DataFrame) -> DataFrame:
    """Per race and team: the race's points and the season's points before it."""
    team_season = Window.partitionBy("series_id", "year", "team").orderBy("round") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (
        entries.groupBy(*RACE, "team")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("round_points"))
        .withColumn("points_before", F.coalesce(F.sum("round_points").over(team_season), F.lit(0.0)))
    )


def constructor_rank(entries: DataFrame) -> DataFrame:
    """Adds ``constructor_rank``: the team's rank in the race by season points
    before it (ties share the best rank); a team without a rank gets
    (teams in the race + 1) / 2."""
    by_race = Window.partitionBy(*RACE)
    ranks = (
        team_points_before(entries.where(F.col("team").isNotNull()))
        .withColumn("team_rank", F.rank().over(by_race.orderBy(F.desc("points_before"))).cast("double"))
        .select(*RACE, "team", "team_rank")
    )
    teams = entries.groupBy(*RACE).agg(F.count_distinct("team").alias("teams_in_race"))
    return (
        entries.join(ranks, RACE + ["team"], "left")
        .join(teams, RACE, "left")
        .withColumn(
            "constructor_rank",
            F.coalesce(F.col("team_rank"), (F.col("teams_in_race") + F.lit(1)) / F.lit(2.0)),
        )
        .drop("team_rank", "teams_in_race")
    )


def circuit_lookup(circuits: DataFrame) -> DataFrame:
    return small_dimension(circuits.select("event_name", "circuit_type", "overtake_difficulty"))


def circuit_features(frame: DataFrame, circuits: DataFrame, rules: Rules = DEFAULT_RULES,
                     event_col: str = "event_name") -> DataFrame:
    """Adds circuit type and overtaking difficulty by exact event name, with
    the defaults for names the lookup lacks."""
    lookup = circuit_lookup(circuits).withColumnRenamed("event_name", "__event")
    joined = frame.join(lookup, frame[event_col] == lookup["__event"], "left").drop("__event")
    return joined.withColumns({
        "circuit_type": F.coalesce(F.col("circuit_type"), F.lit(rules.default_circuit_type)),
        "overtake_difficulty": F.coalesce(
            F.col("overtake_difficulty"), F.lit(rules.default_overtake_difficulty)
        ),
    })


def driver_circuit_avg(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``driver_circuit_avg_pos``: the driver's mean finish over all visits
    to the event (this one and later ones included), 10.0 without any."""
    visits = Window.partitionBy(*DRIVER, "event_name")
    return entries.withColumn(
        "driver_circuit_avg_pos",
        F.coalesce(F.avg("final_position").over(visits), F.lit(rules.default_circuit_avg)),
    )


def adaptation_score(filled_form: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``adaptation_score`` to the rows of :func:`form_backfill`; for reset-season entries: the team's mean
    finish in the series' earliest round of that season minus the driver's
    filled rolling finish; 0.0 when either is missing or in other seasons."""
    season = filled_form.where(F.col("year") == rules.reset_year)
    opener = season.groupBy("series_id").agg(F.min("round").alias("round")) \
        .withColumn("year", F.lit(rules.reset_year))
    opener_team = (
        season.join(opener, RACE, "left_semi")
        .groupBy("series_id", "team")
        .agg(F.avg("final_position").alias("opener_team_finish"))
    )
    scored = filled_form.join(opener_team, ["series_id", "team"], "left")
    score = F.when(
        F.col("year") == rules.reset_year,
        F.coalesce(F.col("opener_team_finish") - F.col("rolling_avg_finish_3"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return scored.withColumn("adaptation_score", score).drop("opener_team_finish")


def check_features(features: list[str] | tuple[str, ...]) -> list[str]:
    """Refuse any feature that describes the race's own outcome."""
    leaking = [f for f in features if f in LEAKAGE_COLUMNS]
    if leaking:
        raise ValueError(f"outcome columns requested as features: {leaking}")
    return list(features)


def unfilled_features(entries: DataFrame, circuits: DataFrame, weather: DataFrame | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The thirteen features per entry before the median fill, plus label and weight."""
    ranked = constructor_rank(adaptation_score(form_backfill(entries, rules), rules))
    with_circuit = driver_circuit_avg(circuit_features(ranked, circuits, rules), rules)
    if weather is not None:
        from paddock.operators.ingest import race_weather

        wx = race_weather(weather).select(
            *RACE,
            F.col("is_wet_race").alias("__wet"),
            F.col("avg_air_temp").alias("__air"),
            F.col("avg_humidity").alias("__hum"),
            F.lit(True).alias("__has_wx"),
        )
        with_circuit = with_circuit.join(wx, RACE, "left")
        wet = F.when(F.col("__has_wx"), F.col("__wet").cast("double")).otherwise(F.lit(rules.dry_is_wet))
        air = F.when(F.col("__has_wx"), F.col("__air")).otherwise(F.lit(rules.dry_air_temp))
        hum = F.when(F.col("__has_wx"), F.col("__hum")).otherwise(F.lit(rules.dry_humidity))
    else:
        wet, air, hum = F.lit(rules.dry_is_wet), F.lit(rules.dry_air_temp), F.lit(rules.dry_humidity)
    return with_circuit.select(
        *ENTRY_KEY,
        "driver_number",
        "team",
        F.col("grid_position").cast("double").alias("grid_position"),
        floor_at_zero("gap_to_pole_s").cast("double").alias("quali_gap_to_pole"),
        F.col("rolling_avg_finish_3").cast("double"),
        F.col("rolling_dnf_rate_3").cast("double"),
        F.col("constructor_rank").cast("double"),
        F.col("circuit_type").cast("double"),
        F.col("adaptation_score").cast("double"),
        F.col("pit_stop_count").cast("double"),
        F.col("overtake_difficulty").cast("double"),
        F.col("driver_circuit_avg_pos").cast("double"),
        wet.cast("double").alias("is_wet_race"),
        air.cast("double").alias("avg_air_temp"),
        hum.cast("double").alias("avg_humidity"),
        F.when(F.col("final_position") <= rules.podium_size, 1).otherwise(0).alias("top3_finish"),
        weight_by_year("year", rules.recency_weights, rules.recency_default).alias("sample_weight"),
    )


def median_impute_report(unfilled: DataFrame, features: list[str] | tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per series and feature: the exact median and how many nulls it fills."""
    stats = series_medians(unfilled, list(features))
    pairs = ", ".join(f"'{f}', `{f}`, `{f}__nulls`" for f in features)
    return stats.selectExpr(
        "series_id", f"stack({len(features)}, {pairs}) as (feature, median, filled)"
    ).select("series_id", "feature", F.col("median").cast("double"), F.col("filled").cast("long"))


def build_features(entries: DataFrame, circuits: DataFrame, weather: DataFrame | None = None,
                   features: list[str] | tuple[str, ...] = FEATURES,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Training rows: features (nulls filled with series medians), label, weight."""
    features = check_features(features)
    unfilled = unfilled_features(entries, circuits, weather, rules)
    filled = fill_with_series_medians(unfilled, list(features))
    return filled.select(
        *ENTRY_KEY, "driver_number", "team", *features, "top3_finish", "sample_weight"
    )
