"""Point-in-time features for scoring: each value as of a target race.

A target is ``(target_id, series_id, year, round, event_name)``; a grid
submission is one target, and a backtest makes every stored race one.

Spark has no as-of join, and pairing each target with all earlier rows of a
driver grows with the square of a career.  Instead every lookup here puts
marker rows for the targets into the entity's timeline (driver, team or
driver-event) and carries the latest earlier value forward with one ordered
window (``last(..., ignorenulls=True)`` or a running sum).  Markers sort
before history rows of the same race, so a target never sees its own race.
The work is linear in history plus targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, Rules
from paddock.functions.columns import floor_at_zero, race_before
from paddock.operators.features import circuit_features

RACE = ["series_id", "year", "round"]
BEFORE = Window.unboundedPreceding


def _markers(keyed: DataFrame, extra: dict | None = None) -> DataFrame:
    return keyed.withColumn("__kind", F.lit(0)).withColumns(extra or {})


def form_as_of(targets: DataFrame, lines: DataFrame, history: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per target and grid driver with history before the target: mean of the
    last three non-null finishes and of the last three retirement flags,
    across seasons; with no finish at all, the series' median finish before
    the target."""
    n = rules.form_window
    driver = Window.partitionBy("series_id", "driver_abbr")
    ordered = driver.orderBy("year", "round")
    hist = (
        history.select(*RACE, "driver_abbr", "final_position", "is_dnf")
        .withColumn(
            "dnf3",
            F.avg(F.coalesce(F.col("is_dnf"), F.lit(0)).cast("double"))
            .over(ordered.rowsBetween(-(n - 1), 0)),
        )
    )
    classified = hist.where(F.col("final_position").isNotNull()).withColumn(
        "fin3", F.avg("final_position").over(ordered.rowsBetween(-(n - 1), 0))
    )
    unclassified = hist.where(F.col("final_position").isNull()).withColumn(
        "fin3", F.lit(None).cast("double")
    )
    timeline_hist = classified.unionByName(unclassified).select(
        *RACE, "driver_abbr", "fin3", "dnf3", F.lit(1).alias("__kind"),
        F.lit(None).alias("target_id"),
    )
    wanted = lines.select("target_id", "driver_abbr").distinct().join(targets.select("target_id", *RACE),
                                                                         "target_id")
    marks = wanted.select(
        *RACE, "driver_abbr", F.lit(None).cast("double").alias("fin3"),
        F.lit(None).cast("double").alias("dnf3"), F.lit(0).alias("__kind"), "target_id",
    )
    timeline = timeline_hist.unionByName(marks)
    earlier = driver.orderBy("year", "round", "__kind").rowsBetween(BEFORE, -1)
    carried = timeline.select(
        "target_id", *RACE, "driver_abbr", "__kind",
        F.last("fin3", ignorenulls=True).over(earlier).alias("fin3"),
        F.last("dnf3", ignorenulls=True).over(earlier).alias("dnf3"),
        F.sum(F.col("__kind")).over(earlier).alias("__seen"),
    ).where((F.col("__kind") == 0) & (F.col("__seen") > 0))
    fallback = median_before(
        history.where(F.col("final_position").isNotNull())
        .select(*RACE, F.col("final_position").alias("value")),
        carried.where(F.col("fin3").isNull()).select(*RACE),
    )
    return carried.join(fallback, RACE, "left").select(
        "target_id",
        "driver_abbr",
        F.coalesce(F.col("fin3"), F.col("median")).alias("rolling_avg_finish_3"),
        F.col("dnf3").alias("rolling_dnf_rate_3"),
    )


def median_before(values: DataFrame, target_races: DataFrame) -> DataFrame:
    """Exact median of ``value`` over each series' rows strictly before each
    target race, as ``(series_id, year, round, median)``.

    Built from per-race value counts: every target gets one marker per
    distinct value of its series, a running count per value gives the
    histogram as of the target, and the middle ranks are read off that
    histogram.  Memory follows distinct values, never rows.
    """
    counts = values.groupBy(*RACE, "value").agg(F.count(F.lit(1)).alias("c")) \
        .withColumn("__kind", F.lit(1))
    distinct_values = values.select("series_id", "value").distinct()
    marks = (
        target_races.distinct().join(distinct_values, "series_id")
        .withColumn("c", F.lit(0).cast("long")).withColumn("__kind", F.lit(0))
    )
    running = Window.partitionBy("series_id", "value").orderBy("year", "round", "__kind") \
        .rowsBetween(BEFORE, 0)
    hist = counts.unionByName(marks).withColumn("cum", F.sum("c").over(running)) \
        .where(F.col("__kind") == 0)
    race = Window.partitionBy(*RACE)
    ranked = hist.withColumns({
        "n": F.sum("cum").over(race),
        "run": F.sum("cum").over(race.orderBy("value").rowsBetween(BEFORE, 0)),
    })
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.ceil((F.col("n") - 1) / 2)
    return ranked.groupBy(*RACE).agg(
        F.min(F.when(F.col("run") > lo, F.col("value"))).alias("__lo"),
        F.min(F.when(F.col("run") > hi, F.col("value"))).alias("__hi"),
        F.max("n").alias("__n"),
    ).select(
        *RACE,
        F.when(F.col("__n") > 0, (F.col("__lo") + F.col("__hi")) / 2.0).alias("median"),
    )


def _season_teams(history: DataFrame) -> DataFrame:
    return history.where(F.col("team").isNotNull()).groupBy("series_id", "year", "team") \
        .agg(F.min("round").alias("first_round"))


def _series_teams(targets: DataFrame, history: DataFrame, point_in_time: bool) -> DataFrame:
    """Per target, the teams of the series' history (only earlier races in
    point-in-time mode)."""
    first = history.where(F.col("team").isNotNull()).groupBy("series_id", "team").agg(
        F.min(F.struct("year", "round")).alias("first_race")
    )
    pairs = targets.select("target_id", *RACE).join(first, "series_id")
    if point_in_time:
        pairs = pairs.where(race_before(F.col("first_race.year"), F.col("first_race.round"),
                                        F.col("year"), F.col("round")))
    return pairs.select("target_id", "series_id", "team")


def constructor_rank_as_of(targets: DataFrame, history: DataFrame,
                           point_in_time: bool = False) -> DataFrame:
    """Per target and team: season points before the target round and the
    rank 1..n by points (ties by team name).  With no earlier round in the
    season, every team of the history shares rank (teams + 1) / 2."""
    team_round = history.where(F.col("team").isNotNull()).groupBy(*RACE, "team") \
        .agg(F.sum("points").alias("pts"))
    t = targets.select("target_id", *RACE)
    pairs = t.join(_season_teams(history), ["series_id", "year"]).where(
        F.col("first_round") < F.col("round")
    ).select("target_id", *RACE, "team")
    timeline = team_round.withColumns({"__kind": F.lit(1), "target_id": F.lit(None)}).unionByName(
        pairs.withColumns({"__kind": F.lit(0), "pts": F.lit(None).cast("double")})
    )
    earlier = Window.partitionBy("series_id", "year", "team").orderBy("round", "__kind") \
        .rowsBetween(BEFORE, -1)
    prior = timeline.withColumn("points", F.coalesce(F.sum("pts").over(earlier), F.lit(0.0))) \
        .where(F.col("__kind") == 0)
    ranked = prior.withColumn(
        "constructor_rank",
        F.row_number().over(Window.partitionBy("target_id").orderBy(F.desc("points"), "team"))
        .cast("double"),
    ).select("target_id", "team", "points", "constructor_rank")
    openers = t.join(pairs.select("target_id").distinct(), "target_id", "left_anti")
    everyone = _series_teams(openers, history, point_in_time)
    shared = everyone.withColumn(
        "constructor_rank",
        (F.count(F.lit(1)).over(Window.partitionBy("target_id")) + 1) / 2.0,
    ).select("target_id", "team", F.lit(None).cast("double").alias("points"), "constructor_rank")
    return ranked.unionByName(shared)


def circuit_history(targets: DataFrame, history: DataFrame, lines: DataFrame | None = None,
                    point_in_time: bool = False) -> DataFrame:
    """Per target and driver: mean finish at the target's event over the
    stored visits (all of them, or only earlier ones in point-in-time mode).
    A driver with visits but no finish gets null."""
    if not point_in_time:
        visits = history.groupBy("series_id", "driver_abbr", "event_name").agg(
            F.avg("final_position").alias("driver_circuit_avg_pos")
        )
        return targets.select("target_id", "series_id", "event_name").join(
            visits, ["series_id", "event_name"]
        ).select("target_id", "driver_abbr", "driver_circuit_avg_pos")
    key = ["series_id", "driver_abbr", "event_name"]
    hist = history.select(*key, "year", "round", "final_position",
                          F.lit(1).alias("__kind"), F.lit(None).alias("target_id"))
    marks = lines.select("target_id", "driver_abbr").distinct() \
        .join(targets.select("target_id", *RACE, "event_name"), "target_id") \
        .select(*key, "year", "round", F.lit(None).cast("double").alias("final_position"),
                F.lit(0).alias("__kind"), "target_id")
    earlier = Window.partitionBy(*key).orderBy("year", "round", "__kind").rowsBetween(BEFORE, -1)
    return hist.unionByName(marks).select(
        "target_id", "driver_abbr", "__kind",
        F.avg("final_position").over(earlier).alias("driver_circuit_avg_pos"),
        F.sum("__kind").over(earlier).alias("__seen"),
    ).where((F.col("__kind") == 0) & (F.col("__seen") > 0)).drop("__kind", "__seen")


def latest_adaptation(targets: DataFrame, scores: DataFrame, history: DataFrame,
                      rules: Rules = DEFAULT_RULES, point_in_time: bool = False) -> DataFrame:
    """Per target and team: the team's latest adaptation score earlier in the
    reset season (highest round, then greatest driver code).  Targets in
    other seasons, or at the season's first round, give 0.0 for every team
    of the series' history."""
    t = targets.select("target_id", *RACE)
    in_season = t.where(F.col("year") == rules.reset_year)
    pairs = in_season.join(_season_teams(scores), ["series_id", "year"]).where(
        F.col("first_round") < F.col("round")
    ).select("target_id", *RACE, "team")
    hist = scores.where(F.col("team").isNotNull()).select(
        *RACE, "team", "driver_abbr", "adaptation_score",
        F.lit(1).alias("__kind"), F.lit(None).alias("target_id"),
    )
    marks = pairs.select(*RACE, "team", F.lit(None).cast("string").alias("driver_abbr"),
                         F.lit(None).cast("double").alias("adaptation_score"),
                         F.lit(0).alias("__kind"), "target_id")
    earlier = Window.partitionBy("series_id", "year", "team") \
        .orderBy("round", "__kind", "driver_abbr").rowsBetween(BEFORE, -1)
    latest = hist.unionByName(marks).select(
        "target_id", "team", "__kind",
        F.coalesce(F.last("adaptation_score", ignorenulls=True).over(earlier), F.lit(0.0))
        .alias("adaptation_score"),
    ).where(F.col("__kind") == 0).drop("__kind")
    rest = t.join(pairs.select("target_id").distinct(), "target_id", "left_anti")
    zeros = _series_teams(rest, history, point_in_time).select(
        "target_id", "team", F.lit(0.0).alias("adaptation_score")
    )
    return latest.unionByName(zeros)


def point_in_time_adaptation(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Leak-free adaptation score per entry: the team's mean finish at the
    season opener minus the driver's unfilled rolling finish (both known
    before the race); 0.0 at the opener, outside the reset season or when
    either is missing."""
    from paddock.operators.features import rolling_form

    season = entries.where(F.col("year") == rules.reset_year)
    opener = season.groupBy("series_id").agg(F.min("round").alias("opener_round"))
    opener_team = (
        season.join(opener, "series_id")
        .where(F.col("round") == F.col("opener_round"))
        .groupBy("series_id", "team", "opener_round")
        .agg(F.avg("final_position").alias("opener_team_finish"))
    )
    form = rolling_form(entries, rules)
    joined = form.join(opener_team, ["series_id", "team"], "left")
    score = F.when(
        (F.col("year") == rules.reset_year) & (F.col("round") > F.col("opener_round")),
        F.coalesce(F.col("opener_team_finish") - F.col("rolling_avg_finish_3"), F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return joined.select(*RACE, "driver_abbr", "team", score.alias("adaptation_score"))


def adaptation_before_each_race(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per reset-season race and team, the adaptation score that scoring would
    use if only the series' earlier races were stored.

    The score fills gaps with season means and series medians, which move with
    every race; so each race has its own copy of the earlier entries, at most a
    season's rounds of copies.  ``series_id`` names the series together with the race.
    """
    from paddock.operators.features import adaptation_score, form_backfill

    races = entries.where(F.col("year") == rules.reset_year).select("series_id", F.col("round").alias("before")).distinct()
    own = F.struct("series_id", "before")
    history = entries.join(races, "series_id").where(
        (F.col("year") < rules.reset_year) | ((F.col("year") == rules.reset_year) & (F.col("round") < F.col("before")))
    ).withColumn("series_id", own).drop("before")
    targets = races.select(own.alias("target_id"), own.alias("series_id"), F.lit(rules.reset_year).alias("year"),
                           F.col("before").alias("round"))
    scores = adaptation_score(form_backfill(history, rules), rules)
    return latest_adaptation(targets, scores, history, rules).select(
        F.col("target_id.series_id").alias("series_id"), F.lit(rules.reset_year).alias("year"),
        F.col("target_id.before").alias("round"), "team", "adaptation_score")


def driver_values(wanted: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES,
                  point_in_time: bool = False) -> DataFrame:
    """Everything a forecast takes from a driver's own results, in one pass over them.

    ``wanted`` holds distinct ``series_id, year, round, event_name, driver_abbr``.  Adds
    ``finish`` and ``retired`` (see :func:`form_as_of`, before its fallback), ``raced``,
    which is true with any earlier entry, and ``at_event`` (see :func:`circuit_history`).
    All windows start from one partitioning by driver.
    """
    n, driver = rules.form_window, ["series_id", "driver_abbr"]
    rows = history.select(*RACE, "driver_abbr", "event_name", "final_position",
                          F.coalesce("is_dnf", F.lit(0)).cast("double").alias("dnf"), F.lit(1).alias("__kind")) \
        .unionByName(wanted.withColumn("__kind", F.lit(0)), allowMissingColumns=True)
    classified = F.col("final_position").isNotNull()
    last_three = lambda *of: Window.partitionBy(*driver, "__kind", *of).orderBy("year", "round").rowsBetween(-(n - 1), 0)
    earlier = Window.partitionBy(*driver).orderBy("year", "round", "__kind").rowsBetween(BEFORE, -1)
    visits = Window.partitionBy(*driver, "event_name")
    if point_in_time:
        visits = visits.orderBy("year", "round", "__kind").rowsBetween(BEFORE, -1)
    rows = rows.withColumns({
        "finish": F.when(classified, F.avg("final_position").over(last_three(classified))),
        "retired": F.when(F.col("__kind") == 1, F.avg("dnf").over(last_three())),
        "at_event": F.when(F.col("event_name").isNotNull(), F.avg("final_position").over(visits)),
    })
    return rows.select(
        *wanted.columns, "__kind", "at_event", (F.sum("__kind").over(earlier) > 0).alias("raced"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ("finish", "retired")],
    ).where(F.col("__kind") == 0).drop("__kind")


def team_values(races: DataFrame, history: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Everything a forecast takes from a team's season so far, in one pass over it.

    One row for each of ``races`` and each team with an earlier round in that season:
    ``rank`` (see :func:`constructor_rank_as_of`) and ``adapted`` (see
    :func:`latest_adaptation`).  All windows start from one partitioning by season,
    which holds a season's entries and a marker for each race and team.
    """
    season = ["series_id", "year"]
    with_team = F.col("team").isNotNull()
    rows = history.where(with_team).select(*RACE, "team", "points", F.lit(1).alias("__entry"), F.lit(1).alias("__kind")).unionByName(
        scores.where(with_team & (F.col("year") == rules.reset_year))
        .select(*RACE, "team", "driver_abbr", "adaptation_score", F.lit(1).alias("__kind")), allowMissingColumns=True).unionByName(
        races.select(*RACE, F.lit(0).alias("__kind")), allowMissingColumns=True)
    teams = F.when(F.col("__kind") == 0, F.collect_set("team").over(Window.partitionBy(*season))).otherwise(F.array("team"))
    rows = rows.withColumn("__teams", teams).drop("team").withColumn("team", F.explode("__teams"))
    earlier = Window.partitionBy(*season, "team").orderBy("round", "__kind", "driver_abbr").rowsBetween(BEFORE, -1)
    marks = rows.select(
        *RACE, "team", "__kind", F.count("__entry").over(earlier).alias("__entries"),
        F.coalesce(F.sum("points").over(earlier), F.lit(0.0)).alias("points"),
        F.last("adaptation_score", ignorenulls=True).over(earlier).alias("adapted"),
    ).where((F.col("__kind") == 0) & (F.col("__entries") > 0))
    order = Window.partitionBy(*RACE).orderBy(F.desc("points"), "team")
    return marks.select(*RACE, "team", F.row_number().over(order).cast("double").alias("rank"), "adapted")


def _opening_ranks(races: DataFrame, history: DataFrame, point_in_time: bool) -> DataFrame:
    """Adds ``opening``: for a race without an earlier round in its season, the rank that
    all teams known to the series share, and who they are; else null."""
    first = history.where(F.col("team").isNotNull()).groupBy("series_id", "team", "year").agg(F.min("round").alias("round"))
    seasons = first.groupBy("series_id").agg(F.collect_list(F.struct("year", "round", "team")).alias("__seasons"))
    under_way = F.exists("__seasons", lambda s: (s["year"] == F.col("year")) & (s["round"] < F.col("round")))
    earlier = lambda s: race_before(s["year"], s["round"], F.col("year"), F.col("round"))
    known = F.filter("__seasons", earlier) if point_in_time else F.col("__seasons")
    teams = F.array_distinct(F.transform(known, lambda s: s["team"]))
    return races.join(seasons, "series_id", "left").withColumn(
        "opening", F.when(~under_way, F.struct(((F.size(teams) + 1) / 2.0).alias("rank"), teams.alias("teams")))).drop("__seasons")


def _by_column(frame: DataFrame, columns: list[str]) -> DataFrame:
    """One row per row and column with its ``value``; the column's name joins the series' id."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    return frame.select(*RACE, each.alias("__of")).select(
        F.struct("series_id", "__of.column").alias("series_id"), "year", "round", "__of.value")


def earlier_medians(races: DataFrame, history: DataFrame, columns: list[str]) -> DataFrame:
    """``median_<column>`` over each series' rows before each of ``races``.

    ``races`` has the columns too, and only those that are null in some row get a median.
    """
    wanted = _by_column(races, columns).where("value is null").select(*RACE)
    found = median_before(_by_column(history, columns).where("value is not null"), wanted)
    return found.groupBy("series_id.series_id", "year", "round").agg(
        *[F.max(F.when(F.col("series_id.column") == c, F.col("median"))).alias(f"median_{c}") for c in columns])


def scoring_features(lines: DataFrame, targets: DataFrame, history: DataFrame,
                     circuits: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES,
                     point_in_time: bool = False, fill: float | None = 0.0) -> DataFrame:
    """The thirteen model features for every grid line, as of its target.

    ``lines`` hold ``target_id, line_no, driver_abbr, team, grid_position,
    gap_to_pole_s``; ``scores`` hold the adaptation scores of the history.
    A value still missing at the end becomes ``fill``: 0.0, as a new driver or
    team scores, or null to leave the gap open.
    """
    base = lines.select("target_id", "line_no", "driver_abbr", "team", "grid_position", "gap_to_pole_s") \
        .join(targets.select("target_id", *RACE, "event_name"), "target_id")
    races = targets.select(*RACE, "event_name").distinct()
    known = circuit_features(_opening_ranks(races, history, point_in_time), circuits, rules)
    fallbacks = ["final_position", "grid_position"] if point_in_time else ["final_position"]
    unknown = races.withColumns({c: F.lit(None).cast("double") for c in fallbacks})
    known = known.join(earlier_medians(unknown, history, fallbacks), RACE, "left")
    if not point_in_time:
        known = known.join(
            history.groupBy("series_id").agg(F.median("grid_position").alias("median_grid_position")), "series_id", "left")
    drivers = driver_values(base.select(*RACE, "event_name", "driver_abbr").distinct(), history, rules, point_in_time)
    out = (
        base.join(known.drop("event_name"), RACE, "left")
        .join(drivers.drop("event_name"), RACE + ["driver_abbr"], "left")
        .join(team_values(races, history, scores, rules), RACE + ["team"], "left")
    )
    shared = F.when(F.array_contains("opening.teams", F.col("team")), F.col("opening.rank"))
    form = F.coalesce("finish", F.when(F.col("raced"), F.col("median_final_position")))
    zero = F.lit(fill).cast("double")
    return out.select(
        "target_id",
        "line_no",
        "driver_abbr",
        "team",
        F.coalesce(F.col("grid_position"), F.col("median_grid_position"), zero).alias("grid_position"),
        F.coalesce(floor_at_zero("gap_to_pole_s"), zero).alias("quali_gap_to_pole"),
        F.coalesce(form, zero).alias("rolling_avg_finish_3"),
        F.coalesce("retired", zero).alias("rolling_dnf_rate_3"),
        F.coalesce("rank", shared, zero).alias("constructor_rank"),
        F.coalesce(F.col("circuit_type").cast("double"), zero).alias("circuit_type"),
        F.coalesce("adapted", F.lit(0.0)).alias("adaptation_score"),
        F.lit(0.0).alias("pit_stop_count"),
        F.coalesce(F.col("overtake_difficulty"), zero).alias("overtake_difficulty"),
        F.coalesce("at_event", F.lit(rules.default_circuit_avg))
        .alias("driver_circuit_avg_pos"),
        F.lit(rules.dry_is_wet).alias("is_wet_race"),
        F.lit(rules.dry_air_temp).alias("avg_air_temp"),
        F.lit(rules.dry_humidity).alias("avg_humidity"),
    )


def fill_with_earlier_medians(features: DataFrame, names: list[str]) -> DataFrame:
    """Fill gaps with the median of the series' rows of earlier races; a gap
    without any earlier value stays null.

    ``features`` is read three times, so it should be stored."""
    filled = features.join(earlier_medians(features, features, names), RACE, "left")
    return filled.withColumns({c: F.coalesce(c, f"median_{c}") for c in names}).drop(*[f"median_{c}" for c in names])
