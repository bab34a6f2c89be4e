"""What counts as the results once races have landed after the fact table was built.

The stored entries hold the races built from sessions, and
:class:`~paddock.sources.landed.LandedResults` every version of the races that landed in
files since.  The functions here put both together: with each race as it was first known,
or with all corrections.  Nothing is copied or rewritten for that, so new sessions, new
files and corrected files show at the next reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.schemas import ENTRY_COLUMNS

RACE = ["series_id", "year", "round"]


def _landing(versions: DataFrame, pick) -> DataFrame:
    """Each race's rows from one file that holds it, with re-sent copies of a row folded."""
    one = versions.groupBy(*RACE).agg(
        pick(F.struct("landed_at", "file_name")).alias("__one")
    ).select(*RACE, F.col("__one.file_name").alias("file_name"), F.col("__one.landed_at").alias("landed_at"))
    rows = versions.join(one, RACE + ["file_name", "landed_at"], "left_semi")
    return rows.dropDuplicates(RACE + ["driver_number"])


def first_landing(versions: DataFrame) -> DataFrame:
    """Each race as its earliest-landed file has it (ties by file name)."""
    return _landing(versions, F.min)


def latest_landing(versions: DataFrame) -> DataFrame:
    """Each race as its latest-landed file has it (ties to the greatest file name)."""
    return _landing(versions, F.max)


def with_new_rounds(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """The entries and every landed race that they lack, as its first file has it."""
    new = first_landing(versions).join(entries.select(*RACE).distinct(), RACE, "left_anti")
    return entries.select(*ENTRY_COLUMNS).unionByName(new.select(*ENTRY_COLUMNS))


def with_corrections(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """The entries with every landed race as its latest file has it."""
    kept = entries.join(versions.select(*RACE).distinct(), RACE, "left_anti")
    return kept.select(*ENTRY_COLUMNS).unionByName(latest_landing(versions).select(*ENTRY_COLUMNS))


def results_up_to(entries: DataFrame, versions: DataFrame, series_id: int, year: int, round_: int) -> DataFrame:
    """The results as they stood when a race had come in.

    These are the entries and the races that landed before it or with it; a race
    that only the entries hold adds none.  Fails when the race has no rows at all.
    """
    race = (F.col("series_id") == series_id) & (F.col("year") == year) & (F.col("round") == round_)
    order = F.struct(F.unix_micros("landed_at"), "file_name", *RACE)
    last = versions.where(race).agg(F.min(order).alias("last"))
    found = last.first()["last"]
    if found is None:
        if entries.where(race).isEmpty():
            raise ValueError(f"race {series_id}/{year}/{round_} has no rows")
        return entries
    return with_new_rounds(entries, versions.where(order <= F.struct(*map(F.lit, found)).cast(last.schema["last"].dataType)))


def round_of(calendar: DataFrame, series_id: int, year: int, race) -> int:
    """The round of a race given by number or by (part of) its name."""
    from paddock.operators.ingest import unique_calendar

    if not isinstance(race, str):
        return int(race)
    events = unique_calendar(calendar).where(
        (F.col("series_id") == series_id) & (F.col("year") == year) & (F.col("round") >= 1)
    )
    wanted, name = F.lit(race.lower()), F.lower("event_name")
    hit = events.where(F.contains(name, wanted)).orderBy((name != wanted), "round").select("round").first()
    if hit is None:
        raise ValueError(f"no event of series {series_id} in {year} matches {race!r}")
    return hit["round"]


def correction_report(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """What the latest files of the landed races change in ``stored``.

    One row per race and driver found before or after: how many files hold the
    race, the position and points before and after, and whether anything changed.
    A driver who is absent on one side has nulls there and counts as changed.
    """
    driver = RACE + ["driver_number"]
    races = versions.groupBy(*RACE).agg(F.count_distinct("file_name").cast("int").alias("files"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*driver, F.lit(True).alias(name), F.col("driver_abbr").alias(f"{name}_abbr"),
                           F.col("final_position").alias(f"{name}_position"), F.col("points").alias(f"{name}_points"))

    both = side(stored.join(races, RACE, "left_semi"), "old").join(side(latest_landing(versions), "new"), driver, "full")
    same = F.col("old").eqNullSafe(F.col("new")) & F.col("old_position").eqNullSafe(F.col("new_position")) \
        & F.col("old_points").eqNullSafe(F.col("new_points"))
    return both.join(races, RACE).select(
        *driver, F.coalesce("new_abbr", "old_abbr").alias("driver_abbr"), "files",
        "old_position", "new_position", "old_points", "new_points", (~same).alias("changed"))
