"""Stored entries, race resolution and metrics on rows invented for the tests."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from paddock.config import TrainingPlan
from paddock.operators import grids, metrics, models
from paddock.sources.schemas import CALENDAR, ENTRIES, GRIDS, REPORTS
from paddock.sources.store import Store


def entries(spark, *races):
    """One row per (year, round), all other columns null."""
    rows = [{"series_id": 1, "year": y, "round": r, "driver_abbr": "AAA"} for y, r in races]
    return spark.createDataFrame([tuple(row.get(f.name) for f in ENTRIES) for row in rows], ENTRIES)


def stored(store):
    return sorted((r.year, r.round) for r in store.read_entries().collect())


def test_rewriting_all_entries_leaves_no_old_season(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a"))
    store.write_entries(entries(spark, (2024, 1), (2025, 1)), replace_all=True)
    store.write_entries(entries(spark, (2024, 2)), replace_all=True)
    assert stored(store) == [(2024, 2)]


def test_replacing_a_season_leaves_the_others(spark, tmp_path):
    store = Store(spark, str(tmp_path / "b"))
    store.write_entries(entries(spark, (2024, 1), (2025, 1), (2026, 1)), replace_all=True)
    store.replace_season(2025, entries(spark, (2025, 7)))
    assert stored(store) == [(2024, 1), (2025, 7), (2026, 1)]
    files = lambda: {f for f in glob.glob(f"{store.entries_path}/year=*/*.parquet") if "year=2025" not in f}
    before = files()
    store.replace_season(2025, entries(spark))
    assert stored(store) == [(2024, 1), (2026, 1)] and files() == before
    store.replace_season(2025, entries(spark, (2025, 8)))
    assert stored(store) == [(2024, 1), (2025, 8), (2026, 1)]


def test_reports_that_are_missing_or_unreadable_are_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path / "c"))
    assert all(store.read_report(name).isEmpty() for name in REPORTS)
    saved = spark.createDataFrame([("a", "b", 1.0)], REPORTS["feature_importance"])
    store.write_table("feature_importance", saved)
    assert store.read_report("feature_importance").collect() == saved.collect()
    (tmp_path / "c" / "learning_curve").mkdir()
    (tmp_path / "c" / "learning_curve" / "part-0.parquet").write_text("damaged on purpose for this test")
    assert store.read_report("learning_curve").isEmpty()


def test_a_given_round_zero_has_its_event_name(spark):
    when = dt.datetime(2026, 2, 1)
    row = lambda schema, **v: tuple(v.get(f.name) for f in schema)
    calendar = spark.createDataFrame([row(CALENDAR, series_id=1, year=2026, round=0, event_name="Winter Test", event_date=when,
                                          event_format="testing")], CALENDAR)
    grid = spark.createDataFrame([row(GRIDS, grid_id=1, line_no=1, series_id=1, year=2026, round=0, race_name="x",
                                      driver_abbr="AAA", submitted_at=when)], GRIDS)
    assert grids.resolve_round(grid, calendar).select("round", "event_name").collect() == [(0, "Winter Test")]


def test_curves_of_no_scores_are_empty(spark):
    none = spark.createDataFrame([(None, 1)], "score double, label int")
    assert metrics.threshold_counts(none, "score", "label").collect() == []


def test_drawn_settings_report_the_trees_fitted():
    assert {s.trees for s in models.draw_settings("balanced", 5, plan=TrainingPlan(trees_cap=20))} == {20}
    assert all(200 <= s.trees <= 800 for s in models.draw_settings("balanced", 5))


def test_a_fit_has_the_trees_of_its_settings_whatever_the_row_order(spark):
    rows = spark.range(60).select(
        F.lit(1).alias("series_id"), F.lit(2025).alias("year"), (F.col("id") / 10).cast("int").alias("round"),
        F.col("id").cast("string").alias("driver_abbr"), F.lit(1.0).alias("sample_weight"),
        (F.col("id") % 10 < 3).cast("int").alias("top3_finish"),
        *[F.rand(i).alias(f) for i, f in enumerate(models.FEATURES)])
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    settings = models.MemberSettings(trees=4)
    fits = [models.fit_member(r, "balanced", settings).stages[-1] for r in (rows, rows.orderBy(F.desc("driver_abbr")).repartition(3))]
    assert [f.getNumTrees for f in fits] == [4, 4]
    assert fits[0].toDebugString.split("\n")[1:] == fits[1].toDebugString.split("\n")[1:]


def test_a_fit_takes_its_rows_in_once(spark):
    taken = spark.sparkContext.accumulator(0)

    def count(value):
        taken.add(1)
        return value

    rows = spark.range(40).select(
        F.lit(1).alias("series_id"), F.lit(2025).alias("year"), (F.col("id") / 10).cast("int").alias("round"),
        F.col("id").cast("string").alias("driver_abbr"), F.lit(1.0).alias("sample_weight"),
        (F.col("id") % 10 < 3).cast("int").alias("top3_finish"),
        *[F.udf(count, "double")(F.col("id").cast("double")).alias(f) if f == "grid_position" else F.col("id").cast("double").alias(f)
          for f in models.FEATURES])
    models.fit_member(rows, "balanced", models.MemberSettings(trees=2))
    assert taken.value == 40


def test_folds_are_marked_on_the_rows_of_their_races(spark):
    rows = spark.createDataFrame([(1, 2025, r, d) for r in (1, 2, 3, 4) for d in "AB"], "series_id int, year int, round int, driver_abbr string")
    folds = spark.createDataFrame([(1, 1, 2025, 1, "train"), (2, 1, 2025, 1, "train"), (1, 1, 2025, 2, "test"), (2, 1, 2025, 2, "train"),
                                   (2, 1, 2025, 3, "test")], "fold int, series_id int, year int, round int, role string")
    got = models._with_folds(rows, folds).collect()
    assert {(r["round"], r.driver_abbr, tuple(sorted(r["__train"])), tuple(r["__test"])) for r in got} == {
        (n, d, train, test) for n, train, test in ((1, (1, 2), ()), (2, (2,), (1,)), (3, (), (2,))) for d in "AB"}
    assert len(got) == 6
