"""Hand-worked cases on small invented tables: ties, nulls, season breaks
and defaults, with expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from paddock.functions.columns import dnf_flag, grid_slot, lenient_number, round_half_even
from paddock.operators import features as feat
from paddock.operators import folds, metrics, ranking
from paddock.operators.asof import constructor_rank_as_of, form_as_of, median_before
from paddock.sources.schemas import ENTRIES

POINTS = {1: 25.0, 2: 18.0, 3: 15.0, 4: 12.0}
# A small invented championship: finishes per driver over 2025 R1 and 2026 R1-R4.
RESULTS = {
    "AAA": ("Red", [3, 1, 4, 2, 1]),
    "BBB": ("Red", [4, None, 1, None, 2]),
    "CCC": ("Blue", [2, 2, 3, 1, 4]),
    "DDD": ("Green", [1, 3, 2, 3, 3]),
}
RACES = [(2025, 1, "Monaco Grand Prix"), (2026, 1, "Monaco Grand Prix"), (2026, 2, "Italian Grand Prix"),
         (2026, 3, "French Grand Prix"), (2026, 4, "Atlantis Grand Prix")]


@pytest.fixture(scope="module")
def entries(spark):
    rows = []
    for abbr, (team, finishes) in RESULTS.items():
        for (year, rnd, name), pos in zip(RACES, finishes):
            rows.append((0, year, rnd, abbr, abbr, team, name, float(rnd), None if pos is None else float(pos),
                         POINTS.get(pos, 0.0), 1 if pos is None else 0, None, 0, None, None,
                         1 if pos is not None and pos <= 3 else 0, 1.0))
    return spark.createDataFrame(rows, ENTRIES)


def _by(df, col, key=("driver_abbr", "year", "round")):
    return {tuple(r[k] for k in key): r[col] for r in df.collect()}


def test_rolling_finish_skips_nulls_but_keeps_slots(entries):
    got = _by(feat.rolling_form(entries), "rolling_avg_finish_3")
    assert got[("AAA", 2026, 1)] is None
    assert got[("AAA", 2026, 3)] == pytest.approx(2.5)
    assert got[("AAA", 2026, 2)] == pytest.approx(1.0)
    assert got[("AAA", 2026, 4)] == pytest.approx(7 / 3)
    assert got[("BBB", 2026, 2)] is None
    assert got[("BBB", 2026, 3)] == pytest.approx(1.0)


def test_rolling_dnf_rate(entries):
    got = _by(feat.rolling_form(entries), "rolling_dnf_rate_3")
    assert got[("BBB", 2026, 1)] is None
    assert [got[("BBB", 2026, r)] for r in (2, 3, 4)] == pytest.approx([1.0, 0.5, 2 / 3])


def test_form_backfill_season_mean_then_median(entries):
    got = _by(feat.form_backfill(entries), "rolling_avg_finish_3")
    assert got[("AAA", 2026, 1)] == pytest.approx((1 + 2.5 + 7 / 3) / 3, abs=1e-4)
    dnf = _by(feat.form_backfill(entries), "rolling_dnf_rate_3")
    assert dnf[("BBB", 2026, 1)] == pytest.approx((1 + 0.5 + 2 / 3) / 3, abs=1e-4)


def test_constructor_rank_ties_share_best_rank(entries):
    got = _by(feat.constructor_rank(entries), "constructor_rank", ("team", "year", "round"))
    assert got[("Red", 2026, 3)] == 1.0
    assert got[("Blue", 2026, 3)] == 2.0
    assert got[("Green", 2026, 3)] == 2.0
    assert {got[(t, 2026, 1)] for t in ("Red", "Blue", "Green")} == {1.0}


def test_driver_circuit_avg_includes_all_visits(entries):
    got = _by(feat.driver_circuit_avg(entries), "driver_circuit_avg_pos")
    assert got[("AAA", 2025, 1)] == pytest.approx(2.0)
    assert got[("AAA", 2026, 1)] == pytest.approx(2.0)


def test_form_as_of_reaches_into_earlier_seasons(spark, entries):
    targets = spark.createDataFrame([(1, 0, 2026, 5, "X")], "target_id long, series_id long, year int, round int, event_name string")
    lines = spark.createDataFrame([(1, 1, "BBB")], "target_id long, line_no int, driver_abbr string")
    got = form_as_of(targets, lines, entries).first()
    assert got["rolling_avg_finish_3"] == pytest.approx((4 + 1 + 2) / 3)
    assert got["rolling_dnf_rate_3"] == pytest.approx(1 / 3)


def test_constructor_rank_as_of(spark, entries):
    targets = spark.createDataFrame([(1, 0, 2026, 3), (2, 0, 2026, 1)], "target_id long, series_id long, year int, round int")
    got = {(r["target_id"], r["team"]): r["constructor_rank"] for r in constructor_rank_as_of(targets, entries).collect()}
    assert (got[(1, "Red")], got[(1, "Blue")], got[(1, "Green")]) == (1.0, 2.0, 3.0)
    assert {got[(2, t)] for t in ("Red", "Blue", "Green")} == {2.0}


def test_median_before_is_exact(spark):
    values = spark.createDataFrame([(0, 2020, 1, 1.0), (0, 2020, 2, 2.0), (0, 2020, 3, 3.0), (0, 2020, 4, 10.0)],
                                   "series_id long, year int, round int, value double")
    targets = spark.createDataFrame([(0, 2020, 5), (0, 2020, 4), (0, 2020, 1)], "series_id long, year int, round int")
    got = {r["round"]: r["median"] for r in median_before(values, targets).collect()}
    assert got[5] == pytest.approx(2.5)
    assert got[4] == pytest.approx(2.0)
    assert got.get(1) is None


SCORES = [0.9, 0.8, 0.8, 0.4, 0.3, 0.1]
LABELS = [1, 0, 1, 0, 1, 0]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(list(zip(SCORES, LABELS)), "score double, label int")


def test_average_precision_is_stepwise(scored):
    ap = metrics.pr_curve(scored, "score", "label").first()["ap"]
    assert ap == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)


def test_roc_area(scored):
    assert metrics.roc_curve(scored, "score", "label").first()["auc"] == pytest.approx(0.7222, abs=1e-4)


def test_classification_report_at_half(scored):
    r = metrics.classification_report(scored, "score", "label").first()
    for k in ("accuracy", "precision", "recall", "f1"):
        assert r[k] == pytest.approx(2 / 3)


def test_isotonic_map_pools_ties(scored):
    got = {r["score"]: r["calibrated"] for r in metrics.calibration_table(scored, "score", "label").collect()}
    assert got[0.9] == pytest.approx(1.0)
    assert got[0.8] == pytest.approx(0.5)
    assert got[0.3] == pytest.approx(0.5)
    assert got[0.1] == pytest.approx(0.0)


def test_scalar_columns(spark):
    df = spark.createDataFrame([("Engine",), ("Collision damage",), ("+1 Lap",), ("Disqualified",), (None,)], "s string")
    assert [r[0] for r in df.select(dnf_flag("s")).collect()] == [1, 1, 0, 0, 0]
    nums = spark.createDataFrame([("NC",), ("3.0",), ("0",), ("",), ("NaN",)], "s string")
    assert [r[0] for r in nums.select(lenient_number("s")).collect()] == [None, 3.0, 0.0, None, None]
    assert [r[0] for r in nums.select(grid_slot("s")).collect()] == [None, 3.0, None, None, None]
    halves = spark.createDataFrame([(0.125,), (2.5,)], "x double")
    assert [r[0] for r in halves.select(round_half_even("x", 2)).collect()] == [0.12, 2.5]


def test_win_share_with_zero_total_and_positions_in_entry_order(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (1, 2, 0.0), (1, 3, 0.0)], "grid_id long, line_no int, p double")
    out = ranking.rank_field(df, ["grid_id"], "p").orderBy("line_no").collect()
    assert [r["win_probability"] for r in out] == pytest.approx([1 / 3] * 3)
    assert [r["predicted_position"] for r in out] == [1, 2, 3]


def test_race_time_folds(spark):
    races = spark.createDataFrame([(0, 2026, r) for r in range(1, 60)], "series_id long, year int, round int")
    f = folds.race_time_folds(races, 5)
    sizes = {(r["fold"], r["role"]): r["n"] for r in f.groupBy("fold", "role").agg(F.count("*").alias("n")).collect()}
    assert sizes[(1, "train")] == 9 and sizes[(1, "test")] == 9
    assert sizes[(5, "train")] == 45 and sizes[(5, "test")] == 9
    assert f.where("fold = 5 and role = 'test'").agg(F.max("round")).first()[0] == 54


def test_class_balance_without_positives(spark):
    df = spark.createDataFrame([Row(top3_finish=0)] * 3)
    assert folds.class_balance(df).first()["ratio"] == 5.0


def test_deny_list_refuses_outcome_columns():
    with pytest.raises(ValueError):
        feat.check_features(["grid_position", "points"])


def test_saved_bundle_scores_identically_and_forecast_laws(spark, sf_dir):
    from paddock.plans import queries
    from paddock.plans.workspace import Workspace

    spark.conf.set("spark.paddock.train.trials", "1")
    spark.conf.set("spark.paddock.train.treesCap", "3")
    try:
        ws = Workspace(spark, sf_dir)
        bundle = queries.ensure_bundle(ws)
        preds = queries.predict_races(spark, sf_dir)
        assert preds.where((F.col("podium_probability") < 0) | (F.col("podium_probability") > 1)).count() == 0
        per_grid = preds.groupBy("grid_id").agg(
            F.count("*").alias("n"), F.sum("predicted_position").alias("s"),
            F.countDistinct("predicted_position").alias("d"),
        ).collect()
        assert all(r["d"] == r["n"] and r["s"] == r["n"] * (r["n"] + 1) // 2 for r in per_grid)
        rows = ws.features().limit(200)
        first = {r["driver_abbr"] + str(r["round"]) + str(r["year"]): r["podium_probability"]
                 for r in bundle.score(rows).collect()}
        from paddock.operators.models import Bundle
        again = Bundle.load(spark, ws.bundle_path(queries.training_plan(spark)))
        second = {r["driver_abbr"] + str(r["round"]) + str(r["year"]): r["podium_probability"]
                  for r in again.score(rows).collect()}
        assert first == second
    finally:
        spark.conf.unset("spark.paddock.train.trials")
        spark.conf.unset("spark.paddock.train.treesCap")
