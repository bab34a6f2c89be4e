"""Trials on the season under way, on results invented for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paddock.config import TrainingPlan
from paddock.operators.metrics import ap_within
from paddock.plans import trials
from paddock.sources.schemas import ENTRIES

FEW_TREES = TrainingPlan(trees_cap=2, parallelism=4)
RACE = ["series_id", "year", "round"]


def results(spark, last_race_reversed=False):
    """Two series of six drivers: three races in 2025, and four and three in 2026."""
    chance, out = random.Random(5), []
    for series, year, round_ in [(s, y, r) for s in (1, 2) for y in (2025, 2026) for r in range(1, 5 if (s, y) == (1, 2026) else 4)]:
        places = sorted(range(6), key=lambda d: d + chance.random() * 3)
        if last_race_reversed and (series, year, round_) == (1, 2026, 4):
            places.reverse()
        for place, d in enumerate(places, 1):
            out.append({"series_id": series, "year": year, "round": round_, "event_name": f"event {round_}", "driver_number": str(d),
                        "driver_abbr": "ABCDEF"[d] * 3, "team": "Red" if d < 3 else "Blue", "grid_position": d + 1.0,
                        "final_position": float(place), "points": 10.0 - place, "is_dnf": 0, "top3": int(place <= 3),
                        "pit_stop_count": 1, "gap_to_pole_s": d / 10, "sample_weight": 1.0})
    return spark.createDataFrame([tuple(v.get(f.name) for f in ENTRIES) for v in out], ENTRIES)


@pytest.fixture(scope="module")
def circuits(spark):
    return spark.createDataFrame([("event 1", 2, 0.7)], "event_name string, circuit_type int, overtake_difficulty double")


@pytest.fixture
def keep(spark, tmp_path):
    def stored(name, frame):
        frame.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))
    return stored


def test_average_precision_of_each_race(spark):
    scores = [(1, 0.9, 1), (1, 0.8, 0), (1, 0.8, 1), (1, 0.4, 0), (1, 0.3, 1), (1, 0.1, 0), (2, 0.5, 0)]
    got = dict(ap_within(spark.createDataFrame(scores, "race int, score double, hit int"), "score", "hit", ["race"]).collect())
    assert got == {1: pytest.approx((1 + 2 / 3 + 3 / 5) / 3), 2: None}


def test_a_round_is_forecast_from_what_was_run_before_it(spark, circuits, keep):
    def forecast(entries, folder):
        return trials.walk_forward(entries, circuits, FEW_TREES, lambda name, frame: keep(f"{folder}/{name}", frame))

    forecasts, sizes = forecast(results(spark), "as run")
    assert {tuple(r) for r in sizes.collect()} == {(1, 6, 36), (2, 8, 48), (3, 10, 60), (4, 12, 72)}
    log = {(r.series_id, r.round): r for r in trials.compare_refits(forecasts, sizes).collect()}
    assert len(log) == 7 and log[1, 4].train_races == 12
    for series in (1, 2):
        first = log[series, 1]
        assert (first.predicted_podium, first.top5_accuracy, first.ap) == (first.first_podium, first.first_accuracy, first.first_ap)
    again, _ = forecast(results(spark, last_race_reversed=True), "otherwise")
    values = [*RACE, "driver_abbr", "model", "podium_probability", "predicted_position"]
    assert forecasts.count() == 84 and forecasts.select(values).exceptAll(again.select(values)).isEmpty()


def test_weightings_are_tested_on_the_later_half(spark, circuits, keep):
    entries = results(spark)
    assert {tuple(r) for r in trials.later_half(entries, 2026).collect()} == {(1, 2026, 3), (1, 2026, 4), (2, 2026, 3)}
    got = {r.weighting: r for r in trials.weight_trial(entries, circuits, FEW_TREES, keep).collect()}
    assert {w: (r.train_rows, round(r.train_weight, 6)) for w, r in got.items() if w != "decay"} == {
        "equal": (60, 60.0), "flat": (60, 24 + 36 * 0.4), "reset": (24, 24.0)}
    assert {(r.test_races, r.test_rows, r.podiums) for r in got.values()} == {(3, 18, 9)}
    assert [w for w, r in got.items() if r.best] == [min(got, key=lambda w: (-got[w].ap, w))]


def test_a_season_without_results_tests_nothing(spark, circuits, keep):
    old = results(spark).where(F.col("year") == 2025)
    forecasts, sizes = trials.walk_forward(old, circuits, FEW_TREES, keep)
    assert trials.compare_refits(forecasts, sizes).isEmpty()
    got = trials.weight_trial(old, circuits, FEW_TREES, lambda name, frame: keep(f"weights/{name}", frame)).collect()
    assert len(got) == 4 and {(r.test_rows, r.ap, r.mean_accuracy, r.best) for r in got} == {(0, None, None, False)}
