"""Corrections, the season's outlook and the check of the model's inputs, on rows invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators import asof, reports
from paddock.operators.features import adaptation_score, form_backfill
from paddock.operators.history import results_as_of, results_history
from paddock.plans.intake import correction_report, results_up_to, with_corrections, with_new_rounds
from paddock.sources.landed import LandedResults
from paddock.sources.schemas import ENTRIES, ENTRY_FEED, LAPS, SESSION_RESULTS


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def result(series, round_, driver, place, file=None, day=1, year=2026, team="Red"):
    return {"series_id": series, "year": year, "round": round_, "driver_number": str(ord(driver)), "driver_abbr": driver * 3,
            "team": team, "final_position": place, "points": None if place is None else 10 - place, "is_dnf": 0,
            "file_name": file, "landed_at": dt.datetime(2026, 7, day)}


def test_the_latest_file_corrects_a_race_and_nothing_else(spark, tmp_path):
    entries = rows(spark, ENTRIES, result(1, 1, "A", 1.0), result(1, 1, "A", 7.0, year=2025))
    landed = LandedResults(spark, str(tmp_path / "landed"))
    feed = rows(
        spark, ENTRY_FEED,
        result(1, 2, "A", 1.0, "a"), result(1, 2, "B", 2.0, "a"), result(1, 2, "C", None, "a"), result(2, 2, "A", 3.0, "a"),
        result(1, 2, "A", 2.0, "c", 5), result(1, 2, "C", None, "c", 5), result(1, 2, "D", 1.0, "c", 5),
        result(1, 2, "D", 1.0, "c", 5), result(1, 2, "A", 9.0, "b", 5))
    for part in (feed.where("file_name > 'a'"), feed, feed):      # the order of intakes and repeats do not matter
        landed.take_in(part)
    versions = landed.versions()
    assert versions.count() == 8 and versions.select("intake").distinct().count() == 2
    report = correction_report(with_new_rounds(entries, versions), versions)
    got = {(r.series_id, r.driver_abbr): (r.files, r.old_position, r.new_position, r.changed) for r in report.collect()}
    assert got == {(1, "AAA"): (3, 1.0, 2.0, True), (1, "BBB"): (3, 2.0, None, True), (1, "CCC"): (3, None, None, False),
                   (1, "DDD"): (3, None, 1.0, True), (2, "AAA"): (1, 3.0, 3.0, False)}
    corrected = with_corrections(entries, versions)
    stored = corrected.select("series_id", "year", "round", "driver_abbr", "final_position")
    assert {tuple(r) for r in stored.collect()} == {
        (1, 2025, 1, "AAA", 7.0), (1, 2026, 1, "AAA", 1.0), (2, 2026, 2, "AAA", 3.0),
        (1, 2026, 2, "AAA", 2.0), (1, 2026, 2, "CCC", None), (1, 2026, 2, "DDD", 1.0)}
    assert correction_report(corrected, versions).where("changed").isEmpty()


def test_results_up_to_a_race_hold_what_had_landed(spark):
    entries = rows(spark, ENTRIES, result(1, 1, "A", 1.0))
    versions = rows(spark, ENTRY_FEED, result(1, 3, "A", 2.0, "a", 2), result(1, 2, "A", 3.0, "b", 3), result(1, 3, "A", 4.0, "b", 3),
                    result(2, 2, "A", 5.0, "b", 3), result(1, 4, "A", 6.0, "c", 3))
    places = lambda *race: sorted(r.final_position for r in results_up_to(entries, versions, *race).collect())
    assert places(1, 2026, 1) == [1.0] and places(1, 2026, 3) == [1.0, 2.0]
    assert places(1, 2026, 2) == [1.0, 2.0, 3.0] and places(1, 2026, 4) == [1.0, 2.0, 3.0, 5.0, 6.0]
    with pytest.raises(ValueError):
        results_up_to(entries, versions, 1, 2026, 9)


def test_history_keeps_each_version_of_a_result(spark):
    at = lambda hour, day=1: dt.datetime(2026, 6, day, hour)
    key = lambda driver, session: {"series_id": 1, "year": 2026, "round": 1, "driver_number": str(ord(driver)), "session": session}
    lap = lambda driver, session, number, ms, when, out=None: {
        **key(driver, session), "lap_number": number, "lap_time_ms": ms, "pit_out_ms": out, "received_at": when}
    entries = rows(spark, ENTRIES, result(1, 1, "A", 1.0), result(1, 1, "B", 2.0))
    sessions = rows(spark, SESSION_RESULTS, *[{**key(d, "R"), "landed_at": at(12)} for d in "AAB"], {**key("C", "Q"), "landed_at": at(3)})
    laps = rows(spark, LAPS, lap("A", "R", 1, 90000, at(10)), lap("A", "R", 1, 90000, at(10)), lap("A", "R", 2, 91000, at(14), 5),
                lap("A", "Q", 1, 80500, at(2)), lap("B", "Q", 1, 80000, at(16)), lap("C", "Q", 1, 81000, at(17)))
    versions = rows(spark, ENTRY_FEED, *[{**r, "landed_at": at(0, day)} for r, day in [
        (result(1, 1, "A", 3.0, "a"), 2), (result(1, 1, "A", 1.0, "b"), 2), (result(1, 1, "A", 1.0, "c"), 3), (result(1, 1, "B", 2.0, "c"), 3)]])
    history = results_history(entries, sessions, laps, versions)
    got = [(r.driver_abbr, r.source, r.valid_from, r.valid_to, r.fastest_lap_s, r.pit_stop_count, r.gap_to_pole_s)
           for r in history.orderBy("driver_abbr", "valid_from").collect()]
    assert got == [
        ("AAA", "sessions", at(12), at(14), 90.0, 0, 0.0), ("AAA", "sessions", at(14), at(16), 90.0, 1, 0.0),
        ("AAA", "sessions", at(16), at(0, 2), 90.0, 1, 0.5), ("AAA", "b", at(0, 2), None, None, None, None),
        ("BBB", "sessions", at(12), at(16), None, 0, None), ("BBB", "sessions", at(16), at(0, 2), None, 0, 0.0), ("BBB", "c", at(0, 3), None, None, None, None)]
    known = lambda when: results_as_of(history, when)
    assert known(at(11)).isEmpty() and [r.driver_abbr for r in known(at(1, 2)).collect()] == ["AAA"]
    now, corrected = known(at(0, 9)), with_corrections(entries, versions)
    assert now.exceptAll(corrected).isEmpty() and corrected.exceptAll(now).isEmpty()


def test_win_shares_add_up_over_races_run_and_to_come(spark):
    forecasts = spark.createDataFrame(
        [(1, "AAA", True, 0.75), (1, "BBB", True, 0.25), (1, "AAA", False, 0.25), (1, "CCC", False, 0.75), (2, "AAA", False, 1.0)],
        "series_id long, driver_abbr string, stored boolean, win_share double")
    standings = spark.createDataFrame([(1, "AAA", 25.0), (2, "BBB", 9.0)], "series_id long, driver_abbr string, points double")
    got = reports.season_outlook(forecasts, standings).orderBy("series_id", "predicted_rank").collect()
    assert [tuple(r) for r in got] == [
        (1, "AAA", 25.0, 1, 1, 0.75, 0.25, 1.0, 1), (1, "CCC", 0.0, 0, 1, 0.0, 0.75, 0.75, 2),
        (1, "BBB", 0.0, 1, 0, 0.25, 0.0, 0.25, 3), (2, "AAA", 0.0, 0, 1, 0.0, 1.0, 1.0, 1)]


def test_skew_compares_the_values_of_each_entry(spark):
    schema = "series_id long, year int, round int, driver_abbr string, a double, b double"
    training = spark.createDataFrame([(1, 2026, 1, "AAA", 1.0, 2.0), (1, 2026, 1, "BBB", 3.0, 2.0)], schema)
    scoring = spark.createDataFrame([(1, 2026, 1, "AAA", 1.0, 0.0), (1, 2026, 1, "BBB", 5.0, 0.0)], schema)
    got = {tuple(r) for r in reports.feature_skew(training, scoring, ("a", "b")).collect()}
    assert got == {(1, "a", 2, 0.5, 2.0, 3.0, 1.0, 2.0), (1, "b", 2, 0.0, 2.0, 0.0, 2.0, 2.0)}


def test_adaptation_before_a_race_equals_a_store_that_ends_there(spark):
    places = [(1, "A", 4.0), (1, "B", 6.0), (2, "A", 1.0), (2, "C", 3.0), (3, "B", None), (3, "C", 5.0), (4, "A", 2.0), (4, "D", 8.0)]
    entries = rows(spark, ENTRIES, *[
        result(series, r, d, p and p + series, year=year, team="Red" if d in "AC" else "Blue")
        for series in (1, 2) for year in (2025, 2026) for r, d, p in places])
    got = {(r.series_id, r.round, r.team): r.adaptation_score for r in asof.adaptation_before_each_race(entries).collect()}
    expected = {}
    for last in (1, 2, 3, 4):
        history = entries.where((F.col("year") < 2026) | (F.col("round") < last))
        targets = spark.createDataFrame([(s, s, 2026, last) for s in (1, 2)], "target_id long, series_id long, year int, round int")
        scores = adaptation_score(form_backfill(history))
        for r in asof.latest_adaptation(targets, scores, history).collect():
            expected[r.target_id, last, r.team] = r.adaptation_score
    assert got == pytest.approx(expected) and any(expected.values())


@pytest.mark.parametrize("point_in_time", [False, True])
def test_scoring_takes_the_values_of_the_single_lookups(spark, point_in_time):
    places = [(1, "A", 4.0), (1, "B", None), (2, "A", None), (2, "C", 3.0), (3, "B", None), (3, "C", 5.0), (4, "A", 2.0), (4, "D", 8.0)]
    history = rows(spark, ENTRIES, *[
        {**result(series, r, d, p and p + series, year=year, team={"A": "Red", "B": None, "C": "Red"}.get(d, "Blue")),
         "event_name": f"event {r % 2}", "grid_position": p} for series in (1, 2) for year in (2024, 2026) for r, d, p in places])
    circuits = spark.createDataFrame([("event 0", 2, 0.7)], "event_name string, circuit_type int, overtake_difficulty double")
    targets = spark.createDataFrame([(f"{s}/{y}/{r}", s, y, r, f"event {r % 2}") for s in (1, 2, 3) for y, r in ((2024, 1), (2025, 2), (2026, 1), (2026, 3), (2026, 5))],
                                    "target_id string, series_id long, year int, round int, event_name string")
    drivers = spark.createDataFrame([(i, d * 3, t, None, -0.1) for i, (d, t) in enumerate([("A", "Red"), ("B", None), ("C", "Blue"), ("D", "New"), ("A", "Red")])],
                                    "line_no int, driver_abbr string, team string, grid_position double, gap_to_pole_s double")
    lines = targets.select("target_id").join(drivers)
    scores = adaptation_score(form_backfill(history))
    got = asof.scoring_features(lines, targets, history, circuits, scores, point_in_time=point_in_time, fill=None)
    want = (lines.select("target_id", "line_no", "driver_abbr", "team")
            .join(asof.form_as_of(targets, lines, history), ["target_id", "driver_abbr"], "left")
            .join(asof.constructor_rank_as_of(targets, history, point_in_time).drop("points"), ["target_id", "team"], "left")
            .join(asof.latest_adaptation(targets, scores, history, point_in_time=point_in_time), ["target_id", "team"], "left")
            .join(asof.circuit_history(targets, history, lines, point_in_time), ["target_id", "driver_abbr"], "left")
            .fillna(0.0, ["adaptation_score"]).fillna(10.0, ["driver_circuit_avg_pos"]))
    got = got.select(*want.columns)
    assert got.count() == 75 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
