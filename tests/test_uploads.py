"""Uploaded grid files, race calendars, forecast bands and gaps, on rows invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.operators import asof, ingest, reports, uploads
from paddock.sources.schemas import CALENDAR, ENTRIES, GRID_UPLOADS


def rows(spark, schema, *values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)


def file(upload_id, header, lines, years=None, series_id=1):
    return {"upload_id": upload_id, "series_id": series_id, "year": 2026, "round": 3, "header": header, "lines": lines,
            "history_years": years, "uploaded_at": dt.datetime(2026, 7, 1)}


def test_columns_are_found_by_any_of_their_names(spark):
    files = rows(spark, GRID_UPLOADS, file(1, ["position", "note", "driver", "constructor", "constructor_rank"],
                                           [["0", "x", "AAA", "Red", "2.5"], ["PL", "y", "BBB"]]))
    lines, rejects = uploads.read_uploads(files)
    got = lines.orderBy("line_no").select("line_no", "driver_abbr", "team", "grid_position", "constructor_rank", "gap_to_pole_s")
    assert [tuple(r) for r in got.collect()] == [(1, "AAA", "Red", None, 2.5, None), (2, "BBB", None, None, None, None)]
    assert rejects.isEmpty()


def test_unusable_files_are_rejected_with_their_reasons(spark):
    good = ["driver", "team", "position"]
    files = rows(spark, GRID_UPLOADS, file(1, good, []), file(2, ["Driver", "team", "position"], [["A", "B", "1"]]),
                 file(3, good + ["driver_code"], [["A", "B", "1", "A"]]), file(4, None, None), file(5, good, [["A", "B", "1"]]))
    lines, rejects = uploads.read_uploads(files)
    assert [r.upload_id for r in lines.collect()] == [5]
    reasons = {(r.upload_id, r.reason) for r in rejects.collect()}
    assert {(1, "no lines"), (2, "missing column driver_abbr"), (3, "column driver_abbr named twice"), (4, "no lines")} <= reasons
    assert {i for i, _ in reasons} == {1, 2, 3, 4}


def test_each_file_has_the_seasons_its_user_chose(spark):
    header, line = ["driver", "team", "position"], [["AAA", "Red", "1"]]
    files = rows(spark, GRID_UPLOADS, file(1, header, line, [2025]), file(2, header, line), file(3, header, line, [2025], 2))
    finish = lambda series, year, place: {"series_id": series, "year": year, "round": 1, "driver_abbr": "AAA", "team": "Red",
                                          "event_name": "X", "final_position": place}
    entries = rows(spark, ENTRIES, finish(1, 2024, 9.0), finish(1, 2025, 1.0), finish(2, 2025, 4.0))
    given, _ = uploads.read_uploads(files)
    events = rows(spark, CALENDAR).select("series_id", "year", "round", "event_name")
    lines, targets, history = uploads.scoring_inputs(files, given, events, entries)
    form = {r.target_id: r.rolling_avg_finish_3 for r in asof.form_as_of(targets, lines, history).collect()}
    assert form == {1: 1.0, 2: 5.0, 3: 4.0}


def test_a_season_without_schedule_lists_its_stored_races(spark):
    when = dt.datetime(2025, 3, 1)
    event = lambda year, round_, form: {"series_id": 1, "year": year, "round": round_, "event_name": f"E{round_}",
                                        "event_date": when, "event_format": form}
    calendar = rows(spark, CALENDAR, event(2025, 1, "conventional"), event(2025, 2, "conventional"), event(2024, 0, "testing"))
    stored = lambda year, round_: {"series_id": 1, "year": year, "round": round_, "event_name": "Stored"}
    entries = rows(spark, ENTRIES, stored(2025, 1), stored(2024, 5), stored(2024, 5))
    got = ingest.race_calendar(calendar, entries).orderBy("year", "round").collect()
    assert [tuple(r)[1:] for r in got] == [(2024, 5, "Stored", None, True), (2025, 1, "E1", when, True), (2025, 2, "E2", when, False)]


def test_bands_hold_their_lower_limit_and_one_is_in_the_last(spark):
    scored = spark.createDataFrame([(0.3, 1), (0.29999999999999993, 0), (1.0, 1)], "p double, won int")
    got = {r.band: r for r in reports.probability_bands(scored, "p", "won").collect()}
    assert sorted(got) == list(range(10))
    assert [got[b].entries for b in (2, 3, 9)] == [1, 1, 1]
    assert got[3].gap == pytest.approx(0.7) and got[0].gap is None and got[0].entries == 0


def test_gaps_take_the_median_of_earlier_races_of_the_series(spark):
    values = [(1, 2025, 1, 2.0), (1, 2025, 1, None), (1, 2025, 2, 4.0), (1, 2026, 1, None), (2, 2025, 1, 50.0), (1, 2026, 2, 9.0)]
    frame = spark.createDataFrame(values, "series_id int, year int, round int, x double")
    got = asof.fill_with_earlier_medians(frame, ["x"]).orderBy("series_id", "year", "round", "x")
    assert [r.x for r in got.collect()] == [None, 2.0, 4.0, 3.0, 9.0, 50.0]
