"""Stored tables follow their inputs, and a stopped stream loses nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from paddock.plans import queries
from paddock.plans.workspace import Workspace
from paddock.session import apply_settings, checkpoint_dir, store_root
from paddock.sources.landed import LandedResults
from paddock.sources.schemas import ENTRY_FEED, LAPS
from paddock.sources.store import Store
from paddock.streaming.jobs import stream_lap_stats, stream_rounds


def test_new_results_reach_the_training_rows(spark, data_root, tmp_path):
    whole, part = os.path.join(data_root, "sf0.001"), str(tmp_path / "landed")
    os.makedirs(part)
    for name in ("laps", "calendar", "circuits"):
        shutil.copyfile(f"{whole}/{name}.parquet", f"{part}/{name}.parquet")
    results = spark.read.parquet(f"{whole}/session_results.parquet")
    results.where("year < 2026").write.parquet(f"{part}/session_results.parquet")
    assert queries.build_features(spark, part).where("year = 2026").isEmpty()
    results.where("year = 2026").write.mode("append").parquet(f"{part}/session_results.parquet")
    balance = queries.class_balance(spark, part).first()      # counts the stored training rows
    assert balance["positives"] + balance["negatives"] == queries.build_features(spark, whole).count()


def test_a_round_cut_short_is_completed_after_a_restart(spark, tmp_path, monkeypatch):
    landed = dt.datetime(2026, 7, 5)
    values = {"file_name": "a", "landed_at": landed, "series_id": 1, "year": 2026, "round": 9}
    rows = [tuple({**values, "driver_number": str(i), "driver_abbr": f"D{i}"}.get(f.name) for f in ENTRY_FEED) for i in range(4)]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    spark.createDataFrame(rows, ENTRY_FEED).write.parquet(landing)
    landed = LandedResults(spark, str(tmp_path / "landed"))
    whole = LandedResults.take_in

    def stop_midway(self, frame):
        before = set(os.listdir(self.root)) if os.path.isdir(self.root) else set()
        whole(self, frame.where("driver_number < 2"))
        for cut_short in set(os.listdir(self.root)) - before:     # as Spark leaves a write that was stopped
            os.remove(os.path.join(self.root, cut_short, "_SUCCESS"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(LandedResults, "take_in", stop_midway)
    with pytest.raises(StreamingQueryException):
        stream_rounds(spark, landing, landed, checkpoint)
    assert len(os.listdir(landed.root)) == 1 and landed.versions().isEmpty()
    monkeypatch.setattr(LandedResults, "take_in", whole)
    got = stream_rounds(spark, landing, landed, checkpoint)
    assert sorted(r.driver_number for r in got.collect()) == ["0", "1", "2", "3"]


def test_new_sessions_and_files_reach_the_results(spark, data_root, tmp_path):
    whole, part = os.path.join(data_root, "sf0.001"), str(tmp_path / "landed")
    os.makedirs(part)
    for name in ("laps", "calendar", "circuits", "grids"):
        shutil.copyfile(f"{whole}/{name}.parquet", f"{part}/{name}.parquet")
    for name, first in (("session_results", "year < 2025"), ("entry_feed", "series_id = 0")):
        spark.read.parquet(f"{whole}/{name}.parquet").where(first).write.parquet(f"{part}/{name}.parquet")
    before = queries.append_new_rounds(spark, part).count()
    assert before == queries.append_new_rounds(spark, part).count()
    for name, rest in (("session_results", "year >= 2025"), ("entry_feed", "series_id != 0")):
        spark.read.parquet(f"{whole}/{name}.parquet").where(rest).write.mode("append").parquet(f"{part}/{name}.parquet")
    got, want = queries.append_new_rounds(spark, part), queries.append_new_rounds(spark, whole)
    assert got.count() > before and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert queries.race_calendar(spark, part).where("completed").count() == got.select("series_id", "year", "round").distinct().count()


def test_the_laps_of_a_round_share_a_file(spark, tmp_path):
    values = {"year": 2026, "round": 9, "session": "R", "lap_time_ms": 90000}
    rows = [tuple({**values, "series_id": i // 50, "driver_number": str(i % 5), "lap_number": i % 50}.get(f.name) for f in LAPS)
            for i in range(2000)]
    spark.createDataFrame(rows, LAPS).write.parquet(str(tmp_path / "landing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)      # as if there were a task's worth of each series
    try:
        got = stream_lap_stats(spark, str(tmp_path / "landing"), Store(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint"))
        assert got.count() == 200
    finally:
        apply_settings(spark)
    assert len(glob.glob(f"{tmp_path}/store/lap_rows/*/year=2026/round=9/*.parquet")) == 1


def test_a_task_takes_a_small_share_of_a_shuffle(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    Workspace(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_shuffles_follow_what_has_landed(spark, sf_dir, monkeypatch):
    laps = os.path.getsize(f"{sf_dir}/laps.parquet")
    monkeypatch.setattr("paddock.session.PARTITION_BYTES", laps // 20)
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    Workspace(spark, sf_dir)
    assert int(spark.conf.get(parts)) >= 20
    monkeypatch.undo()
    Workspace(spark, sf_dir)
    assert spark.conf.get(parts) == spark.conf.get("spark.sql.shuffle.partitions")


def test_stored_tables_stay_where_they_are_after_a_checkpoint(spark, monkeypatch):
    monkeypatch.setattr("paddock.session.STORE_SETTING", "spark.paddock.no.such.setting")      # the store beside the checkpoints
    before = checkpoint_dir(spark), store_root(spark)
    assert (checkpoint_dir(spark), store_root(spark)) == before
