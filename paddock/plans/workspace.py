"""One input folder and the store built from it.

Jobs read the landed tables of ``data_dir`` and keep what they build — the
entry table, its data-quality table, the training table, model bundles, run
log and reports — in a store folder named after that input (see
:func:`paddock.session.dataset_store`).  Tables that later jobs depend on
are built once and read back from Parquet, which also cuts the lineage.
Beside each stored table lies the version of the inputs and rules it was built
from; when these have changed, the table is built anew.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.config import DEFAULT_RULES, FEATURES, LEAKAGE_COLUMNS, Rules, TrainingPlan
from paddock.operators import features as feat
from paddock.operators import ingest
from paddock.plans import intake
from paddock.session import apply_settings, dataset_store, fit_shuffles
from paddock.sources.landed import LandedResults
from paddock.sources.schemas import ENTRY_COLUMNS
from paddock.sources.store import Store
from paddock.sources.tables import RawTables

PLAN_TRIALS = "spark.paddock.train.trials"
PLAN_TREES_CAP = "spark.paddock.train.treesCap"
PLAN_PARALLELISM = "spark.paddock.train.parallelism"

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("feature_types", T.MapType(T.StringType(), T.StringType())),
    T.StructField("leakage_cols", T.ArrayType(T.StringType())),
    T.StructField("num_samples", T.LongType()),
    T.StructField("num_races", T.LongType()),
    T.StructField("years", T.ArrayType(T.IntegerType())),
    T.StructField("settings", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("class_balance", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("last_race", T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
    ])),
])


def training_plan(spark: SparkSession) -> TrainingPlan:
    """The search budget: ``spark.paddock.train.*`` settings, else a small
    budget (2 trials, at most 20 trees a fit) suited to interactive runs.
    ``TrainingPlan()`` is the full search."""
    def conf(key, default):
        value = spark.conf.get(key, None)
        return default if value in (None, "") else value

    cap = conf(PLAN_TREES_CAP, "20")
    return TrainingPlan(
        folds=5,
        trials=int(conf(PLAN_TRIALS, "2")),
        trees_cap=None if str(cap).lower() in ("none", "0") else int(cap),
        parallelism=int(conf(PLAN_PARALLELISM, "8")),
    )


def preset_plan(spark: SparkSession) -> TrainingPlan:
    """For fits with preset settings, which get all their trees."""
    return dataclasses.replace(training_plan(spark), trees_cap=None)


class Workspace:
    """Raw tables of one input folder plus its store."""

    def __init__(self, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                 fmt: str = "parquet", store_dir: str | None = None):
        apply_settings(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self.raw = RawTables(spark, data_dir, fmt)
        fit_shuffles(spark, self.raw.landed_bytes())
        self.store = Store(spark, store_dir or dataset_store(spark, data_dir))
        self.landed = LandedResults(spark, self.store.path("landed_results"))

    # -- the fact table --------------------------------------------------
    def entry_frame(self, as_of: str | None = None) -> DataFrame:
        return ingest.entry_frame(self.raw.session_results, self.raw.laps, self.raw.calendar,
                                  self.rules, as_of)

    def build_entries(self, as_of: str | None = None) -> DataFrame:
        """Build and store the fact table and its data-quality table."""
        frame = self.entry_frame(as_of).persist()
        try:
            self.store.write_entries(frame.select(*ENTRY_COLUMNS), replace_all=True)
            ingest.data_quality(frame).write.mode("overwrite").parquet(self.store.path("data_quality"))
        finally:
            frame.unpersist()
        self._mark("entries", self.entries_version(as_of))
        return self.store.read_entries()

    def rebuild_season(self, year: int, as_of: str | None = None) -> DataFrame:
        """Replace one stored season by the raw sessions' results as of a day.

        A season as of another day than the rest is there for reading; the next
        job that needs the entries builds the table anew.
        """
        self.entries()
        self.store.replace_season(year, self.entry_frame(as_of).select(*ENTRY_COLUMNS))
        if as_of not in (None, self.rules.as_of):
            self._mark("entries", f"{year} as of {as_of}")
        return self.store.read_entries([year])

    def _mark(self, name: str, version: str) -> None:
        """Record what a stored table was built from (written after the table)."""
        self.spark.createDataFrame([(version,)], "version string").write.mode("overwrite") \
            .parquet(self.store.path(f"_built/{name}"))

    def _built(self, name: str, version: str) -> bool:
        if not self.store.exists(f"_built/{name}/_SUCCESS"):
            return False
        return self.store.read_table(f"_built/{name}").first()["version"] == version

    def _version(self, *parts) -> str:
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    def entries_version(self, as_of: str | None = None) -> str:
        return self._version(as_of or self.rules.as_of, self.rules,
                             *map(self.raw.files_version, ("session_results", "laps", "calendar")))

    def features_version(self, weather: bool = False, features=FEATURES) -> str:
        tables = ("circuits", "weather") if weather else ("circuits",)
        return self._version(self.entries_version(), tuple(features), *map(self.raw.files_version, tables))

    def entries(self) -> DataFrame:
        """The stored entries, built when missing or when their inputs have changed."""
        if not self._built("entries", self.entries_version()):
            return self.build_entries()
        return self.store.read_entries()

    def landed_versions(self) -> DataFrame:
        """All versions of the races that have landed, after taking in what is new."""
        self.landed.take_in(self.raw.entry_feed)
        return self.landed.versions()

    def results(self, corrected: bool = False) -> DataFrame:
        """The stored entries and the races that have landed since, as first known or corrected."""
        combine = intake.with_corrections if corrected else intake.with_new_rounds
        return combine(self.entries(), self.landed_versions())

    # -- training rows ---------------------------------------------------
    def build_features(self, weather: bool = False, features=FEATURES) -> DataFrame:
        name = "features_weather" if weather else "features"
        wx = self.raw.weather if weather else None
        rows = feat.build_features(self.entries(), self.raw.circuits, wx, features, self.rules)
        out = self.store.write_table(name, rows)
        self._mark(name, self.features_version(weather, features))
        self.log_run("features", features=list(features),
                     feature_types={f: t for f, t in out.dtypes if f in features},
                     num_samples=out.count())
        return out

    def features(self, weather: bool = False) -> DataFrame:
        name = "features_weather" if weather else "features"
        if not self._built(name, self.features_version(weather)):
            return self.build_features(weather)
        return self.store.read_table(name)

    # -- run log ---------------------------------------------------------
    def log_run(self, kind: str, **values) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        row = {
            "run_id": int(now.timestamp() * 1_000_000),
            "recorded_at": now,
            "kind": kind,
            "features": values.get("features"),
            "feature_types": values.get("feature_types"),
            "leakage_cols": list(LEAKAGE_COLUMNS),
            "num_samples": values.get("num_samples"),
            "num_races": values.get("num_races"),
            "years": values.get("years"),
            "settings": values.get("settings"),
            "metrics": values.get("metrics"),
            "class_balance": values.get("class_balance"),
            "last_race": values.get("last_race"),
        }
        self.spark.createDataFrame([row], RUN_LOG).write.mode("append").parquet(self.store.path("run_log"))

    def run_log(self) -> DataFrame:
        return self.store.read_table("run_log", RUN_LOG)

    # -- models ----------------------------------------------------------
    def bundle_path(self, plan: TrainingPlan) -> str:
        cap = plan.trees_cap if plan.trees_cap is not None else "full"
        return self.store.path(f"bundle-t{plan.trials}-c{cap}")

    def has_bundle(self, plan: TrainingPlan) -> bool:
        """Whether a bundle fitted on the current training rows is stored."""
        return self._built(os.path.basename(self.bundle_path(plan)), self.features_version())

    def mark_bundle(self, plan: TrainingPlan) -> None:
        self._mark(os.path.basename(self.bundle_path(plan)), self.features_version())
