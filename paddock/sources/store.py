"""The stored tables: driver-race entries, reports, run log and model bundles.

Entries are Parquet partitioned by ``year``: a season rebuild replaces only
its own partition (dynamic partition overwrite), and a reader of some seasons
opens only their folders (partition pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import ENTRIES, ENTRY_COLUMNS, REPORTS

RACE = ["series_id", "year", "round"]


class Store:
    """The folder layout of one store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def entries_path(self) -> str:
        return self.path("entries")

    def exists(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    # -- entries -------------------------------------------------------
    def write_entries(self, entries: DataFrame, replace_all: bool = False) -> None:
        """Write entries partitioned by year.

        Only the years present in ``entries`` are replaced; other years stay.
        With ``replace_all`` the whole table is rewritten.
        """
        out = entries.select(*ENTRY_COLUMNS).repartition("year", "series_id")
        out.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic") \
            .partitionBy("year").parquet(self.entries_path)

    def replace_season(self, year: int, entries: DataFrame) -> None:
        """Replace one season, also when the new season has no rows."""
        rows = entries.where(F.col("year") == year).select(*ENTRY_COLUMNS)
        if not self.exists("entries"):
            self.write_entries(rows, replace_all=True)
            return
        if rows.isEmpty():
            # A write by partition replaces only years that it has rows of, so this one is written by itself.
            rows.drop("year").write.mode("overwrite").parquet(os.path.join(self.entries_path, f"year={int(year)}"))
            return
        self.write_entries(rows)

    def read_entries(self, years: list[int] | None = None) -> DataFrame:
        if not self.exists("entries"):
            return self.spark.createDataFrame([], ENTRIES)
        df = self.spark.read.schema(ENTRIES).option("basePath", self.entries_path) \
            .parquet(self.entries_path).select(*ENTRY_COLUMNS)
        if years is not None:
            df = df.where(F.col("year").isin([int(y) for y in years]))
        return df

    # -- generic tables ------------------------------------------------
    def write_table(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        df.write.mode(mode).parquet(self.path(name))
        return self.read_table(name)

    def read_table(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            if not self.exists(name):
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_report(self, name: str) -> DataFrame:
        """A saved report; one that is missing, or whose files cannot be read, is an empty table."""
        if not self.exists(name):
            return self.spark.createDataFrame([], REPORTS[name])
        return self.spark.read.schema(REPORTS[name]).option("ignoreCorruptFiles", True).parquet(self.path(name))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
