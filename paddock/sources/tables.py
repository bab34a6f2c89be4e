"""Readers of the landed tables.

Every reader applies the fixed schema of :mod:`paddock.sources.schemas` and
selects only the columns a job needs, so the Parquet scan prunes columns and
receives the job's filters (``PushedFilters``) directly.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.schemas import TABLES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               columns: list[str] | None = None) -> DataFrame:
    """Read one landed table with its fixed schema.

    ``fmt`` is ``parquet`` (the default) or ``csv`` (with a header row); a
    CSV is bound to the schema by header name, never by position.
    """
    schema = TABLES[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        df = (spark.read.schema(schema).option("header", True)
              .option("enforceSchema", False).csv(path))
    else:
        df = spark.read.schema(schema).format(fmt).load(path)
    if columns:
        df = df.select(*columns)
    return df


class RawTables:
    """The landed tables of one input folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._versions: dict[str, str] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name, self.fmt)
        raise AttributeError(name)

    def landed_bytes(self) -> int:
        """Size of the files of all tables that are there."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        paths = [jvm.org.apache.hadoop.fs.Path(table_path(self.data_dir, name, self.fmt)) for name in TABLES]
        files = paths[0].getFileSystem(conf)
        return sum(files.getContentSummary(p).getLength() for p in paths if files.exists(p))

    def files_version(self, name: str) -> str:
        """Changes whenever a file of the table is added, removed or rewritten.

        Only the files' paths, sizes and times are read, folder by folder; each table is listed once per object.
        """
        if name not in self._versions:
            jvm, seen = self.spark.sparkContext._jvm, hashlib.sha256()
            folders = [jvm.org.apache.hadoop.fs.Path(table_path(self.data_dir, name, self.fmt))]
            files = folders[0].getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            for folder in folders:
                found = files.listStatus(folder)
                listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(found)
                seen.update(re.sub(r"access_time=\d+", "", listing).encode())
                if "isDirectory=true" in listing:
                    folders += [f.getPath() for f in found if f.isDirectory()]
            self._versions[name] = seen.hexdigest()
        return self._versions[name]


def small_dimension(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast hint for a lookup table whose size has been checked.

    The row count is checked first; above ``max_rows`` the table is left to
    the planner, which then shuffles it like any other join side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
