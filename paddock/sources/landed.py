"""Files of finished races that land after the fact table was built, each kept as it came."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources.schemas import ENTRY_FEED

RACE = ["series_id", "year", "round"]
SENT = RACE + ["file_name", "landed_at"]


class LandedResults:
    """Every version of every race that a landed file brought.

    An intake adds one folder and touches no stored row.  Spark marks the folder
    once all of it is written; one without that mark was cut short, is never read,
    and the next intake stores its races again.  What counts as the result of a
    race that came in several files is decided by whoever reads the versions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self) -> list[str]:
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        folders = [f.getPath() for f in files.listStatus(root)]
        return sorted(f.toString() for f in folders if files.exists(f.suffix("/_SUCCESS")))

    def versions(self) -> DataFrame:
        """All rows stored so far, with the name of the ``intake`` that stored them."""
        done = self._complete()
        if not done:
            return self.spark.createDataFrame([], T.StructType([*ENTRY_FEED.fields, T.StructField("intake", T.StringType())]))
        rows = self.spark.read.schema(ENTRY_FEED).option("basePath", self.root).parquet(*done)
        return rows.select(*ENTRY_FEED.names, "intake")

    def take_in(self, feed: DataFrame) -> None:
        """Store the races of those files that are not stored yet; copies of a row count once."""
        new = feed.join(self.versions().select(*SENT).distinct(), SENT, "left_anti")
        if not new.isEmpty():
            new.dropDuplicates(SENT + ["driver_number"]).select(*ENTRY_FEED.names) \
                .write.partitionBy("year").parquet(f"{self.root}/intake=batch-{uuid.uuid4().hex}")
