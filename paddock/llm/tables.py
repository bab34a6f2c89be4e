"""Reading the corpus tables, keeping interim tables, and streaming groups."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from paddock.session import checkpoint_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a table to the folder all executors share and read it back.

    Later steps then start from the files, also after an executor is lost.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, from batches sorted by that key."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key)
        encoded = pc.run_end_encode(keys)
        start = 0
        for value, end in zip(encoded.values.to_pylist(), encoded.run_ends.to_pylist()):
            if held and value != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            current, start = value, end
    if held:
        yield pa.Table.from_batches(held)


def grouped(frame: DataFrame, key: str, work: Callable[[pa.Table], pa.RecordBatch | None],
            schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each key; many small groups share a task."""
    def run(batches):
        for table in runs_of(batches, key):
            out = work(table)
            if out is not None and out.num_rows:
                yield out

    return frame.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
