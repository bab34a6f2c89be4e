"""Near-duplicate vectors by p-stable hashing.

Each unit vector is projected on Gaussian directions, shifted and cut into cells
of fixed width; several cell numbers together name its bucket in one of several
tables.  Vectors that share a bucket are compared by exact cosine.  The cells of a
bucket grow with the logarithm of the number of vectors, so that each vector meets
about as many unlike ones in a large table as in a small one, and the tables grow
with them, so that two vectors at the threshold share no bucket with probability
0.0003 at every size.  At a cosine of 0.98 that makes 8 cells in 16 tables for
5,000 vectors, 15 in 40 for a million and 23 in 104 for a billion.

Only buckets with two or more vectors are filled with vectors.  A large bucket is
cut into parts, and every two parts meet in a task of their own; a task returns
link counts and just enough links to join what belongs together, never all pairs.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected
from paddock.llm.tables import grouped, keep
from paddock.llm.vectors import matrix, projections, usable

MISSED = 0.0003
UNLIKE = 50     # vectors at right angles that a vector meets in all tables
CELL_WIDTH = 1.5
PART_ROWS = 2048
SEED = 71


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def same_cell(cosine: float) -> float:
    """How likely two unit vectors fall into the same cell of a projection."""
    away = math.sqrt(max(2 - 2 * cosine, 1e-12)) / CELL_WIDTH
    return math.erf(1 / (away * math.sqrt(2))) - away * math.sqrt(2 / math.pi) * (1 - math.exp(-1 / (2 * away * away)))


def hashing(vectors: int, threshold: float) -> tuple[int, int]:
    """The tables, and the cells that name a bucket, for so many vectors."""
    for cells in itertools.count(1):
        tables = math.ceil(math.log(MISSED) / math.log1p(-same_cell(threshold) ** cells))
        if tables * vectors * same_cell(0) ** cells <= UNLIKE or same_cell(threshold) <= same_cell(0):
            return tables, cells


def _buckets(unit: np.ndarray, tables: int, cells: int) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    shift = np.random.Generator(np.random.PCG64(SEED)).uniform(0, CELL_WIDTH, tables * cells)
    found = np.floor((unit @ projections(SEED, unit.shape[1], tables * cells) + shift) / CELL_WIDTH).astype(np.int64)
    odd = np.random.Generator(np.random.PCG64(SEED + 1)).integers(1, 1 << 62, cells) * 2 + 1
    return (found.reshape(-1, tables, cells) * odd).sum(axis=2)


def _keys(tables: int, cells: int):
    def work(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                found = _buckets(_unit(part.column("vector")), tables, cells)
                repeat = lambda name: np.repeat(part.column(name).to_numpy(), tables)
                yield pa.record_batch({"first": repeat("first"), "label": repeat("label"), "length": repeat("length"),
                                       "slot": np.tile(np.arange(tables), part.num_rows), "bucket": found.ravel()})
    return work


def _compare(threshold: float, tables: int, cells: int):
    def work(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        slot = table.column("slot")[0].as_py()
        part = table.column("part").to_numpy()
        first = table.column("first").to_numpy()
        copies = table.column("copies").to_numpy()
        unit = _unit(table.column("vector"))
        earlier = _buckets(unit, tables, cells)[:, :slot]
        one = np.flatnonzero(part == part.min())
        two = np.flatnonzero(part != part.min())
        across = two if len(two) else one
        linked = unit[one] @ unit[across].T >= threshold
        if not len(two):
            np.fill_diagonal(linked, False)
        fresh = linked.copy()
        for k in range(slot):
            fresh &= earlier[one, k][:, None] != earlier[across, k][None]
        links = np.zeros(len(first), np.int64)
        links[one] += fresh @ copies[across]
        if len(two):
            links[two] += fresh.T @ copies[one]
        root = np.argsort(np.argsort(first))
        by_rank = np.sort(first)
        while True:
            before = root.copy()
            root[one] = np.minimum(root[one], np.where(linked, root[across][None], len(root)).min(axis=1))
            root[across] = np.minimum(root[across], np.where(linked, root[one][:, None], len(root)).min(axis=0))
            if (before == root).all():
                break
        joined = (links > 0) | (by_rank[root] != first)
        return pa.record_batch({"a": first[joined], "b": by_rank[root[joined]], "links": links[joined]})
    return work


def embedding_near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``; other
    columns are ignored.  A vector that is null, empty, zero or holds null or
    non-finite components links with nothing, and so does one without a label
    or id.  Vectors of different length never link.  Returns ``vec_id, n_links,
    component_id, kept``: the vectors linked directly, the smallest ``vec_id``
    reachable by links, and whether that is the vector itself.  Equal vectors are
    compared once and counted in full.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").alias("vector"))
    able = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = (rows.withColumn("same", F.when(able, F.xxhash64("label", "vector")))
            .withColumn("again", F.when(able, F.hash("vector", "label"))))
    distinct = keep(rows.where("same is not null").groupBy("same", "again")
                    .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"),
                         F.first("label").alias("label"), F.first("vector").alias("vector"))
                    .withColumn("length", F.size("vector")))
    shape = hashing(distinct.count(), threshold)
    keys = keep(distinct.select("first", "label", "length", "vector")
                .mapInArrow(_keys(*shape), "first long, label long, length int, slot long, bucket long"))
    place = ["label", "length", "slot", "bucket"]
    shared = keys.groupBy(*place).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / PART_ROWS)
    placed = (keys.join(shared, place).withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("first"), "parts")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("first", "slot", "part", F.xxhash64(*place, F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    links = keep(grouped(met.join(distinct.select("first", "copies", "vector"), "first"), "task", _compare(threshold, *shape),
                         "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    roots = connected(links).withColumnRenamed("node", "first")
    classes = (distinct.select("same", "again", "first", "copies").join(counts, "first", "left").join(roots, "first", "left")
               .select("same", "again", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "first").alias("root")))
    component = F.coalesce("root", "vec_id")
    return (rows.select("vec_id", "same", "again").join(classes, ["same", "again"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
