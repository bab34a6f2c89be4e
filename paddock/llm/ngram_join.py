"""Similarity join of documents on their sets of word n-grams.

Documents and n-grams form a sparse 0/1 matrix; its product with its own
transpose holds the overlap of every two documents.  Only the blocks of that
product that can hold a similar pair are computed:

1. Every n-gram falls into one slot of a fixed-size table of corpus counts.
   Ordered from rare to common, two similar documents must share one of the
   first ``n - ceil(t * n) + 1`` n-grams of each (a bound from the sizes), so
   only those columns are shuffled.
2. Of documents that meet in such a column, those whose sets differ too much are told
   apart by a small bit map: each n-gram flips one bit, so two maps differ in no more
   bits than the sets differ in n-grams, and similar sets differ in few (again a bound
   from the sizes).  What is left forms families.  A family's rows are cut into blocks
   by size, and blocks whose sizes differ too much never meet.
3. Each pair of blocks is multiplied over slices of their n-grams, accumulating
   overlap counts; pairs below the bound from their sizes are discarded.

Documents with equal sets take part once, so copies are never paired.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import connected
from paddock.llm.tables import grouped, keep
from paddock.llm.wordhash import distinct_runs, shingle_hashes, slices, word_hashes

COUNT_BITS = 20      # slots of the corpus count table; only the order of columns depends on it
SLOT_BITS = 12       # slots that travel together
BLOCK_WEIGHT = 2_000_000   # n-grams in a row block, plus ROW_WEIGHT for each row
ROW_WEIGHT = 1000
COLUMN_SLICE = 2048
LIST_ROWS = 2048     # documents of one column compared in a task; longer lists are cut
LEAST_BITS = 256


def _sets(batch: pa.RecordBatch | pa.Table, width: int) -> list[np.ndarray]:
    return distinct_runs(*shingle_hashes(*word_hashes(batch.column("text")), width))


def _identity(grams: np.ndarray) -> int:
    """One number for a set: equal sets, equal numbers."""
    with np.errstate(over="ignore"):
        return int(np.sum(grams * (grams | np.uint64(1)), dtype=np.uint64).astype(np.int64))


def _bit_map(grams: np.ndarray) -> bytes:
    """At least one bit for each n-gram, flipped by every n-gram that falls on it."""
    bits = max(LEAST_BITS, 1 << (len(grams) - 1).bit_length()) if len(grams) else LEAST_BITS
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _measure(width: int):
    """Per document its set's size, identity and bit map; per task the n-gram counts by slot."""
    def run(batches):
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = _sets(batch, width)
                if sets:
                    counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64),
                                          minlength=len(counts))
                yield pa.record_batch({
                    "kind": pa.array(["set"] * len(sets)),
                    "id": batch.column("doc_id").cast(pa.int64()),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array([_identity(s) for s in sets], pa.int64()),
                    "data": pa.array([_bit_map(s) for s in sets], pa.binary())})
        parts = counts.reshape(-1, 1 << SLOT_BITS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.record_batch({
            "kind": pa.array(["count"] * len(used)), "id": pa.array(used, pa.int64()),
            "size": pa.nulls(len(used), pa.int64()), "same": pa.nulls(len(used), pa.int64()),
            "data": pa.array([parts[i].tobytes() for i in used], pa.binary())})
    return run


def _add_up(table: pa.Table) -> pa.RecordBatch:
    total = sum(np.frombuffer(x, np.int64) for x in table.column("data").to_pylist())
    return pa.record_batch({"id": table.column("id").combine_chunks()[:1], "data": pa.array([total.tobytes()], pa.binary())})


def _rare_columns(width: int, percent: int, counts):
    """Each set's first columns from rare to common, as many as the size bound asks for."""
    def run(batches):
        common = counts.value
        for whole in batches:
            for batch in slices(whole, "text"):
                columns, same = [], []
                for grams in _sets(batch, width):
                    if not len(grams):
                        continue
                    first = len(grams) - -(-percent * len(grams) // 100) + 1
                    order = np.lexsort((grams, common[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]))
                    columns.append(grams[order[:first]].view(np.int64))
                    same.append(np.full(first, _identity(grams), np.int64))
                if columns:
                    yield pa.record_batch({"gram": np.concatenate(columns), "same": np.concatenate(same)})
    return run


def _maybe_similar(percent: int):
    """Join the documents of a column whose bit maps allow them to be similar."""
    def work(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        part = table.column("part").to_numpy()
        same, size = table.column("same").to_numpy(), table.column("size").to_numpy()
        maps = table.column("data").to_pylist()
        length = np.array([len(m) for m in maps])
        across = part.min() != part.max()
        by_rank = np.sort(same)
        links = []
        for short in np.unique(length):
            root = np.searchsorted(by_rank, same)
            here, longer = np.flatnonzero(length == short), np.flatnonzero(length == 2 * short)
            rows = np.stack([np.frombuffer(maps[i], np.uint64) for i in here])
            facing, others = np.concatenate([here, longer]), rows
            if len(longer):     # a map folds to half its bits
                folded = np.stack([np.frombuffer(maps[i], np.uint64) for i in longer]).reshape(len(longer), 2, -1)
                others = np.concatenate([rows, folded[:, 0] ^ folded[:, 1]])
            near = np.empty((len(here), len(facing)), bool)
            step = max(1, (1 << 21) // others.size)
            for low in range(0, len(here), step):
                apart = np.bitwise_count(rows[low:low + step, None] ^ others[None]).sum(axis=2, dtype=np.int64)
                near[low:low + step] = apart * (100 + percent) <= (size[here[low:low + step], None] + size[facing]) * (100 - percent)
            if across:
                near &= part[here][:, None] != part[facing]
            while True:
                before = root.copy()
                root[here] = np.minimum(root[here], np.where(near, root[facing], len(root)).min(axis=1))
                root[facing] = np.minimum(root[facing], np.where(near, root[here][:, None], len(root)).min(axis=0))
                if (before == root).all():
                    break
            joined = by_rank[root] != same
            links.append((same[joined], by_rank[root[joined]]))
        a, b = map(np.concatenate, zip(*links))
        return pa.record_batch({"a": a, "b": b})
    return work


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Overlap counts of two row blocks (of one with itself), column slice by column slice."""
    rows = left + (right or [])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    _, column, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    n = len(left)
    total = np.zeros((n, len(right) if right else n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_SLICE):
        a, b = np.searchsorted(column, (low, low + COLUMN_SLICE))
        part = np.zeros((len(rows), min(COLUMN_SLICE, int(column[-1]) + 1 - low)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part[:n] @ (part[n:] if right else part).T
    return total.astype(np.int64)


def _product(width: int, percent: int):
    """Multiply the blocks of one product and return links that join all similar rows.

    Texts travel rather than sets, which are several times their size.
    """
    def work(table: pa.Table) -> pa.RecordBatch | None:
        if table.num_rows < 2:
            return None
        same = table.column("same").to_numpy()
        blocks = table.column("block").to_numpy()
        grams = _sets(table, width)
        size = np.array([len(g) for g in grams])
        one = np.flatnonzero(blocks == blocks.min())
        two = np.flatnonzero(blocks != blocks.min())
        overlap = _overlaps([grams[i] for i in one], [grams[i] for i in two] or None)
        across = two if len(two) else one
        similar = 100 * overlap >= percent * (size[one][:, None] + size[across][None] - overlap)
        root = np.arange(len(same))
        top = len(same)
        while True:
            before = root.copy()
            root[one] = np.minimum(root[one], np.where(similar, root[across][None], top).min(axis=1))
            root[across] = np.minimum(root[across], np.where(similar, root[one][:, None], top).min(axis=0))
            if (before == root).all():
                break
        joined = root != np.arange(len(same))
        return pa.record_batch({"a": same[joined], "b": same[root[joined]]})
    return work


def ngram_jaccard_join(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are separated by ASCII blanks, with A to Z lower-cased.  A text of
    fewer than ``width`` words is one n-gram; a null or blank text has none and
    links with nothing.  Returns ``doc_id, n_shingles, component_id``: the size
    of the set and the smallest ``doc_id`` reachable by links.  An empty table
    gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    measured = keep(docs.mapInArrow(_measure(width), "kind string, id long, size long, same long, data binary"), "kind")
    sets = measured.where("kind = 'set'").select(F.col("id").alias("doc_id"), "size", "same")
    first = keep(measured.where("kind = 'set'").groupBy("same")
                 .agg(F.min("id").alias("doc_id"), F.first("size").alias("size"), F.first("data").alias("data")))
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for row in grouped(measured.where("kind = 'count'").select("id", "data"), "id", _add_up, "id long, data binary").collect():
        counts[row.id << SLOT_BITS:(row.id + 1) << SLOT_BITS] = np.frombuffer(row.data, np.int64)

    columns = docs.mapInArrow(_rare_columns(width, percent, spark.sparkContext.broadcast(counts)), "gram long, same long")
    families = connected(_meetings(columns, first, percent)).withColumnRenamed("node", "same")

    size_class = F.floor(F.log(F.col("size").cast("double")) / -math.log(percent / 100 - 0.01)).cast("long")
    rows = keep(first.drop("data").join(families, "same").withColumn("level", size_class))
    weight = F.sum(F.col("size") + ROW_WEIGHT)
    levels = rows.groupBy("root", "level").agg(weight.alias("weight"))
    whole = rows.groupBy("root").agg(weight.alias("total"))
    cut = (levels.join(whole, "root")
           .select("root", "level", (F.col("total") <= BLOCK_WEIGHT).alias("small"),
                   F.ceil(F.col("weight") / BLOCK_WEIGHT).alias("parts")))
    rows = (rows.join(cut, ["root", "level"])
            .withColumn("level", F.when(F.col("small"), F.lit(0)).otherwise(F.col("level")))
            .withColumn("part", F.when(F.col("small"), F.lit(0)).otherwise(F.pmod(F.xxhash64("same"), "parts")))
            .withColumn("block", F.xxhash64("root", "level", "part")))
    blocks = rows.select("root", "level", "block").distinct()
    others = blocks.select("root", F.col("level").alias("level_2"), F.col("block").alias("block_2"))
    near = (blocks.join(others, "root").where("abs(level - level_2) <= 1 and block <= block_2")
            .withColumn("product", F.xxhash64("block", "block_2")))
    products = (near.select("product", F.explode(F.array_distinct(F.array("block", "block_2"))).alias("block"))
                .groupBy("block").agg(F.collect_list("product").alias("products")))
    filled = (docs.join(rows.join(products, "block").select("doc_id", "same", "block", "products"), "doc_id")
              .select("same", "block", "text", F.explode("products").alias("product")))
    links = grouped(filled, "product", _product(width, percent), "a long, b long")
    return _classes(sets, connected(links))


def _meetings(columns: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a column and may be similar."""
    everyone = Window.partitionBy("gram")
    shared = keep(columns.withColumn("low", F.min("same").over(everyone)).withColumn("high", F.max("same").over(everyone))
                  .where("low != high").select("gram", "same").distinct())
    # Near copies share many columns; equal lists of documents are compared once.
    lists = shared.groupBy("gram").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("same")).alias("one"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "same")).alias("two"))
    lists = lists.groupBy("members", "one", "two").agg(F.min("gram").alias("gram"))
    parts = F.ceil(F.col("members") / LIST_ROWS)
    placed = (shared.join(lists.select("gram", parts.alias("parts")), "gram")
              .withColumn("part", F.pmod(F.xxhash64("same"), "parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    placed = placed.select("same", "part", F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    return grouped(placed.join(first.select("same", "size", "data"), "same"), "task", _maybe_similar(percent), "a long, b long")


def _classes(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Each document with the smallest document of its class."""
    placed = (sets.join(roots.withColumnRenamed("node", "same"), "same", "left")
              .withColumn("root", F.coalesce("root", "same")))
    smallest = placed.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "root", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
