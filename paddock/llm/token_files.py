"""Token ids in compact files, read back without the tokenizer.

Documents are stored in ascending ``doc_id`` order.  A chunk is one row of a Parquet
table and holds whole documents.  Its ids are cut into blocks of fixed size; each
block's 32-bit ids are transposed into four byte planes, each compressed with
Zstandard, so that the nearly constant high bytes take no room.  An index table
beside the chunks tells which documents and which stretch of the id stream each
chunk holds.

    <path>/chunks   shard, chunk, documents, lengths, planes
    <path>/index    shard, chunk, first_doc, last_doc, n_docs, n_ids, start
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.pieces import KNOWN_CHUNKS, PLAIN_WORD, Splitter, chunks
from paddock.llm.wordhash import slices

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
NO_ID = -1 << 63     # stands for a null document id
CHUNKS = ("shard int, chunk int, first_doc long, last_doc long, n_docs int, n_ids long, "
          "documents binary, lengths binary, planes array<binary>")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of each block of ids, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    return [pack(np.ascontiguousarray(plane)) for b in blocks for plane in b.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    bytes_ = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(bytes_[i:i + 4], axis=1).ravel().view("<u4") for i in range(0, len(bytes_), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class Recent(dict):
    """Results by key, computed when missing; when full, keys not asked for since it last was are forgotten."""

    def __init__(self, make: Callable, limit: int = KNOWN_CHUNKS):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> Recent:
    """The ids of any blank-separated chunk, as bytes.  A worker keeps what it knows for its next tasks."""
    from tokenizers import Tokenizer

    splitter, tokenizer = Splitter(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    tokenize, plain = tokenizer.model.tokenize, PLAIN_WORD.fullmatch
    stored = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def encoded(piece: str | int) -> bytes:
        return stored[piece] if isinstance(piece, int) else b"".join([stored[t.id] for t in tokenize(piece)])

    by_piece = Recent(encoded)

    def chunk_bytes(chunk: str) -> bytes:
        found = plain(chunk)     # most chunks, which are worth a shorter way
        if found and found[1].isascii():
            word, marks = found.groups()
            return by_piece[word.lower()] + by_piece[marks] if marks else by_piece[word.lower()]
        return b"".join([by_piece[p] for p in splitter.pieces(chunk)])

    return Recent(chunk_bytes)


def _store(source, end_id: int):
    def run(batches):
        known = chunk_encoder(source.value)
        end = np.array([end_id], "<u4").tobytes()
        shard, chunk = TaskContext.get().partitionId(), 0
        docs, texts = [], []

        def row():
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.record_batch({
                "shard": pa.array([shard], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                "first_doc": pa.array([docs[0]], pa.int64()), "last_doc": pa.array([docs[-1]], pa.int64()),
                "n_docs": pa.array([len(docs)], pa.int32()), "n_ids": pa.array([len(ids)], pa.int64()),
                "documents": [np.array([NO_ID if d is None else d for d in docs], "<i8").tobytes()],
                "lengths": [np.array([len(t) // 4 for t in texts], "<i8").tobytes()],
                "planes": pa.array([to_planes(ids)], pa.list_(pa.binary()))})

        held = 0
        for whole in batches:
            for batch in slices(whole, "text"):
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    docs.append(doc)
                    texts.append(b"".join([known[c] for c in chunks(text or "")]) + end)
                    held += len(texts[-1]) // 4
                    if held >= CHUNK_IDS:
                        yield row()
                        docs, texts, held, chunk = [], [], 0, chunk + 1
        if docs:
            yield row()
    return run


def write_token_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and store the ids under ``path``, which must not exist.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows without an
    id come first.
    ``end_id`` follows each document's ids; a null, empty or blank text has that id
    only.  The ``tokenizers`` library's model encodes the pieces of the texts.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_store(source, end_id), CHUNKS).write.parquet(f"{path}/chunks")
    index = docs.sparkSession.read.schema(CHUNKS).parquet(f"{path}/chunks").drop("documents", "lengths", "planes")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = (index.groupBy("shard").agg(F.sum("n_ids").alias("held"))
              .select("shard", F.coalesce(F.sum("held").over(before.orderBy("shard")), F.lit(0)).alias("base")))
    inside = F.coalesce(F.sum("n_ids").over(before.partitionBy("shard").orderBy("chunk")), F.lit(0))
    (index.withColumn("inside", inside).join(shards, "shard")
     .withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside")
     .write.parquet(f"{path}/index"))


def _load(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"])
            lengths = np.frombuffer(row["lengths"], "<i8")
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int64)
            stored = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            documents = np.frombuffer(row["documents"], "<i8")
            yield pa.record_batch({"doc_id": pa.array(documents, mask=documents == NO_ID), "start": row["start"] + ends - lengths,
                                   "n_tokens": lengths, "ids": stored.cast(pa.binary())})


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are unsigned
    32-bit integers, lowest byte first.
    """
    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", "start")
    stored = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").select("shard", "chunk", "documents", "lengths", "planes")
    return stored.join(index, ["shard", "chunk"]).mapInArrow(_load, "doc_id long, start long, n_tokens long, ids binary")
