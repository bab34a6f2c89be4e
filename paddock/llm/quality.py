"""Document quality by supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three and of four bytes
has a learned vector, found by hash.  A document is the average of its vectors, and a softmax layer over that
average gives the probability of each label.  Both are trained by stochastic
gradient descent on a bounded sample of labelled documents.

For scoring, the layer is applied to the vectors first: the layer is linear, so the
average of the results equals the result of the average, and a document costs one
number per word and byte run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordhash import mix, slices, string_bytes, word_hashes

BUCKET_BITS = 17
RUNS = (3, 4)
DIMENSIONS = 16
EPOCHS = 4
RATE = 0.5
SAMPLE_ROWS = 4000          # labelled documents learned from, at most
SAMPLE_CHARACTERS = 40_000  # longer documents are scored but not learned from
SEED = 5


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features: the bucket of each and the features per row."""
    words, counts = word_hashes(column, fold_case=False)
    # A pair's hash is the difference of its words', so that all immediate repeats share one vector.
    last = np.zeros(len(words), bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    pairs = mix(words[:-1] ^ words[1:])[~last[:-1]]
    bucket = lambda hashes, kind: (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (kind << BUCKET_BITS)
    out = [(bucket(words, 0), counts), (bucket(pairs, 1), np.maximum(counts - 1, 0))]
    data, offsets = string_bytes(column)
    sizes = np.diff(offsets)
    for kind, width in enumerate(RUNS, 2):
        code = np.zeros(max(len(data) - width + 1, 0), np.uint32)
        for k in range(width):
            code |= data[k:k + len(code)].astype(np.uint32) << np.uint32(8 * k)
        inside = np.ones(len(data), bool)
        for k in range(1, width):
            ends = offsets[1:] - k
            inside[ends[(ends >= offsets[:-1])]] = False
        buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        out.append((buckets[inside[:len(code)]].astype(np.int64) + (kind << BUCKET_BITS), np.maximum(sizes - width + 1, 0)))
    return out


@dataclass
class QualityModel:
    """The weight of each feature for label 1 against label 0, and the same for no feature."""
    margins: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        total, number = np.zeros(len(column)), np.zeros(len(column))
        for buckets, counts in _features(column):
            sums = np.concatenate([[0.0], np.cumsum(self.margins[buckets], dtype=np.float64)])
            ends = np.cumsum(counts)
            total += sums[ends] - sums[ends - counts]
            number += counts
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -60, 60)))


def train(texts: list[str | None], labels: list[int]) -> QualityModel:
    """Learn the vectors and the softmax layer from labelled texts."""
    random = np.random.Generator(np.random.PCG64(SEED))
    buckets = (len(RUNS) + 2) << BUCKET_BITS
    vectors = random.uniform(-1, 1, (buckets, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    examples = []
    for text, label in zip(texts, labels):
        found, times = np.unique(np.concatenate([b for b, _ in _features(pa.array([text], pa.string()))]), return_counts=True)
        examples.append((found.astype(np.int32), (times / max(times.sum(), 1)).astype(np.float32), label))
    steps, step = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            found, share, label = examples[i]
            rate = RATE * (1 - step / steps)
            step += 1
            rows = vectors[found]
            average = share @ rows
            odds = layer @ average + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ layer
            layer -= rate * np.outer(error, average)
            bias -= rate * 0.1 * error
            vectors[found] = rows - (rate * len(found) ** 0.5) * share[:, None] * back
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def training_sample(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """At most ``SAMPLE_ROWS`` documents labelled 0 or 1, chosen by a hash of ``doc_id``."""
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    if learn is not None:
        chosen = chosen.where(learn)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.length("text") <= SAMPLE_CHARACTERS).select(F.col("doc_id").cast("long"), "text", "quality"))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> QualityModel:
    """Train on documents whose label ``quality`` is 0 or 1.

    ``docs`` needs ``doc_id, text``, ``labels`` needs ``doc_id, quality``; ``learn``
    is a condition on ``doc_id`` that keeps rows for testing.  The sample is that of
    :func:`training_sample`.  Without any row, every text scores 0.5.
    """
    def learn_all(batches):
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("quality", pa.int32())]))
        order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
        texts, marks = table.column("text").to_pylist(), table.column("quality").to_pylist()
        model = train([texts[i] for i in order], [marks[i] for i in order])
        yield pa.record_batch({"margins": [model.margins.astype("<f4").tobytes()], "bias": [model.bias]})

    # The sample is bounded, so one task can learn from it; the caller gets the weights only.
    learned = training_sample(docs, labels, learn).repartition(1).mapInArrow(learn_all, "margins binary, bias double").first()
    if learned is None:
        return QualityModel(np.zeros((len(RUNS) + 2) << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(learned["margins"], "<f4"), learned["bias"])


def score_quality(docs: DataFrame, model: QualityModel, *keep_columns: str) -> DataFrame:
    """Add ``score``, the probability of label 1, from each whole text alone.

    Returns ``doc_id``, the columns named in ``keep_columns`` and ``score``.  A null
    or empty text has no features and gets the score that the layer gives to none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = list(dict.fromkeys(["doc_id", *keep_columns]))
    frame = docs.select(*columns, *([] if "text" in columns else ["text"]))

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                scores = shared.value.scores(batch.column("text"))
                yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(scores)], [*columns, "score"])

    schema = ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in columns)
    return frame.mapInArrow(run, f"{schema}, score double")
