"""Language of documents by a linear-chain conditional random field over words.

Each word gets a weight per language from its affixes, its letter runs and the word
itself; learned transition weights say how readily a text switches from one language
to another between two words.  Forward-backward gives each word's probabilities, so a
text that mixes languages is labelled word by word.  A document's language is the one
with the largest mean probability over its words.

Long texts are cut into segments that are run side by side: a first pass computes what
each segment does to any incoming state, the segments are then chained, and a second
pass starts each from its exact state.  The result equals one pass over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.wordhash import slices, span_hashes, string_bytes, word_spans

BUCKET_BITS = 18
SEGMENT_WORDS = 1024
SAMPLE_ROWS = 300            # documents learned from for each language, at most
SAMPLE_CHARACTERS = 1500     # taken from a random place in each of them
STRETCH_WORDS = 24           # words from one document before a training text switches
EPOCHS = 4
RATE = 0.3
SEED = 11

# Letters are a to z, A to Z and every byte of a non-ASCII character.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each word, word after word, and where each word's begin.

    Runs of three and four bytes over the word with a mark at both ends, so that the
    outer ones are its affixes, and the whole word.
    """
    lengths = ends - starts + 2
    offsets = np.cumsum(lengths) - lengths
    marked = np.zeros(int(lengths.sum()) + 4, np.uint32)
    place = np.arange(len(marked) - 4) - np.repeat(offsets, lengths)
    letters = (place > 0) & (place < np.repeat(lengths - 1, lengths))
    marked[:-4][letters] = _LOWER[data[(np.repeat(starts, lengths) + place - 1)[letters]]]
    left = np.repeat(lengths, lengths) - place
    three = marked[:-4] | marked[1:-3] << np.uint32(8) | marked[2:-2] << np.uint32(16)
    four = three | marked[3:-1] << np.uint32(24)
    spread = lambda code, odd: (code * np.uint32(odd)) >> np.uint32(32 - BUCKET_BITS)
    table = np.stack([spread(three + np.uint32(1), 2654435761), spread(four, 2246822519),
                      np.repeat((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), lengths)], axis=1)
    used = np.stack([left >= 3, left >= 4, place == 0], axis=1)
    return table[used], np.concatenate([[0], np.cumsum(used.sum(axis=1))])[offsets]


def _segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows of words into segments: first word, words, and whether it begins a row."""
    pieces = -(-counts // SEGMENT_WORDS)
    row = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (np.cumsum(counts) - counts)[row] + number * SEGMENT_WORDS
    return first, np.minimum(counts[row] - number * SEGMENT_WORDS, SEGMENT_WORDS), number == 0


def forward_backward(emission: np.ndarray, transition: np.ndarray, counts: np.ndarray):
    """Probability of each label for each word, and the expected label changes.

    ``emission`` (words by labels) and ``transition`` hold positive factors; before
    the first word of a row every label is equally likely.
    """
    labels = len(transition)
    first, size, begins = _segments(counts)
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    # What each segment of a row with several of them does to the state that enters it.
    chained = ~begins | np.append(~begins[1:], False)
    many = chained[order]
    effect = np.broadcast_to(np.eye(labels), (len(size), labels, labels)).copy()
    part, at = effect[order][many], first[many]
    for t in range(size[many][0] if many.any() else 0):
        n = np.searchsorted(-size[many], -t, side="left")
        step = (part[:n].reshape(-1, labels) @ transition).reshape(n, labels, labels) * emission[at[:n] + t][:, None]
        part[:n] = step / step.max(axis=(1, 2), keepdims=True)
    effect[order[many]] = part
    into, out = np.ones((len(size), labels)), np.ones((len(size), labels))
    for i in np.flatnonzero(~begins):
        state = into[i - 1] @ effect[i - 1]
        into[i] = state / state.sum()
    for i in np.flatnonzero(~begins)[::-1]:
        state = effect[i] @ out[i]
        out[i - 1] = state / state.sum()
    one = np.ones((labels, 1))
    ahead, behind, before = np.empty_like(emission), np.empty_like(emission), np.empty_like(emission)
    state = into[order]
    for t, n in enumerate(active):
        before[first[:n] + t] = state[:n]
        step = (state[:n] @ transition) * emission[first[:n] + t]
        state[:n] = step / (step @ one)
        ahead[first[:n] + t] = state[:n]
    state = out[order]
    for t, n in reversed(list(enumerate(active))):
        behind[first[:n] + t] = state[:n]
        step = (state[:n] * emission[first[:n] + t]) @ transition.T
        state[:n] = step / (step @ one)
    chance = ahead * behind
    chance /= chance @ one
    return chance, before, emission * behind


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def word_chances(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of every word of a column, and the words per row."""
        data, offsets = string_bytes(column)
        starts, ends, counts = word_spans(data, offsets, _BETWEEN)
        hashes = span_hashes(data, starts, ends)
        _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
        if not len(one) or not self.languages:
            return np.zeros((len(starts), len(self.languages))), counts
        features, begin = word_features(data, starts[one], ends[one], hashes[one])
        sums = np.add.reduceat(self.weights[features], begin, axis=0)
        emission = np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -30))[same]
        return forward_backward(emission, np.exp(self.transition), counts)[0], counts


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit the field by gradient steps on texts that switch between the given ones.

    Stretches of documents in random order make up the training texts, so that the
    transitions are learned from real changes of language.
    """
    random = np.random.Generator(np.random.PCG64(SEED))
    names = sorted(set(languages))
    data, offsets = string_bytes(pa.array(texts, pa.string()))
    starts, ends, counts = word_spans(data, offsets, _BETWEEN)
    gold = np.repeat([names.index(x) for x in languages], counts).astype(np.int64)
    weights, transition = np.zeros((1 << BUCKET_BITS, len(names))), np.zeros((len(names), len(names)))
    seen, moved = np.full(weights.shape, 1e-2), np.full(transition.shape, 1e-2)
    first = np.cumsum(counts) - counts
    stretches = [np.arange(f + i, f + min(i + STRETCH_WORDS, c)) for f, c in zip(first, counts) for i in range(0, c, STRETCH_WORDS)]
    hashes = span_hashes(data, starts, ends)
    for _ in range(EPOCHS if len(names) > 1 else 0):
        mixed = random.permutation(len(stretches))
        for part in np.array_split(mixed, max(1, len(mixed) // 256)):
            words = np.concatenate([stretches[i] for i in part])
            rows = np.array([sum(len(stretches[i]) for i in row) for row in np.array_split(part, max(1, len(part) // 8))])
            features, begin = word_features(data, starts[words], ends[words], hashes[words])
            sums = np.add.reduceat(weights[features], begin, axis=0)
            emission = np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -30))
            factor = np.exp(transition)
            chance, before, after = forward_backward(emission, factor, rows)
            error = -chance
            error[np.arange(len(words)), gold[words]] += 1
            used, at = np.unique(features, return_inverse=True)
            each = np.repeat(np.arange(len(words)), np.diff(np.append(begin, len(features))))
            step = np.stack([np.bincount(at, error[each, k], len(used)) for k in range(len(names))], axis=1)
            seen[used] += step ** 2
            weights[used] += RATE * step / np.sqrt(seen[used])
            pairs = before[:, :, None] * factor * after[:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            inner = np.ones(len(words), bool)
            inner[np.cumsum(rows) - rows] = False
            later = np.flatnonzero(inner)
            step = np.zeros_like(transition)
            np.add.at(step, (gold[words[later - 1]], gold[words[later]]), 1)
            step -= pairs[later].sum(axis=0)
            moved += step ** 2
            transition = transition + RATE * step / np.sqrt(moved)
    return LanguageModel(names, weights.astype(np.float32), transition)


def fit_language(docs: DataFrame, learn: Column | None = None) -> LanguageModel:
    """Train on ``text`` and ``lang`` of documents; ``learn`` keeps rows for testing.

    At most ``SAMPLE_ROWS`` documents of each language are used, chosen by a hash of
    ``doc_id``, and a stretch of ``SAMPLE_CHARACTERS`` from each.  Their ids, so few for
    any number of documents, go to all tasks, and no other text is moved.
    """
    able = docs.select("doc_id", "lang", F.length("text").alias("size")).where("lang is not null and size > 0")
    if learn is not None:
        able = able.where(learn)
    chosen = (able.withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("turn") <= SAMPLE_ROWS).select("doc_id"))
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("doc_id", "lang", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("text")).toPandas()
            .sort_values(["doc_id", "text"]))
    return train(rows.text.tolist(), rows.lang.tolist())


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``score`` is
    the mean probability over the words.  A text that is null or has no letter gets
    ``und`` and a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = np.array([*shared.value.languages, "und"], object)
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                chances, counts = shared.value.word_chances(batch.column("text"))
                sums = np.concatenate([np.zeros((1, len(names) - 1)), np.cumsum(chances, axis=0)])
                ends = np.cumsum(counts)
                mean = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]
                lettered = np.array([_has_letter(t) for t in batch.column("text").to_pylist()]) & (counts > 0)
                if len(names) == 1:
                    lettered[:] = False
                best = np.where(lettered, mean.argmax(axis=1) if len(names) > 1 else 0, len(names) - 1)
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                                       "score": np.where(lettered, np.clip(mean.max(axis=1, initial=0), 0, 1), 0.0)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
