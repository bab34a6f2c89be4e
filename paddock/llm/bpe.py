"""BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a prefix of a word ends with one certain token, and what stands
before that token is the encoding of a shorter prefix.  An automaton reports every
vocabulary token that ends at a position, longest first; the right one is the
token that stays apart from the last token of the prefix before it.  The tokens
stored for all prefixes are back-pointers from which the ids are read.  The work is
linear in the length of a word.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.pieces import Remembered, Splitter, chunks
from paddock.llm.wordhash import slices

WORD_END = "</w>"
_END = "\n"     # stands for the word end; never a byte letter
KNOWN_PAIRS = 250_000


class PrefixEncoder:
    """Encodes pieces with the merges of a BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        ids = model["vocab"]
        self.texts = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.joined: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        whole = set(ids.values())
        for order, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, made = ids[left], ids[right], ids[left + right]
            self.joined[a, b] = order
            self.parts.setdefault(made, (order, a, b))
        for made, (order, a, b) in self.parts.items():
            if a not in whole or b not in whole or not self.apart((a, b), order):
                whole.discard(made)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i in whole:
                symbols = token[:-len(WORD_END)] + _END if token.endswith(WORD_END) else token
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.stays_apart = Remembered(self.apart, KNOWN_PAIRS)

    def apart(self, pair: tuple[int, int], before: int = 1 << 60) -> bool:
        """Whether no merge earlier than ``before`` crosses the border between two tokens.

        Takes the two tokens apart again, latest merge first, and looks whether what
        then meets at the border would have been merged earlier.
        """
        a, b = pair
        while True:
            order = self.joined.get((a, b))
            if order is not None and order < before:
                return False
            left, right = self.parts.get(a), self.parts.get(b)
            if left and (not right or left[0] > right[0]):
                before, a = min(before, left[0]), left[2]
            elif right:
                before, b = min(before, right[0] + 1), right[1]
            else:
                return True

    def encode(self, piece: str) -> list[int]:
        """The ids of one piece, given in byte letters."""
        piece += _END
        last: list[tuple[int, int] | None] = [None] * len(piece)
        stays_apart = self.stays_apart
        for end, (token, length) in self.automaton.iter(piece):
            if last[end] is None:
                start = end - length
                if start < 0 or (last[start] is not None and stays_apart[last[start][0], token]):
                    last[end] = (token, length)
        out, at = [], len(piece) - 1
        while at >= 0:
            token, length = last[at]
            out.append(token)
            at -= length
        return out[::-1]

    def decode(self, ids) -> str:
        """Token texts with single spaces between them; such tokenizer files name no decoder."""
        return " ".join(map(self.texts.__getitem__, ids))


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> tuple[PrefixEncoder, Remembered]:
    """An encoder, and the ids of any blank-separated chunk as bytes.

    A worker keeps both for its next tasks; one of each to a task would add up in its memory.
    """
    splitter, encoder = Splitter(tokenizer_json), PrefixEncoder(tokenizer_json)

    def encoded(piece: str | int) -> bytes:
        return np.array([piece] if isinstance(piece, int) else encoder.encode(piece), np.int32).tobytes()

    by_piece = Remembered(encoded)
    return encoder, Remembered(lambda chunk: b"".join([by_piece[p] for p in splitter.pieces(chunk)]))


def _encode(source):
    def run(batches):
        encoder, known = chunk_encoder(source.value)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids, texts = [], []
                for text in batch.column("text").to_pylist():
                    ids.append(b"".join([known[c] for c in chunks(text or "")]))
                    texts.append(encoder.decode(np.frombuffer(ids[-1], np.int32).tolist()))
                ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                rest = [c for c in batch.schema.names if c != "text"]
                yield pa.record_batch([*(batch.column(c) for c in rest), lists, pa.array(texts, pa.string())],
                                      [*rest, "ids", "decoded"])
    return run


def bpe_encode(docs: DataFrame, tokenizer_path: str, *keep_columns: str) -> DataFrame:
    """Encode every whole text and decode its ids.

    ``docs`` needs ``doc_id`` and ``text``; further columns are returned only when
    named in ``keep_columns``.  ``tokenizer_path`` is a file that the driver reads.
    Returns ``doc_id``, the kept columns, ``ids`` and ``decoded``, one row per input
    row.  A null, empty or blank text has no ids and decodes to an empty string.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    frame = docs.select("doc_id", *keep_columns, F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name != "text")
    return frame.mapInArrow(_encode(source), f"{schema}, ids array<int>, decoded string")
