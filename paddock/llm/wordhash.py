"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

Text arrives as Arrow string columns.  Their UTF-8 bytes are hashed in pieces
of bounded size, so the memory needed beyond one hash per word does not grow
with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWERED = _LETTER.copy()
_LOWERED[65:91] = _LETTER[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= PIECE_BYTES + 1:
            _powers[base] = table
    return table


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(offsets) else data, offsets - (offsets[0] if len(offsets) else 0)


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    _, offsets = string_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in the bytes of some rows, and the words per row.

    ``blank`` marks the byte values that separate words: space, tab, line feed,
    vertical tab, form feed and carriage return unless given.
    """
    apart = blank[data]
    first = ~apart
    last = first.copy()
    first[1:] &= apart[:-1]
    last[:-1] &= apart[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = ~apart[heads]
    last[heads[1:] - 1] = ~apart[heads[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each span of bytes; ``fold_case`` lower-cases A to Z."""
    letters = _LOWERED if fold_case else _LETTER
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(int(np.searchsorted(ends, low + PIECE_BYTES, side="right")), done + 1)
        high = ends[upto - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(letters[data[low:high]] * _power_table(_BASE, high - low + 1)[:high - low], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = (sums[e] - sums[s]) * _power_table(_INVERSE, high - low + 1)[s]
        done = upto
    return mix(hashes)


def word_hashes(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every blank-separated word of a column; return the hashes and the words per row."""
    data, offsets = string_bytes(column)
    starts, ends, counts = word_spans(data, offsets)
    return span_hashes(data, starts, ends, fold_case), counts


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside a row; a shorter row is one run.

    Returns the run hashes, row after row, and the runs per row.
    """
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = np.zeros(len(hashes), np.uint64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    for k in range(width):
        odd = np.uint64((_BASE * (2 * k + 3)) % (1 << 64) | 1)
        shifted = np.zeros(len(hashes), np.uint64)
        if k < len(hashes):
            shifted[:len(hashes) - k] = hashes[k:] * odd
        total += np.where(left > k, shifted, np.uint64(k))
    starts = np.cumsum(counts) - counts
    keep = np.arange(len(hashes)) - np.repeat(starts, counts) < np.repeat(runs, counts)
    return mix(total[keep]), runs


def distinct_runs(hashes: np.ndarray, runs: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each row."""
    return [np.unique(part) for part in np.split(hashes, np.cumsum(runs)[:-1])] if len(runs) else []
