"""Vectorised helpers over the UTF-8 bytes of a batch of texts.

The operators that read every character of a corpus work on the bytes of an
Arrow string column directly, a few megabytes at a time, so that the cost per
character is a handful of numpy operations and the memory of a task does not
depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(_SPACES)] = True

# A random 64-bit code for each byte; in _CODES a capital A-Z has that of its small letter.
CASED_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = CASED_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = np.random.default_rng(7919).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, end to end, and the offset of each text (one more than texts).

    A null counts as an empty text.
    """
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most ``max_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), start + max_rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(_BASE_INVERSE)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for data up to the size of a slice; those for a longer text are not kept, as workers live on."""
    return _powers(SLICE_BYTES + 1)


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data`` at once.

    Capitals A-Z count as small letters, unless ``codes`` are ``CASED_CODES``.
    """
    powers, inverse = _slice_powers() if len(data) <= SLICE_BYTES else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
    return sums, inverse


def span_hashes(hashed: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end)."""
    sums, inverse = hashed
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and the number of them in each text."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets) - 1, np.int64)
    inside = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.diff(np.searchsorted(starts, offsets))


def shingles(word_hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, repeats included, and their number in each text.

    A text with fewer words has one shingle, its whole sequence of words; one
    without words has none.
    """
    n = len(word_hashes)
    sizes = np.maximum(counts - width + 1, np.minimum(counts, 1))
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    sums = np.zeros(n, np.uint64)
    for k in range(width):
        sums += padded[k : k + n] * _STEPS[k]
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = word_hashes[first[i] : first[i] + counts[i]]
        sums[first[i]] = (own * _STEPS[: len(own)]).sum(dtype=np.uint64) + np.uint64(counts[i])
    kept = np.arange(n) - np.repeat(first, counts) < np.repeat(sizes, counts)
    return mix(sums[kept]), sizes


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text of a column, its distinct shingle hashes in ascending order."""
    data, offsets = utf8(column)
    starts, ends, counts = words(data, offsets)
    hashes, sizes = shingles(span_hashes(prefix_hashes(data), starts, ends), counts, width)
    last = np.cumsum(sizes)
    for begin, end in zip(last - sizes, last):
        own = np.sort(hashes[begin:end])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
