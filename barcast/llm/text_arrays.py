"""Texts of an Arrow column as flat NumPy arrays.

Python workers get texts in Arrow batches. These helpers expose a batch's
UTF-8 bytes without copying each row into a Python string, cut it into slices
of bounded size, and hash words and windows with whole-array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 15
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's start (one more for the end). Null: empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(starts, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES each; a longer text is a slice of its own."""
    lo, rows = 0, len(offsets) - 1
    while lo < rows:
        hi = int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1
        hi = min(max(hi, lo + 1), rows, lo + SLICE_ROWS)
        yield lo, hi
        lo = hi


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text"):
    """(rows of the batch, bytes, row starts) for every slice of every batch."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        for lo, hi in slices(offsets):
            yield batch.slice(lo, hi - lo), data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of True that crosses no row border."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run of bytes other than ASCII white space."""
    return runs(~WHITE[data], offsets)


def joined_words(
    data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, np.ndarray, np.ndarray], kept: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The kept ones of `words` with one space between them: all bytes, and where each row's begin."""
    starts, ends, row = (s[kept] for s in spans)
    data, take = data.copy(), np.zeros(len(data) + 1, np.int8)
    take[starts] += 1
    take[ends] -= 1
    take = np.cumsum(take[:-1], dtype=np.int8) > 0
    gaps = ends[:-1][row[1:] == row[:-1]]  # white space of the same row
    data[gaps], take[gaps] = 0x20, True
    return data[take], np.concatenate([[0], np.cumsum(take)])[offsets]


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit integers spread evenly (a finaliser of multiply and shift steps)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        steps = np.full(size, BASE)
        back = np.full(size, BASE_INVERSE)
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverses


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix; `span_hashes` turns two of them into one of a substring."""
    powers, _ = _table(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end): equal text, equal hash, wherever it lies."""
    _, inverses = _table(len(prefixes))
    return mixed((prefixes[ends] - prefixes[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start+1, ... of several ranges, one range after the other."""
    total = int(lengths.sum())
    steps = np.arange(total, dtype=np.int64)
    return steps + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """`span_hashes` of every substring of `size` bytes."""
    prefixes = prefix_hashes(data)
    n = max(len(data) - size + 1, 0)
    return mixed((prefixes[size:] - prefixes[: len(prefixes) - size])[:n] * _table(n + 1)[1][:n] + np.uint64(size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def all_characters() -> str:
    """Every Unicode character in order, without the surrogates."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    return points.astype("<u4").tobytes().decode("utf-32-le")
