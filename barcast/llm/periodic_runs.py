"""Stretches of a text that repeat the same few words over and over.

In sorted order of a text's suffixes, neighbours share a prefix of known
length. Taking these neighbour pairs by falling length and uniting the classes
of suffixes they belong to, as Kruskal's algorithm unites trees, gives at each
length the positions at which the same words stand. Positions are kept in
order, so each union shows which of them become neighbours in the text. If two
such positions lie no further apart than the words they share, the text between
them repeats: they are the seed of a run with that distance as its period.

Only parts of a text where words recur at short distance are sorted this way;
a vectorised look at five-word windows finds these parts and passes over
ordinary prose.
"""

from __future__ import annotations

from bisect import bisect
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.byte_bpe import binary_column
from barcast.llm.session import with_text_columns
from barcast.llm.text_arrays import joined_words, mixed, prefix_hashes, span_hashes, words

REPEATS = 4  # periods a run holds at least
LEAST = 6  # words a run holds at least
WINDOW = LEAST - 1  # two places of a run share so many words, one period apart
STEP = np.uint64(0x9E3779B97F4A7C15)


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of a sequence's suffixes, and how much each shares with the one before it, by doubling.

    text: numbers from 0. Equal ranks at a level mean equal parts of that
    level's length, so shared lengths follow from the levels, longest first.
    """
    n, size = len(text), 1
    _, rank = np.unique(text, return_inverse=True)
    levels = []
    while True:
        levels.append((size, np.append(rank, -1).astype(np.int32)))
        key = rank * np.int64(n + 1)
        key[: max(n - size, 0)] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        size *= 2
        if new.all():
            break
    shared = np.zeros(n, np.int64)
    for size, ranks in reversed(levels):
        same = ranks[order[:-1] + shared[1:]] == ranks[order[1:] + shared[1:]]
        shared[1:][same] += size
    return order, shared


def find_runs(text: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of a sequence of numbers."""
    order, shared = sorted_suffixes(text)
    pairs = np.flatnonzero(shared >= WINDOW)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    places = [[i] for i in range(len(text))]  # in order, one list for all suffixes of a class
    values, found = text.tolist(), []
    for a, b, length in zip(order[pairs - 1].tolist(), order[pairs].tolist(), shared[pairs].tolist(), strict=True):
        few, many = sorted((places[a], places[b]), key=len)
        moved = -1
        # From the last one on: what follows a position is in place before it is looked at.
        for place in reversed(few):
            at = bisect(many, place)
            for left, right in pairwise([*many[max(at - 1, 0) : at], place, *many[at : at + 1]]):
                period = right - left
                new = right != moved and period * (REPEATS - 1) <= length
                if new and (not left or values[left - 1] != values[right - 1]):
                    found.append((left, length + period, period))
            many.insert(at, place)
            places[place] = many
            moved = place
    return found


def repetitive_parts(word: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int]]:
    """(first, last + 1, end) of word ranges in which runs may start, and how far these may reach.

    Where a run lasts, each window of five words stands again at most one
    period later, for at least three periods on end.
    """
    n = len(word) - WINDOW + 1
    if n <= 0:
        return []
    window = row[:n].astype(np.uint64)
    for k in range(WINDOW):
        window = mixed(window * STEP + word[k : n + k])
    whole = np.flatnonzero(row[:n] == row[WINDOW - 1 :])
    order = whole[np.argsort(window[whole], kind="stable")]
    again = np.flatnonzero(window[order[1:]] == window[order[:-1]])
    distance = np.full(n + 1, n)
    distance[order[again]] = order[again + 1] - order[again]
    recurs = np.concatenate([[False], distance < n])
    edges = np.flatnonzero(recurs[1:] != recurs[:-1])
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return []
    nearest = np.minimum.reduceat(distance, edges)[::2]
    reach = last - first + WINDOW - 1
    near = np.flatnonzero(reach >= (REPEATS - 1) * nearest)
    row_ends = np.searchsorted(row, row[first[near]], "right")
    ends = np.minimum(last[near] + WINDOW + reach[near] // (REPEATS - 1), row_ends)
    return list(zip(first[near].tolist(), last[near].tolist(), ends.tolist(), strict=True))


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find every periodic run of words in every text, and collapse it to its first period.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch of at least six words and four periods in which words one period
    apart are equal; it has no smaller period and neither neighbour extends it.
    Runs may overlap.

    Adds n_words, runs (an array of start, length and period, in this order) and
    collapsed: the words left when all of each run but its first period goes,
    joined by single spaces. Columns so named are replaced, all others kept. A
    null or empty text has no words, no runs and an empty collapsed text.
    """

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        spans = starts, ends, row = words(data, offsets)
        word = span_hashes(prefix_hashes(data), starts, ends)
        count = np.bincount(row, minlength=len(offsets) - 1)
        begins = np.cumsum(count) - count
        raw, found = data.tobytes(), []
        for first, last, end in repetitive_parts(word, row):
            numbers: dict[bytes, int] = {}
            part = zip(starts[first:end].tolist(), ends[first:end].tolist(), strict=True)
            part = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in part], np.int64)
            # A run that starts in the reach alone belongs to the next part.
            found += [(first + start, length, period) for start, length, period in find_runs(part) if first + start < last]
        runs = np.array(sorted({(s, p, n) for s, n, p in found}), np.int64).reshape(-1, 3)
        start, period, length = runs.T
        change = np.zeros(len(word) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        at = np.concatenate([[0], np.cumsum(np.bincount(row[start], minlength=len(count)))])
        fields = {"start": start - begins[row[start]], "length": length, "period": period}
        each = pa.StructArray.from_arrays([pa.array(f) for f in fields.values()], list(fields))
        return [
            pa.array(count.astype(np.int64)),
            pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), each),
            binary_column(*joined_words(data, offsets, spans, kept), pa.string()),
        ]

    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return with_text_columns(docs, text, added, compute)
