"""Language of a text by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent n-grams of one to three
characters, most frequent first. A document's own list is compared with each
profile by the out-of-place distance: the sum, over the document's n-grams, of
how far each stands from its place in the profile, and the profile's length
for those it lacks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.session import ship, with_text_columns
from barcast.llm.text_arrays import all_characters, text_slices

LENGTH = 400
ORDERS = 3
CODES = 1021  # letters are told apart by their code point modulo this prime
HELD = 1 << 18
UNKNOWN = "und"


@lru_cache(1)
def letter_codes() -> np.ndarray:
    """For every code point: 0, or a number from 1 to CODES for its lower-case letter."""
    table = np.zeros(0x110000, np.int16)
    for m in regex.finditer(r"\p{L}+", all_characters()):
        for c in m[0]:
            table[ord(c)] = 1 + ord(c.lower()[0]) % CODES
    return table


def gram_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every n-gram of letters; word borders count as a character at either end."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    row = np.searchsorted(offsets[1:], first, "right")
    at = np.arange(len(first)) + row + 1  # every text stands between zeros
    code, rows = np.zeros(len(first) + len(offsets), np.int64), np.zeros(len(first) + len(offsets), np.int64)
    code[at], rows[at] = letter_codes()[points], row
    use = (code > 0) | np.concatenate([[True], code[:-1] > 0])  # one zero between words
    code, rows = code[use], rows[use]
    keys, owners = [code[code > 0]], [rows[code > 0]]
    for n in range(2, ORDERS + 1):
        gram = np.full(max(len(code) - n + 1, 0), n, np.int64)
        inner = np.ones(len(gram), bool)
        for k in range(n):
            gram = gram << 10 | code[k : len(gram) + k]
            if 0 < k < n - 1:
                inner &= code[k : len(gram) + k] > 0
        if n == 2:
            inner &= (code[: len(gram)] > 0) | (code[1 : len(gram) + 1] > 0)
        keys.append(gram[inner])
        owners.append(np.where(code[: len(gram)] > 0, rows[: len(gram)], rows[1 : len(gram) + 1])[inner])
    return np.concatenate(owners), np.concatenate(keys)


def counted(rows: np.ndarray, keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, key and count of each distinct (row, key)."""
    both = rows << 40 | keys
    if weights is None:
        both = np.sort(both)
        begins = np.flatnonzero(np.diff(both, prepend=-1))
        counts = np.diff(np.append(begins, len(both)))
    else:
        order = np.argsort(both)
        both = both[order]
        begins = np.flatnonzero(np.diff(both, prepend=-1))
        counts = np.add.reduceat(weights[order], begins) if len(begins) else weights[:0]
    return both[begins] >> 40, both[begins] & ((1 << 40) - 1), counts


def language_profiles(docs: DataFrame, language: str = "lang", text: str = "text") -> dict[str, list[int]]:
    """The n-gram list of every language, learned from all rows with a text and a language.

    Counts are summed in each task before they are shuffled; the driver gets
    LENGTH n-grams per language.
    """
    ship(docs.sparkSession)
    docs = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")

    def count(batches):
        names: dict[str, int] = {}
        total = [np.zeros(0, np.int64)] * 3
        held: list[tuple] = []

        def merged():
            return counted(*(np.concatenate([total[k], *(h[k] for h in held)]) for k in range(3)))

        for rows, data, offsets in text_slices(batches):
            own = np.array([names.setdefault(x, len(names)) for x in rows.column(0).to_pylist()], np.int64)
            row, keys = gram_keys(data, offsets)
            held.append(counted(own[row], keys))
            if sum(len(h[0]) for h in held) > HELD:
                total = merged()
                held.clear()
        lang, keys, counts = merged()
        labels = np.array([*names, ""], object)[lang]
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])

    summed = docs.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = summed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LENGTH)
    profiles: dict[str, list[int]] = {}
    for r in top.orderBy("lang", "place").collect():
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


def distances(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean out-of-place distance of each text to each profile, as a share of LENGTH, and which texts have letters."""
    row, keys, counts = counted(*gram_keys(data, offsets))
    order = np.lexsort((keys, -counts, row))
    row, keys = row[order], keys[order]
    first = np.searchsorted(row, np.arange(len(offsets)))
    place = np.arange(len(row)) - first[row]
    top = place < LENGTH
    row, keys, place = row[top], keys[top], place[top]
    at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
    theirs = np.where((grams[at] == keys)[:, None], places[at], -1)
    apart = np.where(theirs < 0, LENGTH, np.abs(theirs - place[:, None]))
    count = np.bincount(row, minlength=len(offsets) - 1)
    sums = np.stack([np.bincount(row, a, len(count)) for a in apart.T], 1)
    return sums / (np.maximum(count, 1)[:, None] * LENGTH), count > 0


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Add lang_pred and score, the nearest profile of every whole text.

    score, from 0 to 1, is how much nearer the best profile is than the second
    best. A null text or one without letters is `und` with score 0; so is every
    text if there are no profiles. Ties go to the language that sorts first.
    """
    names = sorted(profiles)
    grams = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
    places = np.full((len(grams), len(names)), -1, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(data, offsets):
        best, score = np.full(len(offsets) - 1, UNKNOWN, object), np.zeros(len(offsets) - 1)
        if names:
            apart, known = distances(data, offsets, grams, places)
            near = np.sort(np.column_stack([apart, np.ones(len(apart))]), 1)
            best[known] = np.array(names, object)[apart.argmin(1)][known]
            score[known] = (1 - near[:, 0] / np.maximum(near[:, 1], 1e-12))[known]
        return [pa.array(best, pa.string()), pa.array(score)]

    return with_text_columns(docs, text, "lang_pred string, score double", predict)
