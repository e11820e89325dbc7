"""Removal of passages that occurred earlier in the corpus, word by word, by Aho-Corasick automata.

Documents are dealt into blocks of bounded size, and every block gets its own
automata, so that each document is streamed once whatever the corpus holds.

1. Every window of words names one of its shorter phrases, the one with the
   smallest hash. Equal windows name equal phrases, and phrases that occur once
   in the corpus rule out all windows that name them.
2. Each block lists its other windows, every text of a window once. Brought
   together over all blocks, the windows that occur more than once are
   confirmed, with the place where each occurs first.
3. Each block compiles its confirmed windows into automata and streams its
   documents through them. Every occurrence but the first goes.

An automaton reads a text as interleaved strings of half windows, each spelled
in a few letters, so that a pattern stays short however many words it has.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.byte_bpe import binary_column
from barcast.llm.session import ship
from barcast.llm.text_arrays import (
    gram_hashes,
    joined_words,
    mixed,
    prefix_hashes,
    runs,
    slices,
    sliding_min,
    span_hashes,
    text_bytes,
    text_slices,
    words,
)

LETTERS = 3  # of 64, that spell a half window
PHRASE = 8
BLOCK_BYTES = 4 << 20
PATTERNS = 100_000  # of one automaton; LETTERS spell all their halves
PLACE = np.uint64((1 << 28) - 1)
SALT = np.uint64(0x5851F42D4C957F2D)


def _word_hashes(data: np.ndarray, spans: tuple[np.ndarray, ...]) -> np.ndarray:
    return span_hashes(prefix_hashes(data), spans[0], spans[1])


def named_phrases(word: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of `length` words inside a row: where it starts, its phrase's place and hash."""
    if len(word) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64))
    phrases = gram_hashes(word, PHRASE)
    places = PLACE - (np.arange(len(phrases), dtype=np.uint64) & PLACE)
    least = sliding_min(phrases & ~PLACE | places, length - PHRASE + 1)  # of equal phrases the last
    starts = np.flatnonzero(row[: len(least)] == row[length - 1 :])
    ahead = ((PLACE - (least[starts] & PLACE)) - (starts.astype(np.uint64) & PLACE)) & PLACE
    places = starts + ahead.astype(np.int64)
    return starts, places, phrases[places]


def _phrases(length: int):
    """(phrase, block, n) of slices of documents, each phrase once a slice and block."""

    def emit(batches):
        for rows, data, offsets in text_slices(batches):
            spans = words(data, offsets)
            _, places, phrase = named_phrases(_word_hashes(data, spans), spans[2], length)
            new = np.diff(places, prepend=-1) != 0
            phrase, block = phrase[new], rows.column(0).to_numpy()[spans[2][places[new]]]
            _, one, n = np.unique(phrase ^ mixed(block.astype(np.uint64) + SALT), return_index=True, return_counts=True)
            columns = [phrase[one].astype(np.int64), block[one], n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "block", "n"])

    return emit


def _in_order(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, all bytes of the texts, and where each text starts."""
    docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
    return docs["id"].to_numpy(), *text_bytes(docs["text"])


def _listed_windows(length: int):
    """The different windows of a block that name a recurring phrase: first place in the block, and how often."""

    def compute(docs: pa.Table, recurring: pa.Table) -> pa.Table:
        known, found = np.sort(recurring["phrase"].to_numpy()), []
        ids, data, offsets = _in_order(docs)
        begins = np.zeros(len(ids) + 1, np.int64)
        for lo, hi in slices(offsets) if len(known) else ():
            part, at = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
            spans = words(part, at)
            word, row = _word_hashes(part, spans), spans[2] + lo
            begins[lo + 1 : hi + 1] = begins[lo] + np.cumsum(np.bincount(spans[2], minlength=hi - lo))
            starts, _, phrase = named_phrases(word, row, length)
            phrase = phrase.astype(np.int64)
            use = starts[known[np.minimum(np.searchsorted(known, phrase), len(known) - 1)] == phrase]
            if len(use):
                start = begins[lo] + use - begins[np.searchsorted(ids, ids[row[use]])]
                found.append((gram_hashes(word, length)[use], gram_hashes(mixed(word + SALT), length)[use], ids[row[use]], start))
        window, check, ids, starts = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
        _, one, n = np.unique(window, return_index=True, return_counts=True)
        order = np.argsort(one)  # neighbours in the text stay neighbours, which compresses well
        one, n = one[order], n[order]
        check = (check.astype(np.uint64) >> np.uint64(33)).astype(np.int32)
        place = pa.StructArray.from_arrays([pa.array(ids[one]), pa.array(starts[one].astype(np.int32))], ["id", "start"])
        return pa.table({"window": window.astype(np.int64)[one], "check": check[one], "place": place, "n": n.astype(np.int32)})

    return compute


def located(halves: np.ndarray, patterns: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of the windows that start at `patterns`, and which of these each one equals.

    halves: hash of the first half window from each place on, zero where there
    is none; the second half starts `stride` words after the first.
    """
    at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo in range(0, len(patterns), PATTERNS):
        spelled = halves[patterns[lo : lo + PATTERNS, None] + [0, stride]]
        known = np.unique(spelled)
        code = np.searchsorted(known, halves)
        code = np.where(known[np.minimum(code, len(known) - 1)] == halves, code + 1, 0)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        keys = _spelled(np.searchsorted(known, spelled) + 1)
        for k in range(len(spelled)):
            automaton.add_word(keys[k * 2 * LETTERS : (k + 1) * 2 * LETTERS], lo + k)
        automaton.make_automaton()
        for phase in range(stride):
            hits = np.array(list(automaton.iter(_spelled(code[phase::stride]))), np.int64).reshape(-1, 2)
            hits = hits[hits[:, 0] % LETTERS == LETTERS - 1]
            at.append((hits[:, 0] // LETTERS - 1) * stride + phase)
            which.append(hits[:, 1])
    return np.concatenate(at), np.concatenate(which)


def _spelled(codes: np.ndarray) -> str:
    """Each number as LETTERS letters. A small alphabet keeps the automaton's steps short."""
    return (codes.reshape(-1, 1) >> np.arange(0, 6 * LETTERS, 6) & 63).astype(np.uint8).tobytes().decode("latin-1")


def _cleaned(length: int):
    """The documents of a block without the words of windows that occur first elsewhere."""

    def compute(docs: pa.Table, entries: pa.Table) -> pa.Table:
        ids, data, offsets = _in_order(docs)
        spans = words(data, offsets)
        row, count = spans[2], np.bincount(spans[2], minlength=len(ids))
        begins = np.cumsum(count) - count
        gone = np.zeros(len(row), bool)
        if len(entries):
            word = _word_hashes(data, spans)
            stride, halves = length // 2, np.zeros(len(word), np.uint64)
            half = length - stride
            whole = np.flatnonzero(row[: len(row) - half + 1] == row[half - 1 :])
            halves[whole] = gram_hashes(word, half)[whole] | np.uint64(1)
            patterns = begins[np.searchsorted(ids, entries["id"].to_numpy())] + entries["start"].to_numpy()
            at, which = located(halves, patterns, stride)
            inside = row[at] == row[np.minimum(at + length - 1, len(row) - 1)]
            at, which = at[inside], which[inside]
            start = at - begins[np.searchsorted(ids, ids[row[at]])]
            first = (entries["first_id"].to_numpy()[which] == ids[row[at]]) & (entries["first_start"].to_numpy()[which] == start)
            change = np.zeros(len(row) + 1, np.int64)
            np.add.at(change, at[~first], 1)
            np.add.at(change, at[~first] + length, -1)
            gone = np.cumsum(change[:-1]) > 0
        lo, hi, owner = runs(gone, np.append(begins, len(row)))
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))])
        both = pa.StructArray.from_arrays([pa.array(lo - begins[owner]), pa.array(hi - begins[owner])], ["lo", "hi"])
        columns = {
            "id": pa.array(ids),
            "n_words": pa.array(count.astype(np.int64)),
            "removed": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), both),
            "kept": binary_column(*joined_words(data, offsets, spans, ~gone), pa.string()),
        }
        return pa.table(columns)

    return compute


def drop_repeated_phrases(docs: DataFrame, length: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a window of `length` words that starts earlier in the corpus too.

    Words are separated by ASCII white space and compared as they are. Earlier
    means in a document of smaller `key` (a whole number), or further up in the
    same one; windows lie inside one document and are judged on the texts as
    given. length: eight at least.

    Returns (key, n_words, removed, kept): removed lists the ranges [lo, hi) of
    word numbers taken out, kept the other words joined by single spaces. A
    null or empty text has no words and an empty kept text; rows without a key
    are left out. Rows that share a key stand one after the other, in the order
    of their texts, so of repeated rows the first keeps its words.
    """
    if length < PHRASE:
        raise ValueError("length must be eight or more")
    ship(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.where("id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select(F.pmod(F.xxhash64("id"), F.lit(1 + size // BLOCK_BYTES)).alias("block"), "id", "text")

    phrases = docs.select("block", "text").mapInArrow(_phrases(length), "phrase long, block long, n long")
    recurring = phrases.groupBy("phrase").agg(F.sum("n").alias("n"), F.collect_set("block").alias("blocks")).where("n > 1")
    recurring = recurring.select("phrase", F.explode("blocks").alias("block"))

    by_block = docs.groupBy("block")
    fields = "window long, check int, place struct<id: long, start: int>, n int"
    listed = by_block.cogroup(recurring.groupBy("block")).applyInArrow(_listed_windows(length), fields)
    same = Window.partitionBy("window", "check")
    listed = listed.withColumns({"total": F.sum("n").over(same), "first": F.min("place").over(same)})
    entries = listed.where((F.col("total") > 1) & ((F.col("n") > 1) | (F.col("first") != F.col("place"))))
    entries = entries.select(
        F.pmod(F.xxhash64("place.id"), F.lit(1 + size // BLOCK_BYTES)).alias("block"),
        "place.id",
        "place.start",
        F.col("first.id").alias("first_id"),
        F.col("first.start").alias("first_start"),
    )
    fields = "id long, n_words long, removed array<struct<lo: long, hi: long>>, kept string"
    return by_block.cogroup(entries.groupBy("block")).applyInArrow(_cleaned(length), fields).withColumnRenamed("id", key)
