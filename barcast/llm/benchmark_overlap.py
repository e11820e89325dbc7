"""Documents that contain passages of a benchmark, found by winnowing with built-in expressions only.

Hashes of four consecutive words are taken at every word, and of each seven
neighbouring hashes the smallest is kept. Any ten consecutive words shared by
a document and a benchmark item therefore share a kept hash, though under a
third of all hashes are kept. A join on these fingerprints finds the pairs of
document and item; only for these are the shared passages worked out word by
word.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.session import cut

WINDOW = 10
GRAM = 4
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 100_000  # fingerprints of a benchmark; a larger one is joined by a shuffle


def words_of(text: str) -> Column:
    """Runs of digits, letters and non-ASCII characters, as written. Null has none."""
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), BETWEEN_WORDS), "")


def lower_words(words: Column) -> Column:
    """A-Z in lower case."""
    return F.transform(words, lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]


def _beside(hashes: Column, step: int, both: Callable[[Column, Column], Column]) -> Column:
    """`both` of each element and the one `step` further on."""

    def pairs(h: Column) -> Column:
        return F.zip_with(F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, F.lit(step + 1), F.size(h)), both)

    return _let(hashes, pairs)


def _winnowed(words: Column) -> Column:
    """Hashes of GRAM = 4 words, and of these the smallest of every WINDOW - GRAM + 1 = 7 neighbours."""
    hashes = words
    for step in (1, 2):
        hashes = _beside(hashes, step, lambda a, b: F.xxhash64(a, b))
    for step in (1, 2, 3):
        hashes = _beside(hashes, step, lambda a, b: F.least(a, b))
    return hashes


def _whole(words: Column, size: int) -> Column:
    """Hashes of every `size` consecutive words."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    places = F.coalesce(places, F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit("whole"), F.slice(words, i, size)))


def fingerprints(words: Column, short: list[int]) -> Column:
    """Winnowed fingerprints, and hashes at every word for each length in `short`.

    Words are hashed in full lower case: that joins a few more candidates than
    equal words do, and costs less than changing A-Z alone.
    """
    hashed = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    return _let(hashed, lambda h: F.array_distinct(F.concat(_winnowed(h), *(_whole(h, n) for n in short))))


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    A passage is any ten consecutive words of an item; an item of fewer words,
    but not none, is one passage. Returns (key, n_words, hit_words, items):
    hit_words are the places (from 1) of all words inside an occurrence of a
    passage, items the sorted keys, as strings, of the items that occur. Both
    are empty for a clean document, and for a null text or item. Keys of
    documents are unique; repeated items count once.
    """
    items = items.select(F.col(item_key).cast("string").alias("item"), lower_words(words_of(text)).alias("item_words"))
    items = cut(items.where(F.size("item_words") > 0).distinct())
    lengths = items.where(F.size("item_words") < WINDOW).select(F.size("item_words").alias("n")).distinct()
    short = sorted(r.n for r in lengths.collect())  # nine at most
    own = F.when(F.size("item_words") >= WINDOW, fingerprints(F.col("item_words"), []))
    for n in short:
        own = own.when(F.size("item_words") == n, fingerprints(F.col("item_words"), [n]))
    marks = cut(items.select("item", "item_words", F.explode(own).alias("mark")))
    if marks.count() <= BROADCAST_ROWS:
        marks, items = F.broadcast(marks), F.broadcast(items)

    prints = docs.select(F.col(key).alias("id"), F.explode(fingerprints(words_of(text), short)).alias("mark"))
    pairs = cut(prints.join(marks.select("mark", "item", "item_words"), "mark").select("id", "item", "item_words").distinct())

    size = F.least(F.size("item_words"), F.lit(WINDOW))

    def hits(words: Column) -> Column:
        """Places of all words inside a passage of the item."""

        def inside(passages: Column) -> Column:
            last = F.size(words) - size + 1
            places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
            starts = F.filter(places, lambda i: F.array_contains(passages, F.slice(words, i, size)))
            return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + size - 1))))

        of_item = F.transform(F.sequence(F.lit(1), F.size("item_words") - size + 1), lambda i: F.slice("item_words", i, size))
        return _let(of_item, inside)

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    found = texts.join(pairs, "id").select("id", "item", _let(lower_words(words_of("text")), hits).alias("hit")).where(F.size("hit") > 0)
    found = found.groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hit_words"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    counted = docs.select(F.col(key).alias("id"), F.size(words_of(text)).cast("long").alias("n_words"))
    return counted.join(found, "id", "left").select(
        F.col("id").alias(key),
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
