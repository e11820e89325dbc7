"""Near-duplicate documents by min-max hashing.

Every permutation of a document's shingles gives two signature values, the
smallest and the largest, so a signature of 2 * permutations values costs half
the hashing of plain MinHash. Documents that agree in a whole band of values
are candidates; every link is confirmed on the full shingle sets.

No bucket is ever expanded into all its pairs. Documents with equal shingle
sets are one class from the start. In each bucket, members are compared with
the bucket's smallest document, and links join components. A bucket is done
when its other members are in one component; only members of buckets still
divided are compared with each other, in blocks of bounded size, and what
leaves a block is at most one link per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import components
from barcast.llm.session import cut, ship
from barcast.llm.text_arrays import lower_ascii, mixed, prefix_hashes, runs, span_hashes, text_slices

PERMUTATIONS = 40
BAND_PERMUTATIONS = 2  # a band holds their smallest and largest values: four in all
BLOCK = 256
HASH_BITS = np.uint64(48)
STEP = np.uint64(0x9E3779B97F4A7C15)
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one text after the other, and where each text's begin.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A
    text of fewer words than a shingle has one shingle of all its words.
    """
    data = lower_ascii(data)
    starts, ends, row = runs(~SEPARATORS[data], offsets)
    word = span_hashes(prefix_hashes(data), starts, ends)
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    place = np.arange(len(word)) - first[row]
    size = np.minimum(count, words)[row]
    begins = np.flatnonzero(place + size <= count[row])
    shingle = size[begins].astype(np.uint64)
    for k in range(words):
        part = word[np.minimum(begins + k, len(word) - 1)]
        shingle = np.where(k < size[begins], mixed(shingle * STEP + part), shingle)
    rows = row[begins].astype(np.uint64)
    keys = np.sort(rows << HASH_BITS | shingle >> (np.uint64(64) - HASH_BITS))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    at = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << HASH_BITS)
    return (keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1))).astype(np.int64), at


def band_keys(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of band keys per non-empty set."""
    begins = at[:-1][np.diff(at) > 0]
    draw = np.random.default_rng(7)
    keys = []
    spread = mixed(shingles.astype(np.uint64))
    for band in range(PERMUTATIONS // BAND_PERMUTATIONS):
        key = np.full(len(begins), band + 1, np.uint64)
        for _ in range(BAND_PERMUTATIONS):
            factor, shift = draw.integers(1 << 63, size=2, dtype=np.uint64)
            values = (spread * (factor << np.uint64(1) | np.uint64(1)) + shift) >> np.uint64(24)
            for extreme in (np.minimum, np.maximum):
                key = mixed(key * STEP + extreme.reduceat(values, begins))
        keys.append(key)
    return np.stack(keys, 1).astype(np.int64) if len(begins) else np.zeros((0, len(keys)), np.int64)


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values))


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_key, bands); set_key is equal for equal sets only. Empty sets have no bands."""

    def sign(batches):
        for rows, data, offsets in text_slices(batches):
            shingles, at = shingle_sets(data, offsets, words)
            bands = band_keys(shingles, at)
            full = np.diff(at) > 0
            sums = np.zeros((len(full), 2), np.int64)
            for k, salt in enumerate((1, 2)):
                if full.any():
                    terms = mixed(shingles.astype(np.uint64) * STEP + np.uint64(salt)).astype(np.int64)
                    sums[full, k] = np.add.reduceat(terms, at[:-1][full])
            ends = np.concatenate([[0], np.cumsum(full * bands.shape[1])])
            columns = [rows.column(0), pa.array(np.diff(at)), pa.array(sums[:, 0]), pa.array(sums[:, 1]), _lists(bands.ravel(), ends)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "s1", "s2", "bands"])

    signed = docs.mapInArrow(sign, "id long, n_shingles long, s1 long, s2 long, bands array<long>")
    return signed.select("id", "n_shingles", F.struct("n_shingles", "s1", "s2").alias("set_key"), "bands")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles)"""

    def collect(batches):
        for rows, data, offsets in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(*shingle_sets(data, offsets, words))], ["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def _links_in_blocks(percent: int):
    """Links between components inside one block: for each member, a search through those not yet reached."""

    def link(table):
        ids, group = table["id"].to_numpy(), table["component"].to_numpy().copy()
        left = table["side"].to_numpy()
        sets = table["shingles"].combine_chunks()
        values, at = sets.values.to_numpy(), sets.offsets.to_numpy().astype(np.int64)
        values, at = values[at[0] : at[-1]], at - at[0]
        sizes = np.diff(at)
        _, values = np.unique(values, return_inverse=True)
        found, mark = [], np.zeros(int(values.max()) + 1, np.int64)
        for i in np.flatnonzero(left & 1):
            other = ((left & 2) > 0) & (group != group[i])
            if not other.any():
                continue
            mine = values[at[i] : at[i + 1]]
            mark[mine] = 1
            shared = np.add.reduceat(mark[values], at[:-1])
            mark[mine] = 0
            near = other & (100 * shared >= percent * (sizes[i] + sizes - shared))
            for j in np.flatnonzero(near):
                if group[j] != group[i]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `percent` / 100 or more.

    key: a unique whole number. Returns (key, n_shingles, component_id, kept):
    component_id is the smallest key reachable over links, kept marks that
    document. A null text, or one without words, has no shingles and no links.
    Rows of equal key and text are in one group; rows without a key are left out.
    Extra columns are ignored.
    """
    ship(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    signed = cut(_signatures(docs, words))

    # One class per shingle set; its smallest document stands for it from here on.
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class_id"), F.first("bands").alias("bands"))
    classes = cut(classes)
    banded = classes.select(F.col("class_id").alias("id"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    buckets = cut(banded.join(leaders, "band").where("id != leader"))  # small: only documents that share a band

    pairs = buckets.select("leader", "id").distinct()
    involved = buckets.select("id").union(buckets.select("leader")).distinct()
    sets = cut(_sets(docs.join(involved, "id", "left_semi"), words))
    shared = F.size(F.array_intersect("shingles", "leading"))
    union = F.size("shingles") + F.size("leading") - shared
    links = cut(
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("leading")), "leader")
        .where(100 * shared >= percent * union)
        .select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )
    groups = components(links)

    # Buckets whose members, their leader aside, are still in several components.
    member = buckets.where("members > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
    member = cut(member.withColumn("component", F.coalesce("component", "id")))
    divided = member.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    divided = divided.where("low < high").select("band", "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.col("other")
    blocks = (
        member.join(divided, "band")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id", "component", "band", F.least("own", other).alias("x"), F.greatest("own", other).alias("y"),
            F.when(F.col("own") == other, 3).when(F.col("own") < other, 1).otherwise(2).alias("side"),
        )
        .join(sets, "id")
    )
    more = blocks.groupBy("band", "x", "y").applyInArrow(_links_in_blocks(percent), "a long, b long")
    groups = components(links.union(more)).withColumnRenamed("node", "class_id")

    named = classes.select("set_key", "class_id").join(groups, "class_id", "left")
    named = named.select("set_key", F.coalesce("component", "class_id").alias("component"))
    return signed.join(named, "set_key", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
