"""Nearest neighbours by cosine in a forest of hash-prefix trees.

Each tree gives every vector a long string of bits, one per random hyperplane,
and is stored as the sorted array of these strings. The vectors that share a
query's first x bits are one range of that array. A query descends every tree
to its longest matching prefix, then ascends in all trees at once, one bit at a
time, until the ranges hold enough candidates; those are scored exactly.

Rows are dealt into blocks of bounded size, each with a forest of its own, and
queries into groups. A group visits every block and takes its best rows there;
the best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.session import ship
from barcast.llm.text_arrays import ragged

TREES = 48
BITS = 24
BLOCK = 16_384
GROUP = 2_048
LEAST = 1_000  # rows that a query is compared with in any block, if it has as many


def tree_strings(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """One row of BITS-bit strings per tree."""
    draw = np.random.default_rng(seed)
    places = 1 << np.arange(BITS)[::-1]
    return np.stack([((vectors @ draw.standard_normal((vectors.shape[1], BITS))) > 0) @ places for _ in range(TREES)])


def candidates(strings: np.ndarray, queries: np.ndarray, own: tuple[np.ndarray, np.ndarray], enough: int) -> np.ndarray:
    """For each query, which rows the synchronous ascent through all trees reaches.

    It ends at `enough` distinct rows, or at all there are. own: pairs of a query
    and its own row, which is never reached.
    """
    order = np.argsort(strings, 1, kind="stable")
    trees = np.take_along_axis(strings, order, 1)
    lo = np.stack([np.searchsorted(tree, q) for tree, q in zip(trees, queries)])
    hi = lo.copy()
    reached = np.zeros((queries.shape[1], strings.shape[1]), bool)
    climbing = np.arange(queries.shape[1])
    for free in range(BITS + 1):  # bits at the end that no longer have to match
        prefix = queries[:, climbing] >> free
        for t, tree in enumerate(trees):
            first, last = np.searchsorted(tree, prefix[t] << free), np.searchsorted(tree, (prefix[t] + 1) << free)
            for begin, end in ((first, lo[t, climbing]), (hi[t, climbing], last)):  # what this bit adds on either side
                reached[np.repeat(climbing, end - begin), order[t, ragged(begin, end - begin)]] = True
            lo[t, climbing], hi[t, climbing] = first, last
        reached[own] = False
        climbing = climbing[np.count_nonzero(reached[climbing], 1) < enough]
        if not len(climbing):
            break
    return reached


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of matching rows, in double precision; equal rows give equal results."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _search_block(k: int, share: float):
    def search(table):
        sets = table["vector"].combine_chunks()
        vectors = sets.flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            strings = tree_strings(vectors)
            own = np.intersect1d(ids[queries], ids[rows], return_indices=True)[1:]
            reached = candidates(strings[:, rows], strings[:, queries], own, max(k, LEAST, int(share * len(rows))))
            unit = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
            theirs, close = unit[rows], []
            for query, hit in zip(unit[queries], reached):
                near = np.flatnonzero(hit)
                rough = theirs[near] @ query
                close.append(near[rough >= np.partition(rough, -k)[-k] - 1e-9] if len(near) > k else near)
            q, r = np.repeat(np.arange(len(close)), [len(c) for c in close]), np.concatenate(close)
            score = cosine(vectors[queries[q]], vectors[rows[r]])
            order = np.lexsort((ids[rows[r]], -score, q))
            place = np.arange(len(q)) - np.searchsorted(q, q)  # q is sorted
            best = order[place < k]
            found.append((ids[queries[q[best]]], ids[rows[r[best]]], score[best]))
        a, b, c = found[0] if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": a, "id": b, "score": c})

    return search


def nearest(
    vectors: DataFrame, asks: str, k: int = 5, share: float = 0.5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k rows nearest by cosine to every row for which the SQL condition `asks` holds.

    Returns (query_id, rank, key, score), rank from 1, ties to the smaller key,
    a query never its own neighbour; fewer than k rows if there are no more.
    share: the part of each block's rows that the ascent has to reach, LEAST rows at
    any rate. Half finds over 90 % of the true neighbours even among vectors without
    any structure; clustered ones need far less. Null, empty and zero vectors and
    those with null or non-finite components take no part; vectors of different
    lengths aren't compared. Keys are whole numbers; of rows with equal keys one counts.
    """
    ship(vectors.sparkSession)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(F.expr(asks), F.lit(False)).alias("asks")
    ).where("id is not null").where(usable).dropDuplicates(["id"])
    total = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = 1 + total[0] // BLOCK, 1 + total[1] // GROUP

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one part of its own side, and in every part of the other."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    columns = ["id", "vector", "asks", "block", "group", F.size("vector").alias("length")]
    data = dealt(rows.withColumn("asks", F.lit(False)), "block", blocks, "group", groups).select(*columns)
    queries = dealt(rows.where("asks"), "group", groups, "block", blocks).select(*columns)
    found = data.union(queries).groupBy("length", "block", "group").applyInArrow(_search_block(k, share), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
