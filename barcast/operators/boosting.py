"""Gradient-boosted trees without a Spark job for each level of each tree.

A round needs the outcome of the round before. Up to `ROWS_PER_TASK` rows of model
inputs, which are bars and take a few bytes each once binned, are fitted by one task.
More rows are dealt over all cores, where they stay cached, and every level of a
tree adds up their sums per bin: rows never move again.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.session import ship_package
from barcast.operators.forest import BINS, NODE, _edges, _leaf_values, _quantiles

ROWS_PER_TASK = 1_000_000
ROUNDS_PER_CHECKPOINT = 10
PENALTY = 1.0  # on squared leaf values
MIN_CURVATURE = 1.0  # of the loss in each leaf; for squared error, its number of rows
INPUTS = "features array<string>, edges array<array<double>>, start double, classes boolean"


def _splits(sums: np.ndarray):
    """(gain, input, last bin of the left side, value of each side) for each node,
    from its sums of slope and curvature per input and bin."""
    k = np.arange(len(sums))
    left = sums.cumsum(2)
    right = left[:, :, -1:] - left
    score = sum(s[..., 0] ** 2 / (s[..., 1] + PENALTY) for s in (left, right))
    allowed = (left[..., 1] >= MIN_CURVATURE) & (right[..., 1] >= MIN_CURVATURE)
    best = np.where(allowed, score, -np.inf).reshape(len(k), -1).argmax(1)
    feature, cut = best // BINS, best % BINS
    whole = left[:, 0, -1]
    gain = np.where(allowed[k, feature, cut], score[k, feature, cut] - whole[:, 0] ** 2 / (whole[:, 1] + PENALTY), 0.0)
    sides = np.stack([left[k, feature, cut], right[k, feature, cut]], 1)
    return gain, feature, cut, sides[..., 0] / (sides[..., 1] + PENALTY)


class Rows:
    """Binned rows and what the trees so far predict for them."""

    def __init__(self, x: np.ndarray, y: np.ndarray, start: float, classes: bool):
        self.x, self.y, self.margin, self.classes = np.ascontiguousarray(x.T), y, np.full(len(y), start), classes
        self.level = None

    def _descend(self, nodes: np.ndarray, level: int) -> None:
        """Follow the tree under growth down to a level. Rows in leaves stop there."""
        if self.level is None:
            self.level, self.at, self.moving = 0, np.zeros(len(self.y), np.int64), np.arange(len(self.y))
            if self.classes:
                p = 1 / (1 + np.exp(-self.margin))
                self.slope, self.curvature = self.y - p, p * (1 - p)
            else:
                self.slope, self.curvature = self.y - self.margin, np.ones(len(self.y))
        left, cut, start = nodes["left"].astype("i8"), nodes["cut"].copy(), nodes["feature"] * np.int64(len(self.y))
        for self.level in range(self.level + 1, level + 1):
            at = self.at.take(self.moving)
            inner = left.take(at) >= 0
            self.moving, at = self.moving[inner], at[inner]
            self.at[self.moving] = left.take(at) + (self.x.take(start.take(at) + self.moving) > cut.take(at))

    def sums(self, nodes: np.ndarray, level: int) -> np.ndarray:
        """Slope and curvature of the loss per left child of a level (or the root), input and bin."""
        self._descend(nodes, level)
        own = self.moving[self.at.take(self.moving) % 2 == 1] if level else self.moving
        k = max(1, 2**level // 2)
        first = (self.at.take(own) - 2**level + 1) // 2 * BINS
        out = np.empty((k, len(self.x), BINS, 2))
        values = self.slope.take(own), self.curvature.take(own)
        for f, column in enumerate(self.x):
            cell = first + column.take(own)
            for j, v in enumerate(values):
                out[:, f, :, j] = np.bincount(cell, v, k * BINS).reshape(k, BINS)
        return out

    def add(self, nodes: np.ndarray, depth: int) -> "Rows":
        self._descend(nodes, depth)
        self.margin += nodes["value"][self.at]
        self.level = self.at = self.moving = self.slope = self.curvature = None
        return self


class DealtRows:
    """`Rows` on every partition, with the same methods."""

    def __init__(self, parts):
        self.parts, self.old, self.rounds = parts.persist(), None, 0

    def sums(self, nodes: np.ndarray, level: int) -> np.ndarray:
        total = self.parts.map(lambda rows: rows.sums(nodes, level)).reduce(np.add)
        if self.old is not None:
            self.old.unpersist()
            self.old = None
        return total

    def add(self, nodes: np.ndarray, depth: int) -> "DealtRows":
        self.release()
        self.old, self.parts = self.parts, self.parts.map(lambda rows: rows.add(nodes, depth)).persist()
        self.rounds += 1
        if self.rounds % ROUNDS_PER_CHECKPOINT == 0:
            self.parts.localCheckpoint()
        return self

    def release(self) -> None:
        if self.old is not None:
            self.old.unpersist()


def boost(rows: Rows | DealtRows, d: int, rounds: int, depth: int, step: float):
    """Yields (nodes, gain per input) of each round's tree."""
    for _ in range(rounds):
        nodes, gains, sums = np.zeros(2 ** (depth + 1) - 1, NODE), np.zeros(d), None
        nodes["left"] = -1
        for level in range(depth):
            part = rows.sums(nodes, level)
            sums = part if sums is None else np.stack([part, sums - part], 1).reshape(-1, d, BINS, 2)
            gain, feature, cut, values = _splits(sums)
            parent = gain > 1e-9
            if not parent.any():
                break
            here = 2**level - 1 + np.flatnonzero(parent)
            nodes["feature"][here], nodes["cut"][here], nodes["left"][here] = feature[parent], cut[parent], 2 * here + 1
            nodes["value"][2 * here + 1], nodes["value"][2 * here + 2] = step * values[parent].T
            np.add.at(gains, feature[parent], gain[parent])
            sums[~parent] = 0
        rows = rows.add(nodes, depth)
        yield nodes, gains


class Boosted:
    """Unfitted boosted trees for a number (squared error) or for classes 0 and 1 (log-loss)."""

    def __init__(self, label: str, rounds: int = 100, depth: int = 6, step: float = 0.3, classes: bool = True,
                 rows_per_task: int = ROWS_PER_TASK):
        self.label, self.rounds, self.depth, self.step, self.classes = label, rounds, depth, step, classes
        self.rows_per_task = rows_per_task

    def fit(self, train: DataFrame, features) -> "BoostedModel":
        ship_package(train.sparkSession)
        features, d, label = list(features), len(features), F.col(self.label).cast("double")
        found = train.agg(F.count(F.lit(1)), F.avg(label), *[_quantiles(F.col(c).cast("double")) for c in features]).first()
        n, start = found[0], found[1]
        if not n:
            raise ValueError("no rows to fit boosted trees on")
        if self.classes:
            share = min(max(start, 1e-6), 1 - 1e-6)
            start = math.log(share / (1 - share))
        edges = [_edges(values) for values in found[2:]]
        cores, classes = train.sparkSession.sparkContext.defaultParallelism, self.classes
        tasks = 1 if n <= self.rows_per_task else max(cores, math.ceil(n / self.rows_per_task))
        settings = (d, self.rounds, self.depth, self.step)

        def read(batches) -> Rows:
            ids, y, x = [np.empty(0, np.int64)], [np.empty(0)], [np.empty((0, d), "u1")]
            for pdf in batches:
                ids.append(pdf["_id"].to_numpy())
                y.append(pdf["_y"].to_numpy())
                x.append(np.stack([np.searchsorted(e, pdf[f"_{i}"]) for i, e in enumerate(edges)], 1).astype("u1"))
            order = np.argsort(np.concatenate(ids), kind="stable")  # sums are rounded alike in every run
            return Rows(np.concatenate(x)[order], np.concatenate(y)[order], start, classes)

        def grow(batches):
            for nodes, gains in boost(read(batches), *settings):
                yield pd.DataFrame({"nodes": [nodes.tobytes()], "gains": [gains]})

        dealt = train.select(
            F.xxhash64(*train.columns).alias("_id"), label.alias("_y"), *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(features)],
        ).repartitionById(tasks, F.pmod(F.col("_id"), F.lit(tasks)).cast("int"))
        if tasks == 1:
            trees = [(bytes(r["nodes"]), list(r["gains"])) for r in dealt.mapInPandas(grow, "nodes binary, gains array<double>").collect()]
        else:
            packed = dealt.mapInPandas(lambda batches: iter([pd.DataFrame({"rows": [pickle.dumps(read(batches))]})]), "rows binary")
            rows = DealtRows(packed.rdd.map(lambda r: pickle.loads(r["rows"])))
            trees = [(nodes.tobytes(), gains.tolist()) for nodes, gains in boost(rows, *settings)]
            rows.release()
            rows.parts.unpersist()
        return BoostedModel([t for t, _ in trees], [g for _, g in trees], features, edges, start, classes)


class BoostedModel:
    """Fitted boosted trees: a few kB a round, whatever the number of rows."""

    def __init__(self, trees: list[bytes], gains: list[list[float]], features: list[str], edges: list[list[float]],
                 start: float, classes: bool):
        self.trees, self.gains, self.features, self.edges, self.start, self.classes = trees, gains, features, edges, start, classes

    def transform(self, rows: DataFrame) -> DataFrame:
        """`rows` with a prediction, and for classes a probability."""
        ship_package(rows.sparkSession)
        trees, edges, start = self.trees, self.edges, self.start

        @F.pandas_udf("double")
        def margin(*columns: pd.Series) -> pd.Series:
            x = np.stack([np.searchsorted(e, c) for e, c in zip(edges, columns)], 1).astype("u1")
            return pd.Series(start + sum(_leaf_values(np.frombuffer(t, NODE), x) for t in trees))

        out = rows.withColumn("_margin", margin(*[F.col(c).cast("double") for c in self.features]))
        if not self.classes:
            return out.withColumnRenamed("_margin", "prediction")
        p = 1 / (1 + F.exp(-F.col("_margin")))
        return out.withColumns({
            "probability": array_to_vector(F.array(1 - p, p)), "prediction": (F.col("_margin") > 0).cast("double")}).drop("_margin")

    def importances(self) -> np.ndarray:
        """Mean over the trees of each input's share in the tree's gains."""
        gains = np.array(self.gains).reshape(-1, len(self.features))
        total = gains.sum(1)
        return (gains[total > 0] / total[total > 0, None]).sum(0)

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        spark.createDataFrame(
            [(i, bytearray(t), g) for i, (t, g) in enumerate(zip(self.trees, self.gains))], "round int, nodes binary, gains array<double>",
        ).coalesce(1).write.mode("overwrite").parquet(path + "/trees")
        spark.createDataFrame([(self.features, self.edges, self.start, self.classes)], INPUTS).coalesce(1).write.mode("overwrite").parquet(path + "/inputs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        r = spark.read.schema(INPUTS).parquet(path + "/inputs").first()
        trees = sorted(spark.read.parquet(path + "/trees").collect(), key=lambda t: t["round"])
        return cls([bytes(t["nodes"]) for t in trees], [list(t["gains"]) for t in trees], r["features"], r["edges"], r["start"], r["classes"])
