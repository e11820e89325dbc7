"""Random forests whose trees grow, and vote, in parallel tasks.

MLlib grows all trees level by level and keeps every node in the driver, which
unpruned trees outgrow. Here inputs are cut into 32 bins, so a row takes a few
bytes, and whole trees grow in the tasks. A tree with more rows than one task
should hold is first split by sums over all tasks, until each part of it, a box in
the space of bins, is small enough. A forest is a table of one row per tree and box.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.session import ship_package

BINS = 32
DEPTH = 30
ROWS_PER_TASK = 1_000_000
NODES_AT_ONCE = 1_024
NODE = np.dtype([("feature", "u1"), ("cut", "u1"), ("left", "i4"), ("value", "f8")])
TREES = "tree int, low binary, high binary, nodes binary, gains array<double>"
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])


def _row_type(d: int) -> np.dtype:
    return np.dtype([("id", "u8"), ("y", "f8"), ("w", "f8"), ("x", "u1", (d,))])


def _draws(ids: np.ndarray, tree: int, seed: int | None) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row: Poisson numbers that
    depend on the row and the tree alone, so every task finds the same. Without a
    seed nothing is drawn, and each row counts once."""
    if seed is None:
        return np.ones(len(ids))
    z = ids + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, "right")


def _inside(x: np.ndarray, low: bytes, high: bytes) -> np.ndarray:
    return ((x >= np.frombuffer(low, "u1")) & (x <= np.frombuffer(high, "u1"))).all(1)


def _best_cut(w: np.ndarray, wy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(gain, last bin of the left side) for each row of sums per bin. The gain is
    the drop in squared error, which for labels 0 and 1 is half that in Gini impurity."""
    w, wy = w.cumsum(1), wy.cumsum(1)
    all_w, all_wy = w[:, -1:], wy[:, -1:]
    rest = all_w - w
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where((w > 0) & (rest > 0), wy**2 / w + (all_wy - wy) ** 2 / rest, -np.inf)
        cut = score.argmax(1)
        gain = score[np.arange(len(cut)), cut] - (all_wy**2 / all_w)[:, 0]
    return gain, cut


def _node_cuts(cell: np.ndarray, w: np.ndarray, wy: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """`_best_cut` of n nodes from each row's cell, node * BINS + bin. Nodes of few
    rows (`most` at most) leave most bins empty, which are left out."""
    w, wy = np.bincount(cell, w, n * BINS), np.bincount(cell, wy, n * BINS)
    if most > BINS // 2:
        return _best_cut(w.reshape(-1, BINS), wy.reshape(-1, BINS))
    used = np.flatnonzero(w)
    own = used // BINS
    at = own * most + np.arange(len(used)) - np.searchsorted(own, np.arange(n))[own]
    packed = np.zeros((3, n * most))
    packed[:, at] = w[used], wy[used], used % BINS
    few_w, few_wy, bins = packed.reshape(3, n, most)
    gain, cut = _best_cut(few_w, few_wy)
    return gain, bins[np.arange(n), cut]


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, tried: int, rng, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, gain per input) of one tree over binned rows, level by level. Each
    node tries `tried` random inputs and stays a leaf if none of them helps."""
    d, node, k, total = x.shape[1], np.zeros(len(x), np.int64), 1, 1
    x, row = x.ravel(), np.arange(len(x)) * d  # rows are moved by their place in x
    levels, gains = [], np.zeros(d)
    for level in range(depth + 1):
        nodes, wy = np.zeros(k, NODE), w * y
        sums, sums_y = np.bincount(node, w, k), np.bincount(node, wy, k)
        nodes["value"], nodes["left"] = sums_y / sums, -1
        levels.append(nodes)
        if level == depth:
            break
        picked, best = rng.random((k, d)).argsort(1)[:, :tried], np.zeros(k)
        feature, cut = np.zeros(k, np.int64), np.zeros(k, np.int64)
        size = np.bincount(node, minlength=k)
        first = np.cumsum(size) - size
        mixed = np.flatnonzero(np.minimum.reduceat(y, first) < np.maximum.reduceat(y, first))  # others stay leaves
        if not len(mixed):
            break
        mixed = mixed[np.argsort(size[mixed], kind="stable")]
        size = size[mixed]
        ends = np.cumsum(size)
        at = np.repeat(np.arange(len(mixed)), size)
        moved = np.arange(ends[-1]) + (first[mixed] - ends + size).take(at)
        row, y, w, wy = (v.take(moved) for v in (row, y, w, wy))
        for a in range(0, len(mixed), NODES_AT_ONCE):
            own_nodes = mixed[a : a + NODES_AT_ONCE]
            n = len(own_nodes)
            rows = slice(ends[a] - size[a], ends[a + n - 1])
            own = at[rows] - a
            for inputs in picked[own_nodes].T:
                cell = own * BINS + x.take(row[rows] + inputs.take(own))
                gain, last = _node_cuts(cell, w[rows], wy[rows], n, size[a + n - 1])
                better = gain > best[own_nodes]
                chosen = own_nodes[better]
                best[chosen], feature[chosen], cut[chosen] = gain[better], inputs[better], last[better]
        parent = best > 1e-12 * (1 + sums_y**2 / sums)  # less is a rounding error
        nodes["feature"], nodes["cut"] = feature, cut
        np.add.at(gains, feature[parent], best[parent])
        child = 2 * (np.cumsum(parent) - 1)
        nodes["left"][parent] = total + child[parent]
        k = 2 * int(parent.sum())
        if not k:
            break
        total += k
        node = np.where(parent, child, k)[mixed].take(at)  # k and above: rows of new leaves, sorted to the end
        node += x.take(row + feature[mixed].take(at)) > cut[mixed].take(at)
        order = np.argsort(node.astype("u2") if k < 2**16 - 1 else node, kind="stable")[: np.count_nonzero(node < k)]
        row, y, w, node = (v.take(order) for v in (row, y, w, node))
    return np.concatenate(levels), gains


def _leaf_values(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    left, feature, cut = nodes["left"].astype("i8"), nodes["feature"].astype("i8"), nodes["cut"].copy()
    at, moving, d, x = np.zeros(len(x), np.int64), np.arange(len(x)), x.shape[1], x.ravel()
    while len(moving):
        here = at.take(moving)
        inner = left.take(here) >= 0
        moving, here = moving[inner], here[inner]
        at[moving] = left.take(here) + (x.take(moving * d + feature.take(here)) > cut.take(here))
    return nodes["value"][at]


def _quantiles(column) -> Column:
    """257 evenly spaced quantiles, from which `_edges` cuts an input into bins."""
    return F.percentile_approx(column, F.array(*[F.lit(i / 256) for i in range(257)]), 10_000)


def _edges(quantiles: list[float]) -> list[float]:
    distinct = sorted(set(quantiles))
    return distinct[:-1] if len(distinct) <= BINS else sorted(set(quantiles[8:-1:8]))


def _sampled_tree(rows: np.ndarray, tree: int, seed: int, tried: int, low: bytes, high: bytes) -> tuple[np.ndarray, np.ndarray]:
    """One tree on its own bootstrap sample of the rows inside a box."""
    w = rows["w"] * _draws(rows["id"], tree, seed)
    drawn = w > 0
    if not drawn.any():  # a sample of very few rows can come out empty
        w, drawn = rows["w"], rows["w"] > 0
    return grow(rows["x"][drawn], rows["y"][drawn], w[drawn], tried, np.random.default_rng([seed or 0, tree, *low, *high]))


class Forest:
    """An unfitted forest: a mean of `trees` unpruned trees on bootstrap samples,
    each node trying the square root of the inputs' number (for classes) or all.
    Without a seed, trees see every row once and try all inputs."""

    def __init__(self, label: str, trees: int = 100, classes: bool = True, seed: int | None = 42, weight: str | None = None,
                 rows_per_task: int = ROWS_PER_TASK):
        self.label, self.trees, self.classes, self.seed, self.weight = label, trees, classes, seed, weight
        self.rows_per_task = rows_per_task

    def _tried(self, d: int) -> int:
        return math.ceil(math.sqrt(d)) if self.classes and self.seed is not None else d

    def fit(self, train: DataFrame, features) -> "ForestModel":
        ship_package(train.sparkSession)
        features, d = list(features), len(features)
        tried = self._tried(d)
        found = train.agg(F.count(F.lit(1)), *[_quantiles(F.col(c).cast("double")) for c in features]).first()
        if not found[0]:
            raise ValueError("no rows to fit a forest on")
        edges = [_edges(values) for values in found[1:]]
        dtype, seed, trees = _row_type(d), self.seed, self.trees

        def pack(batches):
            for pdf in batches:
                rows = np.empty(len(pdf), dtype)
                rows["id"], rows["y"], rows["w"] = pdf["_id"].to_numpy().view("u8"), pdf["_y"], pdf["_w"]
                for i, e in enumerate(edges):
                    rows["x"][:, i] = np.searchsorted(e, pdf.iloc[:, i])
                yield pd.DataFrame({"rows": [rows.tobytes()]})

        packed = train.select(
            *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(features)], F.xxhash64(*train.columns).alias("_id"),
            F.col(self.label).cast("double").alias("_y"), (F.col(self.weight).cast("double") if self.weight else F.lit(1.0)).alias("_w"),
        ).mapInPandas(pack, "rows binary").persist()
        whole = (bytes(d), bytes([BINS - 1] * d))
        tasks = min(trees, 2 * train.sparkSession.sparkContext.defaultParallelism)
        if found[0] <= self.rows_per_task:
            parts, gains = [(*whole, list(range(i, trees, tasks))) for i in range(tasks)], []
        else:
            parts, gains = self._boxes(packed, whole, d, tried)

        def deal(batches):
            for pdf in batches:
                for data in pdf["rows"]:
                    rows = np.frombuffer(data, dtype)
                    for i, (low, high, _) in enumerate(parts):
                        mine = data if (low, high) == whole else rows[_inside(rows["x"], low, high)].tobytes()
                        if mine:
                            yield pd.DataFrame({"part": [i], "rows": [mine]})

        def grow_part(batches):
            found = [pdf for pdf in batches if len(pdf)]
            if not found:
                return
            low, high, own = parts[found[0]["part"].iloc[0]]
            rows = np.frombuffer(b"".join(data for pdf in found for data in pdf["rows"]), dtype)
            rows = rows[np.argsort(rows["id"], kind="stable")]
            for tree in own:
                nodes, gain = _sampled_tree(rows, tree, seed, tried, low, high)
                yield pd.DataFrame({"tree": [tree], "low": [low], "high": [high], "nodes": [nodes.tobytes()], "gains": [gain]})

        table = packed.mapInPandas(deal, "part int, rows binary").repartitionById(len(parts), F.col("part")).mapInPandas(grow_part, TREES)
        if gains:
            table = table.unionByName(train.sparkSession.createDataFrame(gains, TREES))
        table = table.persist()
        table.count()
        packed.unpersist()
        return ForestModel(table, features, edges, trees, self.classes)

    def predict_folds(self, rows: DataFrame, features, fold: str, row_id: Column) -> DataFrame:
        """The rows of weight 0, each with the class (`prediction`) that a forest
        grown on the weighted rows of its fold gives it.

        All folds share one job: a task gets a fold's rows, grows some of its trees
        and lets them vote at once, so no forest is kept. `row_id` is a number of the
        row for its bootstrap draws. Folds of more rows than a task should hold are
        fitted one by one.
        """
        spark = rows.sparkSession
        ship_package(spark)
        features, d, seed, trees = list(features), len(features), self.seed, self.trees
        trains = F.col(self.weight) > 0
        found = rows.groupBy(fold).agg(
            F.count_if(trains), F.count(F.lit(1)), *[_quantiles(F.when(trains, F.col(c).cast("double"))) for c in features]).collect()
        if not all(r[1] for r in found):
            raise ValueError("no rows to fit a forest on")
        large = [r[0] for r in found if r[2] > self.rows_per_task]
        edges = {r[0]: [_edges(values) for values in r[3:]] for r in found if r[0] not in large}
        out = rows.limit(0).withColumn("prediction", F.lit(0))
        for f in large:
            own = rows.where(F.col(fold) == f)
            model = self.fit(own.where(trains), features)
            out = out.unionByName(model.transform(own.where(~trains)).select(*rows.columns, F.col("prediction").cast("int")))
        if not edges:
            return out

        @F.pandas_udf("binary")
        def place(folds: pd.Series, *columns: pd.Series) -> pd.Series:
            x = np.zeros((len(folds), d), "u1")
            for f, at in folds.groupby(folds).indices.items():
                for i, c in enumerate(columns):
                    x[at, i] = np.searchsorted(edges[f][i], c.to_numpy()[at])
            return pd.Series([r.tobytes() for r in x], dtype=object)

        binned = (rows.where(~F.col(fold).isin(large)) if large else rows).withColumn(
            "_x", place(F.col(fold), *[F.col(c).cast("double") for c in features]))
        dtype, tried = _row_type(d), self._tried(d)
        groups = min(trees, math.ceil(4 * spark.sparkContext.defaultParallelism / len(edges)))
        parts = [(f, g) for f in edges for g in range(groups)]
        first = {f: i * groups for i, f in enumerate(edges)}

        def deal(batches):
            for pdf in batches:
                packed = np.empty(len(pdf), dtype)
                packed["id"], packed["y"], packed["w"] = pdf["_id"].to_numpy().view("u8"), pdf["_y"], pdf["_w"]
                packed["x"] = np.frombuffer(b"".join(pdf["_x"]), "u1").reshape(-1, d)
                for f, at in pdf.groupby("_fold").indices.items():
                    yield pd.DataFrame({"part": range(first[f], first[f] + groups), "rows": [packed[at].tobytes()] * groups})

        def vote(batches):
            found = [pdf for pdf in batches if len(pdf)]
            if not found:
                return
            f, group = parts[found[0]["part"].iloc[0]]
            data = np.frombuffer(b"".join(b for pdf in found for b in pdf["rows"]), dtype)
            train, asked = data[data["w"] > 0], data["x"][data["w"] == 0]
            train = train[np.argsort(train["id"], kind="stable")]
            asked = np.unique(asked, axis=0)
            votes = np.zeros(len(asked))
            for tree in range(group, trees, groups):
                votes += _leaf_values(_sampled_tree(train, tree, seed, tried, bytes(d), bytes([BINS - 1] * d))[0], asked)
            yield pd.DataFrame({"_fold": f, "_x": [r.tobytes() for r in asked], "_p": votes})

        kind = rows.schema[fold].dataType.simpleString()
        votes = binned.select(
            F.col(fold).alias("_fold"), row_id.alias("_id"), F.col(self.label).cast("double").alias("_y"), F.col(self.weight).cast("double").alias("_w"), "_x",
        ).mapInPandas(deal, "part int, rows binary").repartitionById(len(parts), F.col("part")).mapInPandas(
            vote, f"_fold {kind}, _x binary, _p double")
        mean = votes.groupBy(F.col("_fold").alias(fold), "_x").agg((F.sum("_p") / trees).alias("_mean"))
        return out.unionByName(binned.where(~trains).join(mean.hint("merge"), [fold, "_x"]).select(
            *rows.columns, (F.col("_mean") > 0.5).cast("int").alias("prediction")))

    def _boxes(self, packed: DataFrame, whole, d: int, tried: int):
        """Boxes of at most `rows_per_task` drawn rows that together make up each
        tree, and the gains of the splits between them. Only sums per bin are moved."""
        dtype, seed, limit = _row_type(d), self.seed, self.rows_per_task
        large, parts, gains = [(t, *whole, 0) for t in range(self.trees)], [], []
        while large:
            boxes, large = large, []

            def sums(batches):
                out = np.zeros((len(boxes), 3, d, BINS))
                for pdf in batches:
                    for data in pdf["rows"]:
                        rows = np.frombuffer(data, dtype)
                        for i, (tree, low, high, _) in enumerate(boxes):
                            own = rows[_inside(rows["x"], low, high)]
                            w = own["w"] * _draws(own["id"], tree, seed)
                            for f in range(d):
                                for j, v in enumerate((w, w * own["y"], None)):
                                    out[i, j, f] += np.bincount(own["x"][:, f], v, BINS)
                yield pd.DataFrame({"box": range(len(boxes)), "sums": [s.ravel() for s in out]})

            def split(key, pdf):
                tree, low, high, level = boxes[key[0]]
                w, wy, n = np.sum(np.stack(pdf["sums"]), 0).reshape(3, d, BINS)
                picked = np.random.default_rng([seed or 0, tree, *low, *high]).permutation(d)[:tried]
                gain, cut = _best_cut(w[picked], wy[picked])
                i = int(np.nan_to_num(gain, nan=-1.0).argmax())
                left = n[picked[i], : cut[i] + 1].sum()
                return pd.DataFrame({"box": [key[0]], "feature": [picked[i]], "cut": [cut[i]], "gain": [gain[i]],
                                     "left": [left], "right": [n[0].sum() - left]})

            cuts = packed.mapInPandas(sums, "box int, sums array<double>").groupBy("box").applyInPandas(
                split, "box int, feature int, cut int, gain double, left double, right double").collect()
            for c in cuts:
                tree, low, high, level = boxes[c["box"]]
                if not c["gain"] > 0 or level == DEPTH:
                    parts.append((low, high, [tree]))
                    continue
                gains.append((tree, None, None, None, [c["gain"] * (f == c["feature"]) for f in range(d)]))
                f, cut = c["feature"], c["cut"]
                sides = ((low, high[:f] + bytes([cut]) + high[f + 1:], c["left"]), (low[:f] + bytes([cut + 1]) + low[f + 1:], high, c["right"]))
                for a, b, n in sides:
                    if n > limit:
                        large.append((tree, a, b, level + 1))
                    else:
                        parts.append((a, b, [tree]))
        return parts, gains


class ForestModel:
    def __init__(self, table: DataFrame, features: list[str], edges: list[list[float]], trees: int, classes: bool):
        self.table, self.features, self.edges, self.trees, self.classes = table, features, edges, trees, classes

    def _binned(self, rows: DataFrame) -> DataFrame:
        ship_package(rows.sparkSession)
        edges = self.edges

        @F.pandas_udf("binary")
        def place(*columns: pd.Series) -> pd.Series:
            x = np.stack([np.searchsorted(e, c) for e, c in zip(edges, columns)], 1).astype("u1")
            return pd.Series([r.tobytes() for r in x], dtype=object)

        return rows.withColumn("_x", place(*[F.col(c).cast("double") for c in self.features]))

    def _votes(self, binned: DataFrame, each: bool) -> DataFrame:
        """For every distinct row of bins, the trees' votes or partial sums of them."""
        d = len(self.features)
        parts = min(self.trees, 2 * binned.sparkSession.sparkContext.defaultParallelism)

        def pack(batches):
            for pdf in batches:
                if len(pdf):
                    yield pd.DataFrame({"rows": [b"".join(pdf["_x"])]})

        def vote(batches):
            found = pd.concat(list(batches) or [pd.DataFrame(columns=["tree", "low", "high", "nodes", "rows"])])
            grown = found[found["nodes"].notna()]
            for data in found["rows"].dropna():
                x = np.frombuffer(data, "u1").reshape(-1, d)
                own = {t: i for i, t in enumerate(sorted(set(grown["tree"])))}
                votes = np.zeros((len(x), len(own) if each else 1))
                for tree, low, high, nodes in zip(grown["tree"], grown["low"], grown["high"], grown["nodes"]):
                    inside = np.flatnonzero(_inside(x, low, high))
                    votes[inside, own[tree] if each else 0] += _leaf_values(np.frombuffer(nodes, NODE), x[inside])
                yield pd.DataFrame({"_x": [r.tobytes() for r in x], "_p": list(votes)})

        nothing = F.lit(None).cast("binary")
        asked = binned.select("_x").distinct().mapInPandas(pack, "rows binary").select(
            F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(None).cast("int").alias("tree"),
            nothing.alias("low"), nothing.alias("high"), nothing.alias("nodes"), "rows")
        grown = self.table.where("nodes is not null").select(
            (F.col("tree") % parts).alias("part"), "tree", "low", "high", "nodes", nothing.alias("rows"))
        return grown.unionByName(asked).repartitionById(parts, F.col("part")).drop("part").mapInPandas(
            vote, "_x binary, _p array<double>")

    def transform(self, rows: DataFrame) -> DataFrame:
        """`rows` with the trees' mean as prediction, or for classes as probability."""
        binned = self._binned(rows)
        mean = self._votes(binned, each=False).groupBy("_x").agg((F.sum(F.col("_p")[0]) / self.trees).alias("_mean"))
        out = binned.join(mean.hint("merge"), "_x").drop("_x")
        if not self.classes:
            return out.withColumnRenamed("_mean", "prediction")
        return out.withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_mean"), F.col("_mean"))),
            "prediction": (F.col("_mean") > 0.5).cast("double"),
        }).drop("_mean")

    def tree_votes(self, rows: DataFrame) -> DataFrame:
        """One row per row and tree, with the tree's own value as p."""
        binned = self._binned(rows)
        votes = self._votes(binned, each=True).select("_x", F.explode("_p").alias("p"))
        return binned.join(votes.hint("merge"), "_x").drop("_x")

    def importances(self) -> np.ndarray:
        """Mean over the trees of each input's share in the tree's gains."""
        d = len(self.features)
        per_tree = self.table.groupBy("tree").agg(*[F.sum(F.col("gains")[i]).alias(f"g{i}") for i in range(d)])
        total = sum((F.col(f"g{i}") for i in range(d)), F.lit(0.0))
        return np.array(per_tree.where(total > 0).agg(*[F.coalesce(F.sum(F.col(f"g{i}") / total), F.lit(0.0)) for i in range(d)]).first())

    def release(self) -> None:
        self.table.unpersist()

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path + "/trees")
        self.table.sparkSession.createDataFrame(
            [(self.features, self.edges, self.trees, self.classes)],
            "features array<string>, edges array<array<double>>, trees int, classes boolean",
        ).write.mode("overwrite").json(path + "/inputs")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        r = spark.read.schema("features array<string>, edges array<array<double>>, trees int, classes boolean").json(path + "/inputs").first()
        return cls(spark.read.parquet(path + "/trees"), r["features"], r["edges"], r["trees"], r["classes"])
