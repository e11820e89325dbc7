"""Forests on seeded, made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.operators.forest import BINS, Forest, ForestModel, _best_cut, _leaf_values, _node_cuts, grow

INPUTS = ("a", "b", "c")


def made_up(spark, n=600):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3))
    y = (x[:, 1] + 0.5 * (x[:, 0] > 0) > 0.2).astype(int)
    return spark.createDataFrame([(i, *map(float, r), int(v)) for i, (r, v) in enumerate(zip(x, y))], "n int, a double, b double, c double, y int")


def test_tree_fits_all_rows_that_bins_tell_apart():
    rng = np.random.default_rng(1)
    x = np.unique(rng.integers(0, 32, (500, 3)).astype("u1"), axis=0)
    y = rng.normal(size=len(x))
    nodes, _ = grow(x, y, np.ones(len(x)), 3, rng)
    assert np.allclose(_leaf_values(nodes, x), y)


def test_nodes_of_few_rows_are_cut_as_if_all_bins_were_searched():
    rng = np.random.default_rng(2)
    own = np.repeat(np.arange(200), rng.integers(1, 9, 200))
    cell = own * BINS + rng.integers(0, BINS, len(own))
    w, y = rng.integers(1, 4, len(own)).astype(float), rng.normal(size=len(own))
    gain, cut = _best_cut(*(np.bincount(cell, v, 200 * BINS).reshape(-1, BINS) for v in (w, w * y)))
    found_gain, found_cut = _node_cuts(cell, w, w * y, 200, 8)
    split = np.isfinite(gain)
    assert 0 < split.sum() < 200
    assert np.array_equal(found_gain, gain) and np.array_equal(found_cut[split], cut[split])


@pytest.mark.parametrize("rows_per_task, classes", [(1_000_000, True), (150, False)])
def test_forest_learns_votes_and_survives_saving(spark, tmp_path, rows_per_task, classes):
    rows = made_up(spark)
    model = Forest("y", trees=6, classes=classes, rows_per_task=rows_per_task).fit(rows.where("n < 400"), INPUTS)
    assert model.table.where("nodes is not null").count() >= (6 if rows_per_task > 600 else 12)
    scored = model.transform(rows.where("n >= 400")).select("n", "y", "prediction").toPandas()
    assert len(scored) == 200 and ((scored["prediction"] > 0.5) == scored["y"]).mean() > 0.85
    assert model.importances().argmax() == 1
    votes = model.tree_votes(rows.where("n >= 400")).groupBy("n").agg(F.count("p").alias("trees"), F.avg("p").alias("mean")).toPandas()
    assert set(votes["trees"]) == {6}
    if not classes:
        both = votes.merge(scored, on="n")
        assert np.allclose(both["mean"], both["prediction"])
    model.save(str(tmp_path / "forest"))
    again = ForestModel.load(spark, str(tmp_path / "forest")).transform(rows.where("n >= 400")).select("n", "prediction").toPandas()
    assert dict(zip(again["n"], again["prediction"])) == pytest.approx(dict(zip(scored["n"], scored["prediction"])))


def test_folds_share_one_job_and_predict_as_a_fit_per_fold(spark, monkeypatch):
    rng = np.random.default_rng(5)
    data = [(i, float(a), float(b), int(a + b > 0), f, float((i + f) % 3)) for i, (a, b) in enumerate(rng.normal(size=(90, 2))) for f in (1, 2)]
    rows = spark.createDataFrame(data, "id long, a double, b double, up int, fold int, w double")
    forest = Forest("up", trees=7, weight="w")
    expected = {}
    for f in (1, 2):
        own = rows.where(F.col("fold") == f)
        scored = forest.fit(own.where("w > 0"), ["a", "b"]).transform(own.where("w = 0"))
        expected |= {(r["id"], f): int(r["prediction"]) for r in scored.collect()}
    split = Forest("up", trees=7, weight="w", rows_per_task=10).predict_folds(rows, ["a", "b"], "fold", F.xxhash64(*rows.columns))
    assert {(r["id"], r["fold"]) for r in split.collect()} == set(expected)
    monkeypatch.setattr(Forest, "fit", None)  # no fold needs a fit of its own
    found = forest.predict_folds(rows, ["a", "b"], "fold", F.xxhash64(*rows.columns))
    assert {(r["id"], r["fold"]): r["prediction"] for r in found.collect()} == expected


def test_tree_without_seed_sees_every_row_and_input(spark):
    rows = spark.createDataFrame([(i % 20, i // 20, int(i % 20 > i // 20)) for i in range(400)], "a int, b int, y int")
    model = Forest("y", trees=1, seed=None).fit(rows, ["a", "b"])
    assert model.transform(rows).where("prediction != y").isEmpty()
