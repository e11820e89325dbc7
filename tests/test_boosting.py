import numpy as np
import pandas as pd
import pytest

from barcast.operators.boosting import Boosted, BoostedModel


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 3))
    y = 3 * (x[:, 0] > 0) + x[:, 1] + rng.normal(size=3000) / 10
    return spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y, "up": (y > 1.5).astype(int)})).persist()


def jobs_of(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setJobGroup("other", "other")


def test_a_fit_takes_few_jobs_whatever_its_rounds(spark, rows):
    for rounds in (2, 60):
        _, jobs = jobs_of(spark, f"boosted-{rounds}", lambda: Boosted("y", rounds, classes=False).fit(rows, ["a", "b", "c"]))
        assert jobs <= 6


def test_rows_dealt_over_tasks_give_the_same_trees(spark, rows, tmp_path):
    whole = Boosted("up", 20, 4).fit(rows, ["a", "b", "c"])
    dealt = Boosted("up", 20, 4, rows_per_task=1600).fit(rows, ["a", "b", "c"])
    p, q = (m.transform(rows).select("a", "probability").toPandas().sort_values("a")["probability"].map(lambda v: v[1]) for m in (whole, dealt))
    assert np.abs(p.to_numpy() - q.to_numpy()).max() < 1e-6
    dealt.save(str(tmp_path))
    again = BoostedModel.load(spark, str(tmp_path))
    assert (again.trees, again.edges, again.features) == (dealt.trees, dealt.edges, dealt.features)


def test_both_kinds_learn(rows):
    number = Boosted("y", 50, classes=False).fit(rows, ["a", "b", "c"])
    found = number.transform(rows).select("y", "prediction").toPandas()
    assert np.sqrt(((found["y"] - found["prediction"]) ** 2).mean()) < 0.15
    assert number.importances().argmin() == 2
    found = Boosted("up", 50).fit(rows, ["a", "b", "c"]).transform(rows).select("up", "prediction").toPandas()
    assert (found["up"] == found["prediction"]).mean() > 0.98
