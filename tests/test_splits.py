"""Splits, folds and bootstrap draws against direct Python versions."""

import datetime as dt
import hashlib

from barcast.operators import splits as S


def rows(spark, sizes):
    data = [(s, dt.date(2000 + i, 1, 1), i % 2) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(data, "series string, period date, next_direction int")


def counts(df, *keys):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in keys)
        out[k] = out.get(k, 0) + 1
    return out


def test_holdout_sizes(spark):
    split = S.chronological_split(rows(spark, {"a": 25, "b": 257, "c": 294}))
    c = counts(split, "series", "role")
    assert (c[("a", "train")], c[("a", "test")]) == (20, 5)
    assert (c[("b", "train")], c[("b", "test")]) == (205, 52)
    assert (c[("c", "train")], c[("c", "test")]) == (235, 59)


def test_walk_forward_sizes(spark):
    folds = S.walk_forward_folds(rows(spark, {"a": 25, "tiny": 5}), 5)
    c = counts(folds, "series", "fold", "role")
    assert [c[("a", i, "train")] for i in range(1, 6)] == [5, 9, 13, 17, 21]
    assert all(c[("a", i, "test")] == 4 for i in range(1, 6))
    assert not any(k[0] == "tiny" for k in c)
    later = {r["period"] for r in folds.where("series = 'a' AND fold = 1 AND role = 'test'").collect()}
    assert later == {dt.date(2000 + i, 1, 1) for i in range(5, 9)}


def test_kfold_sizes(spark):
    folds = S.kfold_folds(rows(spark, {"a": 25, "short": 9}), 10)
    c = counts(folds, "series", "fold")
    assert [c[("a", f)] for f in range(1, 11)] == [3] * 5 + [2] * 5
    assert not any(k[0] == "short" for k in c)


def test_loo_needs_two_rows(spark):
    folds = S.loo_folds(rows(spark, {"a": 3, "one": 1}))
    assert sorted(r["fold"] for r in folds.collect()) == [1, 2, 3]


def expected_draw(seed, series, r, j, n):
    v = int.from_bytes(hashlib.md5(f"{seed}|{series}|{r}|{j}".encode()).digest()[:8], "big")
    return 1 + v % n


def test_bootstrap_weights(spark):
    n, b = 7, 6
    out = S.bootstrap_samples(rows(spark, {"a": n, "b": 3}), b=b, seed=42).collect()
    for r in range(1, b + 1):
        want = [0] * n
        for j in range(1, n + 1):
            want[expected_draw(42, "a", r, j, n) - 1] += 1
        got = sorted((x for x in out if x["series"] == "a" and x["replicate"] == r), key=lambda x: x["period"])
        assert [x["weight"] for x in got] == want
        assert all(x["skipped"] == (0 not in want) for x in got)


def test_bootstrap_draws_are_never_broadcast(spark, tmp_path):
    rows(spark, {"a": 7, "b": 3}).write.parquet(str(tmp_path / "rows"))
    samples = S.bootstrap_samples(spark.read.parquet(str(tmp_path / "rows")), b=6)
    assert "BroadcastHashJoin" not in samples._jdf.queryExecution().executedPlan().toString()


def test_prepared_rows_dedupe(spark):
    schema = ("series string, period date, hl_range_pct double, prev_hl_range_pct double, "
              "recovery_rate_pct double, prev_recovery_rate_pct double, body_ratio double, "
              "upper_shadow_pct double, lower_shadow_pct double, next_direction int")
    d = dt.date(2001, 1, 1)
    data = [
        ("a", d, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        ("a", d, 1.0, 9.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0),
        ("a", d, 1.0, 9.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0),
        ("a", dt.date(2002, 1, 1), None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    df = spark.createDataFrame(data, schema)
    out = S.prepared_training_rows(df).collect()
    assert len(out) == 1 and out[0]["hl_range_pct"] == 1.0 and out[0]["next_direction"] == 0
    q = {r["reason"]: 0 for r in S.prepared_quarantine(df).collect()}
    assert set(q) == {"null_value", "repeat"}


def test_standardize_uses_train_only(spark):
    data = [("a", dt.date(2000 + i, 1, 1), float(v), "train" if i < 4 else "test")
            for i, v in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(data, "series string, period date, x double, role string")
    out = sorted(S.standardize(df, ["x"]).collect(), key=lambda r: r["period"])
    m, s = 2.5, (1.25) ** 0.5
    assert abs(out[0]["x"] - (1 - m) / s) < 1e-12
    assert abs(out[4]["x"] - (100 - m) / s) < 1e-12
