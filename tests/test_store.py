"""Versioned stored tables: stable names, reuse on unchanged input, new
versions for new input or parameters."""

import tempfile

from barcast.sources import store


def test_fingerprint_names_input_and_params(spark):
    root = tempfile.mkdtemp(prefix="store-input-")
    spark.range(10).write.parquet(root + "/a")
    a1 = store.fingerprint(spark.read.parquet(root + "/a"))
    a2 = store.fingerprint(spark.read.parquet(root + "/a"))
    assert a1 == a2
    assert store.fingerprint(spark.read.parquet(root + "/a"), params={"k": 1}) != a1
    spark.range(5).write.mode("append").parquet(root + "/a")
    assert store.fingerprint(spark.read.parquet(root + "/a")) != a1
    mem = spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string")
    assert store.fingerprint(mem) == store.fingerprint(mem.orderBy("b"))


def test_write_version_skips_complete(spark):
    df = spark.range(3)
    path, written = store.write_version(df, "unit_table", "v1")
    assert written and store.is_complete(spark, path)
    path2, written2 = store.write_version(spark.range(99), "unit_table", "v1")
    assert path2 == path and not written2
    assert spark.read.parquet(path).count() == 3


def test_reuse_builds_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    assert store.reuse(spark, "unit_reuse", "v1", build).count() == 4
    assert store.reuse(spark, "unit_reuse", "v1", build).count() == 4
    assert len(calls) == 1


def test_refresh_feature_store_rerun_writes_nothing(spark, data_dir):
    from barcast.plans import forecast

    root = f"{data_dir}/sf0.001"
    first = {r["table"]: r["rows"] for r in forecast.refresh_feature_store(spark, root).collect()}
    assert len(first) == 8 and first["daily_bars"] > 0
    versions = {t: sorted(store.child_names(spark, f"{store.store_root(spark)}/{t}")) for t in first}
    again = {r["table"]: r["rows"] for r in forecast.refresh_feature_store(spark, root).collect()}
    assert again == first
    assert versions == {t: sorted(store.child_names(spark, f"{store.store_root(spark)}/{t}")) for t in first}


def test_upsert_history_is_per_source_folder(spark, data_dir):
    from barcast.plans import daily

    small = daily.upsert_quote_versions(spark, f"{data_dir}/sf0.001").count()
    other = daily.upsert_quote_versions(spark, f"{data_dir}/odd").count()
    again = daily.upsert_quote_versions(spark, f"{data_dir}/sf0.001").count()
    assert small == again
    assert small == daily.upsert_quote_versions(spark, f"{data_dir}/sf0.001", persist=False).count()
    assert other == daily.upsert_quote_versions(spark, f"{data_dir}/odd", persist=False).count()


def test_jobs_read_stored_daily_bars_while_quotes_are_unchanged(spark, data_dir, tmp_path):
    from barcast.plans import daily, features
    from barcast.sources import tables

    root, path = str(tmp_path), f"{tmp_path}/quotes.parquet"
    quotes = tables.quotes(spark, f"{data_dir}/sf0.001")
    quotes.where("series < 'M'").write.parquet(path)
    before = features.monthly_feature_table(spark, root)
    assert all("/quotes.parquet/" in f for f in before.inputFiles())
    daily.daily_bars(spark, root)
    after = features.monthly_feature_table(spark, root)
    assert after.inputFiles() and not any("/quotes.parquet/" in f for f in after.inputFiles())
    assert sorted(map(str, after.collect())) == sorted(map(str, before.collect()))
    quotes.where("series >= 'M'").write.mode("append").parquet(path)
    assert all("/quotes.parquet/" in f for f in features.monthly_feature_table(spark, root).inputFiles())


def test_rows_of_a_replaced_file_leave_the_history(spark, data_dir, tmp_path):
    from barcast.plans import daily
    from barcast.sources import tables

    root, path = str(tmp_path), f"{tmp_path}/quotes.parquet"
    quotes = tables.quotes(spark, f"{data_dir}/sf0.001")
    whole = lambda: sorted(map(str, daily.upsert_quote_versions(spark, root, persist=False).collect()))
    stored = lambda: sorted(map(str, daily.upsert_quote_versions(spark, root).collect()))
    quotes.coalesce(1).write.parquet(path)
    assert stored() == whole()
    # Later files hold fewer months and series; the next one is merged on top.
    quotes.where("ts < '2015-01-01' and series > 'C'").coalesce(1).write.mode("overwrite").parquet(path)
    fewer = stored()
    assert fewer == whole()
    quotes.where("ts >= '2025-01-01'").coalesce(1).write.mode("append").parquet(path)
    assert len(stored()) > len(fewer) and stored() == whole()
