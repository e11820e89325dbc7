"""A stored result is reused only while its input, split and model are the same and whole."""

import pandas as pd
from pyspark.sql import functions as F

from barcast.operators import splits
from barcast.plans import modeling, yearly
from barcast.sources import store


def test_a_file_rewritten_under_its_name_gives_a_new_version(spark, tmp_path):
    file = str(tmp_path / "rows.parquet")
    pd.DataFrame({"id": range(10)}).to_parquet(file)
    before = store.fingerprint(spark.read.parquet(file))
    assert store.fingerprint(spark.read.parquet(file)) == before
    pd.DataFrame({"id": range(500, 900)}).to_parquet(file)
    assert store.fingerprint(spark.read.parquet(file)) != before


def test_another_split_or_model_gives_another_version(spark, sf001):
    split = modeling.monthly_split(spark, sf001)
    swapped = split.withColumn("role", F.when(F.col("role") == "train", "test").otherwise("train"))
    names = {
        modeling._training_version(split, "return", "ridge"),
        modeling._training_version(swapped, "return", "ridge"),
        modeling._training_version(split, "return", "forest"),
    }
    assert len(names) == 3


def test_a_model_without_its_last_part_is_not_taken_for_whole(spark, tmp_path):
    path = str(tmp_path / "model")
    spark.range(1).write.parquet(path + "/metadata")
    assert not store.is_saved_model(spark, path)
    store.mark_model_saved(spark, path)
    assert store.is_saved_model(spark, path)


def test_no_series_with_enough_rows_gives_no_fold_scores(spark, sf001):
    rows = yearly.prepared_rows(spark, sf001).limit(0)
    scores = yearly._fold_accuracy(splits.kfold_folds(rows, 10), "fold")
    assert scores.count() == 0 and "accuracy" in scores.columns
