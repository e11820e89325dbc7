"""Yearly direction models: training, forecast, tree-vote spread, validation.

The yearly forest is pooled over all series on the seven structural candle
features. Validation folds are fitted concurrently; each fold's model is one
distributed fit over every series' rows of that fold.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.formats import year_span
from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import metrics as MT
from barcast.operators import models as MO
from barcast.operators import splits as S
from barcast.operators.features import YEARLY_FEATURE_SETS, YEARLY_STRUCTURAL
from barcast.plans import features as PF
from barcast.plans.modeling import materialise, save_model
from barcast.plans.parallel import run_all
from barcast.sources import store
from barcast.sources import tables as T

LABEL = "next_direction"


# Training and forecast --------------------------------------------------------

def _yearly_table(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    if daily is None:
        return PF.yearly_feature_table(spark, root)
    return FT.yearly_feature_table(B.yearly_bars(daily))


def _quarterly_table(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    if daily is None:
        return PF.quarterly_feature_table(spark, root)
    return FT.yearly_feature_table(B.quarterly_bars(daily))


def yearly_models(spark: SparkSession, root: str, daily: DataFrame | None = None):
    """Holdout and refit forests on the yearly table (from the quote feed, or
    from `daily` bars when given). The split comes back persisted; callers
    release it."""
    table = _yearly_table(spark, root, daily)
    split = S.chronological_split(table).persist()
    data = MO.usable(split, YEARLY_STRUCTURAL, LABEL)
    train = data.where(F.col("role") == "train")
    models = run_all({
        "holdout": lambda: MO.fit(train, YEARLY_STRUCTURAL, MO.forest_classifier(LABEL)),
        "refit": lambda: MO.fit(data, YEARLY_STRUCTURAL, MO.forest_classifier(LABEL)),
    })
    return split, data, models


def yearly_metrics(split: DataFrame, data: DataFrame, models) -> DataFrame:
    """Holdout metrics per series with test rows, with train and test spans."""
    test = data.where(F.col("role") == "test")
    scored = MO.score_classification(models["holdout"], test, LABEL)
    spans = split.groupBy("series").agg(
        F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if(F.col("role") == "test").alias("n_test"),
        year_span(F.min(F.when(F.col("role") == "train", F.col("period"))),
                  F.max(F.when(F.col("role") == "train", F.col("period")))).alias("train_span"),
        year_span(F.min(F.when(F.col("role") == "test", F.col("period"))),
                  F.max(F.when(F.col("role") == "test", F.col("period")))).alias("test_span"),
    )
    return MT.per_series_classification(scored).join(spans, "series").select(
        "series", "n_train", "n_test", "train_span", "test_span",
        "tn", "fp", "fn", "tp", "accuracy", "f1",
    )


def save_yearly(spark: SparkSession, data: DataFrame, models, metrics: DataFrame) -> str:
    """Save both forests (each carries its input list) and the metrics table
    under a version named by the training input."""
    version = store.fingerprint(data.select("series", "period", *YEARLY_STRUCTURAL, LABEL))
    save_model(spark, models["holdout"], "yearly_forest_holdout", version)
    save_model(spark, models["refit"], "yearly_forest_refit", version)
    store.write_version(metrics, "yearly_metrics", version)
    return version


def train_yearly_direction_model(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    split, data, models = yearly_models(spark, root)
    metrics = materialise(yearly_metrics(split, data, models))
    if persist:
        save_yearly(spark, data, models, metrics)
    split.unpersist()
    return metrics


def forecast_rows(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """Each series' latest yearly row before the last-row drop (no label, never
    trained on); none when the latest year itself was dropped for nulls."""
    bars = PF.yearly_bars(spark, root) if daily is None else B.yearly_bars(daily)
    cand = FT.yearly_candidates(bars).where(F.col(LABEL).isNull())
    last = bars.groupBy("series").agg(F.max("period").alias("_last"))
    return cand.join(last, "series").where(F.col("period") == F.col("_last")).drop("_last")


def forecast_next_year(spark: SparkSession, root: str, model=None,
                       daily: DataFrame | None = None) -> DataFrame:
    if model is None:
        split, _, models = yearly_models(spark, root, daily)
        split.unpersist()
        model = models["refit"]
    rows = forecast_rows(spark, root, daily)
    scored = model.transform(rows)
    bull = vector_to_array("probability")[1] * F.lit(100.0)
    return scored.select(
        "series",
        F.add_months(F.col("period"), 12).alias("period"),
        F.when(bull > 50, F.lit("Bullish")).otherwise(F.lit("Bearish")).alias("direction"),
        bull.alias("bullish_pct"),
        (F.lit(100.0) - bull).alias("bearish_pct"),
        *YEARLY_STRUCTURAL,
    )


def tree_vote_interval(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """Every tree's P(up) for each series' forecast row, with their mean and
    5th and 95th percentiles."""
    split, _, models = yearly_models(spark, root, daily)
    split.unpersist()
    votes = models["refit"].tree_votes(forecast_rows(spark, root, daily))
    return votes.groupBy("series", "period").agg(
        F.count(F.lit(1)).cast("int").alias("trees"),
        F.avg("p").alias("mean_up"),
        F.percentile("p", F.lit(0.05)).alias("p5_up"),
        F.percentile("p", F.lit(0.95)).alias("p95_up"),
    ).select("series", F.add_months(F.col("period"), 12).alias("period"),
             "trees", "mean_up", "p5_up", "p95_up")


# Walk-forward validation on quarterly bars ------------------------------------

def walk_forward_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return S.walk_forward_folds(PF.quarterly_feature_table(spark, root), k).select(
        "series", F.col("fold").cast("int"), "period", "role"
    )


def trainable_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    folds = S.walk_forward_folds(PF.quarterly_feature_table(spark, root), k)
    return S.trainable_folds(folds).select(
        "series", F.col("fold").cast("int"), "train_rows", "test_rows", "train_classes", "trainable"
    )


WALK_FORWARD_MODELS = ("forest", "boosted", "logistic")


def _yearly_classifier(name: str, train: DataFrame):
    if name == "forest":
        return MO.forest_classifier(LABEL)
    if name == "boosted":
        return MO.boosted_classifier(LABEL, rounds=100, depth=3)
    if name == "logistic":
        return MO.logistic_estimator(train, LABEL, max_iter=1000)
    raise ValueError(name)


def walk_forward_validation(spark: SparkSession, root: str, k: int = 5,
                            models=WALK_FORWARD_MODELS) -> DataFrame:
    """Walk-forward accuracy per (series, model, fold) on quarterly bars;
    computed once per input and reused from the store."""
    version = store.fingerprint(T.quotes(spark, root), params={"k": k, "models": list(models)})
    return store.reuse(spark, "walk_forward_validation", version,
                       lambda: walk_forward_scores(spark, root, k, models))


def walk_forward_scores(spark: SparkSession, root: str, k: int, models,
                             daily: DataFrame | None = None) -> DataFrame:
    folds = S.walk_forward_folds(_quarterly_table(spark, root, daily), k).persist()
    flags = S.trainable_folds(folds)
    usable = folds.join(flags.where("trainable").select("series", "fold"), ["series", "fold"])

    def one(fold: int, name: str):
        rows = usable.where(F.col("fold") == fold)
        train = rows.where(F.col("role") == "train")
        test = rows.where(F.col("role") == "test")
        if train.isEmpty():
            return None
        model = MO.fit(train, YEARLY_STRUCTURAL, _yearly_classifier(name, train))
        scored = MO.score_classification(model, test, LABEL, keep=("series", "period"))
        return materialise(
            scored.groupBy("series").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
            .withColumn("fold", F.lit(fold)).withColumn("model", F.lit(name))
        )

    tasks = {(f, m): (lambda f=f, m=m: one(f, m)) for f in range(1, k + 1) for m in models}
    results = run_all(tasks)
    acc = spark.createDataFrame([], "series string, accuracy double, fold int, model string")
    for key in tasks:
        if results[key] is not None:
            acc = acc.unionByName(results[key])
    grid = _grid(flags, models)
    out = grid.join(acc, ["series", "fold", "model"], "left").select(
        "series", "model", F.col("fold").cast("int"), "trainable", "test_rows",
        F.when(F.col("trainable"), F.col("accuracy")).alias("accuracy"),
    )
    out = materialise(out)
    folds.unpersist()
    return out


def _grid(flags: DataFrame, models) -> DataFrame:
    """One row per (series, fold, model): the models are a literal array
    exploded beside each fold row."""
    return flags.select(
        "series", "fold", "trainable", "test_rows",
        F.explode(F.array(*[F.lit(m) for m in models])).alias("model"),
    )


# Resampling on the prepared yearly table --------------------------------------

def prepared_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.prepared_training_rows(T.read_table(spark, root, "yearly_training_set"))


def clean_prepared_features(spark: SparkSession, root: str, persist: bool = True) -> DataFrame:
    raw = T.read_table(spark, root, "yearly_training_set")
    rows = S.prepared_training_rows(raw)
    if persist:
        store.write_version(S.prepared_quarantine(raw), "prepared_quarantine", store.fingerprint(raw))
    return rows


def kfold_folds(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return S.kfold_folds(prepared_rows(spark, root), k).select("series", "period", F.col("fold").cast("int"))


def loo_folds(spark: SparkSession, root: str) -> DataFrame:
    return S.loo_folds(prepared_rows(spark, root)).select("series", "period", "fold")


def bootstrap_samples(spark: SparkSession, root: str, b: int = 100, seed: int = 42) -> DataFrame:
    return S.bootstrap_samples(prepared_rows(spark, root), b, seed).select(
        "series", F.col("replicate").cast("int"), "period", "weight", "skipped"
    )


def _forest_accuracy(rows: DataFrame, fold: str, counted: str, trees: int, row_id: Column) -> DataFrame:
    """Accuracy and number of the tested rows (weight `_w` 0) per series and fold,
    by a forest grown on the fold's other rows."""
    rows = rows.persist()
    scored = MO.forest_classifier(LABEL, trees=trees, weight="_w").predict_folds(rows, YEARLY_STRUCTURAL, fold, row_id)
    out = materialise(scored.groupBy("series", fold).agg(
        F.count(F.lit(1)).alias(counted),
        F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"),
    ))
    rows.unpersist()
    return out


def _fold_accuracy(folded: DataFrame, trees: int = 50) -> DataFrame:
    """For each fold f: one forest grown on all rows outside f scores the rows in f."""
    last = folded.agg(F.max("fold")).first()[0] or 0
    row_id = F.xxhash64(*[F.col("_own") if c == "fold" else F.col(c) for c in folded.columns])
    rows = folded.withColumnRenamed("fold", "_own").withColumn(
        "fold", F.explode(F.sequence(F.lit(1), F.lit(last)))) if last else folded.withColumn("_own", F.col("fold"))
    return _forest_accuracy(rows.withColumn("_w", (F.col("fold") != F.col("_own")).cast("double")), "fold", "test_rows", trees, row_id)


def _prepared_version(spark: SparkSession, root: str, **params) -> str:
    return store.fingerprint(T.read_table(spark, root, "yearly_training_set"), params=params)


def kfold_validation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    def build():
        folded = S.kfold_folds(prepared_rows(spark, root), k)
        return _fold_accuracy(folded).select(
            "series", F.col("fold").cast("int"), "test_rows", "accuracy"
        )
    return store.reuse(spark, "kfold_validation", _prepared_version(spark, root, k=k), build)


def loo_validation(spark: SparkSession, root: str) -> DataFrame:
    def build():
        folded = S.loo_folds(prepared_rows(spark, root))
        return _fold_accuracy(folded).select("series", F.col("fold").cast("int"), "accuracy")
    return store.reuse(spark, "loo_validation", _prepared_version(spark, root), build)


def bootstrap_validation(spark: SparkSession, root: str, b: int = 100, seed: int = 42,
                         trees: int = 50) -> DataFrame:
    version = _prepared_version(spark, root, b=b, seed=seed, trees=trees)
    return store.reuse(spark, "bootstrap_validation", version,
                       lambda: _bootstrap_validation(spark, root, b, seed, trees))


def _bootstrap_validation(spark: SparkSession, root: str, b: int, seed: int, trees: int) -> DataFrame:
    """Out-of-bag accuracy per series and replicate: replicate r's forest is
    fitted on all series' rows weighted by their draw counts and scores each
    series' undrawn rows. Replicates without out-of-bag rows are skipped."""
    samples = S.bootstrap_samples(prepared_rows(spark, root), b, seed)
    weight = F.col("weight").cast("double")
    scored = _forest_accuracy(samples.withColumn("_w", weight), "replicate", "oob_rows", trees, F.xxhash64(*samples.columns, weight))
    return scored.select("series", F.col("replicate").cast("int"), "oob_rows", "accuracy")


def _method_folds(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold accuracies of every validation method, one table."""
    wf = walk_forward_validation(spark, root).where(F.col("trainable")).select(
        "series", F.lit("walk_forward").alias("method"), "model", "accuracy"
    )
    kf = kfold_validation(spark, root).select(
        "series", F.lit("kfold").alias("method"), F.lit("forest").alias("model"), "accuracy")
    lo = loo_validation(spark, root).select(
        "series", F.lit("loo").alias("method"), F.lit("forest").alias("model"), "accuracy")
    bs = bootstrap_validation(spark, root).select(
        "series", F.lit("bootstrap").alias("method"), F.lit("forest").alias("model"), "accuracy")
    return wf.unionByName(kf).unionByName(lo).unionByName(bs)


def fold_score_summary(spark: SparkSession, root: str) -> DataFrame:
    folds = _method_folds(spark, root)
    return MT.score_summary(folds, ["series", "method", "model"]).select(
        "series", "method", "model", "folds", "mean", "sd", "p2_5", "p97_5"
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    folds = _method_folds(spark, root).where(F.col("model") == "forest")
    return MT.score_summary(folds, ["series", "method"]).select("series", "method", "folds", "mean", "sd")


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    wf = walk_forward_validation(spark, root).where(F.col("trainable"))
    return MT.leaderboard(wf).select("series", "model", "folds", "mean_accuracy", "rank")


# Ablation and importance --------------------------------------------------------

def feature_ablation(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """One boosted model (100 rounds, depth 3) per yearly feature set on the
    same quarterly split."""
    split = S.chronological_split(_quarterly_table(spark, root, daily)).persist()

    def one(name: str):
        cols = YEARLY_FEATURE_SETS[name]
        data = MO.usable(split, cols, LABEL)
        train = data.where(F.col("role") == "train")
        test = data.where(F.col("role") == "test")
        model = MO.fit(train, cols, MO.boosted_classifier(LABEL, rounds=100, depth=3))
        return materialise(MO.score_classification(model, test, LABEL).withColumn("feature_set", F.lit(name)))

    results = run_all({n: (lambda n=n: one(n)) for n in YEARLY_FEATURE_SETS})
    split.unpersist()
    scored = None
    for n in YEARLY_FEATURE_SETS:
        scored = results[n] if scored is None else scored.unionByName(results[n])
    return MT.classification_metrics(scored, by=("feature_set",)).select(
        "feature_set", "series", "rows", "accuracy", "f1"
    )
