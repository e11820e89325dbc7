"""Model studies: the commodity-style comparison, the macro phase comparison,
feature importances, the approximate neighbour vote and the yearly research
run from raw files to a forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.operators import features as FT
from barcast.operators import metrics as MT
from barcast.operators import models as MO
from barcast.operators import splits as S
from barcast.operators.features import MONTHLY_MACRO, MONTHLY_OHLC, YEARLY_STRUCTURAL
from barcast.plans import features as PF
from barcast.plans import forecast as FC
from barcast.plans import modeling as MD
from barcast.plans import yearly as Y
from barcast.plans.parallel import run_all
from barcast.sources import store
from barcast.sources import tables as T

# Inputs of the commodity study, in its own order, without and with the
# gold and currency changes.
COMMODITY_BASE = (
    "avg_volume", "return_pct", "hl_range_pct", "body_ratio", "upper_shadow_pct",
    "lower_shadow_pct", "recovery_rate_pct", "prev_bull_return_pct", "prev_bear_return_pct",
    "trailing_return_pct",
)
COMMODITY_MACRO = COMMODITY_BASE + (
    "gold_change_pct", "usdlcy_change_pct", "prev_gold_change_pct", "prev_usdlcy_change_pct",
)


def _overall_regression(scored: DataFrame) -> DataFrame:
    return MT.regression_metrics(scored).where(F.col("series") == "*")


def _overall_classification(scored: DataFrame) -> DataFrame:
    return MT.classification_metrics(scored).where(F.col("series") == "*")


def _regressor_name(model):
    """Regressors share family names with classifiers ('forest', 'boosted');
    in a table keyed by model the regressors are named by their task."""
    return F.when(model == "ridge", model).otherwise(F.concat(model, F.lit("_return")))


def commodity_model_study(spark: SparkSession, root: str) -> DataFrame:
    """Three regressors and seven classifiers (logistic, svm and knn on
    z-scores), each with and without the gold and currency inputs."""
    split = S.chronological_split(PF.commodity_feature_table(spark, root)).persist()
    sets = {"base": COMMODITY_BASE, "macro": COMMODITY_MACRO}
    tasks = {}
    for name, cols in sets.items():
        tasks[("reg", name)] = lambda cols=cols: MD.materialise(MD.scored_regressors(split, cols))
        tasks[("cls", name)] = lambda cols=cols: MD.materialise(MD.scored_classifiers(split, cols, scaled=True))
    res = run_all(tasks, workers=4)
    split.unpersist()
    out = None
    for name in sets:
        reg = _overall_regression(res[("reg", name)]).select(
            _regressor_name(F.col("model")).alias("model"), F.lit(name).alias("feature_set"), F.col("rows").alias("test_rows"), "mae", "rmse",
            F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("f1"))
        cls = _overall_classification(res[("cls", name)]).select(
            "model", F.lit(name).alias("feature_set"), F.col("rows").alias("test_rows"),
            F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("rmse"),
            "accuracy", "f1")
        part = reg.unionByName(cls)
        out = part if out is None else out.unionByName(part)
    return out


def macro_phase_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each model's metric with the sixteen macro inputs minus the metric with
    the ten plain inputs on the sample matched by start month; each phase has
    its own chronological split."""
    monthly = PF.monthly_feature_table(spark, root)
    joined = PF.monthly_macro_feature_table(spark, root).persist()
    base_split = S.chronological_split(FT.matched_monthly_rows(monthly, joined)).persist()
    macro_split = S.chronological_split(joined).persist()
    res = run_all({
        ("reg", "base"): lambda: MD.materialise(MD.scored_regressors(base_split, MONTHLY_OHLC)),
        ("reg", "macro"): lambda: MD.materialise(MD.scored_regressors(macro_split, MONTHLY_MACRO)),
        ("cls", "base"): lambda: MD.materialise(MD.scored_classifiers(base_split, MONTHLY_OHLC)),
        ("cls", "macro"): lambda: MD.materialise(MD.scored_classifiers(macro_split, MONTHLY_MACRO)),
    }, workers=4)
    for df in (joined, base_split, macro_split):
        df.unpersist()

    def long(phase, kind):
        if kind == "reg":
            m = _overall_regression(res[(kind, phase)])
            metrics = ("mae", "rmse")
        else:
            m = _overall_classification(res[(kind, phase)])
            metrics = ("accuracy", "f1")
        return m.select(
            "model", "rows",
            F.explode(F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).alias("value")) for x in metrics])).alias("m"),
        ).select("model", F.col("m.metric").alias("metric"), F.col("m.value").alias(phase),
                 F.col("rows").alias(f"{phase}_rows"))

    parts = []
    for kind in ("reg", "cls"):
        parts.append(long("base", kind).join(long("macro", kind), ["model", "metric"], "full"))
    both = parts[0].unionByName(parts[1])
    return both.select(
        "model", "metric", "base", "macro", (F.col("macro") - F.col("base")).alias("delta"),
        "base_rows", "macro_rows",
    )


def macro_input_gain(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Each model with and without the six macro inputs, fitted and scored on
    exactly the same months: both scores (mean absolute error of returns,
    accuracy of directions) and the months on which either variant is closer."""
    split = S.chronological_split(PF.monthly_macro_feature_table(spark, root)).persist()
    fits = {"return": (MD.fit_regressor, MO.REGRESSORS), "direction": (MD.fit_classifier, ("logistic", "forest", "boosted"))}
    error = F.abs(F.col("label") - F.col("prediction")).cast("double")

    def errors(task, model, variant, inputs):
        _, scored = fits[task][0](split, model, inputs, rounds=rounds)
        return MD.materialise(scored.select(
            F.lit(task).alias("task"), F.lit(model).alias("model"), "series", "period", error.alias(variant)))

    parts = {}
    if not split.where("role = 'train'").isEmpty():
        parts = run_all({
            (variant, task, model): (lambda t=task, m=model, v=variant, i=inputs: errors(t, m, v, i))
            for variant, inputs in (("base", MONTHLY_OHLC), ("macro", MONTHLY_MACRO))
            for task, (_, models) in fits.items() for model in models
        })

    def all_errors(variant):
        out = spark.createDataFrame([], f"task string, model string, series string, period date, {variant} double")
        for (v, *_), part in parts.items():
            out = out.unionByName(part) if v == variant else out
        return out

    def score(variant):
        return F.avg(F.when(F.col("task") == "return", F.col(variant)).otherwise(1 - F.col(variant))).alias(f"{variant}_score")

    out = MD.materialise(all_errors("base").join(
        all_errors("macro"), ["task", "model", "series", "period"]
    ).groupBy("task", "model").agg(
        F.count(F.lit(1)).alias("test_rows"), score("base"), score("macro"),
        F.count_if(F.col("macro") < F.col("base")).alias("macro_better"),
        F.count_if(F.col("macro") > F.col("base")).alias("base_better"),
        F.count_if(F.col("macro") == F.col("base")).alias("equal"),
    ))
    for df in (split, *parts.values()):
        df.unpersist()
    return out


def monthly_walk_forward_validation(spark: SparkSession, root: str, k: int = 5, models=MO.CLASSIFIERS,
                                    rounds: int = 100) -> DataFrame:
    """Walk-forward accuracy of the monthly direction models per (series, model,
    fold); computed once per input and reused from the store."""
    version = store.fingerprint(T.quotes(spark, root), params={"k": k, "models": list(models), "rounds": rounds})
    return store.reuse(spark, "monthly_walk_forward_validation", version,
                       lambda: monthly_fold_scores(PF.monthly_feature_table(spark, root), k, models, rounds))


def monthly_fold_scores(table: DataFrame, k: int, models, rounds: int = 100) -> DataFrame:
    """One fit per fold and pooled model, on the training rows of every series
    with both directions among them. Rows with a missing input count when folds
    are formed, but are neither fitted nor scored. Accuracy is null for a series
    that can't be trained in a fold or gets no prediction there."""
    folds = S.walk_forward_folds(table, k).persist()
    rows = MO.usable(folds, MONTHLY_OHLC, MD.DIRECTION_LABEL)
    sizes = rows.groupBy("series", "fold").agg(
        (F.count_distinct(F.when(F.col("role") == "train", F.col(MD.DIRECTION_LABEL))) == 2).alias("trainable"),
        F.count_if(F.col("role") == "test").alias("test_rows"),
    )
    flags = folds.select("series", "fold").distinct().join(sizes, ["series", "fold"], "left").fillna(
        {"trainable": False, "test_rows": 0}).persist()
    ready = rows.join(flags.where("trainable").select("series", "fold"), ["series", "fold"]).persist()

    def one(fold, model):
        _, scored = MD.fit_classifier(ready.where(F.col("fold") == fold), model, MONTHLY_OHLC, rounds=rounds)
        return MD.materialise(scored.groupBy("series").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
        ).withColumns({"fold": F.lit(fold), "model": F.lit(model)}))

    fitted = [r["fold"] for r in flags.where("trainable").select("fold").distinct().collect()]  # k at most
    parts = run_all({(f, m): (lambda f=f, m=m: one(f, m)) for f in fitted for m in models})
    scores = table.sparkSession.createDataFrame([], "series string, accuracy double, fold int, model string")
    for part in parts.values():
        scores = scores.unionByName(part)
    grid = flags.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    out = MD.materialise(grid.join(scores, ["series", "fold", "model"], "left").select(
        "series", "model", F.col("fold").cast("int"), "trainable", "test_rows", "accuracy"))
    for df in (folds, flags, ready, *parts.values()):
        df.unpersist()
    return out


def _yearly_refit(spark: SparkSession, root: str):
    split, _, models = Y.yearly_models(spark, root)
    split.unpersist()
    return models["refit"]


def feature_importance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Normalised impurity importances of the monthly forest and boosted
    direction models and the yearly refit forest, ranked ascending."""
    split = MD.monthly_split(spark, root).persist()
    res = run_all({
        "forest_direction": lambda: MD.fitted_monthly_model(split, "direction", "forest", "forest_direction")[0],
        "boosted_direction": lambda: MD.fitted_monthly_model(split, "direction", "boosted", "boosted_direction")[0],
        "forest_yearly": lambda: _yearly_refit(spark, root),
    })
    split.unpersist()
    lists = {
        "forest_direction": MONTHLY_OHLC, "boosted_direction": MONTHLY_OHLC,
        "forest_yearly": YEARLY_STRUCTURAL,
    }
    rows = []
    for name, model in res.items():
        rows += [(name, f, v) for f, v in MO.feature_importances(model, lists[name])]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy("importance", "feature")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_return_importance(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Importances of the final monthly return model's inputs, ranked ascending.
    The stored model is used if the input is unchanged."""
    tables = FC.MonthlyTables(spark, root)
    try:
        macro_used, splits, models, _ = FC.fit_monthly_models(tables, rounds)
        for split, *_ in splits.values():
            split.unpersist()
    finally:
        tables.release()
    found = MO.feature_importances(models["return_refit"], MONTHLY_MACRO if macro_used else MONTHLY_OHLC)
    ranked = sorted(found, key=lambda x: (x[1], x[0]))
    return spark.createDataFrame([(f, v, i) for i, (f, v) in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def nearby_candidates(data: DataFrame, features, lines: int, reach: int) -> DataFrame:
    """For each test row, training rows of its series that lie close to it on
    random lines through the feature space.

    On each line the training rows are numbered in order, and a test row takes
    the `reach` numbers on either side of its own place (more on one side at an
    end), so it meets 2 * reach training rows a line, or all if there are fewer,
    however dense its surroundings are. Returns series, period and the number and
    line of each candidate beside the numbered training rows.
    """
    rng = np.random.default_rng(42)
    places = [sum((F.col(c) * float(x) for c, x in zip(features, rng.normal(size=len(features)))), F.lit(0.0))
              for _ in range(lines)]
    w = Window.partitionBy("series", "_line")
    is_train = (F.col("role") == "train").cast("int")
    placed = data.select("*", F.posexplode(F.array(*places)).alias("_line", "_at")).withColumns({
        "_no": F.sum(is_train).over(w.orderBy("_at", "period").rowsBetween(Window.unboundedPreceding, 0)),
        "_all": F.sum(is_train).over(w),
    })
    first = F.greatest(F.lit(1), F.least(F.col("_no") - reach + 1, F.col("_all") - 2 * reach + 1))
    last = F.least(F.col("_all"), first + 2 * reach - 1)
    test = placed.where((F.col("role") == "test") & (F.col("_all") > 0)).withColumn("_no", F.explode(F.sequence(first, last)))
    train = placed.where(F.col("role") == "train").select(
        "series", "_line", "_no", F.col("period").alias("_p"), F.col("next_direction").alias("_y"),
        *[F.col(c).alias(f"_t_{c}") for c in features],
    )
    return test.join(train, ["series", "_line", "_no"]).dropDuplicates(["series", "period", "_p"])


def nearest_months(data: DataFrame, features, k: int, lines: int, reach: int, block: int = 16_384, group: int = 2_048) -> DataFrame:
    """The k training rows nearest to each test row of their series, by Euclidean
    distance and then period; all of them if there are fewer.

    The kth best of `nearby_candidates` bounds how far the neighbours can be.
    Within that distance every training row is considered: a series is dealt into
    blocks of about `block` training rows, which groups of about `group` test rows
    visit one by one, and a block into small cells, of which a test row skips those
    beyond its bound. Returns series, period, next_direction, and the neighbour's
    period _p, direction _y and squared distance.
    """
    inputs = list(features)
    dist = F.sqrt(sum((F.col(c) - F.col(f"_t_{c}")) ** 2 for c in inputs))
    bounds = nearby_candidates(data, inputs, lines, reach).groupBy("series", "period").agg(
        F.sort_array(F.collect_list(dist)).alias("_near")
    ).select("series", "period", F.get("_near", F.lit(k - 1)).alias("_bound"))
    sizes = data.groupBy("series").agg(
        F.expr(f"count_if(role = 'train') div {block}").alias("_blocks"), F.expr(f"count_if(role = 'test') div {group}").alias("_groups"))
    rows = data.select("series", "period", "role", "next_direction", F.array(*[F.col(c).cast("double") for c in inputs]).alias("_x")).join(sizes, "series")

    def dealt(role: str, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, and in every part of the other."""
        return rows.where(F.col("role") == role).withColumns({
            own: F.pmod(F.xxhash64("period"), F.col(f"{own}s") + 1), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s")))})

    columns = ["series", "period", "role", "next_direction", "_x", "_block", "_group"]
    parts = dealt("train", "_block", "_group").select(*columns, F.lit(None).cast("double").alias("_bound")).unionByName(
        dealt("test", "_group", "_block").join(bounds, ["series", "period"], "left").select(*columns, "_bound"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"].sort_values("period").reset_index(drop=True)
        test = pdf[pdf["role"] == "test"].reset_index(drop=True)
        if train.empty or test.empty:
            return pd.DataFrame(columns=["series", "period", "next_direction", "_p", "_y", "_squared"])
        x, q = np.stack(train["_x"]), np.stack(test["_x"])
        bound = test["_bound"].fillna(np.inf).to_numpy() ** 2 * (1 + 1e-9)  # sums may be rounded differently
        best, who = np.full((len(q), k), np.inf), np.full((len(q), k), len(x))
        cells = [np.arange(len(x))]
        while cells:
            cell = cells.pop()
            own = x[cell]
            low, high = own.min(0), own.max(0)
            near = np.flatnonzero((np.maximum(np.maximum(low - q, q - high), 0) ** 2).sum(1) <= bound)
            if not len(near):
                continue
            if len(cell) > 64:
                cell = cell[np.argsort(own[:, (high - low).argmax()], kind="stable")]
                cells += [cell[: len(cell) // 2], cell[len(cell) // 2 :]]
                continue
            d = np.hstack([best[near], ((q[near][:, None] - own) ** 2).sum(2)])
            w = np.hstack([who[near], np.broadcast_to(cell, (len(near), len(cell)))])
            first = np.lexsort((w, d), axis=1)[:, :k]
            best[near], who[near] = np.take_along_axis(d, first, 1), np.take_along_axis(w, first, 1)
            bound[near] = np.minimum(bound[near], best[near, -1] * (1 + 1e-9))
        at, place = np.nonzero(who < len(x))
        mine, theirs = test.iloc[at], train.iloc[who[at, place]]
        return pd.DataFrame({
            "series": mine["series"].to_numpy(), "period": mine["period"].to_numpy(), "next_direction": mine["next_direction"].to_numpy(),
            "_p": theirs["period"].to_numpy(), "_y": theirs["next_direction"].to_numpy(), "_squared": best[at, place],
        })

    found = parts.groupBy("series", "_block", "_group").applyInPandas(
        search, "series string, period date, next_direction int, _p date, _y int, _squared double")
    w = Window.partitionBy("series", "period").orderBy("_squared", "_p")
    return found.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def approx_knn_direction(spark: SparkSession, root: str, k: int = 5, lines: int = 6, reach: int = 4) -> DataFrame:
    """Next-month direction from the k nearest past months of the same series by
    the z-scored inputs, for histories of any length.

    A first guess from months close by on random lines bounds the search for the
    nearest. Ties in distance go to the earlier month.
    """
    split = S.standardize(MD.monthly_split(spark, root), MONTHLY_OHLC)
    data = MO.usable(split, MONTHLY_OHLC, "next_direction").persist()
    votes = MD.materialise(nearest_months(data, MONTHLY_OHLC, k, lines, reach).groupBy("series", "period").agg(
        F.max("next_direction").cast("int").alias("label"), F.avg(F.col("_y").cast("double")).alias("probability_up"),
        F.count(F.lit(1)).cast("int").alias("neighbours"),
    ))
    data.unpersist()
    return votes.select(
        "series", "period", "label",
        F.when(F.col("probability_up") > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        "probability_up", "neighbours",
    )


def yearly_research_run(spark: SparkSession, root: str) -> DataFrame:
    """The research run end to end, reported as one long table of results.

    Landed files and the quote feed are spliced into one written daily
    history; every later step reads that history: yearly and quarterly
    features, walk-forward mean accuracy per model, ablation accuracy per
    feature set, and each series' forecast and tree-vote spread.
    """
    history = PF.build_daily_history(spark, root).persist()
    hist = history.groupBy("series").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("history_rows").alias("step"), "series", F.lit(None).cast("string").alias("item"), "value")
    folds = Y.walk_forward_scores(spark, root, 5, Y.WALK_FORWARD_MODELS, daily=history)
    wf = MT.leaderboard(folds.where("trainable")).select(
        F.lit("walk_forward_mean_accuracy").alias("step"), "series", F.col("model").alias("item"),
        F.col("mean_accuracy").alias("value"))
    ab = Y.feature_ablation(spark, root, daily=history).select(
        F.lit("ablation_accuracy").alias("step"), "series", F.col("feature_set").alias("item"),
        F.col("accuracy").alias("value"))
    fc = Y.forecast_next_year(spark, root, daily=history).select(
        F.lit("forecast_bullish_pct").alias("step"), "series", F.col("direction").alias("item"),
        F.col("bullish_pct").alias("value"))
    tv = Y.tree_vote_interval(spark, root, daily=history)
    tvl = tv.select("series", F.explode(F.array(
        F.struct(F.lit("p5_up").alias("item"), F.col("p5_up").alias("value")),
        F.struct(F.lit("mean_up").alias("item"), F.col("mean_up").alias("value")),
        F.struct(F.lit("p95_up").alias("item"), F.col("p95_up").alias("value")),
    )).alias("v")).select(F.lit("tree_vote").alias("step"), "series", "v.item", "v.value")
    out = MD.materialise(hist.unionByName(wf).unionByName(ab).unionByName(fc).unionByName(tvl))
    history.unpersist()
    return out
