"""Monthly training with optional macro inputs, the partial-month nowcast,
next-month and next-year forecasts, and the page-level runs that store their
tables and models and reuse them when the input has not changed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions import candles as C
from barcast.functions.formats import month_span
from barcast.operators import bars as B
from barcast.operators import features as FT
from barcast.operators import macro as M
from barcast.operators import metrics as MT
from barcast.operators import models as MO
from barcast.operators import splits as S
from barcast.operators.features import MONTHLY_MACRO, MONTHLY_OHLC
from barcast.plans import features as PF
from barcast.plans import yearly as Y
from barcast.plans.daily import load_daily
from barcast.plans.modeling import materialise, save_model, split_hash
from barcast.plans.parallel import run_all
from barcast.sources import store
from barcast.sources import tables as T

DEFAULT_AS_OF = dt.date(2026, 3, 19)
MACRO_MIN_ROWS = 10


# Monthly training ---------------------------------------------------------------

class MonthlyTables:
    """The monthly, macro and joined feature tables of one input, built once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.daily = load_daily(spark, root)
        self.monthly_bars = B.monthly_bars(self.daily)
        self.monthly = FT.monthly_feature_table(self.monthly_bars).persist()
        self.last_close = M.monthly_last_close(T.macro_quotes(spark, root)).persist()
        self.macro = M.macro_feature_table(self.last_close).persist()
        self.joined = FT.monthly_macro_feature_table(self.monthly, self.macro).persist()

    def release(self):
        for df in (self.monthly, self.last_close, self.macro, self.joined):
            df.unpersist()


def _monthly_inputs(tables: MonthlyTables):
    """(macro_used, return table and inputs, direction table and inputs)."""
    macro_used = tables.joined.count() > MACRO_MIN_ROWS
    if macro_used:
        ret = (tables.joined, MONTHLY_MACRO)
        dirn = (FT.matched_monthly_rows(tables.monthly, tables.joined), MONTHLY_OHLC)
    else:
        ret = (tables.monthly, MONTHLY_OHLC)
        dirn = (tables.monthly, MONTHLY_OHLC)
    return macro_used, ret, dirn


def _version(*frames: DataFrame, **params) -> str:
    return store.fingerprint(*frames, params=params)


def fit_monthly_models(tables: MonthlyTables, rounds: int = 100):
    """Holdout and refit boosted models for return and direction, fitted
    concurrently; returns (macro_used, splits, models, version)."""
    macro_used, (ret_table, ret_cols), (dir_table, dir_cols) = _monthly_inputs(tables)
    ret_split = S.chronological_split(ret_table).persist()
    dir_split = S.chronological_split(dir_table).persist()
    ret_data = MO.usable(ret_split, ret_cols, "next_return_pct")
    dir_data = MO.usable(dir_split, dir_cols, "next_direction")
    ret_train = ret_data.where(F.col("role") == "train")
    dir_train = dir_data.where(F.col("role") == "train")
    version = _version(
        ret_data.select("series", "period", "role", *ret_cols, "next_return_pct"),
        dir_data.select("series", "period", "role", *dir_cols, "next_direction"),
        rounds=rounds, macro=macro_used, split=[split_hash(ret_data), split_hash(dir_data)],
    )
    names = ("return_holdout", "return_refit", "direction_holdout", "direction_refit")
    paths = {n: store.version_path(tables.spark, f"models/monthly_{n}", version) for n in names}
    if all(store.is_saved_model(tables.spark, p) for p in paths.values()):
        models = {n: MO.BoostedModel.load(tables.spark, p) for n, p in paths.items()}
    else:
        models = run_all({
            "return_holdout": lambda: MO.fit(ret_train, ret_cols, MO.boosted_regressor("next_return_pct", rounds)),
            "return_refit": lambda: MO.fit(ret_data, ret_cols, MO.boosted_regressor("next_return_pct", rounds)),
            "direction_holdout": lambda: MO.fit(dir_train, dir_cols, MO.boosted_classifier("next_direction", rounds)),
            "direction_refit": lambda: MO.fit(dir_data, dir_cols, MO.boosted_classifier("next_direction", rounds)),
        })
        for n, m in models.items():
            save_model(tables.spark, m, f"monthly_{n}", version)
    splits = {"return": (ret_split, ret_data, ret_cols), "direction": (dir_split, dir_data, dir_cols)}
    return macro_used, splits, models, version


def _split_spans(split: DataFrame) -> DataFrame:
    def span(role):
        first = F.min(F.when(F.col("role") == role, F.col("period")))
        last = F.max(F.when(F.col("role") == role, F.col("period")))
        return month_span(first, last)

    return split.groupBy("series").agg(
        F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if(F.col("role") == "test").alias("n_test"),
        span("train").alias("train_span"),
        span("test").alias("test_span"),
    )


def monthly_metrics(macro_used, splits, models) -> DataFrame:
    ret_split, ret_data, ret_cols = splits["return"]
    dir_split, dir_data, dir_cols = splits["direction"]
    ret_scored = MO.score_regression(
        models["return_holdout"], ret_data.where(F.col("role") == "test"), "next_return_pct")
    dir_scored = MO.score_classification(
        models["direction_holdout"], dir_data.where(F.col("role") == "test"), "next_direction")
    err = F.col("label") - F.col("prediction")
    ret = ret_scored.groupBy("series").agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    ).join(_split_spans(ret_split), "series").select(
        "series", F.lit("return").alias("task"), "n_train", "n_test", "train_span", "test_span",
        "mae", "rmse",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("accuracy", "double"), ("f1", "double"), ("tn", "bigint"), ("fp", "bigint"),
            ("fn", "bigint"), ("tp", "bigint"))],
    )
    dirn = MT.per_series_classification(dir_scored).join(_split_spans(dir_split), "series").select(
        "series", F.lit("direction").alias("task"), "n_train", "n_test", "train_span", "test_span",
        F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("rmse"),
        "accuracy", "f1", "tn", "fp", "fn", "tp",
    )
    return ret.unionByName(dirn).withColumn("macro_used", F.lit(bool(macro_used)))


def train_monthly_models(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    tables = MonthlyTables(spark, root)
    try:
        macro_used, splits, models, version = fit_monthly_models(tables, rounds)
        metrics = materialise(monthly_metrics(macro_used, splits, models))
        store.write_version(metrics, "monthly_metrics", version)
        for s in splits.values():
            s[0].unpersist()
        return metrics
    finally:
        tables.release()


# Nowcast ------------------------------------------------------------------------

def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def macro_nowcast(macro_quotes: DataFrame, last_close: DataFrame, macro: DataFrame,
                  as_of: dt.date) -> dict:
    """The six macro inputs of month M = as_of's month, shared by every series.

    x_change_pct compares each symbol's latest close before as_of within M
    with its level in M-1 (0 when M has no close yet, null when M-1 has no
    level); prev_x_change_pct is M-1's change in the macro table. Each is a
    small aggregate (a few rows per symbol) read back as numbers.
    """
    m0 = _month_start(as_of)
    m1 = _add_months(m0, -1)
    mtd = _month_to_date_close(macro_quotes, m0, as_of)
    base = last_close.where(F.col("period") == F.lit(m1)).select("series", F.col("close").alias("_base"))
    change = (
        F.when(F.col("_base").isNull(), F.lit(None).cast("double"))
        .when(F.col("_now").isNull(), F.lit(0.0))
        .otherwise(C.change_pct(F.col("_now"), F.col("_base")))
    )
    now = base.join(mtd, "series", "left").agg(*[
        F.max(F.when(F.col("series") == sym, change)).alias(f"{name}_change_pct")
        for sym, name in M.MACRO_SYMBOLS.items()
    ]).first()
    prev = macro.where(F.col("period") == F.lit(m1)).agg(*[
        F.max(f"{name}_change_pct").alias(f"prev_{name}_change_pct")
        for name in M.MACRO_SYMBOLS.values()
    ]).first()
    values = {}
    for row in (now, prev):
        if row is not None:
            values.update(row.asDict())
    return values


def _month_to_date_close(macro_quotes: DataFrame, m0: dt.date, as_of: dt.date) -> DataFrame:
    """Latest non-null close per symbol in [m0, as_of); the larger on a tie."""
    rows = macro_quotes.where(
        (F.col("ts") >= B.ntz_midnight(m0)) & (F.col("ts") < B.ntz_midnight(as_of))
    ).select("series", "ts", C.nan_to_null("close").alias("close")).where(F.col("close").isNotNull())
    return rows.groupBy("series").agg(F.max(F.struct("ts", "close")).alias("_l")).select(
        "series", F.col("_l.close").alias("_now")
    )


NOWCAST_COLUMNS = [
    "series", "period", "return_pct", "hl_range_pct", "body_ratio", "upper_shadow_pct",
    "lower_shadow_pct", "recovery_rate_pct", "avg_volume", "prev_bull_return_pct",
    "prev_bear_return_pct", "trailing_return_pct", "crude_change_pct", "gold_change_pct",
    "usdlcy_change_pct", "prev_crude_change_pct", "prev_gold_change_pct", "prev_usdlcy_change_pct",
]


def nowcast_from(daily: DataFrame, monthly: DataFrame, macro_quotes: DataFrame,
                 last_close: DataFrame, macro: DataFrame, as_of: dt.date) -> DataFrame:
    """The sixteen monthly inputs for each series' unfinished month M.

    Candle features come from the month-to-date bar; the previous month's
    bull and bear parts from the monthly row of M-1, else the latest row
    before M; the trailing return against the close of M-12, else the latest
    trailing return before M. Lookups are one aggregate per series over the
    monthly rows before M, joined to the partial bars.
    """
    m0 = _month_start(as_of)
    m1, m12 = _add_months(m0, -1), _add_months(m0, -12)
    partial = FT.monthly_candles(B.partial_month_bars(daily, as_of))
    before = monthly.where(F.col("period") < F.lit(m0))
    look = before.groupBy("series").agg(
        F.max(F.when(F.col("period") == F.lit(m1), F.struct("bull_return_pct", "bear_return_pct"))).alias("_m1"),
        F.max_by(F.struct("bull_return_pct", "bear_return_pct", "trailing_return_pct"), F.col("period")).alias("_last"),
        F.max(F.when(F.col("period") == F.lit(m12), F.col("close"))).alias("_c12"),
    )
    joined = partial.join(look, "series", "inner")
    has_m1 = F.col("_m1").isNotNull()
    features = joined.select(
        "series", "period", "return_pct", "hl_range_pct", "body_ratio", "upper_shadow_pct",
        "lower_shadow_pct", "recovery_rate_pct", "avg_volume",
        F.when(has_m1, F.col("_m1.bull_return_pct")).otherwise(F.col("_last.bull_return_pct")).alias("prev_bull_return_pct"),
        F.when(has_m1, F.col("_m1.bear_return_pct")).otherwise(F.col("_last.bear_return_pct")).alias("prev_bear_return_pct"),
        F.when(F.col("_c12").isNotNull(), C.change_pct(F.col("close"), F.col("_c12")))
        .otherwise(F.col("_last.trailing_return_pct")).alias("trailing_return_pct"),
    )
    # The macro inputs are the same for every series: one row of six numbers,
    # read once and attached as literals.
    known = macro_nowcast(macro_quotes, last_close, macro, as_of)
    macro_cols = [c for c in NOWCAST_COLUMNS if c.endswith("_change_pct")]
    values = {c: F.lit(known.get(c)).cast("double") for c in macro_cols}
    return features.withColumns(values).select(*NOWCAST_COLUMNS)


def nowcast_features(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    tables = MonthlyTables(spark, root)
    return nowcast_from(tables.daily, tables.monthly, T.macro_quotes(spark, root),
                        tables.last_close, tables.macro, as_of)


def score_nowcast(nowcast: DataFrame, models, macro_used: bool, as_of: dt.date) -> DataFrame:
    ret_cols = MONTHLY_MACRO if macro_used else MONTHLY_OHLC
    rows = nowcast.dropna(subset=list(dict.fromkeys([*ret_cols, *MONTHLY_OHLC])))
    ret = models["return_refit"].transform(rows).select("series", F.col("prediction").alias("predicted_return_pct"))
    bull = vector_to_array("probability")[1] * F.lit(100.0)
    dirn = models["direction_refit"].transform(rows).select("series", bull.alias("bullish_pct"))
    nxt = _add_months(_month_start(as_of), 1)
    return ret.join(dirn, "series").select(
        "series", F.lit(nxt).alias("period"), "predicted_return_pct",
        C.direction_word(F.col("bullish_pct")).alias("direction"),
        "bullish_pct", (F.lit(100.0) - F.col("bullish_pct")).alias("bearish_pct"),
    )


def forecast_next_month(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                        rounds: int = 100) -> DataFrame:
    """Next month's return and direction per series from its unfinished month,
    scored by the refit monthly models (fitted, or reused when stored for the
    same input)."""
    tables = MonthlyTables(spark, root)
    macro_used, splits, models, _ = fit_monthly_models(tables, rounds)
    now = nowcast_from(tables.daily, tables.monthly, T.macro_quotes(spark, root),
                       tables.last_close, tables.macro, as_of)
    out = materialise(score_nowcast(now, models, macro_used, as_of))
    for s in splits.values():
        s[0].unpersist()
    tables.release()
    return out


def monthly_forecast_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                         rounds: int = 100) -> DataFrame:
    """The monthly page in one job: feature tables, macro join, models, metrics
    and the forecast, each written to the store; a re-run on unchanged input
    reuses the stored models and tables."""
    tables = MonthlyTables(spark, root)
    try:
        version = _version(T.quotes(spark, root), T.macro_quotes(spark, root),
                           as_of=as_of.isoformat(), rounds=rounds)
        fpath = store.version_path(spark, "monthly_forecast", version)
        if store.is_complete(spark, fpath):
            return spark.read.parquet(fpath)
        for name, df in (("monthly_feature_table", tables.monthly), ("macro_feature_table", tables.macro),
                         ("monthly_macro_feature_table", tables.joined)):
            store.write_version(df, name, version)
        macro_used, splits, models, _ = fit_monthly_models(tables, rounds)
        store.write_version(monthly_metrics(macro_used, splits, models), "monthly_metrics", version)
        now = nowcast_from(tables.daily, tables.monthly, T.macro_quotes(spark, root),
                           tables.last_close, tables.macro, as_of)
        store.write_version(score_nowcast(now, models, macro_used, as_of), "monthly_forecast", version)
        for s in splits.values():
            s[0].unpersist()
        return spark.read.parquet(fpath)
    finally:
        tables.release()


def yearly_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """The yearly page in one job: feature table, holdout and refit forests,
    metrics and forecast, each written to the store and reused on re-run."""
    version = _version(T.quotes(spark, root))
    fpath = store.version_path(spark, "yearly_forecast", version)
    if not store.is_complete(spark, fpath):
        store.write_version(PF.yearly_feature_table(spark, root), "yearly_feature_table", version)
        split, data, models = Y.yearly_models(spark, root)
        Y.save_yearly(spark, data, models, materialise(Y.yearly_metrics(split, data, models)))
        forecast = Y.forecast_next_year(spark, root, model=models["refit"])
        store.write_version(forecast, "yearly_forecast", version)
        split.unpersist()
    return spark.read.parquet(fpath).select("series", "period", "direction", "bullish_pct", "bearish_pct")


def refresh_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the history and every feature table, each under a version
    named by the hash of its inputs: a table whose inputs are unchanged is
    found complete and skipped, and new input gives a new, complete version.
    Daily bars come first: the other tables, and later jobs, read them from the
    store. Returns each table's row count."""
    tables = {
        "daily_bars": lambda: load_daily(spark, root),
        "build_daily_history": lambda: PF.build_daily_history(spark, root, persist=False),
        "monthly_bars": lambda: PF.monthly_bars(spark, root),
        "yearly_feature_table": lambda: PF.yearly_feature_table(spark, root),
        "quarterly_feature_table": lambda: PF.quarterly_feature_table(spark, root),
        "monthly_feature_table": lambda: PF.monthly_feature_table(spark, root),
        "macro_feature_table": lambda: PF.macro_feature_table(spark, root),
        "monthly_macro_feature_table": lambda: PF.monthly_macro_feature_table(spark, root),
    }
    inputs = {
        "build_daily_history": ("csv_files", "csv_lines", "quotes"),
        "macro_feature_table": ("macro_quotes",),
        "monthly_macro_feature_table": ("quotes", "macro_quotes"),
    }
    prints = {}
    rows = []
    for name, build in tables.items():
        srcs = inputs.get(name, ("quotes",))
        if srcs not in prints:
            prints[srcs] = store.fingerprint(*[T.read_table(spark, root, s) for s in srcs])
        path, _ = store.write_version(build(), name, prints[srcs])
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, rows bigint")
