"""Jobs that examine the monthly history: seasons, stationarity, correlations,
what was known when, and what the forecasts would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import exploration as E
from barcast.operators.features import MONTHLY_MACRO
from barcast.operators.point_in_time import point_in_time_features
from barcast.plans import features
from barcast.plans.modeling import actual_vs_predicted
from barcast.sources import tables as T


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return E.seasonal_decomposition(features.monthly_bars(spark, root))


def stationarity_checks(spark: SparkSession, root: str) -> DataFrame:
    return E.stationarity_checks(features.monthly_bars(spark, root))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly the monthly model inputs and the next month's outcome move together."""
    table = features.monthly_macro_feature_table(spark, root)
    return E.feature_correlation(table, [*MONTHLY_MACRO, "next_return_pct", "next_direction"])


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Monthly training rows free of quotes that arrived or were restated later."""
    return point_in_time_features(T.quotes(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Earnings of the holdout direction forecasts over the test months."""
    forecasts = actual_vs_predicted(spark, root).where(F.col("target") == "direction")
    returns = features.monthly_feature_table(spark, root).select("series", "period", "next_return_pct")
    return E.forecast_backtest(forecasts.join(returns, ["series", "period"]))
