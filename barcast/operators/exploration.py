"""Statistics that describe the monthly history before any model is fitted, and
what its forecasts would have earned."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import candles as C
from barcast.operators.features import by_series

# 5% critical value of the Dickey-Fuller test with a constant, for large samples.
DICKEY_FULLER_5PCT = -2.86
# Below this share of the total, what a regression leaves over is rounding.
ROUNDING = 1e-12


def seasonal_decomposition(bars: DataFrame) -> DataFrame:
    """Monthly closes as trend * seasonal * residual.

    The trend is a centred mean over 13 calendar months whose first and last
    count half, so that each calendar month has the same weight; it is null
    where a bar is missing. All windows share the partitioning by series.
    """
    months = F.year("period") * 12 + F.month("period")
    span = lambda n: Window.partitionBy("series").orderBy(months).rangeBetween(-n, n)
    ends_twice = F.sum("close").over(span(6)) + F.sum("close").over(span(5))
    df = bars.select("series", "period", "close").withColumn(
        "trend", F.when(F.count("close").over(span(6)) == 13, ends_twice / 24)
    )
    same_month = Window.partitionBy("series", F.month("period"))
    df = df.withColumns({
        "index": F.avg(F.col("close") / F.col("trend")).over(same_month),
        "first": F.row_number().over(same_month.orderBy("period")) == 1,
    })
    whole, once = Window.partitionBy("series"), F.when(F.col("first"), F.col("index"))
    seasonal = F.when(F.count(once).over(whole) == 12, F.col("index") / F.avg(once).over(whole))
    return df.withColumn("seasonal", seasonal).select(
        "series", "period", "close", "trend", "seasonal", (F.col("close") / (F.col("trend") * F.col("seasonal"))).alias("residual")
    )


def stationarity_checks(bars: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test, with a constant and one lagged difference,
    of each series' closes and returns.

    The regression has two inputs, so its coefficients follow from five
    covariances, which one aggregate gathers.
    """
    measures = F.create_map(F.lit("close"), F.col("close"), F.lit("return_pct"), C.period_return("open", "close"))
    rows = bars.select("series", "period", F.explode(measures).alias("measure", "y"))
    order = Window.partitionBy("series", "measure").orderBy("period")
    before, earlier = F.lag("y").over(order), F.lag("y", 2).over(order)
    rows = rows.withColumns({"level": before, "lagged": before - earlier, "change": F.col("y") - before})
    rows = rows.withColumn("used", F.col("lagged").isNotNull() & F.col("change").isNotNull())
    used = lambda c: F.when(F.col("used"), F.col(c))
    moment = lambda a, b: F.covar_pop(used(a), used(b))
    sums = rows.groupBy("series", "measure").agg(
        F.count_if("used").alias("observations"),
        moment("level", "level").alias("xx"), moment("lagged", "lagged").alias("zz"), moment("level", "lagged").alias("xz"),
        moment("level", "change").alias("xy"), moment("lagged", "change").alias("zy"), moment("change", "change").alias("yy"),
    )
    free = F.expr("xx * zz - xz * xz")
    sums = sums.withColumn("free", F.when(free > ROUNDING * F.expr("xx * zz"), free))
    sums = sums.withColumns({"slope": F.expr("(xy * zz - zy * xz) / free"), "other": F.expr("(zy * xx - xy * xz) / free")})
    left = F.expr("yy - slope * xy - other * zy")
    sums = sums.withColumn("left", F.when((F.col("observations") > 3) & (left > ROUNDING * F.col("yy")), left))
    # Moments are means over the observations, hence their number in the variance.
    error = F.sqrt(F.expr("left * zz / (free * nullif(observations - 3, 0))"))
    return sums.withColumn("statistic", F.col("slope") / error).select(
        "series", "measure", "observations", "statistic", (F.col("statistic") < DICKEY_FULLER_5PCT).alias("stationary")
    )


def feature_correlation(table: DataFrame, variables: list[str]) -> DataFrame:
    """Pearson correlation of every two variables, per series and, as series
    '*', over all rows.

    Each row is turned into its pairs, which are summed up before the shuffle,
    so that only one row a task, series and pair travels. The totals over all
    series come from the same pass.
    """
    value = lambda c: F.col(c).cast("double")
    pairs = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value(a).alias("a"), value(b).alias("b"))
        for a, b in combinations(sorted(variables), 2)
    ]
    rows = table.select("series", F.inline(F.array(*pairs)))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    a, b = F.when(both, F.col("a")), F.when(both, F.col("b"))
    keys = ["series", "feature_a", "feature_b"]
    sums = rows.groupingSets([[F.col(k) for k in keys], [F.col(k) for k in keys[1:]]], *keys).agg(
        F.grouping("series").alias("total"), F.count_if(both).alias("rows"),
        (F.min(a) < F.max(a)).alias("a_varies"), (F.min(b) < F.max(b)).alias("b_varies"),
        F.covar_pop(a, b).alias("shared"), F.stddev_pop(a).alias("a_spread"), F.stddev_pop(b).alias("b_spread"),
    )
    correlation = F.try_divide(F.col("shared"), F.col("a_spread") * F.col("b_spread"))
    return sums.select(
        F.when(F.col("total") == 1, "*").otherwise(F.col("series")).alias("series"), "feature_a", "feature_b", "rows",
        F.when(F.col("a_varies") & F.col("b_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def forecast_backtest(forecasts: DataFrame) -> DataFrame:
    """What following each forecast would have earned, against holding.

    forecasts: (series, period, prediction, next_return_pct). A forecast of 1
    earns the next return, any other nothing. Series '*' is the portfolio that
    earns the mean of its series in each period.
    """
    followed = F.when(F.col("prediction") == 1, F.col("next_return_pct")).otherwise(0.0)
    rows = forecasts.select(
        "series", "period", (F.col("prediction") == 1).alias("invested"), followed.alias("forecast"), F.col("next_return_pct").alias("hold")
    )
    everyone = rows.groupBy(F.lit("*").alias("series"), "period").agg(
        F.max("invested").alias("invested"), F.avg("forecast").alias("forecast"), F.avg("hold").alias("hold")
    )
    rows = rows.union(everyone)
    ways = ("forecast", "hold")
    so_far = by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"{w}_log": F.sum(F.log1p(F.col(w) / 100)).over(so_far) for w in ways})
    high = lambda w: F.greatest(F.lit(0.0), F.max(f"{w}_log").over(so_far))
    rows = rows.withColumns({f"{w}_fall": high(w) - F.col(f"{w}_log") for w in ways})
    return rows.groupBy("series").agg(
        F.count("*").alias("months"), F.count_if("invested").alias("invested_months"),
        *[(F.expm1(F.max_by(f"{w}_log", "period")) * 100).alias(f"{w}_return_pct") for w in ways],
        *[(-F.expm1(-F.max(f"{w}_fall")) * 100).alias(f"{w}_drawdown_pct") for w in ways],
    )
