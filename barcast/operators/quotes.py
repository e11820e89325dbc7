"""Quote validation, version merge and the daily roll-up.

The quote feed is the large table. The version merge groups on
(series, ts, source), a key that only repeats and restatements share, so its
shuffle is even however many rows one series or one day holds. The day
roll-up then aggregates per (series, day) with every aggregate combined
map-side: the intraday rows of a busy index collapse to one partial row per
map task before the second, small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.candles import nan_to_null

QUOTE_COLUMNS = [
    "series", "ts", "open", "high", "low", "close", "volume", "adj_close",
    "source", "received_at",
]
DAILY_COLUMNS = [
    "series", "ts", "open", "high", "low", "close", "volume", "adj_close", "source",
]

# Source preference when a day is delivered by several feeds, best first.
SOURCE_PRIORITY = ("exchange_eod", "vendor_eod", "index_snap")

# Name reported for a day whose only rows come from feeds outside that list.
OTHER_SOURCE = "other"

REASONS = ("no_close", "non_positive", "high_below_low", "outside_range")


def quarantine_reason(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """First failing bar rule, or null for a valid row. NaN counts as null."""
    o, h, l, c = (nan_to_null(x) for x in (open_, high, low, close))
    non_positive = (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)
    both = h.isNotNull() & l.isNotNull()
    outside = both & ((o > h) | (o < l) | (c > h) | (c < l))
    return (
        F.when(c.isNull(), F.lit("no_close"))
        .when(non_positive, F.lit("non_positive"))
        .when(both & (h < l), F.lit("high_below_low"))
        .when(outside, F.lit("outside_range"))
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Every quote row with status 'accepted' or 'quarantined' and a reason.

    A narrow projection: no shuffle, one output row per input row.
    """
    reason = quarantine_reason(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return (
        quotes.select(*QUOTE_COLUMNS)
        .withColumn("reason", reason)
        .select(
            *QUOTE_COLUMNS,
            F.when(F.col("reason").isNull(), F.lit("accepted"))
            .otherwise(F.lit("quarantined")).alias("status"),
            "reason",
        )
    )


def accepted_quotes(quotes: DataFrame) -> DataFrame:
    """Rows of `quotes` that pass every bar rule, columns unchanged."""
    reason = quarantine_reason(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return quotes.select(*QUOTE_COLUMNS).where(reason.isNull())


def _latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the latest received_at, then larger close, volume,
    adj_close, open, high and low, in this order. Null ranks lowest, then NaN,
    then numbers. Exact repeats collapse, so the result never depends on
    arrival order.

    Few rows share a key, so combining them before the shuffle would only sort the
    whole feed once more. Rows are dealt by key first and sorted once."""
    later = ("adj_close", "open", "high", "low")
    rank = [F.when(F.isnan(c), F.lit(float("-inf"))).otherwise(F.col(c)).alias(f"_{c}_rank") for c in later]
    winner = F.max(F.struct("received_at", "close", "volume", *rank, *later)).alias("w")
    return rows.repartition(*keys).groupBy(*keys).agg(winner).select(
        *keys,
        *[F.col(f"w.{c}").alias(c) for c in
          ("open", "high", "low", "close", "volume", "adj_close", "received_at")],
    )


def upsert_quote_versions(quotes: DataFrame) -> DataFrame:
    """Latest version per (series, ts, source) among accepted quote rows.

    The winner is a pure function of the set of rows, so merging batches in
    any order, or re-running a merge, gives the same table. The shuffle is
    keyed by (series, ts, source): only repeats and restatements share a key.
    """
    merged = _latest_versions(accepted_quotes(quotes), ["series", "ts", "source"])
    return merged.select(*QUOTE_COLUMNS)


def _source_rank() -> Column:
    rank = F.lit(len(SOURCE_PRIORITY))
    for i, src in reversed(list(enumerate(SOURCE_PRIORITY))):
        rank = F.when(F.col("source") == src, F.lit(i)).otherwise(rank)
    return rank


def _per_source(i: int) -> list[Column]:
    """Day aggregates of the rows of source rank i, each over non-null values."""
    mine = F.col("_rank") == i

    def first(c):
        v = nan_to_null(c)
        return F.min_by(v, F.when(mine & v.isNotNull(), F.col("ts")))

    def last(c):
        v = nan_to_null(c)
        return F.max_by(v, F.when(mine & v.isNotNull(), F.col("ts")))

    return [
        F.max(mine).alias(f"_has{i}"),
        first("open").alias(f"_open{i}"),
        F.max(F.when(mine, nan_to_null("high"))).alias(f"_high{i}"),
        F.min(F.when(mine, nan_to_null("low"))).alias(f"_low{i}"),
        last("close").alias(f"_close{i}"),
        F.sum(F.when(mine, F.col("volume"))).alias(f"_volume{i}"),
        last("adj_close").alias(f"_adj_close{i}"),
    ]


def roll_up_days(versions: DataFrame) -> DataFrame:
    """One bar per (series, day): per source, first open, last close, max high,
    min low, summed volume and last adjusted close over non-null values; the
    bar of the most preferred source present is kept.

    A single aggregate keyed by (series, day) with one set of conditional
    aggregates per source rank. Every aggregate combines map-side, so the
    intraday rows of a busy day collapse before the shuffle and no day's rows
    ever meet in one task. Sources outside the known list share the last rank
    and are reported as 'other'; only fixed-width values are aggregated, so
    the aggregate is hash-based.
    """
    ranks = range(len(SOURCE_PRIORITY) + 1)
    rows = versions.withColumn("day", F.to_date("ts")).withColumn("_rank", _source_rank())
    agg = rows.groupBy("series", "day").agg(*[a for i in ranks for a in _per_source(i)])

    def pick(field):
        out = F.lit(None)
        for i in reversed(ranks):
            out = F.when(F.col(f"_has{i}"), F.col(f"_{field}{i}")).otherwise(out)
        return out.alias(field)

    names = [*SOURCE_PRIORITY, OTHER_SOURCE]
    source = F.lit(None).cast("string")
    for i in reversed(ranks):
        source = F.when(F.col(f"_has{i}"), F.lit(names[i])).otherwise(source)
    return agg.select(
        "series",
        F.col("day").cast("timestamp_ntz").alias("ts"),
        pick("open"), pick("high"), pick("low"), pick("close"), pick("volume"),
        pick("adj_close"), source.alias("source"),
    )


def daily_bars(quotes: DataFrame) -> DataFrame:
    """One OHLCV bar per series and trading day from the latest accepted quotes.

    Plan: a narrow validation filter; the version merge, shuffled on
    (series, ts, source); then the day roll-up, partially aggregated before
    its shuffle on (series, day).
    """
    versions = _latest_versions(accepted_quotes(quotes), ["series", "ts", "source"])
    return roll_up_days(versions)


def quarantine_counts(quotes: DataFrame) -> DataFrame:
    """Rejected quote rows per reason and series: the feed's data-quality
    report. One aggregate with a map-side step."""
    reason = quarantine_reason(F.col("open"), F.col("high"), F.col("low"), F.col("close"))
    return (
        quotes.select("series", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason", "series")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def source_overlap(quotes: DataFrame) -> DataFrame:
    """Days delivered by both the exchange and the vendor feed, per series and
    year: how many, on how many the closes differ, and the median ratio of
    exchange to vendor volume (near 1000 when the vendor reports thousands).

    The latest versions hold one row per source and time, so conditional
    aggregates per (series, ts) set the two feeds side by side in one pass.
    """
    versions = _latest_versions(accepted_quotes(quotes), ["series", "ts", "source"])
    sides = []
    for src, suffix in (("exchange_eod", "x"), ("vendor_eod", "v")):
        mine = F.col("source") == src
        sides += [F.max(mine).alias(f"has_{suffix}")]
        sides += [F.max(F.when(mine, F.col(c))).alias(f"{c}_{suffix}") for c in ("close", "volume")]
    feeds = versions.where(F.col("source").isin("exchange_eod", "vendor_eod"))
    both = feeds.where("series is not null and ts is not null").groupBy("series", "ts").agg(*sides).where("has_x and has_v")
    ratio = F.try_divide(F.col("volume_x").cast("double"), F.col("volume_v").cast("double"))
    return both.groupBy("series", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("overlap_days"),
        F.count_if(F.col("close_x") != F.col("close_v")).alias("close_differs"),
        F.percentile_approx(ratio, 0.5, 10000).alias("median_volume_ratio"),
    )
