"""Captures of web pages judged by the URL list that was in force when they were fetched.

A list changes: domains are added, given another category and taken off again.
Its dated entries become validity intervals, each lasting until the next entry
for the same domain, and every capture is joined as of its fetch time with the
intervals of its host and of all parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(domain, category, since, until) for each stretch of time in which a domain is on the list.

    entries: (domain, category, listed_at); a null category takes the domain off
    the list. Of several entries with one time the largest category holds.
    Repeated entries that change nothing are merged; the last interval has no
    end (null). Entries without a domain or time are ignored.
    """
    entries = entries.where("domain is not null and listed_at is not null")
    entries = entries.groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.max("category").alias("category"))
    order = Window.partitionBy("domain").orderBy("listed_at")
    changed = entries.withColumn("before", F.lag("category").over(order)).where(~F.col("before").eqNullSafe(F.col("category")))
    stretch = changed.withColumn("until", F.lead("listed_at").over(order)).where("category is not null")
    return stretch.select("domain", "category", F.col("listed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """Each capture with the list entry in force for it, if any.

    captures: (key, url, fetched_at), keys unique. Returns (key, host, domain,
    category, since, allowed); the longest listed domain wins. A capture without
    a host or fetch time meets no entry and is allowed.
    """
    pages = captures.select(F.col(key).alias("key"), host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = pages.where("host is not null and fetched_at is not null").withColumn("domain", F.explode(suffixes))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = asked.join(validity_intervals(entries), "domain").where(active)
    best = hits.groupBy("key").agg(F.max_by(F.struct("domain", "category", "since"), F.length("domain")).alias("hit"))
    return pages.join(best, "key", "left").select(
        F.col("key").alias(key), "host", "hit.domain", "hit.category", "hit.since", F.col("hit").isNull().alias("allowed")
    )
