"""Tables kept month by month, so that a merge rewrites only what it touches.

A merge writes the months it changes as one new version,
`<table>/b=<version>/month=<month>/`, and then publishes a small list that names
the version holding each month, `<table>/published/b=<version>/`. Readers follow
the newest complete list, so a merge stopped at any point leaves the table as it
was, and running it again writes the same version anew. Published files are never
changed. Versions no longer listed may be removed by a retention policy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.sources import store

NO_MONTH = "none"


def month_of(ts: str = "ts") -> Column:
    """Month of a row as text ('2024-05-01'); rows without a time share 'none'."""
    return F.coalesce(F.trunc(F.to_date(ts), "month").cast("string"), F.lit(NO_MONTH))


def last_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest published version, or the newest one below `before`."""
    listed = f"{table}/published"
    versions = sorted((int(c[2:]) for c in store.child_names(spark, listed) if c.startswith("b=")), reverse=True)
    for v in versions:
        if (before is None or v < before) and store.is_complete(spark, f"{listed}/b={v}"):
            return v
    return None


def is_published(spark: SparkSession, table: str, version: int) -> bool:
    return store.is_complete(spark, f"{table}/published/b={version}")


def month_versions(spark: SparkSession, table: str, before: int | None = None) -> dict[str, int]:
    """The version that holds each month: one entry a calendar month."""
    last = last_version(spark, table, before)
    if last is None:
        return {}
    rows = spark.read.schema("month string, version long").json(f"{table}/published/b={last}").collect()
    return {r["month"]: r["version"] for r in rows}


def read_months(spark: SparkSession, table: str, schema, months: Iterable[str] | None = None,
                before: int | None = None) -> DataFrame:
    """Rows of the given months (default: all); `schema` is that of an empty result."""
    held = month_versions(spark, table, before)
    wanted = held if months is None else [m for m in months if m in held]
    paths = [f"{table}/b={held[m]}/month={m}" for m in sorted(wanted)]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_months(df: DataFrame, table: str, version: int, touched: Iterable[str], spread: list[str]) -> None:
    """Write the rows of `df`, which has a column `month`, as the new content of
    the touched months, then publish them. A touched month without rows leaves
    the table. `spread` names the columns by which a large month is dealt over
    several tasks."""
    spark = df.sparkSession
    path = f"{table}/b={version}"
    df.repartitionByRange("month", *spread).write.mode("overwrite").partitionBy("month").parquet(path)
    gone = set(touched)
    held = {m: v for m, v in month_versions(spark, table, before=version).items() if m not in gone}
    held |= {c[6:]: version for c in store.child_names(spark, path) if c.startswith("month=")}
    (spark.createDataFrame(sorted(held.items()), "month string, version long")
     .coalesce(1).write.mode("overwrite").json(f"{table}/published/b={version}"))
