"""The stored latest-version quote history, shared by batch jobs and streams."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.operators import quotes as Q
from barcast.sources import monthly_versions as V
from barcast.sources import store


def merge_quotes(arriving: DataFrame, table: str, version: int, afresh: bool = False) -> list[str]:
    """Merge arriving quote rows into the months they touch and return these.

    The winner rule depends only on the set of rows, not on their order or
    on how they are cut into batches. A version already published is left as
    it is, so a batch replayed after a stop neither loses nor doubles rows.
    afresh: the arriving rows are the whole history; what was stored goes.
    """
    spark = arriving.sparkSession
    rows = Q.accepted_quotes(arriving)
    months = [r[0] for r in rows.select(V.month_of().alias("m")).distinct().collect()]
    if not V.is_published(spark, table, version):
        kept = [] if afresh else months
        stored = V.read_months(spark, table, rows.schema, kept, before=version).select(*Q.QUOTE_COLUMNS)
        merged = Q.upsert_quote_versions(stored.unionByName(rows))
        touched = {*months, *V.month_versions(spark, table, before=version)} if afresh else months
        V.write_months(merged.withColumn("month", V.month_of()), table, version, touched, ["series", "ts"])
    return months


def merge_new_files(quotes: DataFrame, table: str) -> DataFrame:
    """Merge the files of a landed quotes table that the history hasn't seen.

    The files merged by each version are listed beside it, by path, size and
    modification time. If one of them is gone or was rewritten, rows that only
    it held must go too, so the history is merged afresh from all files.
    """
    spark = quotes.sparkSession
    last = V.last_version(spark, table)
    key = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").load([unquote(f) for f in quotes.inputFiles()]).select(*key)
    new, afresh = quotes, True
    if last is not None:
        lists = [f"{table}/files/{c}" for c in store.child_names(spark, f"{table}/files") if int(c[2:]) <= last]
        merged = spark.read.parquet(*lists)
        start = merged.where("afresh").agg(F.max("version")).first()[0]
        merged = merged.where(F.col("version") >= start)
        afresh = not merged.join(files, key, "left_anti").isEmpty()
        if not afresh:
            files = files.join(merged, key, "left_anti")
            paths = [r["path"] for r in files.select("path").collect()]
            if not paths:
                return V.read_months(spark, table, quotes.schema).select(*Q.QUOTE_COLUMNS)
            new = spark.read.schema(quotes.schema).parquet(*paths)
    version = 0 if last is None else last + 1
    listed = files.withColumns({"version": F.lit(version), "afresh": F.lit(afresh)})
    listed.write.mode("overwrite").parquet(f"{table}/files/b={version}")
    merge_quotes(new, table, version, afresh)
    return V.read_months(spark, table, quotes.schema).select(*Q.QUOTE_COLUMNS)
