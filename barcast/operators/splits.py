"""Train/test splits, validation folds and bootstrap weights, per series.

Splits are columns (row number, fold, role, weight) on the feature rows, not
copies of the data. Windows partition by series over feature rows, one per
period, so a partition holds a series' months or years: bounded by the
calendar, whatever the raw data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.features import YEARLY_STRUCTURAL


def _ordered() -> Window:
    return Window.partitionBy("series").orderBy("period")


def _whole() -> Window:
    return Window.partitionBy("series")


def chronological_split(df: DataFrame, frac: float = 0.8) -> DataFrame:
    """role 'train' for the first floor(n * frac) rows of each series, else
    'test'; the columns of `df` are kept, plus row_number and role."""
    n = F.count(F.lit(1)).over(_whole())
    rn = F.row_number().over(_ordered())
    return df.withColumn("row_number", rn).withColumn("_n", n).withColumn(
        "role",
        F.when(F.col("row_number") <= F.floor(F.col("_n") * F.lit(float(frac))), F.lit("train"))
        .otherwise(F.lit("test")),
    ).drop("_n")


def split_summary(split: DataFrame, span) -> DataFrame:
    """Size and span of each series' train and test parts."""
    return split.groupBy("series", "role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    ).withColumn("span", span(F.col("first_period"), F.col("last_period")))


def class_balance(split: DataFrame) -> DataFrame:
    """Label counts per series and role, plus role 'all' over both roles."""
    per_role = split.groupBy("series", "role", "next_direction").agg(
        F.count(F.lit(1)).alias("rows")
    )
    overall = per_role.groupBy("series", "next_direction").agg(
        F.sum("rows").alias("rows")
    ).select("series", F.lit("all").alias("role"), "next_direction", "rows")
    return per_role.unionByName(overall)


def walk_forward_folds(df: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds: with t = n div (k + 1), fold i trains on the
    first n - (k - i + 1) * t rows and tests the next t. Each row is expanded
    to its k candidate folds by a narrow explode, then filtered."""
    n = F.count(F.lit(1)).over(_whole())
    rows = df.withColumn("_rn", F.row_number().over(_ordered())).withColumn("_n", n)
    t = F.floor(F.col("_n") / F.lit(k + 1))
    train_size = F.col("_n") - (F.lit(k) - F.col("fold") + 1) * t
    return (
        rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn(
            "role",
            F.when(F.col("_rn") <= train_size, F.lit("train"))
            .when(F.col("_rn") <= train_size + t, F.lit("test")),
        )
        .where(F.col("role").isNotNull() & (t > 0))
        .drop("_rn", "_n")
    )


def walk_forward_parts(df: DataFrame, k: int = 5) -> DataFrame:
    """The folds of `walk_forward_folds` as one `part` a row: fold i tests part
    i and trains on all smaller parts; part 0 is never tested."""
    n = F.count(F.lit(1)).over(_whole())
    rows = df.withColumns({"_left": n - F.row_number().over(_ordered()), "_t": F.floor(n / F.lit(k + 1))})
    part = F.greatest(F.lit(k) - F.floor(F.col("_left") / F.col("_t")), F.lit(0)).cast("int")
    return rows.where("_t > 0").withColumn("part", part).drop("_left", "_t")


def prepared_training_rows(df: DataFrame) -> DataFrame:
    """Usable rows of a prepared yearly feature table: exact repeats once, no
    null feature or label, and one row per (series, period), keeping the row
    whose values sort first (features in column order, then the label)."""
    cols = ["series", "period", *YEARLY_STRUCTURAL, "next_direction"]
    clean = df.select(*cols).dropna()
    return clean.groupBy("series", "period").agg(
        F.min(F.struct(*YEARLY_STRUCTURAL, "next_direction")).alias("r")
    ).select("series", "period", *[F.col(f"r.{c}").alias(c) for c in (*YEARLY_STRUCTURAL, "next_direction")])


def prepared_quarantine(df: DataFrame) -> DataFrame:
    """Rows of a prepared table that are not used, with the reason: a null
    feature or label, or a surplus repeat of a (series, period)."""
    cols = ["series", "period", *YEARLY_STRUCTURAL, "next_direction"]
    nulls = df.where(F.greatest(*[F.col(c).isNull() for c in cols])).withColumn(
        "reason", F.lit("null_value")
    )
    complete = df.select(*cols).dropna()
    w = Window.partitionBy("series", "period").orderBy(*[F.col(c) for c in (*YEARLY_STRUCTURAL, "next_direction")])
    surplus = complete.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
    surplus = surplus.withColumn("reason", F.lit("repeat"))
    return nulls.select(*cols, "reason").unionByName(surplus.select(*cols, "reason"))


def kfold_folds(rows: DataFrame, k: int = 10) -> DataFrame:
    """Contiguous folds 1..k in period order for series with at least k rows;
    the first n mod k folds get one extra row (exactly what ntile does)."""
    n = F.count(F.lit(1)).over(_whole())
    return (
        rows.withColumn("_n", n)
        .where(F.col("_n") >= k)
        .withColumn("fold", F.ntile(k).over(_ordered()))
        .drop("_n")
    )


def loo_folds(rows: DataFrame) -> DataFrame:
    """Each row of a series with at least two rows is its own fold."""
    n = F.count(F.lit(1)).over(_whole())
    return (
        rows.withColumn("_n", n)
        .where(F.col("_n") >= 2)
        .withColumn("fold", F.row_number().over(_ordered()).cast("int"))
        .drop("_n")
    )


def _draw(seed: int, series, r, j, n):
    """1 + (v mod n), v the first 8 bytes of md5('seed|series|r|j') read as an
    unsigned big-endian integer (exact: conv gives the unsigned decimal)."""
    text = F.concat_ws("|", F.lit(str(seed)), series, r.cast("string"), j.cast("string"))
    v = F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")
    return (F.pmod(v, n.cast("decimal(20,0)")) + 1).cast("int")


def bootstrap_samples(rows: DataFrame, b: int = 100, seed: int = 42) -> DataFrame:
    """Draw counts of every row in each of b replicates, per series.

    The draws are a pure function of (seed, series, replicate, draw), so they
    repeat exactly on any cluster. n draws per replicate are generated by
    explode and counted by one aggregate; the full grid of (replicate, row)
    gets weight 0 where a row was not drawn (out of bag). Both sides of their
    join are about b times the input, which Spark can't tell beforehand: the hint
    keeps it from sending one of them whole to every executor.
    """
    numbered = rows.withColumn("_rn", F.row_number().over(_ordered()).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(_whole()).cast("int")
    )
    sizes = numbered.groupBy("series").agg(F.max("_n").alias("_n"))
    # The sizes are few and would stay in one task, which then made all draws.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = (
        sizes.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(b))))
        .repartition(tasks, "series", "replicate")
        .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .withColumn("_rn", _draw(seed, F.col("series"), F.col("replicate"), F.col("_j"), F.col("_n")))
        .groupBy("series", "replicate", "_rn").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    )
    grid = numbered.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(b))))
    weighted = grid.join(draws.hint("merge"), ["series", "replicate", "_rn"], "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(0))
    )
    per_rep = Window.partitionBy("series", "replicate")
    return weighted.withColumn(
        "skipped", F.min(F.col("weight")).over(per_rep) > 0
    ).drop("_rn", "_n")


def trainable_folds(folds: DataFrame) -> DataFrame:
    """Per (series, fold): train and test sizes and whether training holds
    both classes."""
    return folds.groupBy("series", "fold").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "test").alias("test_rows"),
        F.count_distinct(F.when(F.col("role") == "train", F.col("next_direction"))).alias("train_classes"),
    ).withColumn("trainable", F.col("train_classes") >= 2)


def standardize(split: DataFrame, features, by: str = "series") -> DataFrame:
    """Z-scores with each group's training mean and population deviation
    (a deviation of 0 or null becomes 1); test rows never affect them.
    One window per group computes the statistics beside the rows."""
    w = Window.partitionBy(by)
    out = split
    for c in features:
        train_x = F.when(F.col("role") == "train", F.col(c))
        m = F.avg(train_x).over(w)
        s = F.stddev_pop(train_x).over(w)
        s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        out = out.withColumn(c, (F.col(c) - m) / s)
    return out
