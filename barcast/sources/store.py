"""Stored tables and models in a shared folder.

Jobs that materialise results (feature tables, metrics, forecasts, fitted
models) write them under one store root. The root is the setting
`barcast.store.dir`, else a `barcast-store` folder inside the cluster's shared
checkpoint folder (`spark.checkpoint.dir`). Only a session on one
machine that names neither gets a temporary folder.

Tables are written atomically by version: a table lives in
`<root>/<name>/v=<fingerprint>/`, a version is complete once Spark has
written its `_SUCCESS` marker, and readers take only complete versions. A
fingerprint names the input (its files, or its content when it has none)
and the job's parameters, so a re-run on unchanged input finds its version
complete and skips the work.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SETTING = "barcast.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    A local-mode session without one (a notebook or a test on one machine)
    gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is not shared between executors.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or barcast.store.dir) on the session"
    )


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None)
    if root:
        return root.rstrip("/")
    return shared_dir(spark) + "/barcast-store"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding `path`, and the path as Hadoop sees it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


# Part of every version name. Raise it when a job's rules change, so that results
# stored under the old rules are no longer taken for current.
RULES = 5


def _file_stamp(spark: SparkSession, files: list[str]) -> str:
    """One hash over the names, sizes and modification times of all files; reads no content."""
    found = spark.read.format("binaryFile").load([unquote(f) for f in files]).select("path", "length", "modificationTime")
    row = found.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*found.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def fingerprint(*frames: DataFrame, params: object = None) -> str:
    """A version name for the inputs of a job plus its parameters.

    A frame read from files is identified by its input files (name, size and
    modification time) and its columns: no data is read, so deciding whether a stored result is current
    costs a file listing, not a scan. A frame with no files behind it is
    hashed by content: its row count and the sum of a 64-bit hash of every
    row, one distributed aggregate.
    """
    parts = [f"rules:{RULES}"]
    for df in frames:
        files = sorted(df.inputFiles())
        if files:
            parts.append("files:" + _file_stamp(df.sparkSession, files))
        else:
            row = df.agg(
                F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"),
            ).first()
            parts.append(f"rows:{row['n']}:{row['h']}")
        parts.append(df.schema.simpleString())
    parts.append(json.dumps(params, sort_keys=True, default=str))
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]


def version_path(spark: SparkSession, name: str, version: str) -> str:
    return f"{store_root(spark)}/{name}/v={version}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_SUCCESS")


def mark_model_saved(spark: SparkSession, path: str) -> None:
    """Note that every part of a model is written. Spark marks the parts one by
    one, so a save cut short would else pass for a whole model."""
    fs, p = filesystem(spark, path + "/_SAVED")
    fs.create(p, True).close()


def is_saved_model(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_SAVED")


def write_version(
    df: DataFrame,
    name: str,
    version: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options,
) -> tuple[str, bool]:
    """Write `df` as version `version` of table `name` unless that version is
    already complete. Returns (path, written)."""
    spark = df.sparkSession
    path = version_path(spark, name, version)
    if is_complete(spark, path):
        return path, False
    w = df.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path, True


def current(spark: SparkSession, name: str, *inputs: DataFrame, params: object = None) -> DataFrame | None:
    """The stored table `name` if a complete copy for these very inputs exists.

    Finding out costs a listing of the input files; where nothing is stored
    under that name, not even that.
    """
    if not child_names(spark, f"{store_root(spark)}/{name}"):
        return None
    path = version_path(spark, name, fingerprint(*inputs, params=params))
    return spark.read.parquet(path) if is_complete(spark, path) else None


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/barcast-checkpoints")
    return df.checkpoint(eager=True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (none if it is absent)."""
    fs, p = filesystem(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def reuse(spark: SparkSession, name: str, version: str, build) -> DataFrame:
    """The stored table `name` for this input version, built and written
    first if no complete copy exists. Expensive results (validation folds,
    for one) are computed once per input and shared by every job that
    summarises them."""
    path = version_path(spark, name, version)
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
