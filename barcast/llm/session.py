"""What the operators need from the Spark session: a shared folder for cut
lineage, and this package on the Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.text_arrays import text_slices

PACKAGE = Path(__file__).resolve().parents[1]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()
_shipping = threading.Lock()


def cut(df: DataFrame) -> DataFrame:
    """The DataFrame with its rows written to the shared checkpoint folder.

    Later steps read the rows from there, so a lost executor costs a reread
    and not the steps before. The folder is the session's
    `spark.checkpoint.dir`; only a local session may leave it unset.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="barcast-")
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def ship(spark: SparkSession) -> None:
    """Give the Python workers this package, and texts in small batches.

    Spark's default batch of 10,000 rows is made for short rows; with whole
    documents it costs each worker and executor many times its size.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package, once per application."""
    sc = spark.sparkContext
    with _shipping:
        if sc.applicationId in _shipped:
            return
        archive = os.path.join(tempfile.mkdtemp(prefix="barcast-"), f"{PACKAGE.name}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for source in sorted(PACKAGE.rglob("*.py")):
                z.write(source, source.relative_to(PACKAGE.parent))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def with_text_columns(docs: DataFrame, text: str, fields: str, compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """Add columns that Python computes from the texts, slice by slice.

    fields: names and types of the new columns, as in a table definition; a
    column of docs with such a name is replaced. compute gets the bytes of a
    slice of texts and where each text starts.
    """
    ship(docs.sparkSession)
    added = StructType.fromDDL(fields)
    docs = docs.withColumn(text, F.col(text).cast("string"))
    kept = [f for f in docs.schema if f.name not in added.names]
    names = [f.name for f in kept] + added.names

    def extend(batches):
        for rows, data, offsets in text_slices(batches, text):
            columns = [rows.column(rows.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, *compute(data, offsets)], names)

    return docs.mapInArrow(extend, StructType([*kept, *added]))
