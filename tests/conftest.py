import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="barcast-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


def duck(root, sql):
    """Run DuckDB SQL over the tables of `root`, registered as views."""
    import duckdb

    con = duckdb.connect()
    for t in ("quotes", "csv_files", "csv_lines", "macro_quotes", "quote_panel", "yearly_training_set"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def assert_frames_equal(spark_df, pandas_df, keys, tol=1e-9):
    """Same rows and values (relative tolerance for floats), by key."""
    import numpy as np
    import pandas as pd

    a = spark_df.toPandas().sort_values(keys).reset_index(drop=True)
    b = pandas_df[list(a.columns)].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            xx = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yy = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = (np.isnan(xx) & np.isnan(yy)) | (np.abs(xx - yy) <= tol * np.maximum(1.0, np.abs(yy)))
        elif x.dtype.kind == "M" or y.dtype.kind == "M":
            xs = pd.to_datetime(x).dt.tz_localize(None) if getattr(pd.to_datetime(x).dt, "tz", None) else pd.to_datetime(x)
            ys = pd.to_datetime(y).dt.tz_localize(None) if getattr(pd.to_datetime(y).dt, "tz", None) else pd.to_datetime(y)
            ok = (xs.isna() & ys.isna()) | (xs == ys)
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert bool(np.all(ok)), f"column {c} differs in {int((~np.asarray(ok)).sum())} rows"
