"""Removal of passages that repeat line by line, by overlapping windows of three lines.

A single repeated line is often harmless; three in a row are a copied passage.
Every window of three consecutive lines is hashed, the corpus-wide first
occurrence of each window stays, and the lines covered by any later occurrence
go. Windows overlap, so a longer passage goes as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.session import ship
from barcast.llm.text_arrays import mixed, prefix_hashes, runs, span_hashes, text_slices

WINDOW = 3
STEP = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def line_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, row, first and last line number (from 0) of every window of three lines that hold text.

    White space at the ends of a line doesn't count, blank lines are passed over.
    """
    starts, ends, row = runs(data != 10, offsets)
    text = np.concatenate([[0], np.cumsum(~BLANK[data])])
    full = text[ends] > text[starts]
    starts, ends, row = starts[full], ends[full], row[full]
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    number = breaks[starts] - breaks[offsets[row]]
    inked = np.flatnonzero(~BLANK[data])
    first, last = inked[np.searchsorted(inked, starts)], inked[np.searchsorted(inked, ends) - 1] + 1
    line = span_hashes(prefix_hashes(data), first, last)
    n = max(len(line) - WINDOW + 1, 0)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = mixed(window * STEP + line[k : n + k])
    inside = np.flatnonzero(row[:n] == row[WINDOW - 1 :][:n])
    return window[inside], row[inside], number[inside], number[inside + WINDOW - 1]


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every line covered by a window of three lines that occurs earlier.

    Earlier means in a document of smaller `key` (a whole number), or higher up
    in the same one. Equal rows are one document; rows of one key with different
    texts are documents of their own, in an order that depends on their texts only.
    Returns all columns of docs with the remaining text, plus lines_removed,
    which replaces a column of that name. A null or empty text, one of fewer
    than three lines with text, and a row without a key stay as they are.
    """
    ship(docs.sparkSession)
    version = F.xxhash64(F.col(text).cast("string"))
    texts = docs.select(F.col(key).cast("long").alias("id"), version.alias("version"), F.col(text).cast("string").alias("text"))
    texts = texts.where("id is not null")

    def windows(batches):
        for rows, data, offsets in text_slices(batches):
            window, row, first, last = line_windows(data, offsets)
            columns = [window.astype(np.int64), *(rows.column(c).to_numpy()[row] for c in (0, 1)), first, last]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "id", "version", "first", "last"])

    found = texts.mapInArrow(windows, "window long, id long, version long, first long, last long")
    places = F.struct("id", "version", "first")
    often = found.groupBy("window").agg(F.count("*").alias("n"), F.min(places).alias("original")).where("n > 1")
    later = found.join(often, "window").where(places != F.col("original"))
    ranges = later.groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.pandas_udf("struct<text:string,removed:long>")
    def remove(text, ranges):
        import pandas as pd

        kept, removed = [], []
        for body, spans in zip(text, ranges, strict=True):
            if spans is None or len(spans) == 0:
                kept.append(body)
                removed.append(0)
                continue
            lines = body.split("\n")
            change = np.zeros(len(lines) + 1, np.int64)
            np.add.at(change, [s["first"] for s in spans], 1)
            np.add.at(change, [s["last"] + 1 for s in spans], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append("\n".join(line for line, g in zip(lines, gone, strict=True) if not g))
            removed.append(int(gone.sum()))
        return pd.DataFrame({"text": kept, "removed": removed})

    named = ranges.select(*[F.col(c).alias(f"__{c}") for c in ranges.columns])
    docs = docs.drop("lines_removed")
    joined = docs.join(named, (F.col(key).cast("long") == F.col("__id")) & (version == F.col("__version")), "left")
    done = joined.withColumn("__done", F.when(F.col("__ranges").isNotNull(), remove(F.col(text), F.col("__ranges"))))
    return done.select(
        *[F.coalesce("__done.text", F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce("__done.removed", F.lit(0).cast("long")).alias("lines_removed"),
    )
