"""The operators applied to the standard tables of a folder, with production settings.

Each function takes the session and the folder and returns one row per
document, conversation or neighbour. Texts come back as digests, so results
stay small and can be compared. Tokenizer files are read from the folder named
by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.benchmark_overlap import benchmark_overlap
from barcast.llm.byte_bpe import round_trip
from barcast.llm.chat_format import format_conversations, loss_texts, read_turns
from barcast.llm.hash_forest import nearest
from barcast.llm.language_id import language_profiles, predict_language
from barcast.llm.near_duplicates import near_duplicates
from barcast.llm.repeated_lines import drop_repeated_lines
from barcast.llm.repeated_phrases import drop_repeated_phrases
from barcast.llm.repeated_spans import repeated_spans
from barcast.llm.token_counts import token_counts

TOKEN_LIMIT = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    done = round_trip(table(spark, root, "documents").select("doc_id", "text"), tokenizer_file())
    return done.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        hex_digest(F.col("token_ids")).alias("ids_sha256"),
        hex_digest(F.col("text")).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), words=3, percent=85)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = predict_language(docs.select("doc_id", "text"), language_profiles(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    cleaned = repeated_spans(table(spark, root, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.hi - s.lo)
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit of a training sequence."""
    counts = token_counts(table(spark, root, "documents").select("doc_id", "text"), tokenizer_file())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items these come from."""
    found = benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        hex_digest(F.array_join("items", ",")).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and loss texts back from the formatted text."""
    done = format_conversations(turns)
    read = done.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        hex_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        hex_digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def proof_digests(proofs: DataFrame) -> DataFrame:
    """Results of `merkle_proofs` with each proof as one digest."""
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p.before, p.after)), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", hex_digest(siblings).alias("proof_sha256"), "folded_root", "verified"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Results of `periodic_runs`: how many runs, the one with most periods, and digests of all runs and the text left."""
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    best = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    read = found.select("doc_id", "runs", "collapsed", best.alias("best"), F.array_join(lines, "").alias("lines"))
    return read.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        hex_digest(F.col("lines")).alias("runs_sha256"),
        hex_digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def remove_repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of twenty words or more that occurred earlier."""
    cleaned = drop_repeated_phrases(table(spark, root, "documents"), length=20)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.hi - s.lo)
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), hex_digest(F.col("kept")).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines of passages seen earlier in the corpus."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", "lines_removed")
