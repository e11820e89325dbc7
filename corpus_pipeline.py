"""From raw documents to tokenised training text in five stages.

Every stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns a DataFrame, which `run` writes as Parquet and reads again
for the next one. The last stage adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.benchmark_overlap import benchmark_overlap
from barcast.llm.byte_bpe import round_trip
from barcast.llm.language_id import UNKNOWN, language_profiles, predict_language
from barcast.llm.near_duplicates import near_duplicates
from barcast.llm.queries import table, tokenizer_file
from barcast.llm.repeated_lines import drop_repeated_lines
from barcast.llm.session import cut


def _like(docs: DataFrame, done: DataFrame) -> DataFrame:
    """The columns of docs, in their order and types."""
    return done.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in docs.schema])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the language found in the text.

    Documents without a text, letters or a doc_id go. If no document with letters
    has a language to learn from, `lang` stays as it is. A column named lang_pred
    or score keeps its values.
    """
    docs = docs.where("doc_id is not null")
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = [f"`{c}` as `given {c}`" if c in ("lang_pred", "score") else f"`{c}`" for c in docs.columns]
    found = predict_language(docs.selectExpr(*own), profiles).where(F.col("lang_pred") != UNKNOWN)
    found = found.withColumn("lang", F.col("lang_pred")).drop("lang_pred", "score")
    return _like(docs, found.withColumnsRenamed({"given lang_pred": "lang_pred", "given score": "score"}))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines of passages seen earlier go, and with them documents that consist of nothing else."""
    cleaned = drop_repeated_lines(docs.withColumnRenamed("lines_removed", "given lines_removed"))
    cleaned = cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).drop("lines_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text"))
    return _like(docs, cleaned.withColumnRenamed("given lines_removed", "lines_removed"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays: shingles of five words, similarity 0.8 or more."""
    kept = near_duplicates(docs, words=5, percent=80).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    found = benchmark_overlap(docs, table(spark, sf_dir, "benchmark")).where(F.size("hit_words") > 0)
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids and n_tokens (replacing columns so named); the text is the one the ids decode to."""
    coded = round_trip(docs, tokenizer_file())
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("keep known languages", keep_known_languages),
    ("remove repeated lines", remove_repeated_lines),
    ("keep one of near duplicates", keep_one_of_near_duplicates),
    ("remove contaminated documents", remove_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder; returns the last one's rows."""
    docs = table(spark, sf_dir, "documents")
    cut(spark.range(1))  # sets the shared folder
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
