"""The pipeline's stages on rows with nulls, repeated rows and columns named like their own."""

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lines_removed string"


def run_all(spark, docs, root):
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        assert set(columns) <= set(docs.columns), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    return docs


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    leaked = spark.read.parquet(f"{root}/benchmark.parquet").first().text
    clean = [" ".join(f"{w}{i}" for w in ("north", "river", "stone", "cloud", "maple", "ember")) for i in range(3)]
    rows = [(0, clean[0]), (0, clean[0]), (1, clean[1]), (2, clean[0]), (3, None), (4, " 12 "), (5, leaked), (6, clean[2]), (None, clean[1])]
    docs = spark.createDataFrame([(i, t, "en", None, None, 0.5, "own") for i, t in rows], SCHEMA)
    done = run_all(spark, docs, root).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in done] == [(0, clean[0]), (1, clean[1]), (6, clean[2])]
    assert {(r.score, r.lines_removed) for r in done} == {(0.5, "own")}
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in done)


def test_documents_without_any_language_label_stay(spark, data_dir):
    texts = ["the river runs north", "der Fluss fließt nach Norden", "川は北へ流れる", " 12 ", "", None]
    docs = spark.createDataFrame([(i, t, None, None, None, 0.5, "own") for i, t in enumerate(texts)], SCHEMA)
    done = run_all(spark, docs, f"{data_dir}/sf0.01").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.lang) for r in done] == [(i, texts[i], None) for i in range(3)]


def test_repeated_keys_with_different_texts_pass_every_stage(spark, data_dir):
    lines = "\n".join(" ".join(f"{w}{i}" for w in ("north", "river", "stone")) for i in range(4))
    texts = [lines, "another text of the same key\n" + lines, None]
    docs = spark.createDataFrame([(7, t, "en", None, None, 0.5, "own") for t in texts], SCHEMA)
    assert [r.doc_id for r in run_all(spark, docs, f"{data_dir}/sf0.01").collect()] == [7]


def test_an_empty_table_passes_through(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    assert run_all(spark, docs, f"{data_dir}/sf0.01").where(F.lit(True)).count() == 0
