"""Each corpus operator against a brute-force version, an exact round trip or held-out texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm.benchmark_overlap import benchmark_overlap
from barcast.llm.byte_bpe import ByteBpe, round_trip
from barcast.llm.chat_format import format_conversations, loss_texts, read_turns
from barcast.llm.components import components
from barcast.llm.hash_forest import nearest
from barcast.llm.language_id import language_profiles, predict_language
from barcast.llm.listed_urls import judge_captures, validity_intervals
from barcast.llm.merkle import merkle_proofs, row_digest
from barcast.llm.near_duplicates import near_duplicates
from barcast.llm.periodic_runs import periodic_runs
from barcast.llm.repeated_lines import drop_repeated_lines
from barcast.llm.repeated_phrases import drop_repeated_phrases
from barcast.llm.repeated_spans import Run, merge_runs, repeated_spans
from barcast.llm.text_arrays import text_bytes
from barcast.llm.token_counts import token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = {a: a + 32 for a in range(65, 91)}
PIECES = ["'", "s", "'ll", "'re", "ve", "the", "tion", "Z", " ", "  ", "\n", "\t", "1", "23", "٣", "é", "中", "!", "..", "　", "😀", "\x1c", "<|endoftext|>", "==", "́"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def made_texts(seed, count, words, most):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(0, most))) for _ in range(count)]


@pytest.fixture(scope="module")
def mixed_texts():
    draw = random.Random(0)
    made = ["".join(draw.choices(PIECES, k=draw.randint(0, 14))) for _ in range(5000)]
    return [*made, None, "", "a" * 3000, " " * 500, "=-" * 300]


def test_ids_and_counts_equal_the_tokenizers_library(spark, mixed_texts):
    library = Tokenizer.from_file(TOKENIZER)
    expected = [e.ids for e in library.encode_batch([t or "" for t in mixed_texts], add_special_tokens=False)]
    docs = documents(spark, mixed_texts)
    done = {r.doc_id: r for r in round_trip(docs, TOKENIZER).collect()}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, TOKENIZER).collect()}
    for i, ids in enumerate(expected):
        assert np.frombuffer(done[i].token_ids, "<u4").tolist() == ids
        assert done[i].text == library.decode(ids, skip_special_tokens=False)
        assert counts[i] == (len((mixed_texts[i] or "").encode()), len(ids))


def test_every_character_is_read_as_the_library_reads_it():
    library, bpe = Tokenizer.from_file(TOKENIZER), ByteBpe(TOKENIZER)
    texts = [f"a{chr(c)}1{chr(c)} {chr(c)}e" for c in range(0, 0x30000, 3) if not 0xD800 <= c < 0xE000]
    ids, at = bpe.encode(*text_bytes(pa.array(texts)))
    for k, e in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[at[k] : at[k + 1]].tolist() == e.ids


def grouped(texts, size, percent):
    """Number of shingles and smallest linked document, comparing all pairs."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n", "One", "one", "a b", "a b"]
    for _ in range(150):  # copies with a few changed words: some pairs lie just above the threshold, some below
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(120)] = f"x{draw.randrange(4)}"
        texts.append(" ".join(copy))
    found = near_duplicates(documents(spark, texts), words=3, percent=85).collect()
    expected = grouped(texts, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == dict(enumerate(expected))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_components_of_a_long_path_and_of_nothing(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50), (None, 3)], "a long, b long")
    assert dict(components(links).collect()) == {i: 0 for i in range(41)} | {50: 50, 60: 50}
    assert components(links.limit(0)).count() == 0


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    draw = random.Random(2)
    runs, whole = [], []
    for _ in range(5):
        run = sorted(bytes(draw.choices(b"ab\0", k=draw.randint(0, 6))) for _ in range(draw.randint(1, 40)))
        shared = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(run, run[1:], strict=False)]
        tails = b"".join(s[n:] for s, n in zip(run, shared, strict=True))
        runs.append(Run(np.array(shared, np.uint16).tobytes(), np.array([len(s) for s in run], np.uint16).tobytes(), tails))
        whole.append(run)
    places, taken, prefixes = [0] * 5, [], []
    for r, shared in merge_runs(runs):
        taken.append(whole[r][places[r]])
        prefixes.append(shared)
        places[r] += 1
    assert taken == sorted(sum(whole, []))
    assert prefixes[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(taken, taken[1:], strict=False)]


@pytest.fixture
def many_partitions(spark):
    """Small tables stay spread over all shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("bucket", [30_000, 300])
def test_repeated_spans_equal_a_count_of_all_strings(spark, monkeypatch, many_partitions, bucket):
    monkeypatch.setattr("barcast.llm.repeated_spans.BUCKET", bucket)
    draw = random.Random(5)
    part = lambda n: "".join(draw.choices("abcdé ", k=n))
    passage = part(400)
    texts = [None, "", "short", passage[:190], "ab" * 300, "ab" * 150, part(500)]
    texts += [part(draw.randint(0, 300)) + passage[draw.randint(0, 150) : draw.randint(200, 400)] + part(draw.randint(0, 300)) for _ in range(40)]
    texts += [texts[-1], texts[6][:350] + texts[6][:350]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[p : p + 200] for b in raw for p in range(len(b) - 199))
    for r in repeated_spans(documents(spark, texts)).collect():
        gone = {q for p in range(len(raw[r.doc_id]) - 199) if seen[raw[r.doc_id][p : p + 200]] > 1 for q in range(p, p + 200)}
        kept = bytes(b for q, b in enumerate(raw[r.doc_id]) if q not in gone)
        assert {q for s in r.spans for q in range(s.lo, s.hi)} == gone
        assert r.n_bytes == len(raw[r.doc_id]) and r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_benchmark_passages_equal_a_search_for_every_window(spark):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    texts = [*made_texts(1, 120, ["a", "B", "é"], 60), None, "", "zz. top", "É"]
    items = [t for t in made_texts(2, 30, ["a", "b", "É", "é"], 20) if len(find(t)) > 6] + [None, "", "ZZ top"]
    windows = {}
    for i, t in enumerate(items):
        w = find(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in benchmark_overlap(documents(spark, texts), table).collect():
        w, hit, own = find(texts[r.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if named := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k + 1, k + size + 1))
                    own |= named
        assert (r.n_words, r.hit_words, r["items"]) == (len(w), sorted(hit), sorted(own))


def test_conversations_read_back_as_they_were(spark):
    # Made up: texts full of control strings of several chat templates.
    bits = ["<|end|>", "<\\|end|>", "</s>", "[INST]", "<|next|>", "a", "é\n", "|>", "\\", "<", "$1"]
    draw = random.Random(1)
    rows = [(c, t, draw.choice(["user", "assistant", "a|s t"]), "".join(draw.choices(bits, k=draw.randint(0, 5)))) for c in range(30) for t in range(c % 7 + 1)]
    rows += [(99, 0, None, None), (99, None, "assistant", "first")]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = done.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in read.collect():
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: -1 if x[1] is None else x[1])
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.loss == [x[3] for x in own if x[2] == "assistant"]


def test_only_later_passages_of_three_lines_go(spark):
    texts = ["a\nb\nc\nd", "x\n a \n\nb\nc\nd\ny", "a\nb\nz", None, "", "q\nq\nq\nq\nq"]
    done = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    # In the last text the window that starts at the second line is a later one.
    assert done == {0: (texts[0], 0), 1: ("x\ny", 5), 2: (texts[2], 0), 3: (None, 0), 4: ("", 0), 5: ("q", 4)}


def test_rows_of_one_key_with_different_texts_are_own_documents(spark):
    texts = [(1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (1, "x\na\nb\nc"), (1, None), (2, "a\nb\nc"), (None, "a\nb\nc")]
    done = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = sorted((r.doc_id or 0, r.text or "", r.lines_removed) for r in done)
    # One of the two different texts of document 1 keeps the passage, in every row.
    first = [(1, "", 0), (1, "a\nb\nc\nd", 0), (1, "a\nb\nc\nd", 0), (1, "x", 3)]
    second = [(1, "", 0), (1, "d", 3), (1, "d", 3), (1, "x\na\nb\nc", 0)]
    assert left[0] == (0, "a\nb\nc", 0) and left[-1] == (2, "", 3) and left[1:-1] in (first, second)
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict_language(docs.where(held_out), language_profiles(docs.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = predict_language(documents(spark, [None, "", "12 .", "le"]), {"fr": [1], "en": [2]}).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd][:3] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)


def test_nearest_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((2000, 32)))]
    rows += [(3000, rows[0][1]), (3001, None), (3002, [0.0] * 32), (3003, [float("nan")] * 32), (3004, [])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    x = np.array([r[1] for r in rows[:2001]])
    ids = np.array([r[0] for r in rows[:2001]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        score = np.where(np.arange(len(x)) == q, -9, x @ x[q])
        own = sorted((r for r in found if r.query_id == ids[q]), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([score[np.flatnonzero(ids == r.vec_id)[0]] for r in own])
        hits += len({r.vec_id for r in own} & set(ids[np.argsort(-score)[:5]].tolist()))
    assert len({r.query_id for r in found}) == 41 and hits >= 0.9 * 5 * 41


@pytest.mark.parametrize("count", [6, 50, 500, 2000])
def test_nearest_vectors_of_small_and_large_tables(spark, count):
    x = np.random.default_rng(count).standard_normal((count, 64))
    step = max(1, count // 50)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(rows, f"vec_id % {step} = 0").collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    score = x @ x.T
    np.fill_diagonal(score, -9)
    true = {(q, int(i)) for q in range(0, count, step) for i in np.argsort(-score[q])[:5]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_captures_meet_the_list_of_their_day(spark):
    entries = [("bad.com", "spam", "2024-01-10"), ("bad.com", "spam", "2024-01-12"), ("bad.com", None, "2024-02-01"), ("a.bad.com", "adult", "2024-01-15"), (None, "spam", "2024-01-01")]
    entries = spark.createDataFrame(entries, "domain string, category string, day string").selectExpr("domain", "category", "to_timestamp(day) listed_at")
    pages = [(1, "http://a.BAD.com./x", "2024-01-09"), (2, "https://u@a.bad.com:80", "2024-01-12"), (3, "http://a.bad.com", "2024-01-20"), (4, "http://bad.com?q", "2024-02-01"), (5, "http://notbad.com", "2024-01-20"), (6, None, None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, day string").selectExpr("page_id", "url", "to_timestamp(day) fetched_at")
    assert {r.page_id: r.category for r in judge_captures(pages, entries).collect()} == {1: None, 2: "spam", 3: "adult", 4: None, 5: None, 6: None}
    assert validity_intervals(entries).count() == 2


def hashed_tree(nodes, proofs):
    """Root and members of a tree over (digest, members), adding every member's siblings to its proof."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(digest for j, (digest, _) in enumerate(run) if j != k)
        nodes = [(sha("".join(d for d, _ in run)), sum((m for _, m in run), [])) for run in runs]
    return nodes[0]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("count, sources", [(0, "a"), (1, "a"), (5, "a"), (90, [None, "a", "é", "Z", "zz", "aaa"])])
def test_merkle_proofs_equal_a_tree_built_by_hand(spark, count, sources):
    draw = random.Random(count)
    rows = [(i // 2 if i < 9 else i, draw.choice(sources), draw.choice(["x\ny", "", None, "é\n"]), i) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, row long")
    digest = lambda text: row_digest("doc_id", "source", text)
    done = merkle_proofs(docs.repartition(4), digest("text"), digest(F.replace("text", F.lit("\n"), F.lit("")))).collect()

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r[3]: sha("".join(map(part, r[:3]))) for r in rows}
    proofs, groups = dict.fromkeys(leaves, ""), {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0], leaves[r[3]])):
        groups.setdefault(r[1], []).append((leaves[r[3]], [r[3]]))
    tops = [hashed_tree(g, proofs) for g in groups.values()]
    subroot = {m: digest for digest, members in tops for m in members}
    root = hashed_tree(tops, proofs)[0] if tops else None
    expected = [(r[0], leaves[r[3]], subroot[r[3]], root, proofs[r[3]], "\n" not in (r[2] or "")) for r in rows]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, "".join(p.before + p.after for p in r.proof), r.verified) for r in done]
    assert sorted(found) == sorted(expected)
    assert all(r.verified == (r.folded_root == root) for r in done)


def runs_by_hand(w):
    """Every run of a word list, trying all periods and starts."""
    found = []
    for period in range(1, len(w) // 4 + 1):
        for start in range(len(w) - period):
            end = start + period
            while end < len(w) and w[end] == w[end - period]:
                end += 1
            part = w[start:end]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if len(part) >= max(6, 4 * period) and not smaller and (not start or w[start - 1] != w[start - 1 + period]):
                found.append((start, len(part), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_a_search_of_all_periods(spark):
    draw = random.Random(8)
    texts = made_texts(9, 150, ["a", "b"], 60) + made_texts(10, 50, ["no", "run", "in", "this", "é"], 40)
    for _ in range(100):
        part = draw.choices(["x", "y", "é", "zz"], k=draw.randint(1, 6))
        texts.append(" \n".join([*"head of it".split(), *(part * draw.randint(1, 9))[draw.randint(0, 5) :], *draw.choices("xyz", k=3)]))
    texts += [None, "", " \t", "a" * 50, "a\x0b" * 3000, texts[-1], "a\xa0a " * 5 + "b " * 5]
    done = periodic_runs(documents(spark, texts).withColumn("runs", F.lit("own"))).collect()
    assert len(done) == len(texts)
    for r in done:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        expected = runs_by_hand(w) if len(w) < 3000 else [(0, 3000, 1)]
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [(s.start, s.length, s.period) for s in r.runs] == expected, texts[r.doc_id]
        assert (r.n_words, r.collapsed) == (len(w), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert periodic_runs(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block", [4 << 20, 2000])
def test_repeated_phrases_equal_a_search_for_every_window(spark, monkeypatch, many_partitions, block):
    monkeypatch.setattr("barcast.llm.repeated_phrases.BLOCK_BYTES", block)
    monkeypatch.setattr("barcast.llm.repeated_phrases.PATTERNS", 200)
    draw = random.Random(12)
    part = lambda n: draw.choices(["one", "two", "é", "Four", "five,", "6"], k=n)
    passage = part(70)
    texts = [" ".join(passage), None, "", "a " * 90, "b \n" * 19, "c\x0bd " * 30, "a " * 25, "b " * 19 + "\xa0"]
    for _ in range(60):
        at = draw.randint(0, 55)
        texts.append(" ".join([*part(draw.randint(0, 40)), *passage[at : at + draw.randint(10, 50)], *part(draw.randint(0, 40))]))
    texts += [texts[20], texts[20], texts[30] + " " + texts[30]]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k : k + 20]), (i, k)) != (i, k):
                gone |= set(range(k, k + 20))
        expected[i] = (len(w), gone, " ".join(x for k, x in enumerate(w) if k not in gone))
    docs = documents(spark, texts).withColumn("kept", F.lit("own"))
    done = drop_repeated_phrases(docs).collect()
    assert {r.doc_id: (r.n_words, {k for s in r.removed for k in range(s.lo, s.hi)}, r.kept) for r in done} == expected
    rows = [(1, None), (1, None), (5, texts[0]), (5, texts[0]), (5, "and " + texts[0]), (None, texts[0])]
    done = drop_repeated_phrases(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept) for r in done) == [(1, ""), (1, ""), (5, ""), (5, ""), (5, "and " + texts[0])]
    assert drop_repeated_phrases(docs.limit(0)).count() == 0
