"""Removal of long byte strings that occur more than once, by a distributed merge sort of suffixes.

Sorted, equal strings stand side by side. Sorting the suffix at every byte
would move each text hundreds of times over, so only suffixes at anchors are
sorted: in every string of the length sought, the 50-byte gram with the
smallest hash. Equal strings have equal anchors, and a gram seen once in the
whole corpus needs no further look.

The suffixes at repeated anchors are sorted where they are read and sent as
front-coded runs: each holds only what differs from the one before it. Each
receiving task merges its runs with a loser tree that keeps, for every run, how
long a prefix its next suffix shares with the last one taken. Two runs are
compared by these lengths, and bytes are read only beyond them. The merge thus
yields the shared prefix of all neighbours, from which, with the bytes to the
left of each anchor, every repeated string follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.byte_bpe import binary_column
from barcast.llm.session import cut, ship
from barcast.llm.text_arrays import gram_hashes, mixed, sliding_min, text_slices
from barcast.llm.text_arrays import runs as runs_of

GRAM = 50
PLACE = np.uint64((1 << 28) - 1)
BUCKET = 30_000  # suffixes a merging task gets on average
RUN = 30_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def anchored_strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of `length` bytes inside the texts.

    Returns, per anchor: its place, its gram's hash, its text's row, and how
    many bytes before it the nearest and the farthest of its strings start.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    grams = gram_hashes(data, GRAM)
    places = PLACE - (np.arange(len(grams), dtype=np.uint64) & PLACE)
    least = sliding_min(grams & ~PLACE | places, length - GRAM + 1)  # of equal grams the last
    starts = np.arange(len(least))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = starts[offsets[1:][row] - starts >= length]
    back = ((PLACE - (least[starts] & PLACE)) - (starts.astype(np.uint64) & PLACE)) & PLACE
    anchors = starts + back.astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1) != 0)
    anchors, first = anchors[new], starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1]
    return anchors, grams[anchors], row[first], anchors - last, anchors - first


def _shared(strings: list[bytes]) -> np.ndarray:
    """Length of the prefix each string shares with the one before it."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    shared = np.zeros(len(strings), np.int64)
    for lo in range(0, len(strings), 10_000):
        part = slice(max(lo - 1, 0), lo + 10_000)
        width = int(sizes[part].max())
        rows = np.frombuffer(b"".join(s.ljust(width + 1, b"\0") for s in strings[part]), np.uint8).reshape(-1, width + 1)
        differ = rows[1:] != rows[:-1]
        differ[:, -1] = True
        at = part.start + 1 + np.arange(len(differ))
        shared[at] = np.minimum(differ.argmax(1), np.minimum(sizes[at], sizes[at - 1]))
    return shared


def front_coded(keys: np.ndarray, suffixes: list[bytes], lefts: list[bytes], buckets: np.ndarray):
    """One sorted run per bucket: (bucket, shared prefixes, suffix lengths, tails, left lengths, lefts, keys)."""
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    order = np.array(order)[np.argsort(buckets[order], kind="stable")]
    begins = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    for lo, hi in zip(begins, [*begins[1:], len(order)], strict=True):
        run = [suffixes[i] for i in order[lo:hi]]
        shared = _shared(run)
        left = [lefts[i] for i in order[lo:hi]]
        yield {
            "bucket": int(buckets[order[lo]]),
            "shared": shared.astype(np.uint16).tobytes(),
            "sizes": np.fromiter(map(len, run), np.uint16, len(run)).tobytes(),
            "tails": b"".join(s[n:] for s, n in zip(run, shared.tolist(), strict=True)),
            "left_sizes": np.fromiter(map(len, left), np.uint16, len(run)).tobytes(),
            "lefts": b"".join(left),
            "keys": np.ascontiguousarray(keys[order[lo:hi]]).tobytes(),
        }


RUNS = "bucket long, shared binary, sizes binary, tails binary, left_sizes binary, lefts binary, keys binary"


class Run:
    """A front-coded run read from its first suffix on."""

    def __init__(self, shared: bytes, sizes: bytes, tails: bytes):
        self.shared = np.frombuffer(shared, np.uint16).tolist()
        self.sizes = np.frombuffer(sizes, np.uint16).tolist()
        self.tails, self.at, self.next, self.suffix = tails, 0, 0, b""

    def advance(self) -> int:
        """Move on; returns the prefix shared with the suffix before, or -1 at the end."""
        if self.next == len(self.shared):
            return -1
        shared = self.shared[self.next]
        more = self.sizes[self.next] - shared
        self.suffix = self.suffix[:shared] + self.tails[self.at : self.at + more]
        self.at += more
        self.next += 1
        return shared


def merge_runs(runs: list[Run]):
    """(run, shared prefix with the suffix taken before) in sorted order over all runs, by a loser tree.

    known[r]: how many bytes run r's suffix shares with the last one taken, -1
    if r has ended. More shared bytes: smaller suffix. Only at equal lengths are
    bytes compared, beyond the known prefix; what that finds is kept for the loser.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    known = [run.advance() for run in runs] + [-1] * (width - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's known prefix becomes the one it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if (n := known[a]) < 0:
            return a, b
        x, y = runs[a].suffix, runs[b].suffix
        size = min(len(x), len(y))
        differ = int.from_bytes(x[n:size], "big") ^ int.from_bytes(y[n:size], "big")
        same = size - (differ.bit_length() + 7) // 8
        winner, loser = (a, b) if (len(x) <= len(y) if same == size else x[same] < y[same]) else (b, a)
        known[loser] = same
        return winner, loser

    losers, players = [0] * width, list(range(width))
    while len(players) > 1:
        base, winners = len(players) // 2, []
        for k in range(base):
            winner, losers[base + k] = play(players[2 * k], players[2 * k + 1])
            winners.append(winner)
        players = winners
    winner = players[0]
    while known[winner] >= 0:
        yield winner, known[winner]
        known[winner] = runs[winner].advance()
        node = (winner + width) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def _repeated(shared, left_sizes, left_at, lefts, nearest, length):
    """Per sorted suffix, the nearest and farthest start (bytes before the anchor) of a repeated string.

    A string that starts d bytes before its anchor is repeated if a suffix that
    shares length - d bytes has the same d bytes to its left.
    """
    n = len(shared)
    near, far = np.full(n, length), np.full(n, -1)
    left_hash = np.zeros(n, np.uint64)
    for d in range(int(left_sizes.max()) + 1 if n else 0):
        if d:
            more = np.flatnonzero(left_sizes >= d)
            left_hash[more] = left_hash[more] * STEP + lefts[left_at[more] + left_sizes[more] - d] + np.uint64(1)
        open_ = np.flatnonzero((nearest <= d) & (left_sizes >= d))
        group = np.cumsum(shared < length - d).astype(np.uint64)
        key = mixed(left_hash[open_] + mixed(group[open_]))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        hit = open_[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else open_
        far[hit] = d
        near[hit] = np.minimum(near[hit], d)
    return near, far


def _merge_bucket(length: int):
    def merge(table):
        runs = [Run(*r) for r in zip(*(table[c].to_pylist() for c in ("shared", "sizes", "tails")), strict=True)]
        sizes = np.array([len(r.shared) for r in runs])
        taken = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 2)
        order = np.empty(len(taken), np.int64)  # of the sorted suffixes in the runs as they lie
        order[np.argsort(taken[:, 0], kind="stable")] = np.arange(len(taken))
        assert len(taken) == sizes.sum()

        def column(name, kind):
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        left_sizes = column("left_sizes", np.uint16).astype(np.int64)
        left_at = np.cumsum(left_sizes) - left_sizes
        keys = column("keys", np.int64).reshape(-1, 3)
        near, far = _repeated(taken[:, 1], left_sizes[order], left_at[order], column("lefts", np.uint8), keys[order, 2], length)
        hit = far >= 0
        ids, anchors = keys[order[hit], 0], keys[order[hit], 1]
        return pa.table({"id": ids, "lo": anchors - far[hit], "hi": anchors - near[hit] + length})

    return merge


def repeated_spans(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    docs: whole numbers `key`, unique (rows without one are left out), and texts, taken as UTF-8 bytes (null:
    empty). Strings lie inside one text; they are judged on the texts as given,
    so all copies of a repeated string go. Returns (key, n_bytes, spans, kept,
    kept_sha256): spans are the removed byte ranges [lo, hi), maximal and in
    order; kept is what remains, as bytes since a cut can split a character, or
    null where nothing is removed; kept_sha256 is the digest of what remains in
    every case. length: over 50, at most 250.
    """
    if not GRAM < length <= 250:
        raise ValueError("length must be over 50 and at most 250")
    ship(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id is not null")

    # Whole copies: every string of theirs is repeated. One of them stands in for all.
    copies = docs.where(F.octet_length("text") >= length).groupBy(F.sha2("text", 256).alias("sha"))
    copies = cut(copies.agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = docs.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))

    def anchors(batches):
        for rows, data, offsets in text_slices(batches):
            _, gram, row, _, _ = anchored_strings(data, offsets, length)
            _, one, n = np.unique(gram ^ mixed(row.astype(np.uint64)), return_index=True, return_counts=True)
            columns = [rows.column(0).to_numpy()[row[one]], gram[one].astype(np.int64), n]  # each gram once a text
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "gram", "n"])

    found = docs.mapInArrow(anchors, "id long, gram long, n long")
    often = found.groupBy("gram").agg(F.sum("n").alias("total")).where("total > 1").select("gram")
    wanted = found.join(often, "gram").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    stand_ins = copies.select("id")
    touched = cut(docs.join(wanted.join(stand_ins, "id", "left_semi"), "id"))
    n = touched.agg(F.sum(F.size("grams"))).first()[0] or 0
    buckets = np.uint64(1 + n // BUCKET)

    def sorted_runs(batches):
        held: list[tuple] = []

        def run():
            if held:
                keys, suffixes, lefts, into = (sum((h[k] for h in held), []) for k in range(4))
                yield pa.RecordBatch.from_pylist(list(front_coded(np.array(keys, np.int64), suffixes, lefts, np.array(into))), schema)

        schema = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("shared", "sizes", "tails", "left_sizes", "lefts", "keys"))])
        for rows, data, offsets in text_slices(batches):
            at, gram, row, near, far = anchored_strings(data, offsets, length)
            wanted = rows.column(2)
            use = np.flatnonzero(np.isin(gram, wanted.flatten().to_numpy().astype(np.uint64)))
            raw, ids = data.tobytes(), rows.column(0).to_numpy()
            at, row, near, far = at[use], row[use], near[use], far[use]
            keys = np.stack([ids[row], at - offsets[row], near], 1).tolist()
            suffixes = [raw[a:b] for a, b in zip(at.tolist(), (at - near + length).tolist(), strict=True)]
            lefts = [raw[a:b] for a, b in zip((at - far).tolist(), at.tolist(), strict=True)]
            held.append((keys, suffixes, lefts, (mixed(gram[use] + np.uint64(1)) % buckets).astype(np.int64).tolist()))
            if sum(len(h[0]) for h in held) >= RUN:
                yield from run()
                held.clear()
        yield from run()

    spans = touched.mapInArrow(sorted_runs, RUNS).groupBy("bucket").applyInArrow(_merge_bucket(length), "id long, lo long, hi long")
    spans = spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("lo", "hi"))).alias("spans"))

    def remove(batches):
        for rows, data, offsets in text_slices(batches):
            ranges = rows.column(2)
            count = np.diff(ranges.offsets.to_numpy()).astype(np.int64)
            flat, row = ranges.flatten(), np.repeat(np.arange(len(count)), count)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, flat.field(0).to_numpy() + offsets[row], 1)
            np.add.at(change, flat.field(1).to_numpy() + offsets[row], -1)
            covered = np.cumsum(change[:-1]) > 0
            lo, hi, row = runs_of(covered, offsets)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(count)))])
            both = pa.StructArray.from_arrays([pa.array(lo - offsets[row]), pa.array(hi - offsets[row])], ["lo", "hi"])
            kept_ends = np.concatenate([[0], np.cumsum(~covered)])[offsets]
            columns = [
                rows.column(0),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), both),
                binary_column(data[~covered], kept_ends, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "spans", "kept"])

    kind = "array<struct<lo:long,hi:long>>"
    partly = touched.select("id", "text").join(spans, "id").mapInArrow(remove, f"id long, spans {kind}, kept binary")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("lo"), F.col("n_bytes").alias("hi")))
    copied = F.coalesce(F.col("copies") > 1, F.lit(False))
    return (
        sizes.join(copies.where("copies > 1").select("sha", "copies"), "sha", "left")
        .join(partly.withColumnRenamed("id", "cut_id"), (F.col("id") == F.col("cut_id")) & F.col("copies").isNull(), "left")
        .select(
            F.col("id").alias(key),
            "n_bytes",
            F.when(copied, whole).otherwise(F.coalesce("spans", F.array().cast(kind))).alias("spans"),
            F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
            F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce(F.sha2("kept", 256), "sha")).alias("kept_sha256"),
        )
    )
