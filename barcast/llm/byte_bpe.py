"""Byte-level BPE by contiguous rank arrays.

A word is held as its current parts and, beside them, the merge rank of every
adjacent pair. The smallest rank is looked up by a plain scan, the border
between its two parts is deleted, and only the ranks left and right of it are
refreshed. The words of a slice that are equally long advance together as the
rows of one matrix; equal words are merged once. Words too long for a quadratic
scan take a heap of pairs instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.session import with_text_columns
from barcast.llm.text_arrays import prefix_hashes, ragged, span_hashes
from barcast.llm.word_split import word_starts

NO_RANK = np.int32(2**31 - 1)
SHORT = 64
SLOTS = 1 << 18
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary file of the `tokenizers` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, split = file["model"], file["pre_tokenizer"]
        if (model["type"], split["type"], file["normalizer"], split["add_prefix_space"]) != ("BPE", "ByteLevel", None, False):
            raise ValueError(f"{path} is no plain byte-level BPE file")
        vocabulary, characters = model["vocab"], byte_characters()
        self.byte_ids = np.zeros(256, np.int32)
        for c, b in characters.items():
            self.byte_ids[b] = vocabulary[c]
        self.special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        texts = {i: bytes(characters[c] for c in t) for t, i in vocabulary.items() if t.encode() not in self.special}
        texts |= {i: t for t, i in self.special.items()}
        lengths = np.zeros(max(texts) + 1, np.int64)
        for i, t in texts.items():
            lengths[i] = len(t)
        self.text_lengths, self.text_starts = lengths, np.cumsum(lengths) - lengths
        self.text_bytes = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64)
        self.pair_keys = np.full(SLOTS, -1, np.int64)
        self.pair_ranks = np.full(SLOTS, NO_RANK, np.int32)
        self.pair_ids = np.zeros(SLOTS, np.int32)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist(), strict=True)):
            while self.pair_keys[slot] not in (-1, key):
                slot = (slot + 1) % SLOTS
            if self.pair_keys[slot] < 0:
                self.pair_keys[slot], self.pair_ranks[slot], self.pair_ids[slot] = key, rank, pairs[rank, 2]
        self._pairs: dict[tuple[int, int], tuple[int, int]] = {}

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * SPREAD) >> np.uint64(46)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (NO_RANK: none) and merged id of each pair of ids; negative ids pair with nothing."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys = np.where((left < 0) | (right < 0), np.int64(-2), keys)
        slots = self._slot(keys)
        open_ = np.flatnonzero((self.pair_keys[slots] != keys) & (self.pair_keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % SLOTS
            held = self.pair_keys[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return self.pair_ranks[slots], self.pair_ids[slots]

    def pairs(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and merged id by pair of ids."""
        if not self._pairs:
            at = np.flatnonzero(self.pair_keys >= 0)
            keys = self.pair_keys[at]
            self._pairs = dict(
                zip(
                    zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist(), strict=True),
                    zip(self.pair_ranks[at].tolist(), self.pair_ids[at].tolist(), strict=True),
                    strict=True,
                )
            )
        return self._pairs

    def merge_long(self, word: bytes) -> list[int]:
        """Ids of one word of any length, by a heap of adjacent pairs."""
        pairs = self.pairs()
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(ids) and (merge := pairs.get((ids[i], ids[j]))):
                heapq.heappush(heap, (merge[0], i, ids[i], ids[j], merge[1]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def _merge_rows(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Final parts and their number, for words of one length given as rows of byte ids."""
        out, counts = np.full(parts.shape, -1, np.int32), np.zeros(len(parts), np.int64)
        rows = np.arange(len(parts))
        ranks = np.full(parts.shape, NO_RANK, np.int32)
        if parts.shape[1] > 1:
            ranks[:, :-1] = self.ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel())[0].reshape(len(parts), -1)
        while len(rows):
            at = ranks.argmin(1)
            line = np.arange(len(rows))
            going = ranks[line, at] != NO_RANK
            if not going.all():
                done = ~going
                out[rows[done], : parts.shape[1]] = parts[done]
                counts[rows[done]] = (parts[done] >= 0).sum(1)
                rows, parts, ranks, at = rows[going], parts[going], ranks[going], at[going]
                line = line[: len(rows)]
                if not len(rows):
                    break
            merged = self.ranks(parts[line, at], parts[line, at + 1])[1]
            columns = np.arange(parts.shape[1] - 1)
            source = columns + (columns > at[:, None])  # without the border after `at`
            parts, ranks = np.take_along_axis(parts, source, 1), np.take_along_axis(ranks, source, 1)
            parts[line, at] = merged
            right = np.where(at + 1 < parts.shape[1], parts[line, np.minimum(at + 1, parts.shape[1] - 1)], -1)
            ranks[line, at] = self.ranks(merged, right)[0]
            has_left = np.flatnonzero(at > 0)
            left = at[has_left] - 1
            ranks[has_left, left] = self.ranks(parts[has_left, left], merged[has_left])[0]
        return out, counts

    def merge_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and the number of ids of each word."""
        order = np.argsort(lengths, kind="stable")
        sizes, begin = np.unique(lengths[order], return_index=True)
        counts, pieces = np.zeros(len(starts), np.int64), []
        for size, lo, hi in zip(sizes.tolist(), begin, [*begin[1:], len(order)], strict=True):
            words = order[lo:hi]
            if size > SHORT:
                for w in words:
                    ids = self.merge_long(data[starts[w] : starts[w] + size].tobytes())
                    counts[w] = len(ids)
                    pieces.append(np.array(ids, np.int32))
                continue
            parts, counts[words] = self._merge_rows(self.byte_ids[data[starts[words, None] + np.arange(size)]])
            pieces.append(parts[parts >= 0])
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
        at = np.zeros(len(starts), np.int64)
        at[order] = np.cumsum(counts[order]) - counts[order]
        return flat[ragged(at, counts)], counts

    def special_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, id) of every special string inside a text."""
        if not self.special:
            return []
        pattern = re.compile(b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)))
        whole = data.tobytes()
        if not pattern.search(whole):
            return []
        return [
            (m.start() + lo, m.end() + lo, self.special[m[0]])
            for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
            for m in pattern.finditer(whole[lo:hi])
        ]

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of every word, and its id where it is a special string (else -1)."""
        spans = self.special_spans(data, offsets)
        if not spans:
            starts = word_starts(data, offsets)
            return starts, np.diff(np.append(starts, len(data))), np.full(len(starts), -1, np.int64)
        apart = np.zeros(len(data), bool)
        for lo, hi, _ in spans:
            apart[lo:hi] = True
        own = np.array([(lo, i) for lo, _, i in spans], np.int64)
        starts = np.concatenate([word_starts(data, offsets, apart), own[:, 0]])
        special = np.concatenate([np.full(len(starts) - len(own), -1, np.int64), own[:, 1]])
        order = np.argsort(starts)
        return starts[order], np.diff(np.append(starts[order], len(data))), special[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids start."""
        starts, lengths, special = self.words(data, offsets)
        hashes = span_hashes(prefix_hashes(data), starts, starts + lengths)
        _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
        ids, counts = self.merge_words(data, starts[one], lengths[one])
        at, count = (np.cumsum(counts) - counts)[same], counts[same]
        if (own := np.flatnonzero(special >= 0)).size:
            at[own], count[own] = len(ids) + np.arange(len(own)), 1
            ids = np.concatenate([ids, special[own].astype(np.int32)])
        ends = np.concatenate([[0], np.cumsum(count)])
        return ids[ragged(at, count)], ends[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self.text_bytes[ragged(self.text_starts[ids], self.text_lengths[ids])]


def binary_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of one byte string (or text) a row."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Adds token_ids, little-endian unsigned 32-bit integers as in a token file,
    and replaces the text by what the ids decode to. Special strings inside a
    text become their special id; nothing is added, cut or padded. A null or
    empty text has no ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def convert(data, offsets):
        bpe = shared.value
        ids, at = bpe.encode(data, offsets)
        ends = np.concatenate([[0], np.cumsum(bpe.text_lengths[ids])])[at]
        return [
            binary_column(ids.astype("<u4").view(np.uint8), at * 4, pa.binary()),
            binary_column(bpe.decode(ids), ends, pa.string()),
        ]

    return with_text_columns(docs, text, f"token_ids binary, `{text}` string", convert)
