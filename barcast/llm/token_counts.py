"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The encoding of a word's prefix ends in exactly one token whose pair with the
token before it is one that BPE leaves apart. So it is enough to carry, for
every place where a later token may still have begun, how many tokens end
there and which is the last: a finite state. Each transition reads one byte
and is annotated with the change in the number of tokens. States are compiled
when a text first reaches them, and all words of a slice step together.

Words themselves are found by the transducer of `word_split`, whose chunk maps
are composed by a parallel prefix scan; a word border resets the state here.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.byte_bpe import ByteBpe
from barcast.llm.session import with_text_columns

FIRST_STATES = 1 << 14
MAX_STATES = 1 << 17
FEW = 32  # beginnings that so many tokens or fewer can still complete are compared by what may follow
ZERO = 128  # a transition holds the next state and, in its low byte, the change in count plus this
NEVER = 1 << 40


class CountTransducer:
    """Transitions from byte to byte inside a word, with the change in token count."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.tokens: list[int] = []  # by node of the token tree: the token that ends there, or -1
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states."""
        self.table = np.zeros((256, FIRST_STATES), np.int32)  # 0: not compiled
        root = (0, -1, 0)
        self.states, self.numbers = [root], {root: 0}
        self.same: dict[tuple[int, int], int | None] = {}
        self.alike: dict[tuple[int, tuple[int, ...]], int] = {}

    def _grow_tree(self) -> None:
        """The tree of all tokens that BPE can give, and each token's parts along its two edges."""
        bpe, special = self.bpe, set(self.bpe.special.values())
        self.nodes: dict[int, int] = {}  # node * 256 + byte: next node
        self.tokens, self.below = [-1], [[]]
        for token, (at, n) in enumerate(zip(bpe.text_starts.tolist(), bpe.text_lengths.tolist(), strict=True)):
            text = bpe.text_bytes[at : at + n].tobytes()
            if not n or token in special or bpe.merge_long(text) != [token]:
                continue
            node = 0
            for byte in text:
                if node:
                    self.below[node].append(token)
                node = self.nodes.setdefault(node << 8 | byte, len(self.tokens))
                if node == len(self.tokens):
                    self.tokens.append(-1)
                    self.below.append([])
            self.tokens[node] = token
        self.split: dict[int, tuple[int, int, int]] = {}  # token: its rank and the two parts it is merged from
        for (left, right), (rank, token) in bpe.pairs().items():
            if token not in self.split or rank < self.split[token][0]:
                self.split[token] = rank, left, right

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The parts that stand at a token's left (1) or right (2) edge, each with the ranks that make and end it."""
        out, ended = [], NEVER
        while token in self.split:
            made = self.split[token][0]
            out.append((token, made, ended))
            token, ended = self.split[token][side], made
        return [*out, (token, -1, ended)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps the border between two tokens: no parts that meet there merge before they end."""
        pairs = self.bpe.pairs()
        for a, made_a, end_a in self._edge(left, 2):
            for b, made_b, end_b in self._edge(right, 1):
                if max(made_a, made_b) < min(end_a, end_b) and (merge := pairs.get((a, b))):
                    if merge[0] < end_a and merge[0] <= end_b:
                        return False
        return True

    def _canonical(self, node: int, before: int) -> int | None:
        """One token for all that allow the same tokens after them from here on; None if no token can follow."""
        if before < 0 or len(below := self.below[node]) > FEW:
            return before if self.below[node] else None
        if (node, before) not in self.same:
            allowed = tuple(t for t in below if self._stay_apart(before, t))
            known = -1 if len(allowed) == len(below) else self.alike.setdefault((node, allowed), before)
            self.same[node, before] = known if allowed else None
        return self.same[node, before]

    def _compile(self, state: int, byte: int) -> None:
        """Add one transition: extend every open beginning, and find the one token that may end here."""
        if not self.tokens:
            self._grow_tree()
        going, last, count = [], -1, 0
        beginnings = self.states[state]
        for node, before, tokens in zip(beginnings[::3], beginnings[1::3], beginnings[2::3], strict=True):
            if (child := self.nodes.get(node << 8 | byte)) is None:
                continue
            if last < 0 and (token := self.tokens[child]) >= 0 and (before < 0 or self._stay_apart(before, token)):
                last, count = token, tokens + 1
            if (before := self._canonical(child, before)) is not None:
                going.append((child, before, tokens))
        after = (*(x for node, before, tokens in going for x in (node, before, tokens - count)), 0, last, 0)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            if number == self.table.shape[1]:
                wider = np.zeros((256, 2 * number), np.int32)
                used = self.table.any(1)  # rows of bytes that never occur take no memory
                wider[used, :number] = self.table[used]
                self.table = wider
        self.table[byte, state] = number << 8 | (count + ZERO)

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each word."""
        if len(self.states) > MAX_STATES:
            self.clear()
        order = np.argsort(-lengths, kind="stable")
        at = starts[order]
        left = len(order) - np.cumsum(np.bincount(lengths))  # words longer than k
        state, counts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for k, n in enumerate(left[:-1].tolist()):
            byte, now = data[at[:n] + k], state[:n]
            step = self.table[byte, now]
            if (new := np.flatnonzero(step == 0)).size:
                for pair in np.unique(now[new] << 8 | byte[new]).tolist():
                    self._compile(pair >> 8, pair & 255)
                step[new] = self.table[byte[new], now[new]]
            state[:n] = step >> 8
            counts[:n] += (step & 255) - ZERO
        out = np.empty_like(counts)
        out[order] = counts
        return out


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add n_bytes and n_tokens, the UTF-8 bytes and BPE tokens of every whole text.

    Special strings inside a text count as one token each; nothing is added. A
    null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CountTransducer(ByteBpe(tokenizer)))

    def count(data, offsets):
        transducer = shared.value
        starts, lengths, special = transducer.bpe.words(data, offsets)
        counts = np.ones(len(starts), np.int64)
        plain = special < 0
        counts[plain] = transducer.count(data, starts[plain], lengths[plain])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
        return [pa.array(np.diff(offsets)), pa.array(np.diff(ends))]

    return with_text_columns(docs, text, "n_bytes long, n_tokens long", count)
