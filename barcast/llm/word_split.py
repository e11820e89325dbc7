"""Word borders of byte-level BPE as a compiled finite-state transducer.

The public split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

needs to know little about what came before a character, so it compiles to
twelve states. Each transition says whether a word starts at the character
read, at the one before it, or both. A text is cut into chunks; every chunk
gives a map from each possible entry state to its exit state, the maps are
composed by a parallel prefix scan, and a second pass from the now known entry
states marks the borders. All chunks of a slice advance together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

from barcast.llm.text_arrays import all_characters

CHUNK = 256
# Symbols a character can be read as.
END, LETTER, NUMBER, BLANK, SPACE, OTHER, QUOTE, STMD, RV, L, E = range(11)
SYMBOLS = 11
LETTERS = (LETTER, STMD, RV, L, E)
# States, named for what has been read of the current word.
START, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_BLANK, ONE_SPACE, TO_BLANK, TO_SPACE, AT_QUOTE, AT_RV, AT_L, SHORT_FORM = range(12)
STATES = 12
HERE, BEFORE = 1, 2  # a word starts at this character; at the one before it

BEGUN = {NUMBER: IN_NUMBER, BLANK: ONE_BLANK, SPACE: ONE_SPACE, OTHER: IN_OTHER, QUOTE: AT_QUOTE, END: START} | {
    s: IN_LETTERS for s in LETTERS
}
JOINED = BEGUN | {QUOTE: IN_OTHER}  # after a blank that belongs to the word


def _step(state: int, symbol: int) -> tuple[int, int]:
    """Next state and border marks for one character."""
    here = 0 if symbol == END else HERE
    letter, space = symbol in LETTERS, symbol in (BLANK, SPACE)
    if state == IN_LETTERS and letter or state == IN_NUMBER and symbol == NUMBER:
        return state, 0
    if state in (IN_OTHER, AT_QUOTE) and symbol in (OTHER, QUOTE):
        return IN_OTHER, 0
    if state in (ONE_BLANK, ONE_SPACE, TO_BLANK, TO_SPACE):
        if symbol == END:
            return START, 0
        if space:
            return (TO_BLANK if symbol == BLANK else TO_SPACE), 0
        before = BEFORE if state in (TO_BLANK, TO_SPACE) else 0
        if state in (ONE_BLANK, TO_BLANK):
            return JOINED[symbol], before
        return BEGUN[symbol], before | HERE
    if state == AT_QUOTE and symbol in (STMD, RV, L):
        return {STMD: SHORT_FORM, RV: AT_RV, L: AT_L}[symbol], 0
    if state == AT_RV and symbol == E or state == AT_L and symbol == L:
        return SHORT_FORM, 0
    if state in (AT_RV, AT_L):  # no short form: the letter after the quote starts a word
        return BEGUN[symbol], BEFORE | (0 if letter else here)
    return BEGUN[symbol], here


@lru_cache(1)
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next states and marks, both indexed by state * SYMBOLS + symbol."""
    steps = [_step(state, symbol) for state in range(STATES) for symbol in range(SYMBOLS)]
    return np.array([s for s, _ in steps], np.uint8), np.array([m for _, m in steps], np.uint8)


@lru_cache(1)
def symbol_table() -> np.ndarray:
    """The symbol of every Unicode code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = all_characters()
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(pattern, points):
            table[ord(m[0][0]) : ord(m[0][-1]) + 1] = symbol
    for characters, symbol in ((" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
        table[[ord(c) for c in characters]] = symbol
    return table


def _composed(maps: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan: row i becomes maps[0] followed by ... maps[i]."""
    reach = 1
    while reach < len(maps):
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], 1)])
        reach *= 2
    return maps


def word_starts(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray | None = None) -> np.ndarray:
    """Byte positions at which words start.

    data, offsets: the UTF-8 bytes of several texts and where each text starts.
    apart: True for bytes that belong to no word and end the text before them.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    first = np.flatnonzero((data & 0xC0) != 0x80)
    symbols = symbol_table()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    if apart is not None:
        symbols = np.where(apart[first], np.uint8(END), symbols)
    row = np.searchsorted(offsets[1:], first, "right")
    at = np.arange(len(first)) + row  # every text is followed by one END
    width = -(-(len(first) + len(offsets)) // CHUNK)
    stream = np.zeros(width * CHUNK, np.uint8)
    stream[at] = symbols
    columns = np.ascontiguousarray(stream.reshape(width, CHUNK).T)

    after, marks = transducer()
    states = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], width, 1)
    for column in columns:
        states = after[states * np.uint8(SYMBOLS) + column]
    exits = _composed(np.ascontiguousarray(states.T).astype(np.int64))[:, START]
    state = np.concatenate([[START], exits[:-1]]).astype(np.uint8)
    found = np.zeros((CHUNK, width), np.uint8)
    for k, column in enumerate(columns):
        step = state * np.uint8(SYMBOLS) + column
        found[k] = marks[step]
        state = after[step]
    found = np.ascontiguousarray(found.T).reshape(-1)
    starts = (found & HERE) > 0
    starts[:-1] |= (found[1:] & BEFORE) > 0
    return first[starts[at]]
