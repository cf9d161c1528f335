"""Byte-level byte pair encoding of whole texts, and decoding.

A text is split into words, numbers, runs of signs and white space before pairs
are merged. The split is found on arrays of character classes: each class is a
transition between a few states, transitions compose associatively, and a scan
over their compositions gives the state before every character at once. Each
distinct slice is merged once per worker and remembered.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters in one scan. Longer input is scanned part by part, the state carried along.
_SCANNED = 1 << 20
#: Slices remembered with their ids, per Python worker, and the longest that is remembered.
_REMEMBERED, _REMEMBERED_LENGTH = 500_000, 64
#: Bytes up to which scanning all pairs of a slice is quicker than keeping a heap of them.
_FEW_BYTES = 100

#: Classes of characters. SHORT and LONG are apostrophes before one of s, t, m, d or one of re, ve, ll.
LETTER, NUMBER, SIGN, SPACE, BLANK, SHORT, LONG, BREAK = range(8)
#: What came before a character. ENDED: nothing that it could continue. ONE, TWO: letters that belong to an apostrophe.
ENDED, IN_LETTERS, IN_NUMBER, IN_SIGNS, AFTER_SPACE, AFTER_BLANK, ONE, TWO = range(8)

#: White space by the Unicode property, besides the space itself.
_BLANKS = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers that Unicode 16 added, which an older Python does not know: first and last of each range.
_NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
_NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point; apostrophes count as signs here."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    for ranges, kind in ((_NEW_LETTERS, LETTER), (_NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[_BLANKS], table[0x20] = BLANK, SPACE
    return table


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The state after each class and state, and whether a new slice starts there."""
    after, starts = np.zeros((8, 8), np.uint8), np.zeros((8, 8), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBER), (SIGN, IN_SIGNS)):
        after[kind], starts[kind] = inside, True
        starts[kind, [inside, AFTER_SPACE]] = False  # one space belongs to what follows
    for kind, inside in ((SPACE, AFTER_SPACE), (BLANK, AFTER_BLANK)):
        after[kind], starts[kind] = inside, True
        starts[kind, [AFTER_SPACE, AFTER_BLANK]] = False
    for kind, inside in ((SHORT, ONE), (LONG, TWO)):
        after[kind], starts[kind] = inside, True
        after[kind, [IN_SIGNS, AFTER_SPACE]], starts[kind, [IN_SIGNS, AFTER_SPACE]] = IN_SIGNS, False
    after[:, ONE], after[:, TWO], starts[:, [ONE, TWO]] = ENDED, ONE, False
    after[BREAK], starts[BREAK] = ENDED, True
    return after, starts


_AFTER, _STARTS = _automaton()


def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """Every function of states that classes in a row can make, and the number of each one followed by a class.

    The first function changes nothing; there are few, so that a number stands for each.
    """
    known = {tuple(range(8)): 0}
    functions, followed = list(known), []
    for f in functions:  # grows while new ones turn up
        followed.append([])
        for kind in range(8):
            g = tuple(_AFTER[kind, list(f)].tolist())
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
            followed[-1].append(known[g])
    return np.array(functions, np.uint8), np.array(followed, np.uint16)


_FUNCTIONS, _FOLLOWED = _compositions()


def states_before(classes: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """The state before each character and after the last, ``first`` being the one before them.

    Characters are laid out in rows, and the transitions up to each one are
    composed to one function of states, in all rows at once. A scan composes
    the functions of whole rows, which gives each row its first state.
    """
    n, width = len(classes), max(16, int(len(classes) ** 0.5) // 2)
    rows = -(-n // width)
    grid = np.full(rows * width, BREAK, np.uint8)
    grid[:n] = classes
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    made, now, table = np.empty((width, rows), np.uint16), np.zeros(rows, np.uint16), _FOLLOWED.ravel()
    for t, column in enumerate(columns):
        made[t] = now
        now = table.take(now.astype(np.intp) * 8 + column)
    whole, step = _FUNCTIONS[now], 1
    while step < rows:
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].astype(np.intp), 1)
        step *= 2
    state = np.concatenate([[first], whole[:-1, first]]).astype(np.uint8)
    before = _FUNCTIONS.ravel().take(made.astype(np.intp) * 8 + state).T.ravel()[:n]
    return before, int(_AFTER[classes[-1], before[-1]])


def slice_starts(text: str, breaks: np.ndarray) -> Iterator[np.ndarray]:
    """Where slices start, part by part; the characters at ``breaks`` separate texts and are slices themselves."""
    table, state = character_classes(), ENDED
    for at in range(0, len(text), _SCANNED):
        codes = np.frombuffer(text[at : at + _SCANNED + 2].encode("utf-32-le", "surrogatepass"), "<u4")
        classes = table[codes]
        here = breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, at + len(codes))] - at
        classes[here] = BREAK
        n = min(_SCANNED, len(text) - at)
        codes = np.concatenate([np.where(classes == BREAK, 0, codes), [0, 0]])
        marks = np.flatnonzero(codes[:n] == 0x27)
        one, two = codes[marks + 1], codes[marks + 2]
        classes[marks[np.isin(one, [*map(ord, "stmd")])]] = SHORT
        classes[marks[(np.isin(one, [*map(ord, "rv")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]] = LONG
        blank = np.concatenate([(classes == SPACE) | (classes == BLANK) | (classes == BREAK), [True]])
        before, state = states_before(classes[:n], state)
        last_blank = blank[:n] & ~blank[1 : n + 1]  # the last one before a word stands alone or goes with the word
        yield at + np.flatnonzero(_STARTS[classes[:n], before] | last_blank)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the pair with the lowest rank is merged first, the leftmost of equals."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    if len(piece) > _FEW_BYTES:
        return merged_by_heap(piece, ranks)
    none, get = 1 << 62, ranks.get
    bounds = list(range(len(piece) + 1))
    pairs = [get(piece[i : i + 2], none) for i in bounds[:-2]]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del bounds[i + 1], pairs[i]
        if i:
            pairs[i - 1] = get(piece[bounds[i - 1] : bounds[i + 1]], none)
        if i < len(pairs):
            pairs[i] = get(piece[bounds[i] : bounds[i + 2]], none)
    return [ranks[piece[a:b]] for a, b in zip(bounds, bounds[1:])]


def merged_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long slices, in little more than linear time: neighbours are linked, pairs wait in a heap."""
    n = len(piece)
    end, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapify(heap)
    alive = bytearray(b"\1" * n)
    while heap:
        _, i, stop = heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != stop:
            continue  # one of the two has been merged otherwise
        gone, end[i] = end[i], stop
        alive[gone] = 0
        if stop < n:
            left[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
        if (h := left[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heappush(heap, (r, h, stop))
    return [ranks[piece[i : end[i]]] for i in range(n) if alive[i]]


class Remembered(dict):
    """Ids of each slice as bytes, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merged(piece.encode("utf-8", "surrogatepass"), self.ranks)).tobytes()
        if len(piece) <= _REMEMBERED_LENGTH and len(self) < _REMEMBERED:
            self[piece] = ids
        return ids


class Vocabulary:
    """The ranks of a vocabulary file, with what the worker remembers of earlier slices."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.known = Remembered(self.ranks)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        by_rank = sorted(self.ranks.items(), key=lambda item: item[1])
        self.lengths[[rank for _, rank in by_rank]] = [len(token) for token, _ in by_rank]
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_rank), np.uint8)

    def encoded(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        whole = "\n".join(texts) + "\n"
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        found: list[list[bytes]] = [[] for _ in texts]
        known, row, begin = self.known, 0, 0
        for starts in slice_starts(whole, breaks):
            # The last slice of a part ends where the next part's first one starts.
            bounds = np.concatenate([[begin], starts[starts > begin]])
            begin = int(bounds[-1])
            at = bounds.tolist()
            ids = [known[whole[a:b]] for a, b in zip(at, at[1:])]
            ends = np.searchsorted(bounds, breaks[row:])  # slices before each text's end
            done = 0
            for end in ends.tolist():
                stop = min(end, len(ids))
                found[row] += ids[done:stop]
                if end >= len(ids):
                    break
                done, row = end + 1, row + 1  # leaves out the character between two texts
        return [np.frombuffer(b"".join(parts), "<i4") for parts in found]

    def decoded(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The bytes of tokens that begin at ``starts``."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - starts, lengths) + np.arange(starts[0], starts[-1] + lengths[-1])
        return self.bytes[source].tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The worker's own copy of a vocabulary."""
    return Vocabulary(path)


def _encoded(texts: Iterator[pd.Series], path: str) -> Iterator[list[np.ndarray]]:
    """Ids of all ``texts`` in turn, in lists of about ``_SCANNED`` characters, so that no more is held at once."""
    known, batch, size = vocabulary(path), [], 0
    for series in texts:
        for text in series:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= _SCANNED:
                yield known.encoded(batch)
                batch, size = [], 0
        if batch:
            yield known.encoded(batch)
            batch, size = [], 0


def _starts(ids: np.ndarray, known: Vocabulary) -> np.ndarray:
    lengths = known.lengths[ids]
    return (np.cumsum(lengths) - lengths).astype(np.int32)


def tokens(text: Column, path: str) -> Column:
    """``ids`` and ``starts`` of each whole text's tokens; ``starts`` are places in its UTF-8 bytes.

    ``path`` names a file of base64 tokens and their ranks that every executor
    can read. Texts of any length are encoded as they are, special tokens as
    ordinary text. A null or empty text has no tokens.
    """

    @F.pandas_udf("struct<ids:array<int>,starts:array<int>>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for ids in _encoded(texts, path):
            starts = [_starts(i, vocabulary(path)) for i in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "starts": pd.Series(starts, dtype=object)})

    return encode(text)


def round_trip(text: Column, path: str) -> Column:
    """``ids`` of each whole text's tokens and the bytes ``decoded`` from them, in one pass through Python."""

    @F.pandas_udf("struct<ids:array<int>,decoded:binary>")
    def there_and_back(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = vocabulary(path)
        for ids in _encoded(texts, path):
            back = [known.decoded(i, _starts(i, known)) for i in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(back, dtype=object)})

    return there_and_back(text)


def decoded(found: Column, path: str) -> Column:
    """The UTF-8 bytes of ``tokens``, or of any consecutive ones of them; null gives null."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series, starts: pd.Series) -> pd.Series:
        known = vocabulary(path)
        return pd.Series([None if i is None else known.decoded(i, s) for i, s in zip(ids, starts)], dtype=object)

    return decode(found["ids"], found["starts"])
