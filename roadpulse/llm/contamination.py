"""Texts that contain a passage of a benchmark, exactly or with a few edits.

Benchmark items are cut into overlapping segments with an edit budget each. By
the q-gram lemma, a text region within the budget of a segment shares at least
``length - q + 1 - budget * q`` character q-grams with it, and these lie on
neighbouring diagonals. Regions whose diagonal band holds that many are kept
and verified by an alignment inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, free_name, saved, text_key

FOUND = "array<struct<item:long,start:long,edits:int>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22  # of the table that says which q-grams occur in some segment


@dataclass(frozen=True)
class Budget:
    """How passages are compared.

    ``whole``: longest item, in characters, that has to be present as a whole.
    Longer ones are cut into segments of ``segment`` characters, each starting
    half a segment after the one before; one of them is enough. ``errors``:
    edits allowed per character. ``q``: length of the shared q-grams; at most
    ``1 / errors``. Items shorter than ``least`` characters have to occur
    unchanged, as whole words; those shorter than ``q`` are too common to tell
    anything and are left out.
    """

    whole: int = 200
    segment: int = 100
    errors: float = 0.06
    q: int = 10
    least: int = 40

    def edits(self, length: int) -> int:
        return int(length * self.errors)

    def shared(self, length: int) -> int:
        return max(1, length - self.q + 1 - self.edits(length) * self.q)


def normalized(text: str | None) -> str:
    """Lower case, each run of white space as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each run of ``q`` codes."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    h = codes[: len(codes) - q + 1].astype(np.uint64)
    for j in range(1, q):
        h *= _BASE
        h += codes[j : len(codes) - q + 1 + j]
    h ^= h >> np.uint64(29)
    h *= _BASE
    return h


def banded_distance(pattern: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``region``, and that part's end.

    The part starts within the first ``2 * most + 1`` places of ``region``, so
    only cells on that many diagonals, and ``most`` to either side, count.
    """
    width = 4 * most + 1
    padded = np.concatenate([np.full(most, -1, np.int64), region.astype(np.int64), np.full(width, -1, np.int64)])
    far, steps = len(pattern) + most + 1, np.arange(width)
    row = np.where((steps >= most) & (steps <= 3 * most), 0, far)  # cell k of row i: column i + k - most of the region
    for i, code in enumerate(pattern):
        cost = row + (padded[i : i + width] != code)
        cost[:-1] = np.minimum(cost[:-1], row[1:] + 1)  # a pattern character left out
        row = np.minimum.accumulate(cost - steps) + steps  # region characters put in
        if row.min() > most:
            return far, 0
    k = int(row.argmin())
    return int(row[k]), len(pattern) + k - most


class Passages:
    """The q-grams of a block of benchmark items, and the search for them in texts."""

    def __init__(self, items: list[tuple[int, str]], budget: Budget):
        self.budget = budget
        self.items, self.texts = [], []
        self.short: dict[int, list[tuple[int, str]]] = {}  # the short items by the hash of their first q-gram
        for item, text in items:
            text = normalized(text)
            if len(text) < budget.least:
                for first in gram_hashes(_codes(text[: budget.q]), budget.q):
                    self.short.setdefault(int(first), []).append((item, text))
                continue
            size = len(text) if len(text) <= budget.whole else budget.segment
            last = len(text) - size
            for at in [*range(0, last, size // 2), last]:
                self.items.append(item)
                self.texts.append(text[at : at + size])
        self.openings = np.array(sorted(self.short), np.uint64)
        self.codes = [_codes(t) for t in self.texts]
        hashes = [gram_hashes(c, budget.q) for c in self.codes]
        self.hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes = self.hashes[order]
        self.owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)])[order].astype(np.int64)
        self.known = np.zeros(1 << _BITS, bool)
        self.known[(self.hashes >> np.uint64(64 - _BITS)).astype(np.int64)] = True
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.needed = np.array([budget.shared(n) for n in self.lengths], np.int64)
        self.edits = np.array([budget.edits(n) for n in self.lengths], np.int64)
        self.fewest = int(self.needed.min()) if len(self.needed) else 0
        self.reach = int(self.lengths.max()) + int(self.edits.max()) if len(self.lengths) else 0

    def dense(self, hashes: np.ndarray) -> np.ndarray:
        """Places of known q-grams that lie in a stretch with enough of them for some segment."""
        hit = self.known[(hashes >> np.uint64(64 - _BITS)).astype(np.int64)]
        at = np.flatnonzero(hit)
        if len(at) < self.fewest:
            return at[:0]
        first = np.searchsorted(at, at - self.reach)  # known q-grams in the stretch that ends here
        ends = np.flatnonzero(np.arange(len(at)) - first + 1 >= self.fewest)
        if not len(ends):
            return at[:0]
        change = np.zeros(len(at) + 1, np.int64)
        np.add.at(change, first[ends], 1)
        np.add.at(change, ends + 1, -1)
        return at[np.cumsum(change[:-1]) > 0]

    def regions(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(segment, diagonal) of each band that holds enough q-grams of a segment."""
        at = self.dense(hashes)
        if not len(at):
            return
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        post = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        owner, diagonal = self.owner[post], np.repeat(at, count) - self.place[post]
        place = np.repeat(at, count)
        band = diagonal // np.maximum(self.edits[owner], 1)
        keys = np.unique(np.stack([owner, band, place]), axis=1)  # a place counts once a band
        start = np.flatnonzero(np.any(np.diff(keys[:2], axis=1, prepend=-(1 << 62)) != 0, axis=0))
        size = np.diff(np.append(start, keys.shape[1]))
        owner, band = keys[0, start], keys[1, start]
        follows = np.append((owner[1:] == owner[:-1]) & (band[1:] == band[:-1] + 1), False)
        both = size + np.where(follows, np.append(size[1:], 0), 0)  # each band overlaps the next
        for k in np.flatnonzero(both >= self.needed[owner]):
            yield int(owner[k]), int(band[k]) * max(1, int(self.edits[owner[k]]))

    def whole_words(self, text: str, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, place) of each short item that ``text`` holds unchanged between word boundaries."""
        if not len(self.openings):
            return
        near = np.minimum(np.searchsorted(self.openings, hashes), len(self.openings) - 1)
        for at in np.flatnonzero(self.openings[near] == hashes).tolist():
            for item, own in self.short[int(hashes[at])]:
                before, after = text[max(0, at - 1) : at], text[at + len(own) : at + len(own) + 1]
                inside = own[0].isalnum() and before.isalnum() or own[-1].isalnum() and after.isalnum()
                if not inside and text.startswith(own, at):
                    yield item, at

    def search(self, text: str | None) -> list[dict]:
        """The items found in ``text``, each with its first region and that region's edits."""
        if not self.items and not self.short:
            return []
        text = normalized(text)
        codes = _codes(text)
        hashes = gram_hashes(codes, self.budget.q)
        found: dict[int, tuple[int, int]] = {}
        for item, at in self.whole_words(text, hashes):
            found.setdefault(item, (at, 0))
        for segment, diagonal in self.regions(hashes) if self.items else ():
            item, most = self.items[segment], max(1, int(self.edits[segment]))
            if item in found:
                continue
            at = text.find(self.texts[segment], max(0, diagonal - 2 * most))
            if 0 <= at <= diagonal + 4 * most:
                found[item] = at, 0
                continue
            for begin in (diagonal - most, diagonal + most):  # where a match on these diagonals may start
                begin = max(0, begin)
                edits, end = banded_distance(self.codes[segment], codes[begin : begin + int(self.lengths[segment]) + 4 * most], most)
                if edits <= self.edits[segment]:
                    found[item] = max(0, begin + end - int(self.lengths[segment])), edits
                    break
        return [{"item": i, "start": s, "edits": e} for i, (s, e) in sorted(found.items())]


def _search(text: Column, passages) -> Column:
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([passages.value.search(t) for t in texts], dtype=object)

    return search(text)


def contaminated(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    budget: Budget = Budget(), block_chars: int = 4_000_000, into: str = "passages",
) -> tuple[DataFrame, str]:
    """``df`` with an array column of the benchmark items found in each text, and its name.

    An element holds the item's id, the place of a matching region in the
    normalized text (lower case, single spaces) and its edits. An item counts
    as found when one of its segments is; items with repeated ids count as one.
    Null and empty texts, and an empty benchmark, give empty arrays; items with
    a null id are left out. The driver and every task hold one block of
    ``block_chars`` benchmark characters at a time; a larger benchmark is
    searched for block by block, each in a job of its own.
    """
    name, spark = free_name(df, into), df.sparkSession
    items = benchmark.select(F.col(item).cast("long").alias("i"), F.col(item_text).alias("t")).where("i IS NOT NULL AND t IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars

    def passages(block: int) -> Broadcast:
        own = items.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == block) if blocks > 1 else items
        return spark.sparkContext.broadcast(Passages(sorted((r.i, r.t) for r in own.collect()), budget))

    if blocks == 1:
        return df.withColumn(name, _search(F.col(text), passages(0))), name
    parts = []
    for block in range(blocks):
        own = passages(block)
        hits = df.select(text_key(F.col(text)).alias("key"), _search(F.col(text), own).alias("found")).where(F.size("found") > 0)
        parts.append(saved(hits.dropDuplicates(["key"]), "passages"))
        own.destroy()  # workers let go of it before the next block
    key = free_name(df, "text_key")
    found = reduce(DataFrame.unionAll, parts).groupBy(F.col("key").alias(key)).agg(F.array_sort(F.flatten(F.collect_list("found"))).alias(name))
    marked = df.withColumn(key, text_key(F.col(text))).join(broadcast_if_small(saved(found, "passages")), key, "left").drop(key)
    return marked.withColumn(name, F.coalesce(name, F.array().cast(FOUND))), name
