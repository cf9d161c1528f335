"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over the terms that labelled examples tie to the
label. The examples with the largest cosine are found exactly in an inverted
index whose blocks carry their largest weights, so blocks that cannot hold a
nearer example are skipped. The neighbours vote, weighted by their cosine; the
votes are calibrated on examples left out of the index.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms beside whole words: they join inflected forms.
_STEMS = (4, 5, 6)


def terms(text: str | None) -> Counter:
    """Words of a text in lower case, and the beginnings (marked ``*``) of longer words, with their counts."""
    words = Counter(_WORD.findall((text or "").lower()))
    out = Counter(words)
    for word, n in words.items():
        for size in _STEMS:
            if len(word) > size:
                out[word[:size] + "*"] += n
    return out


def telling_terms(examples: DataFrame, most: int, least: int = 5) -> list[str]:
    """At most ``most`` terms whose presence depends on the label beyond chance.

    ``examples`` has a label ``y`` and an array ``terms`` with a ``term`` each.
    Terms in fewer than ``least`` examples are left out. The others are ranked
    by the chi-square statistic of presence against label; it must exceed 30,
    which chance gives one term in 20 million.
    """
    n, positive = examples.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0))).first()
    if not 0 < positive < n:
        return []
    counts = examples.select("y", F.explode("terms.term").alias("term")).groupBy("term").agg(F.count("y").alias("df"), F.sum("y").alias("a"))
    df, a, negative = F.col("df").cast("double"), F.col("a").cast("double"), n - positive
    excess = a * (negative - (df - a)) - (df - a) * (positive - a)
    score = excess * excess * n / (df * (n - df) * positive * negative)
    ranked = counts.select("term", F.when((df >= least) & (df < n), score).alias("score")).where("score > 30")
    return [r.term for r in ranked.orderBy(F.desc("score"), "term").limit(most).collect()]


@dataclass
class Examples:
    """Labelled examples in a block-max inverted index."""

    vocabulary: dict[str, int]
    idf: np.ndarray
    labels: np.ndarray
    starts: np.ndarray  # of each term's postings
    docs: np.ndarray
    weights: np.ndarray
    blocks: np.ndarray  # term x block: the largest weight
    prior: float
    levels: np.ndarray  # calibration: vote -> share of toxic examples
    rates: np.ndarray
    neighbours: int
    keys: list[int | None]  # what the examples are known by

    #: Examples in a block.
    width = 64

    @classmethod
    def of(cls, texts: list[Counter], labels: np.ndarray, vocabulary: list[str], neighbours: int, keys: list[int | None]) -> Examples:
        number = {t: i for i, t in enumerate(vocabulary)}
        found = [{number[t]: n for t, n in own.items() if t in number} for own in texts]
        df = np.bincount([t for own in found for t in own], minlength=len(number)) if number else np.zeros(0)
        self = cls(number, np.log1p(len(texts) / np.maximum(df, 1)), labels, *[np.zeros(0)] * 4, float(labels.mean()) if len(labels) else 0.0, np.zeros(0), np.zeros(0), neighbours, [])
        # Like examples share blocks, which keeps the block maxima apart.
        order = sorted(range(len(found)), key=lambda i: sorted(found[i]))
        self.labels, self.keys = labels[order], [keys[i] for i in order]
        rows = [(t, d, w) for d, i in enumerate(order) for t, w in zip(*self._unit(found[i]))]
        rows.sort()
        self.starts = np.searchsorted([r[0] for r in rows], np.arange(len(number) + 1)) if rows else np.zeros(len(number) + 1, int)
        self.docs = np.array([r[1] for r in rows], np.int64)
        self.weights = np.array([r[2] for r in rows])
        self.blocks = np.zeros((len(number), -(-max(1, len(texts)) // self.width)))
        np.maximum.at(self.blocks, (np.array([r[0] for r in rows], np.int64), self.docs // self.width), self.weights)
        return self

    def _unit(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """A text's terms and their weights, scaled to length 1."""
        own = np.fromiter(counts, np.int64, len(counts))
        weight = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[own]
        return own, weight / max(np.linalg.norm(weight), 1e-12)

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest positive cosines, and these; ties go to the lower number."""
        own, weight = self._unit(counts)
        bound = weight @ self.blocks[own]
        order, k = np.argsort(-bound, kind="stable"), self.neighbours
        found, cosine, at = np.zeros(0, np.int64), np.zeros(0), 0
        while at < len(order) and bound[order[at]] > 0:
            if len(found) >= k and bound[order[at]] < cosine[k - 1]:
                break
            chosen = order[at : at + 8]  # the next blocks by what they can hold at most
            at += 8
            score = np.zeros((len(chosen), self.width))
            for t, w in zip(own, weight):
                docs = self.docs[self.starts[t] : self.starts[t + 1]]
                for row, block in enumerate(chosen):
                    a, b = np.searchsorted(docs, (block * self.width, (block + 1) * self.width))
                    score[row, docs[a:b] - block * self.width] += w * self.weights[self.starts[t] + a : self.starts[t] + b]
            row, column = np.nonzero(score)
            found = np.concatenate([found, chosen[row] * self.width + column])
            cosine = np.concatenate([cosine, score[row, column]])
            best = np.lexsort((found, -cosine))[:k]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def vote(self, found: Counter, known: dict) -> tuple[float, list[int | None]]:
        """Share of toxic neighbours of a text with these terms, weighted by cosine, and the nearest ones' keys.

        ``known`` remembers answers.
        """
        counts = {self.vocabulary[t]: n for t, n in found.items() if t in self.vocabulary}
        if not counts:
            return -1.0, []
        key = tuple(sorted(counts.items()))
        if key not in known:
            found, cosine = self.nearest(counts)
            known[key] = (float(cosine @ self.labels[found] / cosine.sum()) if len(found) else -1.0), [self.keys[i] for i in found[:3]]
        return known[key]

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Turn votes into shares of toxic examples: pooled until they rise with the vote."""
        order = np.argsort(votes, kind="stable")
        pools: list[list[float]] = []  # vote up to, toxic, all
        for vote, label in zip(votes[order], labels[order]):
            if pools and pools[-1][0] == vote:
                pools[-1][1] += label
                pools[-1][2] += 1
            else:
                pools.append([vote, float(label), 1.0])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
        self.levels = np.array([p[0] for p in pools])
        self.rates = np.array([(p[1] + self.prior) / (p[2] + 1) for p in pools])

    def score(self, vote: float) -> float:
        """Chance that a text with this vote is toxic; between known votes it is interpolated."""
        return float(np.interp(vote, self.levels, self.rates)) if len(self.levels) else self.prior


def learned(
    labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", examples: int = 6000, most_terms: int = 2000, neighbours: int = 15
) -> Examples:
    """An index of about ``examples`` random distinct texts with a label of 0 or 1.

    Whole texts are read, in tasks; the driver fetches the counts of
    ``most_terms`` terms at most. A text labelled both ways counts as 1. A
    quarter of the examples calibrates the votes and is not indexed. Without
    examples every text scores 0.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    share = min(1.0, examples / max(1, rows.count()))
    drawn = rows.select(F.col(text).alias("t"), F.col(label).cast("int").alias("y"), F.col(key).cast("long").alias("key"), F.xxhash64(text, F.lit(17)).alias("h"))
    drawn = drawn.where(F.pmod("h", F.lit(1_000_003)) < int(share * 1_000_003) + 1)
    drawn = drawn.groupBy("h").agg(F.first("t").alias("t"), F.max("y").alias("y"), F.min("key").alias("key"))

    @F.pandas_udf("array<struct<term:string,n:int>>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"term": t, "n": n} for t, n in terms(text).items()] for text in texts], dtype=object)

    drawn = saved(drawn.select("h", "y", "key", counted("t").alias("terms")), "labelled_terms")
    vocabulary = telling_terms(drawn, most_terms)
    told = F.filter("terms", lambda t: t["term"].isin(vocabulary)) if vocabulary else F.slice("terms", 1, 0)
    found = sorted(drawn.select("h", "y", "key", told.alias("terms")).collect(), key=lambda r: r.h)
    counts, labels = [Counter({t.term: t.n for t in r.terms}) for r in found], np.array([r.y for r in found], float)
    tests = np.arange(len(found)) % 4 == 3
    index = Examples.of([c for c, test in zip(counts, tests) if not test], labels[~tests], vocabulary, neighbours, [r.key for r, test in zip(found, tests) if not test])
    known: dict = {}
    votes = np.array([index.vote(c, known)[0] for c, test in zip(counts, tests) if test])
    index.calibrate(votes, labels[tests])
    return index


def scored(text: Column, index) -> Column:
    """Struct of each text's ``score`` and ``evidence``; ``index`` is a broadcast variable.

    ``evidence`` holds the keys of the nearest examples. Whole texts are
    read. A text without any telling term, such as a null or empty one, gets
    the share of toxic examples among those without one.
    """

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        known: dict = {}
        votes = [index.value.vote(terms(t), known) for t in texts]
        return pd.DataFrame({"score": [index.value.score(v) for v, _ in votes], "evidence": [e for _, e in votes]})

    return score(text)
