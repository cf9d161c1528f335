"""Language of a text by cross-parsing against sample texts of each language.

A suffix automaton of a language's sample knows all its substrings. A text is
parsed greedily into the longest phrases that occur in the sample; the language
that needs the fewest phrases, each weighted by what it costs to point into the
sample, describes the text best.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_PHRASE = np.int32(1 << 30)


def folded(text: str) -> str:
    """Lower case with every run of other characters than letters as one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower())


def automaton(sample: str, signs: str) -> np.ndarray:
    """The suffix automaton of ``sample`` as a table, flattened: state, sign -> state.

    Where no substring goes on, the next phrase starts with the sign, and the
    entry carries a mark that says so. State 0 is the start; sign 0 stands for
    all characters outside ``signs``.
    """
    number = {c: i + 1 for i, c in enumerate(signs)}
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in sample:
        sign, new = number.get(char, 0), len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and sign not in step[at]:
            step[at][sign] = new
            at = link[at]
        if at >= 0:
            onward = step[at][sign]
            if length[onward] == length[at] + 1:
                link[new] = onward
            else:
                split = len(step)
                step.append(dict(step[onward]))
                length.append(length[at] + 1)
                link.append(link[onward])
                while at >= 0 and step[at].get(sign) == onward:
                    step[at][sign] = split
                    at = link[at]
                link[onward] = link[new] = split
        last = new
    width = len(signs) + 1
    table = np.empty((len(step), width), np.int32)
    table[:] = [step[0].get(sign, 0) * width | _PHRASE for sign in range(width)]
    for state, onward in enumerate(step):
        for sign, to in onward.items():
            table[state, sign] = to * width
    return table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Automata by language over a common alphabet, with the cost of a phrase in each."""

    languages: list[str]
    signs: str
    tables: list[np.ndarray]
    costs: list[float]

    #: Characters parsed in one go; a phrase ends with its stretch.
    stretch = 256

    def phrases(self, texts: list[str]) -> np.ndarray:
        """The phrases that each text needs, by language."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        number = np.zeros(0x110000 if len(codes) and codes.max() > 0xFFFF else 0x10000, np.int32)
        number[[ord(c) for c in self.signs]] = np.arange(1, len(self.signs) + 1)
        lengths = np.array([len(t) for t in texts])
        per_text = -(-lengths // self.stretch)
        owner = np.repeat(np.arange(len(texts)), per_text)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = np.repeat(np.cumsum(lengths) - lengths, per_text) + within * self.stretch
        size = np.minimum(self.stretch, lengths[owner] - within * self.stretch)
        order = np.argsort(-size, kind="stable")  # the stretches still running are a prefix
        owner, begin, size = owner[order], begin[order], size[order]
        running = np.searchsorted(-size, -np.arange(self.stretch), "left")
        state = np.zeros((len(self.tables), len(owner)), np.int32)
        count = np.zeros((len(self.tables), len(owner)), np.int32)
        signs = number[codes]
        for i, n in enumerate(running):
            if not n:
                break
            now = signs[begin[:n] + i]
            for k, table in enumerate(self.tables):
                to = table[state[k, :n] + now]
                count[k, :n] += to >> 30
                state[k, :n] = to & (_PHRASE - 1)
        return np.stack([np.bincount(owner, row + 1, len(texts)) for row in count], axis=1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and confidence of each text: 1 less the cost against the runner-up's."""
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if known:
            cost = self.phrases([folded(texts[i]) for i in known]) * np.array(self.costs)
            best = cost.argmin(axis=1)
            ranked = np.sort(cost, axis=1)
            sure = 1 - ranked[:, 0] / ranked[:, 1] if len(self.languages) > 1 else np.ones(len(known))
            for i, k, s in zip(known, best, sure):
                out[i] = self.languages[k], float(s)
        return out


def learned(labelled: DataFrame, text: str = "text", language: str = "lang", sample_chars: int = 60_000, texts: int = 200) -> LanguageModel:
    """A model from rows with a known language.

    Of each language, ``texts`` random texts are drawn at most and share
    ``sample_chars`` folded characters evenly; these bounds keep the automata
    in a processor's cache. Of a long text, a passage from any place in it is
    fetched, four times its share. Rows without language or text teach nothing.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(F.col(language).alias("l"), F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    least = rows.groupBy("l", F.pmod("h", F.lit(texts)).alias("part")).agg(F.min("h").alias("h"))
    least = least.join(F.broadcast(least.groupBy("l").agg((F.lit(4 * sample_chars) / F.count("h")).cast("int").alias("size"))), "l")
    begin = F.pmod("h", F.greatest(F.length("t") - F.col("size") + 1, F.lit(1))).cast("int") + 1
    passages = rows.join(F.broadcast(least), ["l", "h"]).select("l", "h", F.col("t").substr(begin, F.col("size")).alias("t"))
    counted = passages.groupBy("l", "h").agg(F.first("t").alias("t")).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(counted, key=lambda r: (r.l, r.h)):
        samples.setdefault(row.l, []).append(folded(row.t))
    joined = {}
    for name, own in samples.items():
        room, parts = sample_chars, []
        for i, part in enumerate(sorted(own, key=len)):
            parts.append(part[: room // (len(own) - i)])
            room -= len(parts[-1])
        joined[name] = " ".join(parts)
    signs = "".join(sorted(set("".join(joined.values()))))
    return LanguageModel(
        list(joined), signs, [automaton(s, signs) for s in joined.values()], [float(np.log2(len(s) + 2)) for s in joined.values()]
    )


def predicted(text: Column, model) -> Column:
    """Struct of the predicted language and its confidence; ``model`` is a broadcast variable.

    Whole texts are parsed. Texts that are null or have no letter, and all
    texts when nothing was learned, get the language ``und`` with confidence 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out, batch, size = [], [], 0
        for t in texts:
            batch.append(t)
            size += len(t or "")
            if size > 4_000_000:
                out += model.value.predict(batch)
                batch, size = [], 0
        return pd.DataFrame(out + model.value.predict(batch), columns=["lang_pred", "score"])

    return predict(text)
