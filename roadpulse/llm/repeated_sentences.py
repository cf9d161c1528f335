"""Sentences that repeat earlier ones, across all texts.

The shortest passages that start or end at each sentence are hashed; long
sentences count in parts. Passages are joined on their hashes; of each, only
the first place in the corpus stays, and what any later one covers is removed.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved

#: A sentence runs to the end of its line, or to a stop and the blanks after it. What one part has taken is never tried again.
_SENTENCE = re.compile(r"(?:[^\n.!?…]++|[.!?…]++[\"'”’»)]*+(?!\s))*+(?:[.!?…]++[\"'”’»)]*+)?\s*+")
#: The hash of a passage as two numbers.
_HASH = struct.Struct("<qh")
#: Versions that rows with the same key are told apart by.
_VERSIONS = 1 << 16


def sentences(text: str | None) -> list[str]:
    """The sentences of a text with the white space after them; joined, they are the text."""
    return [s for s in _SENTENCE.findall(text or "") if s]


def pieces(text: str | None, words: int) -> list[tuple[int, str]]:
    """The sentences of a text with their numbers, those of more than ``words`` words in parts of that many.

    Parts are counted from the sentence's start, so that equal beginnings have equal parts.
    """
    part = re.compile(rf"\s*(?:\S+\s*){{1,{words}}}")
    return [(i, p) for i, s in enumerate(sentences(text)) for p in (len(s) > 2 * words and part.findall(s) or [s])]


def _ends(sizes: np.ndarray, owner: np.ndarray, run: int, words: int) -> np.ndarray:
    """Per piece the end of the shortest passage that starts there; past the last piece if there is none."""
    total, n = np.concatenate([[0], np.cumsum(sizes)]), len(sizes)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    nth = np.searchsorted(starts, np.arange(n), "right") + run - 2  # the run's last sentence
    reached = np.append(starts + 1, n + 1)[np.minimum(nth, len(starts))]
    several = np.maximum(np.searchsorted(total, total[:-1] + words, "left"), reached)
    return np.minimum(several, np.searchsorted(total, total[:-1] + run * words, "left"))


def spans(parts: list[tuple[int, str]], run: int, words: int) -> list[tuple[int, int, int, int]]:
    """First and last piece and 80-bit hash, as two numbers, of the shortest passages that start or end at each piece.

    A passage is of ``run`` sentences or more and holds ``words`` words, or
    holds ``run * words`` words of fewer sentences. Any longer passage is
    covered by these: what follows the last start is in the one that ends with
    it. White space does not count.
    """
    split = [s.split() for _, s in parts]
    filled = [i for i, own in enumerate(split) if own]
    sizes, owner = np.array([len(split[i]) for i in filled], int), np.array([parts[i][0] for i in filled], int)
    n, joined = len(filled), [" ".join(split[i]) for i in filled]
    found = {(k, end) for k, end in enumerate(_ends(sizes, owner, run, words).tolist()) if end <= n}
    backward = _ends(sizes[::-1], owner[-1:] - owner[::-1], run, words)
    found |= {(n - end, n - k) for k, end in enumerate(backward.tolist()) if end <= n}
    out = []
    for begin, end in sorted(found):
        text = " ".join(joined[begin:end]).encode("utf-8", "surrogatepass")
        out.append((filled[begin], filled[end - 1], *_HASH.unpack(hashlib.blake2b(text, digest_size=10).digest())))
    return out


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", run: int = 2, words: int = 20) -> DataFrame:
    """Per row of ``df``: ``key``, ``n_sentences``, ``n_removed`` and the ``kept_text``.

    A span is ``run`` consecutive sentences or more, of ``words`` words
    together at least, or ``run * words`` words of fewer sentences. Its first
    place is in the row with the least key, nulls last, and there the first
    one. Of sentences with more than ``words`` words, parts of that many can be
    removed; ``n_removed`` counts sentences removed wholly or in part. Rows that
    agree in key and text are one row read twice: they get the same result and
    don't repeat each other. Null and empty texts have no sentences and give an
    empty text.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    # Tells rows with the same key apart; narrow, since it goes with every passage.
    rows = rows.withColumn("version", F.pmod(F.hash(F.coalesce("text", F.lit(""))), F.lit(_VERSIONS)).cast("int"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(i, v, *span) for i, v, t in zip(batch["id"], batch["version"], batch["text"]) for span in spans(pieces(t, words), run, words)]
            for at in range(0, len(out), 100_000):
                yield pd.DataFrame(out[at : at + 100_000], columns=["id", "version", "begin", "end", "h1", "h2"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = saved(rows.mapInPandas(hashed, f"id {id_type}, version int, begin int, end int, h1 long, h2 short"), "spans")
    # What is dealt out by passage is packed: rows of few short columns take the least room.
    found = found.select("id", (F.shiftleft(F.col("begin").cast("long"), 32) + F.shiftleft(F.col("end") - F.col("begin"), 16) + F.col("version")).alias("at"), "h1", "h2")
    place = F.struct(F.col("id").isNull().alias("none"), "id", "at")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Both joins deal out their rows at every size; hot passages are split by adaptive execution.
    later = found.join(first.hint("merge"), ["h1", "h2"]).where(place != F.col("first"))
    begin = F.shiftright("at", 32).cast("int")
    later = later.select("id", (F.col("at") % _VERSIONS).cast("int").alias("version"), begin.alias("begin"), (begin + F.shiftright("at", 16) % _VERSIONS).cast("int").alias("end"))
    covered = later.groupBy("id", "version").agg(F.collect_set(F.struct("begin", "end")).alias("repeats"))
    covered = covered.withColumnsRenamed({"id": "own_id", "version": "own_version"})

    @F.pandas_udf("n_sentences long, n_removed long, kept_text string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(texts, repeats):
            parts = pieces(t, words)
            gone = np.zeros(len(parts) + 1, int)
            for span in own if own is not None else ():
                gone[span["begin"]] += 1
                gone[span["end"] + 1] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            count = parts[-1][0] + 1 if parts else 0
            out.append((count, len({i for (i, _), g in zip(parts, gone) if g}), "".join(p for (_, p), g in zip(parts, gone) if not g)))
        return pd.DataFrame(out, columns=["n_sentences", "n_removed", "kept_text"])

    joined = rows.join(covered.hint("merge"), F.col("id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version")), "left")
    return joined.select(F.col("id").alias(key), cut("text", "repeats").alias("c")).select(key, "c.*")
