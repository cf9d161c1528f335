"""Bytes covered by long strings that occur more than once in the corpus.

A full suffix array of the corpus would hold many times its size. Equal
strings of ``length`` bytes choose the same q-gram in them (the one with the
least hash), so only places around q-grams that occur again can repeat. Their
surroundings are gathered in buckets by q-gram, and each bucket's suffixes are
refined: places are sorted on the bucket identifiers of the place itself and of
a later offset, and the new identifiers serve the next, twice as long, step.
Strings around a q-gram with more surroundings than one task should hold are
compared by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import broadcast_if_small, saved, text_key

#: Length of the q-grams that anchor a string.
_GRAM = 32
#: Bytes of surroundings that one piece of work refines.
_BUCKET_BYTES = 4_000_000
_BASE = 0x9E3779B97F4A7C15


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of consecutive strings of ``length`` bytes that choose the same q-gram.

    Returns each run's q-gram hash, first and last start, and a hash of all
    bytes that its strings cover.
    """
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    h, power, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), _BASE, 1
    while size < _GRAM:  # hashes of twice the length from two of half of it
        h = h[:-size] * np.uint64(power) + h[size:]
        power, size = power * power % (1 << 64), 2 * size
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    # The least hash in each string, the last such place first: high bits of the hash, then the place from behind.
    behind = np.uint64((1 << 31) - 1)
    low = (h & ~behind) | (behind - np.arange(len(h), dtype=np.uint64))
    window, size = length - _GRAM + 1, 1
    while 2 * size <= window:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    low = np.minimum(low[:n], low[window - size : window - size + n])
    first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    last = np.append(first[1:] - 1, n - 1)
    gram = h[(behind - (low[first] & behind)).astype(np.int64)].view(np.int64)
    cover = [int.from_bytes(hashlib.blake2b(data[a : b + length], digest_size=8).digest(), "little", signed=True) for a, b in zip(first.tolist(), last.tolist())]
    return gram, first, last, np.array(cover, np.int64)


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """Which strings of ``length`` bytes in ``parts`` also start elsewhere in them.

    Bucket-pointer refinement: ``bucket[i]`` identifies the string of ``size``
    bytes at place i. Sorting places on the buckets at i and at a later offset
    identifies longer strings; buckets of one place are done and drop out.
    """
    data = np.frombuffer(b"".join(parts) + bytes(7), np.uint8).astype(np.uint64)
    n, sizes = len(data) - 7, np.array([len(p) for p in parts])
    start = np.concatenate([np.arange(a, a + max(0, k - length + 1)) for a, k in zip(np.cumsum(sizes) - sizes, sizes)])
    grams = sum(data[j : j + n] << np.uint64(8 * j) for j in range(8))
    bucket, size, open_ = np.unique(grams, return_inverse=True)[1], 8, np.arange(n)
    while size < length:
        step = min(size, length - size)
        shared = (np.bincount(bucket[open_])[bucket[open_]] > 1) & (open_ + step < n)
        bucket[open_[~shared]] = n + open_[~shared]
        open_ = open_[shared]
        pair = bucket[open_] * (2 * n) + bucket[open_ + step]
        bucket[open_], size = np.unique(pair, return_inverse=True)[1], size + step
    count = np.bincount(bucket[start], minlength=1)
    twice = count[bucket[start]] > 1
    return np.split(twice, np.cumsum(np.maximum(0, sizes - length + 1))[:-1])


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per row of ``df``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    Every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in the same text or another, is removed; ``n_spans`` counts the
    maximal removed runs and ``kept`` holds the other bytes. Strings are judged
    on the input and never cross texts. Rows with the same text, repeated rows
    too, lose all strings of that length. Null and empty texts have no bytes.
    """
    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text")).withColumn("key", text_key(F.col("text")))
    copies = saved(rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "copied_texts")
    copied = broadcast_if_small(copies.select("key"))

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors((t or "").encode("utf-8", "surrogatepass"), length) for t in batch["text"]]
            columns = {name: np.concatenate(own) for name, own in zip(("gram", "first", "last", "cover"), zip(*found))}
            yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(), [len(own[0]) for own in found])} | columns)

    once = rows.select("key", "text")
    once = once.join(copied, "key", "left_anti").unionAll(once.join(copied, "key", "left_semi").dropDuplicates(["key"]))
    runs = saved(once.mapInPandas(anchored, "key binary, gram long, first long, last long, cover long"), "anchors")

    # A run whose bytes all occur again is repeated as a whole; the rest of a shared q-gram's runs is refined.
    shared = runs.groupBy("gram", "cover").agg(F.count("*").alias("same")).groupBy("gram").agg(F.sum("same").alias("uses"), F.count("*").alias("kinds"))
    shared = broadcast_if_small(saved(shared.where("uses > 1"), "shared_grams"), 2_000_000)
    runs = saved(runs.join(shared, "gram"), "shared_runs")
    # Equal runs share their q-gram too, so both hashes, 128 bits together, have to agree.
    whole = runs.groupBy("gram", "cover").agg(F.count("*").alias("same")).where("same > 1").select("gram", "cover")
    whole = broadcast_if_small(saved(whole, "repeated_runs"))
    covered = runs.join(whole, ["gram", "cover"], "left_semi").select("key", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    edges = runs.where("kinds > 1").groupBy("key").agg(F.collect_list(F.struct("gram", "first", "last", "cover")).alias("runs"))

    @F.pandas_udf("array<struct<gram:long,first:long,cover:long,bytes:binary>>")
    def around(texts: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(texts, own):
            data = (t or "").encode("utf-8", "surrogatepass")
            out.append([{"gram": r["gram"], "first": r["first"], "cover": r["cover"], "bytes": data[r["first"] : r["last"] + length]} for r in found])
        return pd.Series(out)

    cut = once.join(edges, "key").select("key", F.explode(around("text", "runs")).alias("r")).select("key", "r.*")
    cut = saved(cut, "surroundings")
    different = cut.groupBy("gram", "cover").agg(F.first("bytes").alias("bytes"))

    def refine(group: pd.DataFrame) -> pd.DataFrame:
        twice = repeated_starts(group["bytes"].tolist(), length)
        out = []
        for gram, cover, own in zip(group["gram"], group["cover"], twice):
            edge = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
            out += [(gram, cover, int(a), int(b) - 1 + length) for a, b in zip(edge[::2], edge[1::2])]
        return pd.DataFrame(out, columns=["gram", "cover", "begin", "end"])

    sizes = saved(cut.groupBy("gram").agg(F.sum(F.length("bytes")).alias("size")), "gram_sizes")
    crowded = broadcast_if_small(sizes.where(F.col("size") > _BUCKET_BYTES).select("gram"))
    starts = F.sequence(F.lit(1), F.length("bytes") - length + 1)
    strings = F.transform(starts, lambda at: F.unhex(F.md5(F.substring("bytes", at, length))))
    strings = different.join(crowded, "gram", "left_semi").select("gram", "cover", F.posexplode(strings).alias("begin", "string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    # The strings of one run all hold its q-gram, so those that repeat cover one stretch.
    hashed = strings.join(twice, "string", "left_semi").groupBy("gram", "cover")
    hashed = hashed.agg(F.min("begin").cast("long").alias("begin"), (F.max("begin") + length).cast("long").alias("end"))

    parts = (sizes.agg(F.sum("size")).first()[0] or 0) // _BUCKET_BYTES + 1
    buckets = different.join(crowded, "gram", "left_anti").withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(parts)))
    refined = buckets.groupBy("part").applyInPandas(refine, "gram long, cover long, begin long, end long")
    found = saved(refined.unionAll(hashed), "refined")
    within = cut.select("key", "gram", "cover", "first").join(found, ["gram", "cover"])
    covered = covered.unionAll(within.select("key", F.col("first") + F.col("begin"), F.col("first") + F.col("end")))
    removed = saved(covered.groupBy(F.col("key").alias("own")).agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "removed")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def strip(texts: pd.Series, copied: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, whole, own in zip(texts, copied, spans):
            data = (t or "").encode("utf-8", "surrogatepass")
            own = [(0, len(data))] if whole and len(data) >= length else sorted((s["begin"], s["end"]) for s in (own if own is not None else ()))
            kept, at, n = [], 0, 0
            for begin, end in own:
                if begin > at or not n:
                    kept.append(data[at:begin])
                    n += 1
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(kept), n, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    marked = rows.join(broadcast_if_small(copies.select(F.col("key").alias("copy"))), F.col("key") == F.col("copy"), "left")
    joined = marked.join(removed, F.col("key") == F.col("own"), "left")
    return joined.select(F.col("id").alias(key), strip("text", F.col("copy").isNotNull(), "spans").alias("s")).select(key, "s.*")
