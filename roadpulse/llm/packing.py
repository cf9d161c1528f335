"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Pieces are packed
best-fit, longest first, within partitions of bounded size. Nearly full
sequences are done; the underfull ones of several partitions meet as items of
the next best-fit round, in a tree of rounds, until none can be joined.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import saved

PIECE = "piece int, start long, length long, ids_crc32 long"
#: Chunks of text remembered with their ids, per Python worker.
_REMEMBERED = 500_000
#: Letters whose lower and composed forms are single characters everywhere.
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class ChunkIds:
    """Token ids of blank-free chunks of text, as little-endian 32-bit bytes.

    Frequent chunks are met early and remembered. A new one that is a plain
    word with punctuation after it takes the ids of both, since the vocabulary
    splits there; any other goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in _LETTERS if not c.isascii()})

    def encoded(self, chunk: str) -> bytes:
        word = _WORD.fullmatch(chunk.lower())
        if not word:
            return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        stem, tail = word.groups()
        if tail:
            return self.of(stem) + self.of(tail)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(stem.translate(self.bytes))]).tobytes()

    def of(self, chunk: str) -> bytes:
        if (ids := self.known.get(chunk)) is None:
            ids = self.encoded(chunk)
            if len(self.known) < _REMEMBERED:
                self.known[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        found = list(map(self.known.get, chunks))
        if None in found:
            found = [self.of(c) if ids is None else ids for c, ids in zip(chunks, found)]
        return b"".join(found)


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's own tokenizer and what it remembers."""
    return ChunkIds(path)


def pieces(text: Column, tokenizer: str, capacity: int, end_id: int = 0) -> Column:
    """Array of the pieces of each text: its ids and ``end_id``, cut every ``capacity`` ids.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers. A null text is empty
    and has one piece that holds ``end_id`` alone.
    """

    @F.pandas_udf(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def cut(texts: pd.Series) -> pd.Series:
        out, known = [], chunk_ids(tokenizer)
        for text in texts:
            ids = known.text(text or "") + end_id.to_bytes(4, "little")
            n = len(ids) // 4
            view = memoryview(ids)
            out.append([
                {"piece": i, "start": at, "length": min(capacity, n - at), "ids_crc32": zlib.crc32(view[4 * at : 4 * (at + capacity)])}
                for i, at in enumerate(range(0, n, capacity))
            ])
        return pd.Series(out)

    return cut(text)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item positions: longest item first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    free: list[int] = []  # the free room that some open bin has, ascending
    at: dict[int, list[int]] = {}  # the open bins by free room
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        k = bisect_left(free, sizes[i])
        if k < len(free):
            room = free[k]
            own = at[room].pop()
            if not at[room]:
                del at[room], free[k]
            bins[own].append(i)
        else:
            room, own = capacity, len(bins)
            bins.append([i])
        if left := room - sizes[i]:
            if not at.setdefault(left, []):
                insort(free, left)
            at[left].append(own)
    return bins


def _pack_round(items: DataFrame, capacity: int, full: int, fan_in: int) -> DataFrame:
    """One best-fit round within each partition of ``items`` (``used``, ``members``).

    Result: bins with the same columns and ``open``, true for those that go on
    to the next round: of each partition's underfull bins the ``fan_in + 1``
    emptiest. All bins of a partition but one are more than half full, and such
    bins never fit together. So ``fan_in`` partitions that meet can save
    ``fan_in`` bins at most, and the emptiest of each are enough for that.
    """
    schema = pa.schema([("used", pa.int64()), ("open", pa.bool_()), ("members", _members_type(items))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if got is None or not got.num_rows:
            return
        used, members = got["used"].to_pylist(), got["members"].combine_chunks()
        bins = best_fit(used, capacity)
        order = np.array([i for b in bins for i in b])
        ends = np.cumsum([len(b) for b in bins])
        begins = np.concatenate([[0], np.cumsum(np.array(used)[order])[:-1]])  # ids before each item, all bins in a row
        starts = np.concatenate([[0], ends[:-1]])
        shift = begins - np.repeat(begins[starts], np.diff(np.concatenate([[0], ends])))
        taken = members.take(pa.array(order))
        counts = np.diff(taken.offsets.to_numpy())
        flat = taken.flatten()
        fields = {flat.type.field(i).name: flat.field(i) for i in range(flat.type.num_fields)}
        fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(shift, counts))
        offsets = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))
        total = np.array([sum(used[i] for i in b) for b in bins])
        under = np.flatnonzero(total < full)
        is_open = np.zeros(len(bins), bool)
        is_open[under[np.argsort(total[under], kind="stable")][: fan_in + 1]] = True
        yield pa.record_batch([pa.array(total), pa.array(is_open), lists.cast(schema.field("members").type)], schema=schema)

    return items.select("used", "members").mapInArrow(pack, f"used long, open boolean, members {items.schema['members'].dataType.simpleString()}")


def _members_type(items: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(items.schema["members"].dataType)


def packed(df: DataFrame, capacity: int, slack: int = 0, rows_per_task: int = 100_000, fan_in: int = 16) -> DataFrame:
    """``df``'s pieces, one row each, with ``sequence_id`` and ``offset``.

    ``df`` has a ``length`` column of 1 to ``capacity``; its other columns pass
    through. Offsets are gapless from 0 within each sequence. A sequence with
    at most ``slack`` free places counts as full and takes no more. No task holds more than about
    ``rows_per_task`` pieces, whatever their lengths or keys. Repeated rows are
    separate pieces. An empty ``df`` gives no rows.
    """
    names = [c for c in df.columns]
    member = F.struct(*[F.col(f"`{c}`") for c in names], F.lit(0).cast("long").alias("offset"))
    items = df.select(F.col("length").cast("long").alias("used"), F.array(member).alias("members"))
    full = capacity - slack
    done = [items.where(F.col("used") >= full)]
    rest, tasks = items.where(F.col("used") < full), max(1, -(-df.count() // rows_per_task))
    while True:
        bins = saved(_pack_round(rest.repartition(tasks), capacity, full, fan_in), "packing")
        if tasks == 1:
            done.append(bins)
            break
        done.append(bins.where(~F.col("open")))
        rest, tasks = bins.where("open"), -(-tasks // fan_in)
    bins = done[0].select("members")
    for more in done[1:]:
        bins = bins.unionAll(more.select("members"))
    bins = bins.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = bins.select("sequence_id", F.explode("members").alias("m"))
    return placed.select(*[F.col(f"m.`{c}`") for c in names], "sequence_id", F.col("m.offset").alias("offset"))


def packed_documents(df: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text of ``df`` tokenized, cut and packed: one row per piece.

    Columns: ``key``, the columns of ``pieces``, ``sequence_id`` and ``offset``.
    Only texts longer than ``capacity`` are cut. Rows with a repeated or null
    key are documents of their own.
    """
    cut = df.select(F.col(key), F.explode(pieces(F.col(text), tokenizer, capacity)).alias("p")).select(key, "p.*")
    return packed(saved(cut, "pieces"), capacity)
