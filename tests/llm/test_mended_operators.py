"""Surrogates in full formats, names by context, passages of every length, whole texts in training, full sequences.

All names, addresses and texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import contamination, language, packing, quality, surrogates, toxicity
from roadpulse.llm.common import ship_package


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randrange(2, 9))) for _ in range(n))


def test_full_formats_get_distinct_surrogates(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{host}.org" for host in [f"host{i}" for i in range(38)] + ["b", "c"] for a in letters]
    phones = [f"030 555 {n:04}" for n in range(500)]
    entities = spark.createDataFrame([(e,) for e in mails + phones], "entity string")
    got = surrogates.distinct_surrogates(entities, "k").toPandas()
    assert len(got) == got.surrogate.nunique() == len(mails) + 500 and not set(got.surrogate) & set(got.entity)
    assert got.surrogate[got.kind == "phone"].str.fullmatch(r"\d{3} \d{3} \d{4}").all()


def test_names_are_found_by_context(spark):
    changed = ["My name is Priya Raman.", "Dear Wei Zhang, thanks", "Then Priya Raman, 34, left.", "Wei Zhang <w.z@site.example.org>"]
    kept = ["The United Nations met in New York.", "Dear all, New York is big."]
    df = spark.createDataFrame(list(enumerate(changed + kept)), "doc_id long, text string")
    out, counts = surrogates.replaced(df, "k")
    got = out.orderBy("doc_id").collect()
    for r in got[: len(changed)]:
        assert r[counts]["name"] == 1 and "Raman" not in r.text and "Zhang" not in r.text
    assert [r.text for r in got[len(changed) :]] == kept


@pytest.mark.parametrize("size", [10, 25, 39, 40, 120, 200, 320, 500])
def test_passages_of_every_length_are_found(size):
    items = {i: contamination.normalized(words(900 + i, 150)[: size + i]) for i in range(12)}
    passages = contamination.Passages(list(items.items()), contamination.Budget())
    for i, item in items.items():
        text = f"{words(i, 40)} {item} {words(i + 50, 40)}"
        assert {f["item"] for f in passages.search(text)} == {k for k, own in items.items() if f" {own} " in text}
        if size > 200:  # a copied part of a long item
            assert [f["item"] for f in passages.search(f"{words(i, 40)} {item[60:210]} {words(i + 50, 40)}")] == [i]
        if len(item) < 40:
            assert not passages.search(f"{words(i, 40)} x{item}x {words(i + 50, 40)}")


def test_training_reads_whole_texts(spark):
    rows = [(i, words(i, 4000) + (" grobian" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(120)]
    index = toxicity.learned(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "grobian" in index.vocabulary
    long = [(i, "0 " * 40_000 + ("kan mopel ridor " if i % 2 else "öst ün äfen ") * 3000, "ab"[i % 2]) for i in range(6)]
    model = language.learned(spark.createDataFrame(long, "doc_id long, text string, lang string"), sample_chars=30_000)
    assert [p[0] for p in model.predict(["kan ridor", "ün öst", "½ ① ²"])] == ["b", "a", "und"]


def test_nearly_full_pieces_are_filled_up(spark):
    pieces = spark.range(200).select("id", F.when(F.col("id") < 100, 97).otherwise(3).alias("length"))
    assert packing.packed(pieces, 100).select("sequence_id").distinct().count() == 100


def test_shouting_in_any_script():
    shouting = next(r for r in quality.RULES if r.name == "shouting")
    assert shouting.rejects(quality.Text("ЭТО ОЧЕНЬ ГРОМКО")) and shouting.rejects(quality.Text("THIS IS LOUD"))
    assert not shouting.rejects(quality.Text("Это тихо сказано")) and not shouting.rejects(quality.Text(None))
