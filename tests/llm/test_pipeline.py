"""The pipeline's stages on odd rows, and the columns of every corpus query.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from conftest import data_dir

import corpus_pipeline
from roadpulse.llm import queries

PARTS = [a + b for a in ("ka", "mo", "ri", "ta", "lu", "se") for b in ("n", "pel", "dor", "vis", "gan", "tum", "x", "bri")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(PARTS) + ("." if i % 9 == 8 else "") for i in range(words))


ITEM = prose(99, 30)
CLEAN = prose(1, 120)
TEXTS = [
    (1, None), (2, ""), (None, None), (3, "x" * 300_000), (10, CLEAN), (10, CLEAN), (11, CLEAN), (12, CLEAN + " moro"),
    (20, f"{prose(2, 60)} {ITEM} {prose(3, 60)}"), (21, f"{prose(4, 80)} write to otto.muster@example.org {prose(5, 40)}"), (None, prose(6, 100)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, None, "web", None if text is None else len(text), 7) for key, text in TEXTS]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, ITEM), (6, None), (None, CLEAN)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df) -> list[int]:
    return sorted(r.doc_id or -1 for r in df.select("doc_id").collect())


ALL = [-1, -1, 1, 2, 3, 10, 10, 11, 12, 20, 21]
KEPT = {
    "quality rules": [-1, 10, 10, 11, 12, 20, 21],
    "near duplicates": [-1, 1, 3, 10, 20, 21],
    "benchmark decontamination": [i for i in ALL if i != 20],
    "personal data": ALL,
    "packing": None,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_and_no_rows(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = stage(spark, docs, tables)
    if name == "packing":
        assert ids(got.where("piece = 0")) == ALL
    else:
        assert got.columns == docs.columns and ids(got) == KEPT[name]
    if name == "personal data":
        before, after = ({r.text for r in df.collect()} for df in (docs, got))
        assert before - after == {dict(TEXTS)[21]} and not any("otto.muster" in (t or "") for t in after)
    assert stage(spark, docs.where("quality < 0"), tables).count() == 0


def test_the_stages_follow_each_other(spark, tables):
    assert ids(corpus_pipeline.run(spark, tables).where("piece = 0")) == [-1, 10, 21]


RESULTS = {
    queries.benchmark_leaks: {"doc_id": "bigint", "contaminated": "boolean"},
    queries.packed_sequences: {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint",
    },
    queries.quality_verdicts: {
        "doc_id": "bigint", "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint",
        "base_failed": "boolean", "kept": "boolean",
    },
    queries.documents_without_repeated_strings: {
        "doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string",
    },
    queries.page_texts: {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"},
    queries.document_toxicity: {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"},
    queries.document_languages: {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"},
    queries.similar_documents: {"doc_id": "bigint", "class_id": "bigint", "n_links": "bigint"},
    queries.documents_without_repeats: {"doc_id": "bigint"},
    queries.private_documents: {"doc_id": "bigint", "text": "string"},
}


@pytest.mark.parametrize("query", RESULTS, ids=lambda q: q.__name__)
def test_queries_return_whole_tables(spark, query):
    folder = data_dir("sf0.001")
    got = query(spark, folder)
    assert RESULTS[query].items() <= dict(got.dtypes).items()
    source, key = ("pages", "page_id") if query is queries.page_texts else ("documents", "doc_id")
    rows = spark.read.parquet(f"{folder}/{source}.parquet").select(key)
    found = got.where("piece = 0") if query is queries.packed_sequences else got
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in rows.collect())
    if query is queries.document_toxicity:
        assert got.where("predicted != int(score >= 0.3) OR score NOT BETWEEN 0 AND 1").count() == 0
