"""The corpus operators applied to the landed tables, with production settings."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    byte_pairs, centroids, contamination, extraction, language, manifest, near_duplicates, packing, quality, repeated_sentences, repeated_strings,
    surrogates, toxicity,
)
from roadpulse.llm.common import held_out, saved, table

#: Keys drawn for applications that set none.
_DRAWN_KEYS: dict[str, str] = {}
#: Longest training sequence, in tokens.
SEQUENCE_LENGTH = 2048


def tokenizer_file(folder: str | None = None) -> str:
    """The packing vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the benchmark items whose passages it contains."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs, found = contamination.contaminated(docs, table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", (F.size(found) > 0).alias("contaminated"), F.col(found).alias("passages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the word, symbol and repetition counts and whether it is kept."""
    docs, verdict = quality.judged(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", f"{verdict}.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document its place in a training sequence."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.packed_documents(docs, tokenizer_file(), SEQUENCE_LENGTH)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with, from the session's ``roadpulse.surrogate.key``.

    Without that setting each application draws its own and keeps it to itself:
    nobody can recompute its surrogates, and the next run gives others.
    """
    own = _DRAWN_KEYS.setdefault(spark.sparkContext.applicationId, secrets.token_hex(16))
    return spark.conf.get("roadpulse.surrogate.key", None) or own


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced, and the count of each kind."""
    docs, counts = surrogates.replaced(table(spark, tables_dir, "documents"), surrogate_key(spark))
    return docs.withColumn("n_chars", F.length("text").cast("long")).withColumnRenamed(counts, "replaced")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    model = spark.sparkContext.broadcast(language.learned(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", language.predicted(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id")))
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    index = spark.sparkContext.broadcast(toxicity.learned(docs.where("NOT held_out").join(labels, "doc_id")))
    found = docs.select("doc_id", "held_out", toxicity.scored(F.col("text"), index).alias("s"))
    return found.select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.3).cast("int").alias("predicted"), "s.evidence")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages, found = extraction.extracted(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col(found).alias("text"), F.length(found).cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences that repeat a passage of an earlier one."""
    return repeated_sentences.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document what stays without the 200-byte strings that occur more than once."""
    return repeated_strings.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("kept")


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number and hash of its byte pair tokens, and the hash of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = table(spark, tables_dir, "documents").select("doc_id", byte_pairs.round_trip(F.col("text"), path).alias("t")).select("doc_id", "t.*")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding its cluster, its distance from the centroid and the sums of distances."""
    found = centroids.clustered(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the proof that the manifest holds it; in a third, capitals are lowered to show that this breaks the proof."""
    docs = table(spark, tables_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), manifest.row_digest(*about, F.col("text")).alias("leaf"),
        F.when(tampered, manifest.row_digest(*about, lowered)).alias("changed"),
    )
    return manifest.manifest(saved(leaves, "leaves")).withColumnRenamed("key", "doc_id")
