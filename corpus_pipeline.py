"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of tables; all but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import contamination, near_duplicates, packing, quality, queries, surrogates
from roadpulse.llm.common import free_name, saved, ship_package, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts have no words and go. Repeated rows stay or go
    together; nulls in other columns have no influence. No rows give none.
    """
    ship_package(spark)
    judged, verdict = quality.judged(docs)
    return judged.where(F.col(f"{verdict}.kept")).select(docs.columns)


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id.

    Documents without an id come last; of repeated rows one stays. Null and
    empty texts count as one text, so one of them stays. No rows give none.
    """
    ship_package(spark)
    return near_duplicates.deduplicated(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Null and empty texts hold none and stay. Repeated rows stay or go together.
    Benchmark items without an id or a text are not searched for; without a
    benchmark every document stays. No rows give none.
    """
    searched, found = contamination.contaminated(docs, table(spark, sf_dir, "benchmark"))
    return searched.where(F.size(found) == 0).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and secrets replaced by surrogates.

    ``n_chars`` follows the new text. Null and empty texts stay as they are,
    and repeated rows are replaced alike. No rows give none.
    """
    private, _ = surrogates.replaced(docs, queries.surrogate_key(spark))
    return private.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences.

    Null and empty texts take one token, the end of a document. Repeated rows,
    and rows without an id, are packed as documents of their own. Which of
    several equally full sequences takes a piece is open. No rows give none.
    """
    ship_package(spark)
    return packing.packed_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_kind),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents; each stage's result is stored first."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "corpus_stage")
    return STAGES[-1][1](spark, docs, sf_dir)
