"""Relevance ranking of phrase hits, as a full-text search engine scores them.

Each snapshot is a document whose searched field is its zone name. A hit's
score is the BM25 sum over the phrase's tokens: inverse document frequency
of the token over all snapshots, times the token's saturated frequency in
the name, normalized by the name's length against the average length. All
candidates of a request contain every phrase token, so shorter names and
names repeating a token score higher. Term statistics come from per-name
snapshot counts, so the index-wide pass is one partially combined count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import name_tokens
from roadpulse.operators.asof import STATUS_FIELDS, names_by_run, newest_answers, phrase_questions, zone_names

# BM25 parameters: term-frequency saturation and length normalization.
K1 = 1.2
B = 0.75


def term_statistics(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per token its document frequency; and one row of ``n_docs, avg_len``."""
    per_name = (
        snapshots.where(F.col("conzoneName").isNotNull())
        .groupBy("conzoneName")
        .agg(F.count(F.lit(1)).alias("docs"))
        .withColumn("tokens", name_tokens(F.col("conzoneName")))
    )
    df_tokens = (
        per_name.select("docs", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.sum("docs").alias("df"))
    )
    totals = per_name.agg(
        F.sum("docs").alias("n_docs"), (F.sum(F.col("docs") * F.size("tokens")) / F.sum("docs")).alias("avg_len")
    )
    return df_tokens, totals


def relevance_ranked_status(phrase_requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per request, the best-scoring matching snapshot of the newest minute.

    Ties in score go to the smallest ``msg_offset`` (index order). Output:
    ``request_id, req_ts, phrase, msg_offset, conzoneName, event_ts, score``
    and the status fields of the snapshot. A score depends on the phrase and
    the name alone, so each such pair is scored once, not each snapshot.
    """
    asked, questions = phrase_questions(phrase_requests)
    matches = names_by_run(questions, zone_names(snapshots))
    scored = name_scores(matches, snapshots).withColumn("_below", -F.col("score"))
    answers = newest_answers(asked, questions, snapshots, scored, ["_below"], STATUS_FIELDS)
    fields = [f for f in STATUS_FIELDS if f != "msg_offset"]
    return answers.select("request_id", "req_ts", "phrase", "msg_offset", "conzoneName", "event_ts", (-F.col("_below")).alias("score"), *fields)


def name_scores(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``run, conzoneName, score`` of each run of tokens and name that contains it."""
    df_tokens, totals = term_statistics(snapshots)
    # One aggregate row: the index size and the average name length.
    n_docs, avg_len = totals.first()
    if not n_docs:
        n_docs, avg_len = 0, 1.0
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = F.lit(K1) * (1 - B + B * F.col("n_tokens") / F.lit(float(avg_len)))

    terms = matches.select("run", "conzoneName", "n_tokens", F.explode(F.split("run", " ")).alias("token"))
    tf = F.size(F.filter(name_tokens(F.col("conzoneName")), lambda t: t == F.col("token"))).cast("double")
    term_scores = terms.withColumn("_tf", tf).join(df_tokens, "token").select(
        "run", "conzoneName", (idf * F.col("_tf") * (K1 + 1) / (F.col("_tf") + length_norm)).alias("_term_score")
    )
    # Summed in a fixed order, so that names with the same tokens tie exactly.
    in_order = F.array_sort(F.collect_list("_term_score"))
    total = F.aggregate(in_order, F.lit(0.0), lambda so_far, score: so_far + score)
    return term_scores.groupBy("run", "conzoneName").agg(total.alias("score"))
