"""Names spelt almost like a phrase, found without comparing every phrase with every name.

Two texts at most ``k`` edits apart have a text in common that deleting at most
``k`` characters from either leaves. All such remainders of phrases and of runs
of name tokens are joined, and only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import composed, name_tokens


def allowed_edits(length: Column) -> Column:
    """Edits at which a phrase of so many characters still counts as misspelt."""
    return F.when(length >= 6, 2).when(length >= 3, 1).otherwise(0)


def remainders(text: Column, edits: Column) -> Column:
    """Every text that deleting at most ``edits`` (0 to 2) characters leaves, itself included."""

    def one_less(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))

    once = F.array_distinct(F.concat(F.array(text), F.when(edits >= 1, one_less(text)).otherwise(F.array().cast("array<string>"))))
    return F.when(edits >= 2, F.array_distinct(F.concat(once, F.flatten(F.transform(once, one_less))))).otherwise(once)


def token_runs(tokens: Column) -> Column:
    """The consecutive tokens of every run within ``tokens``, joined without a separator."""
    starts = F.sequence(F.lit(1), F.size(tokens))
    runs = F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.size(tokens) - i + 1), lambda n: F.array_join(F.slice(tokens, i, n), "")))
    return F.array_distinct(F.flatten(runs))


def closest_names(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """``phrase, conzoneName, distance``: the names closest in spelling to each distinct ``phrase``.

    The distance counts characters to insert, delete or replace between the
    phrase and the best run of the name's tokens, letter case and Unicode form
    aside. All names at the least distance are kept; a phrase that is further
    than ``allowed_edits`` from every name has no row. ``names`` are distinct.
    """
    asked = phrases.select("phrase", F.array_join(name_tokens(composed("phrase")), "").alias("spelling")).where("spelling != ''")
    spelt = asked.select("spelling", allowed_edits(F.length("spelling")).alias("edits")).distinct()
    tokens = names.select("conzoneName", name_tokens(composed("conzoneName")).alias("tokens")).where(F.size("tokens") > 0)
    runs = tokens.select("conzoneName", F.explode(token_runs(F.col("tokens"))).alias("run"))
    # A phrase of at least 6 characters may match a run of 4, one of 3 a run of 2.
    run_edits = F.when(F.length("run") >= 4, 2).when(F.length("run") >= 2, 1).otherwise(0)
    # Each text makes many remainders, so the texts are first dealt over all partitions: few would be enough
    # for the texts alone. Remainders are joined by hash, as the distance is worked out afterwards anyway.
    partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_run = runs.select("run").distinct().repartition(partitions, "run")
    by_run = by_run.select("run", F.explode(remainders(F.col("run"), run_edits)).alias("rest")).withColumn("rest", F.xxhash64("rest"))
    by_phrase = spelt.repartition(partitions, "spelling")
    by_phrase = by_phrase.select("spelling", "edits", F.explode(remainders(F.col("spelling"), F.col("edits"))).alias("rest")).withColumn("rest", F.xxhash64("rest"))
    near = by_phrase.join(by_run, "rest").where(F.abs(F.length("spelling") - F.length("run")) <= F.col("edits")).select("spelling", "edits", "run").distinct()
    near = near.withColumn("distance", F.levenshtein("spelling", "run")).where("distance <= edits")
    least = near.groupBy("spelling").agg(F.min("distance").alias("distance"))
    found = near.select("spelling", "distance", "run").join(least, ["spelling", "distance"]).join(runs, "run")
    return asked.join(found, "spelling").select("phrase", "conzoneName", "distance").distinct()
