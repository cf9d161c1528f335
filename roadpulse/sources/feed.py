"""Decoding of landed poll responses and of snapshot messages.

Both arrive as JSON text. They are parsed once with an explicit schema, as the
only element of an array: text that is not exactly one JSON object gives no
array, or one of another length. Where parsing would change the text of a number
(``12.70``, ``1e2``), numbers are put in quotes before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.times import date_key, event_time, hour_key
from roadpulse.sources.schemas import (
    ENVELOPE_SCHEMA,
    FEED_FIELDS,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
)

SUCCESS = "SUCCESS"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
#: From where the last number ended: anything but numbers, strings as a whole, then a number by JSON's rules.
_UP_TO_NUMBER = rf"(?s)\G((?:[^\"0-9-]++|{_STRING})*+)({_NUMBER})(?![0-9A-Za-z.+-])"


def numbers_as_text(text: Column) -> Column:
    """JSON ``text`` with its numbers in quotes, each as written, if it has any that parsing would change.

    Those are numbers with a fraction or exponent, and ``-0``. Strings stay as they are.
    """
    return F.when(text.rlike(r":\s*+(?:-0|-?[0-9]++[.eE])"), F.regexp_replace(text, _UP_TO_NUMBER, '$1"$2"')).otherwise(text)


def _objects(text: Column, schema: T.StructType) -> Column:
    """The JSON objects that ``text`` lists; exactly one if it is a valid object."""
    return F.from_json(F.concat(F.lit("["), numbers_as_text(text), F.lit("]")), T.ArrayType(schema), _JSON_OPTIONS)


def _mixed_list(body: Column) -> Column:
    """The readings of a ``list`` with elements that are no objects; those give readings without fields."""
    texts = _objects(body, T.StructType([T.StructField("list", T.ArrayType(T.StringType()))]))[0]["list"]
    return F.transform(texts, lambda t: F.coalesce(F.from_json(t, READING_SCHEMA, _JSON_OPTIONS), F.from_json(F.lit("{}"), READING_SCHEMA)))


def _is_object(objects: Column) -> Column:
    return F.coalesce((F.size(objects) == 1) & objects[0].isNotNull(), F.lit(False))


def _parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds column ``name`` holding ``parsed``, computed exactly once per row.

    The parsed struct is produced by a one-element generator. A filter on
    fields of a plain projected ``from_json`` would be pushed below the
    projection with the parse copied into it once per reference, parsing
    every value many times; a generator's output cannot be inlined that way.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``: a response landed twice is an identical copy."""
    return polls.dropDuplicates(["poll_id"])


def parse_envelopes(polls: DataFrame) -> DataFrame:
    """Decode each body into its status ``code`` and reading ``list``.

    Adds ``parsed`` (the body is a JSON object) and ``n_readings`` (list
    length; 0 when absent or empty, null when the body is not valid JSON).
    Other columns of ``polls`` are kept.
    """
    env = _objects(F.col("body"), ENVELOPE_SCHEMA)
    return (
        _parse_once(polls, env, "_env")
        .withColumn("parsed", _is_object(F.col("_env")))
        .withColumn("code", F.when(F.col("parsed"), F.col("_env")[0]["code"]))
        # A list whose elements are not all objects is null after the first parse.
        .withColumn("list", F.when(F.col("parsed"), F.coalesce(F.col("_env")[0]["list"], _mixed_list(F.col("body")))))
        .withColumn(
            "n_readings",
            F.when(F.col("parsed"), F.coalesce(F.size("list"), F.lit(0))).cast("int"),
        )
        .drop("_env")
    )


def filter_success(envelopes: DataFrame) -> DataFrame:
    """Keep polls whose body parsed and whose code is exactly ``SUCCESS``."""
    return envelopes.where(F.col("parsed") & (F.col("code") == F.lit(SUCCESS)))


def explode_readings(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per camera reading of each envelope, with its list position.

    Output: ``poll_id, pos`` and the 13 feed fields as text (a JSON number as
    its JSON text), plus the columns named in ``keep``.
    """
    keep = keep or []
    return envelopes.select(
        "poll_id", *keep, F.posexplode("list").alias("pos", "_r")
    ).select(
        "poll_id",
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_r")[f].alias(f) for f in FEED_FIELDS],
    )


def readings_from_polls(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Camera readings of the distinct, successful, parsable polls.

    Copies of a poll are removed after parsing, so no body is shuffled. The
    polls' columns named in ``keep`` stay.
    """
    successful = filter_success(parse_envelopes(polls)).select("poll_id", *(keep or []), "list")
    return explode_readings(distinct_polls(successful), keep)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message value; adds ``is_object`` and the 13 fields as text."""
    parsed = _objects(F.col("value"), MESSAGE_SCHEMA)
    out = _parse_once(messages, parsed, "_m").withColumn("is_object", _is_object(F.col("_m")))
    return out.select(
        *messages.columns,
        "is_object",
        *[F.when(F.col("is_object"), F.col("_m")[0][f]).alias(f) for f in FEED_FIELDS],
    )


def with_event_time(snapshots: DataFrame) -> DataFrame:
    """Adds ``event_ts`` from ``stdDate || stdHour`` and its hour keys ``dt, hh``."""
    return (
        snapshots.withColumn("event_ts", event_time(F.col("stdDate"), F.col("stdHour")))
        .withColumn("dt", date_key(F.col("event_ts")))
        .withColumn("hh", hour_key(F.col("event_ts")))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, as the 13 fields plus event time keys.

    Output: ``msg_offset, topic_partition, arrived_at``, the 13 fields,
    ``event_ts, dt, hh`` (null when the clock text does not parse).
    Redelivered copies stay separate rows.
    """
    parsed = parse_messages(messages).where(F.col("is_object")).drop("is_object", "value")
    return with_event_time(parsed)


def snapshots_from_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with a valid event time: the snapshots of the stream."""
    return decode_messages(messages).where(F.col("event_ts").isNotNull())


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` why a message cannot become a snapshot, null if it can.

    ``empty`` for a null or empty value, ``invalid_json`` for a value that is
    not a JSON object, ``bad_time`` when the clock text does not parse.
    """
    parsed = with_event_time(parse_messages(messages))
    reason = (
        F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
    )
    return parsed.withColumn("reason", reason)


def encode_messages(snapshots: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One JSON text ``value`` per snapshot: the 13 feed fields as text.

    Null fields are written as JSON null rather than left out, and non-ASCII
    text is written as characters. ``extra`` columns (such as the ordering
    fields ``poll_id`` and ``first_pos``) are added to the object.
    """
    fields = [F.col(f).cast("string").alias(f) for f in FEED_FIELDS]
    fields += [F.col(c) for c in (extra or [])]
    return snapshots.withColumn(
        "value", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    )
