"""Schemas of the expressway feed, its messages and the hourly batch layout.

Every read in the library goes through one of these explicit schemas: schema
inference costs an extra pass over the data and silently turns route codes
such as ``0010`` into integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of one camera reading, in the order the feed lists them.
# All of them are text on the wire; ``trafficAmout`` keeps the feed's spelling.
FEED_FIELDS = [
    "stdHour",
    "routeNo",
    "routeName",
    "updownTypeCode",
    "vdsId",
    "trafficAmout",
    "shareRatio",
    "conzoneId",
    "conzoneName",
    "stdDate",
    "speed",
    "timeAvg",
    "grade",
]

# The four measures that are merged across cameras and typed in the batch.
MEASURES = ["trafficAmout", "shareRatio", "speed", "timeAvg"]

# Measures whose "-1" marks a reading as unusable before the merge.
# A travel time of -1 is kept and enters the merge.
SENTINEL_MEASURES = ["trafficAmout", "shareRatio", "speed"]

# Text attributes of a zone snapshot, taken from its first valid camera.
ATTRIBUTES = [f for f in FEED_FIELDS if f not in MEASURES and f != "conzoneName"]

# The hourly batch layout: idx, then the 13 fields in alphabetical order.
BATCH_FIELDS = [
    "conzoneId",
    "conzoneName",
    "grade",
    "routeName",
    "routeNo",
    "shareRatio",
    "speed",
    "stdDate",
    "stdHour",
    "timeAvg",
    "trafficAmout",
    "updownTypeCode",
    "vdsId",
]
BATCH_COLUMNS = ["idx", *BATCH_FIELDS]
HOUR_COLUMNS = ["dt", "hh"]

READING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

# A landed poll response: status code plus the list of camera readings.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("list", T.ArrayType(READING_SCHEMA)),
    ]
)

# One topic message: a merged zone snapshot with the 13 fields as text.
MESSAGE_SCHEMA = READING_SCHEMA

BATCH_SCHEMA = T.StructType(
    [T.StructField("idx", T.LongType())]
    + [
        T.StructField(f, T.LongType() if f in MEASURES else T.StringType())
        for f in BATCH_FIELDS
    ]
    + [T.StructField("dt", T.StringType()), T.StructField("hh", T.StringType())]
)

# A snapshot as stored in the raw archive (JSON lines) and the speed view.
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
    + [T.StructField("dt", T.StringType()), T.StructField("hh", T.StringType())]
)

SPEED_VIEW_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
    + [
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hh", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType(), False),
        T.StructField("hh", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

POLLS_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("req_ts", T.TimestampType()),
        T.StructField("route_label", T.StringType()),
        T.StructField("phrase", T.StringType()),
    ]
)
