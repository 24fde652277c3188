"""Declared schemas and column layouts of the feeds and layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six batch feeds, in landing order.
FEEDS = ("demographics", "providers", "encounters", "claims", "billing", "labs")

# Columns of the raw encounter feed.
ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "event_time",
    "facility",
    "encounter_type",
    "provider_id",
    "status",
)

# Columns of the cleaned encounters table, in order.
SILVER_ENCOUNTER_COLUMNS = ENCOUNTER_COLUMNS + ("event_date",)

SILVER_ENCOUNTER_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "event_time" else T.StringType()) for c in ENCOUNTER_COLUMNS]
    + [T.StructField("event_date", T.DateType())]
)

# Change feed: op (I, U, D), the seven encounter columns as text, commit order.
CHANGE_FEED_SCHEMA = T.StructType(
    [T.StructField("op", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ENCOUNTER_COLUMNS]
    + [T.StructField("seq", T.LongType())]
)

# Payload of a clinical message on the event stream.
MESSAGE_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("facility", T.StringType()),
    ]
)

# Payload plus delivery metadata, as the message landing table holds it.
MESSAGE_SCHEMA = T.StructType(
    MESSAGE_PAYLOAD_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
