"""Readers for feeds, change feeds and layer tables."""

from carelake.sources.feeds import (
    read_change_feed,
    read_feed_text,
    read_table,
)
from carelake.sources.schemas import (
    CHANGE_FEED_SCHEMA,
    ENCOUNTER_COLUMNS,
    FEEDS,
    MESSAGE_PAYLOAD_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_ENCOUNTER_COLUMNS,
)

__all__ = [
    "CHANGE_FEED_SCHEMA",
    "ENCOUNTER_COLUMNS",
    "FEEDS",
    "MESSAGE_PAYLOAD_SCHEMA",
    "MESSAGE_SCHEMA",
    "SILVER_ENCOUNTER_COLUMNS",
    "read_change_feed",
    "read_feed_text",
    "read_table",
]
