"""Parsing rules for raw times and amounts.

The session runs with ANSI mode on, where a bad cast raises.  Every rule here
checks the shape of the text with a regular expression and then uses
``try_cast``, so an unusable value becomes null and an impossible date such as
30 February is null too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import _col

# Accepted encounter times: yyyy-MM-dd HH:mm:ss with an optional fraction of any
# length, the same with T instead of the space, or a bare date.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Accepted message times: yyyy-MM-ddTHH:mm:ss, optionally ending in Z (UTC).
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"

# A plain decimal: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Exact money arithmetic happens in this type; results are rounded to cents.
# Amounts have up to 28 whole digits; longer ones count as unusable.  Digits past
# the tenth of a fraction cannot change how it rounds to cents, so they go.
MONEY_TYPE = "decimal(38,10)"


def parse_event_time(c: Column | str) -> Column:
    """Encounter time as a UTC timestamp, or null when it does not follow the rule."""
    c = _col(c)
    micros = F.regexp_replace(c, r"(\.[0-9]{6})[0-9]+\z", "$1")
    return F.when(c.rlike(EVENT_TIME_PATTERN), micros.try_cast("timestamp"))


def parse_message_time(c: Column | str) -> Column:
    """Message event time (ISO, optional trailing Z) as a UTC timestamp, else null."""
    c = _col(c)
    return F.when(
        c.rlike(MESSAGE_TIME_PATTERN), F.regexp_replace(c, "Z$", "").try_cast("timestamp")
    )


def is_plain_decimal(c: Column | str) -> Column:
    """True when the value, stripped of spaces, is a plain decimal within the range
    of ``MONEY_TYPE``; false otherwise (null included)."""
    return parse_amount(c).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Exact decimal value of a money or result text, or null when not a plain decimal."""
    c = _col(c)
    stripped = F.trim(c)
    return F.when(stripped.rlike(PLAIN_DECIMAL_PATTERN), F.regexp_replace(stripped, r"(\.[0-9]{10})[0-9]+\z", "$1").try_cast(MONEY_TYPE))


def money(total: Column) -> Column:
    """Round an exact sum half up to cents and return it as a double."""
    return F.round(total, 2).cast("double")


def latency_seconds(arrival: Column | str, event: Column | str) -> Column:
    """Seconds from event to arrival, with microseconds; negative when the event
    time lies after arrival."""
    return (F.unix_micros(_col(arrival)) - F.unix_micros(_col(event))) / F.lit(1_000_000.0)
