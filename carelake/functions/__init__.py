"""Column expressions for turning raw feed text into typed, comparable values."""

from carelake.functions.parsing import (
    is_plain_decimal,
    latency_seconds,
    parse_amount,
    parse_event_time,
    parse_message_time,
)
from carelake.functions.text import (
    digits_only,
    normalize_code,
    normalize_name,
    strip_spaces,
    title_case,
)

__all__ = [
    "digits_only",
    "is_plain_decimal",
    "latency_seconds",
    "normalize_code",
    "normalize_name",
    "parse_amount",
    "parse_event_time",
    "parse_message_time",
    "strip_spaces",
    "title_case",
]
