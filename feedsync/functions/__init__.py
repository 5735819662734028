"""Column expressions shared by every job (all JVM-side, inside whole-stage codegen)."""

from feedsync.functions.columns import (
    TIMESTAMP_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    email_domain,
    identity_hash,
    is_active_status,
    is_missing_city,
    legacy_text,
    minute_of,
    month_start,
    parse_feed_id,
    parse_feed_time,
    smoking_flag,
    valid_id_text,
    valid_time_text,
)

__all__ = [
    "TIMESTAMP_TEXT_PATTERN",
    "INTEGER_TEXT_PATTERN",
    "email_domain",
    "identity_hash",
    "is_active_status",
    "is_missing_city",
    "legacy_text",
    "minute_of",
    "month_start",
    "parse_feed_id",
    "parse_feed_time",
    "smoking_flag",
    "valid_id_text",
    "valid_time_text",
]
