"""Scalar column functions: identity hash, e-mail domain, feed time and id parsing,
status and city predicates, and the legacy text rendering.

Each function takes and returns a ``Column`` so that callers compose them into one
projection that Catalyst can prune, fold and code-generate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The patterns end in \z, as $ would also match before a final newline.
# ISO-8601 text the feeds may carry: a date, or a date and time separated by 'T' or a
# blank, with optional seconds, optional fraction and an optional 'Z' or +hh:mm offset.
TIMESTAMP_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# Date-time text given to the minute, with an optional zone (groups: time, zone).
MINUTE_TEXT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Integer id text: an optional sign and decimal digits, blanks around it allowed.
INTEGER_TEXT_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# The only status the reports count as active, compared ignoring case and accents.
ACTIVE_STATUS = "Active"
# Older stores hold this text where a value was missing.
MISSING_TEXT = "None"
# Case- and accent-insensitive collation used for status and city tests.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def identity_hash(first_name: ColumnOrName, last_name: ColumnOrName, email: ColumnOrName) -> Column:
    """Lower-hex MD5 of the non-NULL name and e-mail parts joined by ','.

    NULL parts are skipped, so ('Kim', NULL) and (NULL, 'Kim') with one e-mail hash
    alike, and three NULLs give the hash of empty text. This is the user's match key.
    """
    return F.md5(F.concat_ws(",", _col(first_name), _col(last_name), _col(email)))


def email_domain(email: ColumnOrName) -> Column:
    """First label after '@' that is followed by a dot: 'a@mail.example.com' → 'mail'.

    Case is kept; NULL stays NULL; text with no such label gives empty text.
    """
    return F.regexp_extract(_col(email), r"@([^.]+)[.]", 1)


def valid_time_text(text: ColumnOrName) -> Column:
    """True when the text has the ISO-8601 shape the feeds use."""
    return _col(text).rlike(TIMESTAMP_TEXT_PATTERN)


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse feed time text to a UTC timestamp; anything else gives NULL.

    The shape test rejects text Spark would otherwise accept loosely (one-digit
    months, bare years, long years); ``try_to_timestamp`` then rejects impossible
    dates such as month 13 and applies any zone offset.
    """
    c = _col(text)
    # A time given to the minute gets ':00' so the parser accepts it with a zone too.
    padded = F.regexp_replace(c, MINUTE_TEXT_PATTERN, "$1:00$2")
    return F.when(valid_time_text(c), F.try_to_timestamp(padded))


def valid_id_text(text: ColumnOrName) -> Column:
    """True when the text is an optional sign and digits that fit 64 bits."""
    return parse_feed_id(text).isNotNull()


def parse_feed_id(text: ColumnOrName) -> Column:
    """Parse integer id text ('007' → 7); 'x', '1.5', empty or overflowing text → NULL."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT_PATTERN), F.trim(c).try_cast("bigint"))


def is_active_status(status: ColumnOrName) -> Column:
    """Status equals 'Active' ignoring case and accents but not blanks; NULL → false."""
    c = _col(status)
    return F.coalesce(F.collate(c, CASE_ACCENT_INSENSITIVE) == F.lit(ACTIVE_STATUS), F.lit(False))


def is_missing_city(city: ColumnOrName) -> Column:
    """City is NULL or the text 'None' ignoring case and accents (exact length)."""
    c = _col(city)
    return c.isNull() | F.coalesce(
        F.collate(c, CASE_ACCENT_INSENSITIVE) == F.lit(MISSING_TEXT), F.lit(False)
    )


def smoking_flag(is_smoking: ColumnOrName) -> Column:
    """1 when the smoking flag is true, else 0 (false and NULL alike)."""
    return F.when(_col(is_smoking), F.lit(1)).otherwise(F.lit(0)).cast("int")


def minute_of(ts: ColumnOrName) -> Column:
    """Floor a timestamp to its UTC minute, the grain of change detection."""
    return F.date_trunc("minute", _col(ts))


def month_start(ts: ColumnOrName) -> Column:
    """Date of the first day of the timestamp's UTC month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def legacy_text(value: ColumnOrName, boolean: bool = False) -> Column:
    """Render a value the way the old store held it: NULL as 'None'.

    Booleans become 'True' or 'False'. Text already equal to 'None' is left as is.
    """
    c = _col(value)
    if boolean:
        c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    return F.coalesce(c, F.lit(MISSING_TEXT))
