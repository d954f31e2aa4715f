"""Strict ISO 8601 parsing as Spark column expressions.

Producers send event times as text. Spark's casts are lenient (they accept ``2024`` or
``2024-1-1``), so the accepted shape is pinned down by one regular expression, and Spark's
datetime parser (strict about the calendar) turns the text into a time. Per row that is one
pattern match, one replace and one parse, all inside generated code.

Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` or a space and ``HH:MM``, optional
``:SS``, optional fraction of up to six digits, then an optional ``Z`` or ``+HH:MM`` /
``-HH:MM`` offset. Wall-clock results assume the session time zone is UTC, which
``playlake.session.configure`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape with its parts as groups: date, hour, minute, second, fraction, zone.
ISO_8601_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

# The same shape with field ranges checked (hour 00-23, minute and second 00-59, offset < 24h).
_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$"
)
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_WALL_FORMAT = "yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]]]"


def _wall_text(text: Column) -> Column:
    """The text without its zone, with a space between date and time."""
    return F.translate(F.regexp_replace(text, _ZONE, ""), "T", " ")


def iso_wall_clock(text: Column) -> Column:
    """Wall-clock time as written (``timestamp_ntz``); any ``Z`` or offset is ignored.

    NULL when the text is null, empty, not ISO 8601 or not a real date and time.
    """
    parsed = F.try_to_timestamp(_wall_text(text), F.lit(_WALL_FORMAT)).cast("timestamp_ntz")
    return F.when(text.rlike(_SHAPE), parsed)


def iso_instant(text: Column) -> Column:
    """The instant the text names (``timestamp``): the offset or ``Z`` is applied, none means UTC."""
    zone = F.regexp_extract(text, _ZONE, 1)
    zoned = F.concat(_wall_text(text), F.when(zone == "", F.lit("Z")).otherwise(zone))
    parsed = F.try_to_timestamp(zoned, F.lit(_WALL_FORMAT + "XXX"))
    return F.when(text.rlike(_SHAPE), parsed)


def iso_outcome(text: Column) -> Column:
    """'absent' for null or empty text, 'valid' for ISO 8601, else 'invalid'."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("absent"))
        .when(iso_wall_clock(text).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def event_time_text(df_cols: list[str]) -> Column:
    """First non-null of ``event_timestamp`` and ``timestamp`` among the given columns."""
    present = [c for c in ("event_timestamp", "timestamp") if c in df_cols]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.col(c) for c in present])
