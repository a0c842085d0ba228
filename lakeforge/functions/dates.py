"""Date and time column expressions. Sessions run in UTC (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.functions.text import col_of

EPOCH_MILLIS_TEXT = r"^[0-9]+(\.[0-9]*)?$"
# A whole ISO date, optionally with a time and an offset; the date is that in UTC.
ISO_TEXT = (r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
            r"([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$")
# Epoch milliseconds whose microsecond value still fits in a 64-bit integer.
_MAX_MILLIS = 9_000_000_000_000_000


def epoch_or_iso_date(c: Column | str) -> Column:
    """Date of text that is either epoch milliseconds (digits, optional fraction that is
    ignored) or an ISO date / date-time; anything else is null."""
    text = col_of(c)
    digits = F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("long")
    from_millis = F.when(digits.between(0, _MAX_MILLIS),
                         F.to_date(F.timestamp_millis(digits)))
    from_iso = F.when(text.rlike(ISO_TEXT), F.coalesce(text.try_cast("timestamp").cast("date"), text.try_cast("date")))
    return F.when(text.rlike(EPOCH_MILLIS_TEXT), from_millis).otherwise(from_iso)


def parse_timestamp(c: Column | str) -> Column:
    """ISO date-time text to a timestamp; text that does not parse, or has no date, gives null."""
    text = col_of(c)
    return F.when(text.rlike(r"^\s*[0-9]{4}-"), text.try_cast("timestamp"))


def season(c: Column | str) -> Column:
    """Meteorological season of a date: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer,
    Sep-Nov Fall. A null date has no season."""
    m = F.month(col_of(c))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").when(m.isNotNull(), "Fall"))


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` of a date, null for a null date."""
    return F.date_format(col_of(c), "yyyy-MM")


def truncate_to(grain: str, c: Column | str) -> Column:
    """Start of the hour, day, week (Monday) or month holding a timestamp."""
    if grain not in ("hour", "day", "week", "month"):
        raise ValueError(f"unsupported grain {grain!r}")
    return F.date_trunc(grain, col_of(c))
