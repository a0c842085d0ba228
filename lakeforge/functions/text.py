"""Text column expressions. Everything here is a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Incident type buckets used by the dashboard reports: the first keyword found as a
# substring of the upper-cased type wins; otherwise the upper-cased type is kept.
TYPE_BUCKETS = [
    ("THEFT", "THEFT"),
    ("ASSAULT", "ASSAULT"),
    ("NOISE", "NOISE COMPLAINT"),
    ("BURGLARY", "BURGLARY"),
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, then upper-case (Unicode)."""
    return F.upper(F.trim(col_of(c)))


def bucket_by_keyword(c: Column | str, rules=TYPE_BUCKETS) -> Column:
    """Map a type to the label of the first keyword it contains, else its upper case."""
    up = F.upper(col_of(c))
    expr = None
    for keyword, label in rules:
        cond = up.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(up)


def display_city(c: Column | str) -> Column:
    """City as shown to people: underscores become spaces."""
    return F.translate(col_of(c), "_", " ")


def city_label(city: Column | str, top: Column | str) -> Column:
    """HTML label of a city and its leading incident type."""
    return F.concat(F.lit("<b>"), col_of(city), F.lit("</b><br>("), col_of(top), F.lit(")"))


PRICE_PATTERN = r"(\d+\.\d+)"


def extract_price(c: Column | str, pattern: str = PRICE_PATTERN) -> Column:
    """First ``digits.digits`` run as a double; no match gives null."""
    found = F.regexp_extract(col_of(c), pattern, 1)
    return F.when(found != "", found.try_cast("double"))


def descending_text_key(c: Column | str) -> Column:
    """A text key whose ascending order is the descending byte order of ``c``.

    The UTF-8 bytes are hex encoded, every nibble is complemented and a terminator above
    every hex digit is appended, so longer strings sort before their prefixes. It lets a
    single ``min`` aggregate order one text column descending and others ascending.
    """
    return F.concat(F.translate(F.hex(F.encode(col_of(c), "UTF-8")),
                                "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def tokens(c: Column | str) -> Column:
    """Lower-case, delete every character that is not a letter or whitespace, split on
    whitespace runs and drop empty words."""
    kept = F.regexp_replace(F.lower(col_of(c)), r"[^\p{L}\p{IsWhite_Space}]", "")
    return F.array_remove(F.split(kept, r"\p{IsWhite_Space}+"), "")
