"""Cleaning operators: missing values, types, duplicates and imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeforge.operators.quantiles import exact_quantiles
from lakeforge.functions.text import descending_text_key

# Whole-cell texts that stand for a missing value in exported sales files.
SALES_SENTINELS = ["ERROR", "UNKNOWN", ""]


def sentinels_to_null(df: DataFrame, values: Sequence[str] = tuple(SALES_SENTINELS),
                      columns: Iterable[str] | None = None) -> DataFrame:
    """Text cells exactly equal to one of ``values`` become null (case and spaces matter)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    values = list(values)
    return df.select([
        F.when(~F.col(c).isin(values), F.col(c)).alias(c) if c in targets else F.col(c)
        for c in df.columns])


def _parse(c: str, kind: str) -> Column:
    col = F.col(c)
    if kind == "double":
        # Decimal text only: 'nan', 'Infinity' and hex forms are not numbers here.
        text = F.trim(col)
        return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                      text.try_cast("double"))
    if kind == "date":
        return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}\z"), col.try_cast("date"))
    if kind == "timestamp":
        return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    return col.try_cast(kind)


def coerce_types(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert text columns to numbers, dates or timestamps.

    Unparsable values become null. With ``strict`` the job fails instead, through an
    ANSI cast raised on the first bad value.
    """
    out = []
    for c in df.columns:
        if c not in types:
            out.append(F.col(c))
            continue
        parsed = _parse(c, types[c])
        if strict:
            parsed = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"bad value in {c}: "), F.col(c))))
        out.append(parsed.alias(c))
    return df.select(out)


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any null, with only nulls (``how='all'``), or a null in ``subset``."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (partial aggregation reduces repeats before the shuffle)."""
    return df.distinct()


def missing_id(c: Column) -> Column:
    """An identifier is missing when null, or empty, ``nan`` or ``None`` once trimmed."""
    t = F.trim(c)
    return c.isNull() | t.isin("", "nan", "None")


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column],
                 newest_text: str | None = None, also: Mapping[str, Column] | None = None) -> DataFrame:
    """Keep one row per key: the smallest by ``prefer`` (ascending), then the largest
    ``newest_text`` value, then the smallest row over all columns with nulls last.

    Implemented as one ``min`` over a struct per key rather than a window: the partial
    aggregate keeps one row per key inside every task before the shuffle, so a key that
    holds a third of the input never lands whole in a single task. ``also`` names aggregates
    over all rows of the key, which become columns.
    """
    rest = [c for c in df.columns]
    ordering: list[Column] = [p for p in prefer]
    if newest_text is not None:
        ordering.append(descending_text_key(F.col(newest_text)))
    fields = []
    for i, c in enumerate(ordering):
        fields.append(c.alias(f"_lf_o{i}"))
    for c in rest:
        fields.append(F.col(c).isNull().alias(f"_lf_n_{c}"))
        fields.append(F.col(c).alias(c))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_lf_best"),
                                 *[c.alias(name) for name, c in (also or {}).items()])
    return best.select([F.col(f"_lf_best.{c}").alias(c) for c in rest] + list(also or {}))


def impute_median(df: DataFrame, columns: Sequence[str],
                  approx_accuracy: int | None = None) -> DataFrame:
    """Fill nulls with the exact median of each column over all rows.

    All medians come from one scalar subquery, evaluated once and used as constants by the fill,
    so no row is paired with anything and nothing passes through the driver; no task holds all
    values of a column. With ``approx_accuracy`` a bounded quantile sketch gives approximate
    medians instead.
    """
    if approx_accuracy is not None:
        return fill_with(df, {c: df.agg(F.percentile_approx(F.col(c), 0.5, approx_accuracy).cast("double")).scalar() for c in columns})
    values = df.select([F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    found = exact_quantiles(values, "column_name", "value", [0.5])
    medians = found.agg(F.struct(*[F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0])).alias(c) for c in columns])).scalar()
    return fill_with(df, {c: medians[c] for c in columns})


def mode_value(df: DataFrame, column: str) -> Column:
    """Scalar: the commonest non-null value of ``column``, the smallest on ties."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_lf_n")))
    return counts.agg(F.min_by(F.col(column), F.struct(-F.col("_lf_n"), F.col(column)))).scalar()


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the commonest non-null value of each column, smallest on ties."""
    return fill_with(df, {c: mode_value(df, c) for c in columns})


def fill_with(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Replace nulls of the named columns with the given expressions."""
    return df.select([F.coalesce(F.col(c), values[c]).alias(c) if c in values else F.col(c)
                      for c in df.columns])


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with literals, such as ``Unknown`` for a missing item."""
    return df.na.fill(dict(values))
