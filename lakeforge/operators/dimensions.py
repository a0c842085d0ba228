"""Dimensional modelling: surrogate keys, key resolution and date dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.ranking import with_global_position


def build_dimension(df: DataFrame, natural_key: Sequence[str], id_col: str,
                    rename: dict[str, str] | None = None, materialize: bool = True) -> DataFrame:
    """Distinct natural keys, each with a dense surrogate id from 1 in ascending key
    order (nulls last), so ids are reproducible for the same input. Pass
    ``materialize=False`` when ``df`` is already stored (a written or checkpointed
    table)."""
    distinct = df.select(*natural_key).distinct()
    dim = with_global_position(distinct, list(natural_key), id_col, start=1,
                               materialize=materialize)
    for old, new in (rename or {}).items():
        dim = dim.withColumnRenamed(old, new)
    return dim


def resolve_keys(rows: DataFrame, dim: DataFrame, pairs: dict[str, str], id_col: str) -> DataFrame:
    """Swap natural keys for a surrogate id by an inner equi-join (SQL equality, so a
    null key matches nothing). ``pairs`` maps row columns to dimension columns.

    No broadcast hint: adaptive execution switches to a broadcast join once the
    dimension's real size is known to be small, and keeps a shuffle join otherwise.
    """
    d = dim.select(id_col, *[F.col(v).alias(f"_lf_d_{k}") for k, v in pairs.items()])
    cond = None
    for k in pairs:
        c = rows[k] == d[f"_lf_d_{k}"]
        cond = c if cond is None else cond & c
    return rows.join(d, cond, "inner").drop(*[f"_lf_d_{k}" for k in pairs])


def date_parts(df: DataFrame, date_col: str, key: str = "date_key") -> DataFrame:
    return df.select(F.col(date_col).alias(key),
                     F.dayofmonth(date_col).alias("day"),
                     F.month(date_col).alias("month"),
                     F.year(date_col).alias("year"))


def date_dim_observed(df: DataFrame, ts_col: str | Column) -> DataFrame:
    """``date_key, day, month, year`` for each distinct non-null date in the data."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    dates = df.select(c.alias("_lf_d")).where(F.col("_lf_d").isNotNull()).distinct()
    return date_parts(dates, "_lf_d")


def date_dim_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """The same columns for every day of an inclusive range."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("_lf_d"))
    return date_parts(days, "_lf_d")
