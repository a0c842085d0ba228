"""Profiling: column summaries, frequencies, numeric descriptions and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.quantiles import exact_quantiles


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: declared type, null count and non-null count, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_lf_rows")]
    aggs += [F.count(F.col(f"`{c}`")).alias(f"_lf_nn{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 (F.col("_lf_rows") - F.col(f"_lf_nn{i}")).alias("null_count"),
                 F.col(f"_lf_nn{i}").alias("non_null_count"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, largest first, then by value."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("value").asc()))


QUARTILES = [0.25, 0.5, 0.75]
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_numeric(df: DataFrame, columns: Sequence[str],
                     approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per
    numeric column; nulls and NaN are ignored.

    The columns are unpivoted to (column_name, value) so one grouped aggregate describes
    them all. Exact quartiles take a second pass over the values (see ``exact_quantiles``); with
    ``approx_accuracy`` a bounded sketch is used instead (rank error about 1/accuracy).
    """
    long = (df.select([F.col(c).cast("double").alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        *([] if approx_accuracy is None else [F.percentile_approx("value", QUARTILES, approx_accuracy).alias("_lf_q")]),
        F.max("value").alias("max"))
    if approx_accuracy is None:
        stats = stats.join(exact_quantiles(long, "column_name", "value", QUARTILES).withColumnRenamed("quantiles", "_lf_q"), "column_name")
    names = df.sparkSession.range(len(columns)).select(
        F.element_at(F.array(*[F.lit(c) for c in columns]), (F.col("id") + 1).cast("int"))
        .alias("column_name"))
    return (names.join(stats, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min",
                    F.col("_lf_q")[0].alias("p25"), F.col("_lf_q")[1].alias("p50"),
                    F.col("_lf_q")[2].alias("p75"), "max"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table plus a total row whose ``table_name`` is null."""
    per_table = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        per_table = one if per_table is None else per_table.unionByName(one)
    return (per_table.rollup("table_name").agg(F.sum("rows").cast("long").alias("rows")))
