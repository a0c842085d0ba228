"""Data-quality checks computed in one aggregate pass and reported as rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside(c: str, lo: float, hi: float) -> Column:
    """True when a coordinate is null, NaN or outside [lo, hi] (edges are inside)."""
    col = F.col(c)
    return col.isNull() | F.isnan(col) | ~col.between(lo, hi)


def quality_report(df: DataFrame, required: Sequence[str],
                   bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Three checks over a fact table, one row each:

    * ``not_empty`` (critical): row count, passes above 0
    * ``required`` (critical): rows with a null in any required column, passes at 0
    * ``bounds`` (warning): rows with a coordinate outside its range; never fails

    ``overall_pass`` is true when every critical check passes. All counts come from one
    scan; the rows are built with ``inline`` so nothing is collected.
    """
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    out_of_bounds = None
    for c, (lo, hi) in bounds.items():
        cond = outside(c, lo, hi)
        out_of_bounds = cond if out_of_bounds is None else out_of_bounds | cond
    counts = df.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(any_null).alias("n_null"),
                    F.count_if(out_of_bounds).alias("n_out"))
    def check(name: str, severity: str, bad: Column, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), F.lit(severity).alias("severity"),
                        bad.cast("long").alias("bad_rows"), passed.alias("passed"))

    rows = F.array(check("not_empty", "critical", F.col("n"), F.col("n") > 0),
                   check("required", "critical", F.col("n_null"), F.col("n_null") == 0),
                   check("bounds", "warning", F.col("n_out"), F.lit(True)))
    overall = (F.col("n") > 0) & (F.col("n_null") == 0)
    return (counts.select(F.inline(rows), overall.alias("overall_pass"))
            .select("check", "severity", F.col("bad_rows").cast("long"), "passed",
                    "overall_pass"))


def failed_critical(report: DataFrame) -> DataFrame:
    """Rows of critical checks that failed."""
    return report.where((F.col("severity") == "critical") & ~F.col("passed"))
