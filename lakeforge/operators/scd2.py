"""Type-2 slowly changing dimensions: change detection, closing and merging versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _changed(tracked: Sequence[str], old: str = "h", new: str = "s") -> Column:
    """True when any tracked column differs, null-safe (null to value is a change)."""
    cond = None
    for c in tracked:
        diff = ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
        cond = diff if cond is None else cond | diff
    return cond


def detect_changes(current: DataFrame, staged: DataFrame, key: str,
                   tracked: Sequence[str]) -> DataFrame:
    """Matched (current, staged) pairs on ``key`` where any tracked column differs.
    Returns both sides under the aliases ``h`` and ``s``."""
    h, s = current.alias("h"), staged.alias("s")
    return h.join(s, F.col(f"h.{key}") == F.col(f"s.{key}"), "inner").where(_changed(tracked))


def split_staging(staged: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows usable for a merge (non-null key staged once) and the rejected rest,
    with a ``reason`` column (``null_key`` or ``repeated_key``).

    Null keys are set aside by a filter, so they never meet in one join partition; the
    per-key counts are pre-aggregated in every task before their shuffle.
    """
    keyed = staged.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_lf_n"))
    counted = keyed.join(counts, key)
    valid = counted.where(F.col("_lf_n") == 1).select(staged.columns)
    repeated = (counted.where(F.col("_lf_n") > 1).select(staged.columns)
                .withColumn("reason", F.lit("repeated_key")))
    nulls = staged.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    return valid, repeated.unionByName(nulls)


def scd2_close(current: DataFrame, staged_valid: DataFrame, key: str, tracked: Sequence[str],
               as_of: str) -> DataFrame:
    """Closed copies of current rows whose tracked values changed in staging."""
    changed = detect_changes(current, staged_valid, key, tracked)
    return changed.select([F.col(f"h.{c}").alias(c) for c in current.columns]).withColumns(
        {"end_date": F.lit(as_of).cast("date"), "is_current": F.lit(False)})


def scd2_merge(history: DataFrame, staged_valid: DataFrame, key: str, tracked: Sequence[str],
               as_of: str) -> DataFrame:
    """Merge a staged batch (unique, non-null keys) into a type-2 history.

    Closed rows stay. A current row whose key is not staged, or whose tracked values
    equal the staged ones, stays. A changed current row is closed at ``as_of`` and a new
    current version with all staged values starts at ``as_of``; a staged key without
    history gets a current row from ``as_of``. One full outer join pairs current rows
    with staging, and each pair yields one or two rows through ``inline``.
    """
    cols = history.columns
    data_cols = [c for c in cols if c not in ("start_date", "end_date", "is_current")]
    as_of_d = F.lit(as_of).cast("date")
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).alias("h")
    s = staged_valid.alias("s")
    pairs = current.join(s, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    has_h, has_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = has_h & has_s & _changed(tracked)

    def version(side: str, start: Column, end: Column, current_flag: Column) -> Column:
        fields = [F.col(f"{side}.{c}").alias(c) for c in data_cols]
        return F.struct(*fields, start.alias("start_date"), end.alias("end_date"),
                        current_flag.alias("is_current"))

    keep_old = version("h", F.col("h.start_date"), F.col("h.end_date"), F.col("h.is_current"))
    close_old = version("h", F.col("h.start_date"), as_of_d, F.lit(False))
    new_version = version("s", as_of_d, F.lit(None).cast("date"), F.lit(True))
    out = (F.when(changed, F.array(close_old, new_version))
           .when(has_h, F.array(keep_old))
           .otherwise(F.array(new_version)))
    merged = pairs.select(F.inline(out)).select(cols)
    return closed.select(cols).unionByName(merged)


def current_violations(history: DataFrame, key: str) -> DataFrame:
    """Keys that do not have exactly one current row."""
    return (history.groupBy(key).agg(F.count_if(F.col("is_current")).alias("current_rows"))
            .where(F.col("current_rows") != 1))
