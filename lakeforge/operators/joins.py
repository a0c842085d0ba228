"""Join building blocks. None of them hints a broadcast: adaptive execution turns a join
into a broadcast join once a side's measured size is below the threshold and splits
skewed partitions otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_chain(base: DataFrame, links: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner equi-joins of ``base`` with each (table, key) in turn; null keys match nothing."""
    out = base
    for table, key in links:
        out = out.join(table, key, "inner")
    return out


def join_left(left: DataFrame, right: DataFrame, on: str, null_safe: bool = False) -> DataFrame:
    """Keep every left row, with the right row's fields or nulls."""
    if not null_safe:
        return left.join(right, on, "left")
    r = right.withColumnRenamed(on, "_lf_key")
    return left.join(r, left[on].eqNullSafe(r["_lf_key"]), "left").drop("_lf_key")


def keep_referenced(fact: DataFrame, refs: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Keep fact rows whose key exists in each reference table: one semi join per
    (table, fact column, table column), which never duplicates fact rows."""
    out = fact
    for table, fact_col, ref_col in refs:
        keys = table.select(F.col(ref_col).alias("_lf_ref"))
        out = out.join(keys, out[fact_col] == keys["_lf_ref"], "left_semi")
    return out


def lookup_with_default(df: DataFrame, table: DataFrame, on: str, columns: Sequence[str],
                        default) -> DataFrame:
    """Left join a lookup table; when no row matches, every looked-up column takes
    ``default`` (a matched row's own nulls stay null)."""
    t = table.select(on, *columns, F.lit(True).alias("_lf_hit"))
    joined = df.join(t, on, "left")
    looked_up = [F.when(F.col("_lf_hit").isNull(), F.lit(default)).otherwise(F.col(c)).alias(c)
                 for c in columns]
    return joined.select(*[F.col(c) for c in df.columns], *looked_up)
