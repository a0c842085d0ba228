"""Global positions, top-k and leading values per group, without single-task steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import ensure_checkpoint_dir


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str,
                         start: int = 1, partitions: int | None = None,
                         materialize: bool = True) -> DataFrame:
    """Add ``name``: the position of each row (from ``start``) in a total ``order``.

    Rows are range partitioned on the order, pinned with a reliable checkpoint (so the
    sampled boundaries cannot change if a task is retried or the plan re-runs), numbered
    inside each partition, and shifted by the row counts of the preceding partitions (one
    row per partition). ``order`` must be total for positions to be reproducible. The
    sampling reads the input a second time: it is stored first, unless ``materialize`` is
    false because it is a stored table already.
    """
    cols = _sort_cols(order)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if materialize:
        df = df.checkpoint(eager=True)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols)
              .withColumn("_lf_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_lf_part").agg(F.count(F.lit(1)).alias("_lf_n"))
    offsets = counts.select(
        "_lf_part",
        F.coalesce(F.sum("_lf_n").over(
            Window.orderBy("_lf_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_lf_offset"))
    local = F.row_number().over(Window.partitionBy("_lf_part").orderBy(*cols))
    numbered = ranged.withColumn("_lf_local", local)
    # One offset row per partition: a size bound that holds at any data volume.
    out = numbered.join(F.broadcast(offsets), "_lf_part")
    return (out.withColumn(name, (F.col("_lf_offset") + F.col("_lf_local") - 1 + start)
                           .cast("long"))
            .drop("_lf_part", "_lf_offset", "_lf_local"))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    ``orderBy().limit(k)`` plans as a take-ordered step: every task keeps its own best k
    rows and only those are merged, so the work stays distributed.
    """
    cols = _sort_cols(order)
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a per-group limit before the
    window so only ``k`` rows per group and task reach the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*_sort_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= k))


def leading_label(counts: DataFrame, group: Sequence[str], label: str, count: str,
                  total_name: str, top_name: str, top_count_name: str) -> DataFrame:
    """Per group: the summed count, the label with the largest count (ties to the
    smallest label, a null label after any other) and that label's count.

    One aggregate with partial aggregation: a hot group is reduced inside every task
    before the shuffle.
    """
    pick = F.min_by(F.col(label), F.struct(-F.col(count), F.col(label).isNull(), F.col(label)))
    return counts.groupBy(*group).agg(
        F.sum(count).cast("long").alias(total_name),
        pick.alias(top_name),
        F.max(count).cast("long").alias(top_count_name))
