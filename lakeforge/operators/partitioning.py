"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A small file with few row groups becomes few tasks, so heavy per-row work (regular
    expressions over long texts) would run on a handful of cores. Large inputs already
    have many splits and pass through untouched, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
