"""Exact quantiles of very large columns.

A bounded sketch brackets each wanted rank first. A second pass counts what lies below the bracket and
orders only the values inside it, about a thousandth of the column, so no task holds all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Half the width of a bracket, as a share of all rows, and the sketch's accuracy (its error is one part in so many).
MARGIN, ACCURACY = 5e-4, 10_000
#: Up to so many rows a bracket holds the whole column, as the sketch's error is below one rank there.
SMALL = 10_000


def exact_quantiles(values: DataFrame, group_col: str, value_col: str, probabilities: Sequence[float]) -> DataFrame:
    """``(group, quantiles)``: exact, linearly interpolated quantiles of each group's non-null doubles.

    Meant for few groups, such as the columns of a table: their brackets are broadcast. Gives what
    ``percentile`` gives. Groups without values have no row.
    """
    rows = values.select(F.col(group_col).alias("_lf_group"), F.col(value_col).alias("_lf_value")).where("_lf_value is not null")
    edges = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-MARGIN, MARGIN)]
    brackets = rows.groupBy(F.col("_lf_group").alias("_lf_of")).agg(F.count(F.lit(1)).alias("_lf_n"), F.percentile_approx("_lf_value", edges, ACCURACY).alias("_lf_edges"))

    def edge(i: int, side: int) -> F.Column:
        open_end = (probabilities[i] - MARGIN <= 0, probabilities[i] + MARGIN >= 1)[side]
        whole = F.lit(True) if open_end else F.col("_lf_n") <= SMALL
        return F.when(~whole, F.col("_lf_edges")[2 * i + side])  # null: no border

    # Per quantile: rows below the bracket count under a null value, rows above it not at all.
    places = [F.when((F.col("_lf_value") <= edge(i, 1)) | edge(i, 1).isNull(), F.struct(
                  F.lit(i).alias("_lf_i"), F.lit(p).cast("double").alias("_lf_p"),
                  F.when((F.col("_lf_value") >= edge(i, 0)) | edge(i, 0).isNull(), F.col("_lf_value")).alias("_lf_at")))
              for i, p in enumerate(probabilities)]
    counts = (rows.join(F.broadcast(brackets), F.col("_lf_group").eqNullSafe(F.col("_lf_of")))
              .select("_lf_group", "_lf_n", F.inline(F.array_compact(F.array(*places))))
              .groupBy("_lf_group", "_lf_n", "_lf_i", "_lf_p", "_lf_at").agg(F.count(F.lit(1)).alias("_lf_rows")))
    order = Window.partitionBy("_lf_group", "_lf_i").orderBy(F.asc_nulls_first("_lf_at"))
    position = F.col("_lf_p") * (F.col("_lf_n") - 1)
    low, high = F.floor(position), F.ceil(position)
    reached = counts.withColumn("_lf_upto", F.sum("_lf_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    found = (reached.groupBy("_lf_group", "_lf_i", position.alias("_lf_position"), low.alias("_lf_low"), high.alias("_lf_high"))
             .agg(F.max(F.when(F.col("_lf_at").isNull(), F.col("_lf_upto"))).alias("_lf_below"),
                  F.min(F.when(F.col("_lf_upto") > low, F.col("_lf_at"))).alias("_lf_a"),
                  F.min(F.when(F.col("_lf_upto") > high, F.col("_lf_at"))).alias("_lf_b")))
    missed = (F.coalesce("_lf_below", F.lit(0)) > F.col("_lf_low")) | F.col("_lf_b").isNull()
    value = (F.when(missed, F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
             .when(F.col("_lf_low") == F.col("_lf_high"), F.col("_lf_a"))
             .otherwise((F.col("_lf_high") - F.col("_lf_position")) * F.col("_lf_a")
                        + (F.col("_lf_position") - F.col("_lf_low")) * F.col("_lf_b")))
    return (found.select("_lf_group", F.struct("_lf_i", value.alias("v")).alias("_lf_q")).groupBy("_lf_group")
            .agg(F.transform(F.array_sort(F.collect_list("_lf_q")), lambda q: q["v"]).alias("quantiles"))
            .withColumnRenamed("_lf_group", group_col))
