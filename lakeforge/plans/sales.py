"""Cafe sales cleaning: sentinels to null, typed columns, imputation, totals and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import season
from lakeforge.operators.cleaning import (coerce_types, impute_constant, impute_median,
                                          impute_mode, sentinels_to_null)
from lakeforge.operators.profiling import profile_columns
from lakeforge.session import scratch_path, use_utc
from lakeforge.sources.tables import CSV_NULL, read_table

SALES_TYPES = {"quantity": "double", "price_per_unit": "double", "total_spent": "double",
               "transaction_date": "date"}

CLEAN_COLUMNS = ["transaction_id", "item", "quantity", "price_per_unit", "total_spent",
                 "payment_method", "location", "transaction_date", "season"]

CLEAN_SCHEMA = ("transaction_id string, item string, quantity double, price_per_unit double, "
                "total_spent double, payment_method string, location string, "
                "transaction_date date, season string")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Sentinels to null, types, medians for quantity and price, total recomputed as
    quantity times price, modes for payment method and location, ``Unknown`` item,
    season, then rows without a date dropped. Statistics are taken once over every
    input row (undated and repeated rows included); repeats stay."""
    typed = coerce_types(sentinels_to_null(raw), SALES_TYPES)
    filled = impute_median(typed, ["quantity", "price_per_unit"])
    filled = filled.withColumn("total_spent", F.col("quantity") * F.col("price_per_unit"))
    filled = impute_mode(filled, ["payment_method", "location"])
    filled = impute_constant(filled, {"item": "Unknown"})
    dated = filled.withColumn("season", season("transaction_date"))
    return dated.where(F.col("transaction_date").isNotNull()).select(CLEAN_COLUMNS)


def write_clean_sales(clean: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table as CSV with a header (replacing an older copy) and return
    it read back with its declared schema."""
    (clean.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return (clean.sparkSession.read.schema(CLEAN_SCHEMA).option("header", True)
            .option("escape", '"').option("multiLine", True).option("nullValue", CSV_NULL)
            .csv(path))


def sales_by_season(clean: DataFrame) -> DataFrame:
    """Transactions, units and revenue per season and item."""
    return clean.groupBy("season", "item").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum("total_spent").alias("revenue"))


# Jobs over a data root holding sales_raw.

def _raw(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "sales_raw")


def sentinels_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    return sentinels_to_null(_raw(spark, root))


def coerce_types_job(spark: SparkSession, root: str) -> DataFrame:
    return coerce_types(_raw(spark, root), SALES_TYPES)


def impute_median_job(spark: SparkSession, root: str) -> DataFrame:
    typed = coerce_types(sentinels_to_null(_raw(spark, root)), SALES_TYPES)
    return impute_median(typed, ["quantity", "price_per_unit"]).select(
        "transaction_id", "quantity", "price_per_unit")


def impute_mode_job(spark: SparkSession, root: str) -> DataFrame:
    filled = impute_mode(sentinels_to_null(_raw(spark, root)), ["payment_method", "location"])
    return impute_constant(filled, {"item": "Unknown"}).select(
        "transaction_id", "item", "payment_method", "location")


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return write_clean_sales(clean_sales(_raw(spark, root)), scratch_path(spark, "clean_sales"))


def sales_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_season(clean_sales(_raw(spark, root)))


def profile_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(_raw(spark, root))
