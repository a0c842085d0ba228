"""Order warehouse: marketplace extracts to dimensions, calendars and sales facts."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.cleaning import dedup_rows, drop_nulls
from lakeforge.operators.dimensions import date_dim_observed, date_dim_range
from lakeforge.operators.joins import join_chain, join_left, keep_referenced, lookup_with_default
from lakeforge.operators.profiling import describe_numeric, row_counts
from lakeforge.operators.quantiles import exact_quantiles
from lakeforge.session import ensure_checkpoint_dir, scratch_path, use_utc
from lakeforge.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_TABLES = ["shop_orders", "shop_order_items", "shop_customers", "shop_products",
                 "shop_sellers"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Calendar written by the wide warehouse: every day of 2016 through 2018.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"


def parse_ts(c: str) -> F.Column:
    return F.try_to_timestamp(F.col(c), F.lit(TIMESTAMP_FORMAT))


def purchase_date(orders: DataFrame) -> F.Column:
    return F.to_date(parse_ts("order_purchase_timestamp"))


def items_left_join(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every item with its order's fields, or nulls when no order has its id."""
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    return join_left(items.select("order_id", "order_item_id", "product_id", "price"), o,
                     "order_id")


def sales_join_chain(items: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items joined to orders, customers, products and sellers by inner equi-joins."""
    wide = join_chain(items.select("order_id", "order_item_id", "product_id", "seller_id",
                                   "price"),
                      [(orders.select("order_id", "customer_id", "order_purchase_timestamp"),
                        "order_id"),
                       (customers.select("customer_id", "customer_city", "customer_state"),
                        "customer_id"),
                       (products.select("product_id", "product_category_name"), "product_id"),
                       (sellers.select("seller_id", "seller_city", "seller_state"),
                        "seller_id")])
    return wide.select("order_id", "order_item_id", "price", "customer_city", "customer_state",
                       "product_category_name", "seller_city", "seller_state",
                       "order_purchase_timestamp")


def order_fact(items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame,
               dates: DataFrame) -> DataFrame:
    """Six-column sales fact with no orphans: items left-joined to orders, kept only when
    product, seller and purchase date all exist in their dimensions."""
    o = orders.select("order_id", purchase_date(orders).alias("date_key"))
    rows = join_left(items, o, "order_id")
    kept = keep_referenced(rows, [(products, "product_id", "product_id"),
                                  (sellers, "seller_id", "seller_id"),
                                  (dates, "date_key", "date_key")])
    return kept.select("order_id", "order_item_id", "product_id", "seller_id", "date_key",
                       "price")


def write_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as Parquet under ``root`` (replacing old versions) and return the
    row count of each written table."""
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def order_warehouse(spark: SparkSession, src: dict[str, DataFrame], root: str) -> DataFrame:
    """Deduplicated customer, product and seller dimensions, observed purchase dates and
    the sales fact, written under ``root``; returns the fact as written."""
    dims = {"dim_customer": dedup_rows(src["shop_customers"]),
            "dim_product": dedup_rows(src["shop_products"]),
            "dim_seller": dedup_rows(src["shop_sellers"]),
            "dim_date": date_dim_observed(src["shop_orders"], purchase_date(src["shop_orders"]))}
    counts = write_tables(dims, root)
    d = {k: spark.read.parquet(f"{root.rstrip('/')}/{k}") for k in dims}
    fact = order_fact(src["shop_order_items"], src["shop_orders"], d["dim_product"],
                      d["dim_seller"], d["dim_date"])
    counts = counts.unionByName(write_tables({"fact_sales": fact}, root))
    for row in counts.collect():
        log.info("warehouse table %s: %s rows", row.table_name, row.rows)
    return spark.read.parquet(f"{root.rstrip('/')}/fact_sales")


def order_warehouse_wide(spark: SparkSession, src: dict[str, DataFrame], root: str,
                         multiplier: str = "order_item_id") -> DataFrame:
    """Drop incomplete orders, items and customers; write narrow dimensions and a
    full calendar (replacing, never appending); return the wide fact, which keeps every
    remaining item with its order's fields or nulls. ``total_amount`` is price times the
    ``multiplier`` column, the item's position within its order by default."""
    orders = drop_nulls(src["shop_orders"])
    items = drop_nulls(src["shop_order_items"])
    customers = drop_nulls(src["shop_customers"])
    dims = {
        "dim_customer": customers.select("customer_id", "customer_city", "customer_state"),
        "dim_product": src["shop_products"].select("product_id", "product_category_name"),
        "dim_seller": src["shop_sellers"].select("seller_id", "seller_city", "seller_state"),
        "dim_date": date_dim_range(spark, CALENDAR_START, CALENDAR_END),
    }
    write_tables(dims, root)
    o = orders.select("order_id", "customer_id",
                      parse_ts("order_purchase_timestamp").alias("purchase_ts"),
                      parse_ts("order_delivered_customer_date").alias("delivered_ts"))
    wide = join_left(items, o, "order_id")
    return wide.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                       (F.col("price") * F.col(multiplier)).alias("total_amount"),
                       "customer_id", "purchase_ts", "delivered_ts")


def incremental_pull(source: DataFrame, ts_col: str, state_path: str, target_path: str,
                     initial_mark: str) -> DataFrame:
    """Fetch rows whose timestamp text is above the stored high-water mark, write them
    to the target, and only then store the new maximum.

    Each pull writes its own folder under the target, named after the mark it started
    from, replacing that folder if it exists. A stop between the write and the mark
    update makes the restart pull from the same mark into the same folder, so no row is
    stored twice. Marks are added to a Parquet folder, and the largest counts. For a JDBC source the
    comparison reaches the database as a pushed-down filter.
    """
    spark = source.sparkSession
    mark = stored_mark(spark, state_path) or initial_mark
    ts = F.try_to_timestamp(F.col(ts_col), F.lit(TIMESTAMP_FORMAT))
    fresh = source.where(ts > F.lit(mark).cast("timestamp"))
    folder = f"{target_path.rstrip('/')}/pulled_after={mark.replace(' ', 'T').replace(':', '-')}"
    fresh.write.mode("overwrite").parquet(folder)
    batch = spark.read.parquet(folder)
    new_mark = batch.agg(F.date_format(F.max(ts), TIMESTAMP_FORMAT).alias("mark"))
    if new_mark.first()["mark"] is not None:
        new_mark.write.mode("append").parquet(state_path)  # a stop here leaves the old mark
    return fresh


def stored_mark(spark: SparkSession, state_path: str) -> str | None:
    """The stored high-water mark as ``yyyy-MM-dd HH:mm:ss`` text, or None before the
    first successful pull."""
    try:
        return spark.read.schema("mark string").parquet(state_path).agg(F.max("mark")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def sales_rollup(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                 sellers: DataFrame) -> DataFrame:
    """Items, orders, revenue and freight per month, category and customer state, with subtotals.

    ``level`` says which columns a row stands for: ``total``, ``month``, ``category`` (per month) or
    ``state`` (per month and category); finer columns are null. Items without their order, customer,
    product or seller are left out; a repeated product row counts once.
    """
    sold = join_chain(items.select("order_id", "product_id", "seller_id", "price", "freight_value"),
                      [(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id"),
                       (customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"),
                       (products.groupBy("product_id").agg(F.max("product_category_name").alias("category")), "product_id"),
                       (sellers.select("seller_id"), "seller_id")])
    # One row per order and category first: the grouping sets copy their input once per level.
    per_order = (sold.groupBy(F.date_format(parse_ts("order_purchase_timestamp"), "yyyy-MM").alias("month"), "category", "state", "order_id")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")))
    level = F.element_at(F.array(*map(F.lit, ("state", "category", "month", "total"))), F.bit_count(F.grouping_id()).cast("int") + 1)
    return (per_order.rollup("month", "category", "state")
            .agg(level.alias("level"), F.sum("items").alias("items"), F.countDistinct("order_id").alias("orders"),
                 F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
            .select("level", "month", "category", "state", "items", "orders", "revenue", "freight"))


def buyer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many buyers of each first-order month order again in later months.

    A buyer is a ``customer_unique_id`` with all its customer ids. Orders without a known customer or
    a readable purchase time are left out. ``retention`` is the share of the cohort that ordered.
    """
    bought = (orders.select("customer_id", F.trunc(purchase_date(orders), "month").alias("month")).where("month is not null")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    # At most one row per buyer and month, also for a buyer with very many orders.
    months = bought.groupBy("customer_unique_id", "month").agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = (months.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).withColumn("retention", F.col("buyers") / F.col("cohort_size"))


def delivery_times(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Days from purchase to delivery per seller state and customer state, and parcels later than promised.

    All items of one order from one seller are one parcel. Orders without a readable purchase or
    delivery time are left out, as are items without an order, customer or seller. A parcel is late
    if it arrives on a day after the promised one.
    """
    bought, delivered, promised = (parse_ts(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    done = orders.select("order_id", "customer_id", ((F.unix_micros(delivered) - F.unix_micros(bought)) / 86_400e6).alias("days"),
                         F.coalesce(F.to_date(delivered) > F.to_date(promised), F.lit(False)).alias("is_late")).where("days is not null")
    ensure_checkpoint_dir(items.sparkSession)
    # Stored, as the percentiles read the parcels twice more.
    parcels = (items.select("order_id", "seller_id").distinct()
               .join(done, "order_id").join(customers.select("customer_id", "customer_state"), "customer_id")
               .join(sellers.select("seller_id", "seller_state"), "seller_id")
               .select(F.struct("seller_state", "customer_state").alias("route"), "days", "is_late").checkpoint(eager=True))
    late = F.count_if("is_late")
    times = parcels.groupBy("route").agg(F.count(F.lit(1)).alias("parcels"), F.avg("days").alias("avg_days"),
                                         late.alias("late"), (late / F.count(F.lit(1))).alias("late_share"))
    p90 = exact_quantiles(parcels, "route", "days", [0.9]).withColumnRenamed("route", "of_route")
    return (times.join(p90, F.col("route").eqNullSafe(F.col("of_route")))
            .select("route.*", "parcels", "avg_days", F.col("quantiles")[0].alias("p90_days"), "late", "late_share"))


# Jobs over a data root holding the shop_* tables.

def _src(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {t: read_table(spark, root, t) for t in SOURCE_TABLES}


def items_left_join_job(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return items_left_join(s["shop_order_items"], s["shop_orders"])


def sales_join_chain_job(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return sales_join_chain(s["shop_order_items"], s["shop_orders"], s["shop_customers"],
                            s["shop_products"], s["shop_sellers"])


def row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(_src(spark, root))


def date_dim_observed_job(spark: SparkSession, root: str) -> DataFrame:
    orders = _src(spark, root)["shop_orders"]
    return date_dim_observed(orders, purchase_date(orders))


def order_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return order_warehouse(spark, _src(spark, root), scratch_path(spark, "warehouse"))


def order_warehouse_wide_job(spark: SparkSession, root: str) -> DataFrame:
    return order_warehouse_wide(spark, _src(spark, root), scratch_path(spark, "warehouse_wide"))


def seller_dim_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    items = s["shop_order_items"].select("order_id", "order_item_id", "seller_id")
    return lookup_with_default(items, s["shop_sellers"], "seller_id",
                               ["seller_city", "seller_state"], "unknown")


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(_src(spark, root)["shop_order_items"],
                            ["order_item_id", "price", "freight_value"])


def profile_dataset(df: DataFrame, predicate: str, columns: list[str]) -> DataFrame:
    """Drop all-null rows, drop exact repeats, keep rows passing ``predicate``, then
    describe the numeric columns."""
    kept = dedup_rows(drop_nulls(df, how="all")).where(predicate)
    return describe_numeric(kept, columns)


def profile_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_dataset(_src(spark, root)["shop_products"], "product_photos_qty > 3",
                           ["product_name_length", "product_photos_qty", "product_weight_g"])


def incremental_order_pull_job(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "order_pull")
    orders = _src(spark, root)["shop_orders"].select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    return incremental_pull(orders, "order_purchase_timestamp", f"{base}/mark",
                            f"{base}/orders", "2018-06-30 23:59:59")


def sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    names = ("shop_order_items", "shop_orders", "shop_customers", "shop_products", "shop_sellers")
    return sales_rollup(*[read_table(spark, root, name) for name in names])


def buyer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return buyer_cohorts(read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_customers"))


def delivery_times_job(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return delivery_times(s["shop_order_items"], s["shop_orders"], s["shop_customers"], s["shop_sellers"])
