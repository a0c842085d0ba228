"""Keyed JSON messages on a topic: publishing, consuming and the CSV relay.

``publish_to_topic`` writes to a broker through the Kafka sink with full
acknowledgement. ``publish_to_folder`` writes the same (key, value, timestamp) rows as
Parquet files, a topic stand-in that another stream can consume with the file source
when no broker is at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.plans.landing import CSV_ORDERS, csv_fields, line_routes
from lakeforge.session import scratch_path, use_utc
from lakeforge.sources.landing import in_folder, lines_of
from lakeforge.streaming.calls import _trigger
from lakeforge.streaming.sources import stream_parquet_table, stream_table

TOPIC_COLUMNS = ["key", "value", "timestamp"]


def to_messages(df: DataFrame, key: Column, value: Column | None = None) -> DataFrame:
    """Rows as keyed messages: ``key`` as UTF-8 bytes and the value as JSON bytes of all
    columns (null fields written as null)."""
    body = value if value is not None else F.to_json(F.struct("*"),
                                                     {"ignoreNullFields": "false"})
    return df.select(key.cast("string").cast("binary").alias("key"),
                     body.cast("binary").alias("value"),
                     F.current_timestamp().alias("timestamp"))


def publish_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    """Publish keyed messages to a broker topic; every write waits for all replicas."""
    writer = (messages.select("key", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("kafka.acks", "all").option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def publish_to_folder(messages: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Publish keyed messages as Parquet files in ``path`` (exactly once per batch)."""
    writer = (messages.select(TOPIC_COLUMNS).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def consume_folder(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Messages published with ``publish_to_folder``, as a stream."""
    return stream_parquet_table(spark, path, "*.parquet", max_files_per_trigger)


def relay_messages(files: DataFrame) -> DataFrame:
    """CSV transaction lines as keyed JSON messages: each file is split into header
    chunks, every data line is routed and stamped with its file, chunk and processing
    time, and converted to a JSON record of its header's fields."""
    lines = lines_of(files.where(in_folder(CSV_ORDERS)), with_header=True)
    stamped = (lines.withColumn("chunk_no",
                                (F.floor((F.col("line_no") - 1) / 100) + 1).cast("int"))
               .withColumn("routes", line_routes(F.col("line"))))
    f = csv_fields(stamped)
    values = F.transform(F.col("_lf_h"), lambda _, i: F.get(F.col("_lf_f"), i))
    record = F.map_from_arrays(F.col("_lf_h"), values)
    body = F.to_json(F.struct(record.alias("record"), F.col("source_file"),
                              F.col("line_no"), F.col("chunk_no"), F.col("routes"),
                              F.date_format(F.current_timestamp(),
                                            "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingested_at")))
    return to_messages(f, F.concat_ws(":", "source_file", F.col("line_no").cast("string")),
                       body)


def land_by_processing_date(messages: DataFrame, path: str, checkpoint: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Consumed messages landed as JSON under zero-padded ``year=/month=/day=`` folders of
    the processing date."""
    now = F.current_timestamp()
    rows = messages.select(F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"),
                           F.date_format(now, "yyyy").alias("year"),
                           F.date_format(now, "MM").alias("month"),
                           F.date_format(now, "dd").alias("day"))
    writer = (rows.writeStream.format("json").partitionBy("year", "month", "day")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# Jobs over a data root holding captured files as the table landing_files.

def _files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, root, "landing_files")


def stream_from_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """Consume the captured call topic from its earliest message, one file per batch,
    into a checkpointed Parquet sink, and return what was consumed."""
    base = scratch_path(spark, "consumed")
    messages = stream_table(spark, root, "call_messages", max_files_per_trigger=1)
    (messages.writeStream.format("parquet").option("path", f"{base}/out")
     .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.parquet(f"{base}/out")


def stream_to_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """JSON drop records published as keyed messages (key: file and index)."""
    from lakeforge.plans.landing import JSON_DROPS, parse_json_drops
    base = scratch_path(spark, "topic")
    records = parse_json_drops(_files(spark, root).where(in_folder(JSON_DROPS)))
    key = F.concat_ws(":", "source_file", F.col("record_index").cast("string"))
    messages = to_messages(records.drop("modification_time"), key)
    publish_to_folder(messages, f"{base}/topic", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/topic").select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def relay_csv_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Two linked streams: CSV files to topic messages, then topic to dated JSON."""
    base = scratch_path(spark, "relay")
    publish_to_folder(relay_messages(_files(spark, root)), f"{base}/topic",
                      f"{base}/_checkpoints/publish").awaitTermination()
    land_by_processing_date(consume_folder(spark, f"{base}/topic"), f"{base}/landed",
                            f"{base}/_checkpoints/land").awaitTermination()
    return spark.read.schema("key string, value string, year string, month string, "
                             "day string").json(f"{base}/landed")
