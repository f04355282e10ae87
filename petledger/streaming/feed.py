"""The raw feed as a stream: typed ingest, running monthly totals and a live top 10.

Export files land in a folder; Spark's file source picks them up in
modification-time order, optionally a few files per micro-batch. Progress and
aggregation state live in a checkpoint folder, so a stopped query restarts
where it left off: the typed table's file sink commits each batch exactly
once, and the aggregates keep their state across restarts. No watermark is
set, so a line dated long before its file landed still counts in its own
month; state grows with the number of months and products, not with lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petledger import schema
from petledger.operators.metrics import top_k
from petledger.plans.quality import late_lines
from petledger.plans.typing import type_lines
from petledger.session import scratch_path
from petledger.sources.raw import raw_lines
from petledger.sources.store import VersionedStore, warehouse

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in schema.EXPORT_COLUMNS]
    + [
        T.StructField(schema.SOURCE_FILE, T.StringType()),
        T.StructField(schema.FILE_MODIFIED_AT, T.TimestampType()),
    ]
)


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines of the parquet files under ``path`` (a folder, searched recursively, or a glob), as a stream."""
    reader = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return raw_lines(reader.parquet(path))


def typed_stream(stream: DataFrame) -> DataFrame:
    """Every streamed line typed by the load's rules, with its file and landing time."""
    return type_lines(stream, keep=(schema.SOURCE_FILE, schema.FILE_MODIFIED_AT))


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append typed lines to the parquet table at ``table_path``, exactly once per line."""
    writer = (
        typed_stream(stream).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


#: What a late line is reported with, beside its file and landing time.
LATE_COLUMNS = [
    "id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity", "sale_total_price",
]


def start_late_lines(
    stream: DataFrame, table_path: str, checkpoint: str, days: int = 30, once: bool = True
) -> StreamingQuery:
    """Append streamed lines that landed more than ``days`` days after their sale date.

    The same rule as the batch audit, applied line by line with no state; a
    stream cannot number lines globally, so rows carry their file instead of
    a line number.
    """
    writer = (
        late_lines(typed_stream(stream), days, LATE_COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_totals(stream: DataFrame) -> DataFrame:
    """Running lines, quantity and revenue per sale month over the typed stream."""
    typed = typed_stream(stream).filter(F.col("sale_date").isNotNull())
    return (
        typed.groupBy(F.date_format("sale_date", "yyyy-MM").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sale_quantity").cast("bigint").alias("total_quantity"),
            F.sum("sale_total_price").cast("decimal(22,2)").alias("total_revenue"),
        )
    )


def product_totals(stream: DataFrame) -> DataFrame:
    """Running quantity and lines per product id over the typed stream."""
    typed = typed_stream(stream).filter(F.col("sale_product_id").isNotNull())
    return typed.groupBy(F.col("sale_product_id").alias("product_id")).agg(
        F.sum("sale_quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_products(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest quantity (nulls last, ties to the smaller id)."""
    ranked = top_k(totals, k, [F.col("total_quantity").desc_nulls_last(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "total_quantity", "lines")


def start_snapshots(
    aggregate: DataFrame, store: VersionedStore, name: str, checkpoint: str, shape=None, once: bool = True
) -> StreamingQuery:
    """Keep ``aggregate`` (a complete-mode result) published as table ``name`` after every batch.

    Each micro-batch publishes a whole new version, so a batch replayed after
    a failure republishes the same rows rather than adding to them.
    """

    def publish(batch: DataFrame, _batch_id: int) -> None:
        store.write(shape(batch) if shape else batch, name)

    writer = (
        aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _feed_glob(folder: str) -> str:
    return f"{folder.rstrip('/')}/sale_file_rows.parquet*"


def streaming_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's raw feed into a typed table; returns the table once caught up."""
    table = scratch_path(spark, "typed-stream")
    start_ingest(feed_stream(spark, _feed_glob(folder)), table, scratch_path(spark, "ingest-ckpt")).awaitTermination()
    cols = schema.ENTITY_ORDER + [schema.SOURCE_FILE, schema.FILE_MODIFIED_AT]
    return spark.read.parquet(table).select(*cols)


def streaming_late_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the folder's raw feed that landed over 30 days after their sale, once the stream has caught up."""
    table = scratch_path(spark, "late-stream")
    start_late_lines(feed_stream(spark, _feed_glob(folder)), table, scratch_path(spark, "late-ckpt")).awaitTermination()
    return spark.read.parquet(table)


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running monthly totals over the folder's raw feed, once the stream has caught up."""
    store = warehouse(spark).scoped(f"stream-{uuid.uuid4().hex}")
    start_snapshots(
        monthly_totals(feed_stream(spark, _feed_glob(folder))), store, "streaming_monthly_revenue",
        scratch_path(spark, "monthly-ckpt"),
    ).awaitTermination()
    return store.read("streaming_monthly_revenue")


def streaming_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 products by quantity over the folder's raw feed, once the stream has caught up."""
    store = warehouse(spark).scoped(f"stream-{uuid.uuid4().hex}")
    start_snapshots(
        product_totals(feed_stream(spark, _feed_glob(folder))), store, "streaming_top_products",
        scratch_path(spark, "top-ckpt"), shape=top_products,
    ).awaitTermination()
    return store.read("streaming_top_products")
