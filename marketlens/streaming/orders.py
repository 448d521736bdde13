"""Streaming order ingest and streaming daily revenue.

Both sinks are replay-safe: every micro-batch writes its own
``batch_id=<n>`` folder with overwrite, so a batch re-run after a failure
replaces its own output instead of duplicating it, and the checkpoint
decides which batches are done. Upserts are resolved on read (the latest
row per key by batch, then position), which keeps each micro-batch's
write proportional to the batch, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions import parse_time
from marketlens.operators.etl import clean_orders, payments_by_order
from marketlens.session import materialize
from marketlens.sources import RAW_SCHEMAS

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)

def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw order rows as a stream, with the declared raw schema."""
    return (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def start_order_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Clean orders into ``table_dir``; rows with a null id or unparsable purchase time go to
    ``quarantine_dir`` with a reason. Restart from ``checkpoint`` continues without loss or duplicates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_seq", F.monotonically_increasing_id()).withColumn("_batch", F.lit(batch_id))
        tagged = tagged.persist()
        purchase = parse_time("order_purchase_timestamp")
        reason = (
            F.when(F.col("order_id").isNull(), "null_order_id")
            .when(purchase.isNull(), "unparsable_purchase_time")
        )
        checked = tagged.withColumn("_reason", reason)
        _write_batch(checked.where(F.col("_reason").isNotNull()).select(
            *RAW_SCHEMAS["shop_orders"].fieldNames(), F.col("_reason").alias("reason"), "_batch", "_seq"),
            quarantine_dir, batch_id)
        good = checked.where(F.col("_reason").isNull())
        _write_batch(clean_orders(good, ("_batch", "_seq")), table_dir, batch_id)
        tagged.unpersist()

    writer = order_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted order table: for each order id, its latest row (by batch, then position)."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_COLUMNS), F.struct("batch_id", "_seq")).alias("r"))
    return latest.select("r.*")


def quarantined_orders(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir)


def start_daily_revenue(
    spark: SparkSession, source_dir: str, payments: DataFrame, result_dir: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Maintain delivered GMV and orders per purchase day from the order stream.

    Payments are summarised per order and written once, before the stream starts
    (static side of a stream-static join). Order ids are unique in the order export, so every streamed row
    is one order. The aggregation keeps one state row per calendar day and
    no watermark: a row arriving however late still updates its day, and
    the state stays as small as the calendar.
    """
    pay = materialize(payments_by_order(payments).select("order_id", "total_payment_brl"), "payments")
    orders = order_stream(spark, source_dir, max_files_per_trigger).select(
        "order_id", F.lower(F.trim("order_status")).alias("order_status"),
        parse_time("order_purchase_timestamp").alias("ts"),
    ).where((F.col("order_status") == "delivered") & F.col("ts").isNotNull())
    joined = orders.join(pay, "order_id", "left")
    daily = joined.groupBy(F.to_date("ts").alias("purchase_date")).agg(
        F.coalesce(F.sum("total_payment_brl"), F.lit(0.0)).alias("gmv_brl"),
        F.count(F.lit(1)).alias("order_count"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result_dir, batch_id)

    writer = daily.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current per-day figures: the latest update of each day."""
    log = spark.read.parquet(result_dir)
    return log.groupBy("purchase_date").agg(
        F.max_by(F.struct("gmv_brl", "order_count"), "batch_id").alias("r")
    ).select("purchase_date", "r.gmv_brl", "r.order_count")


