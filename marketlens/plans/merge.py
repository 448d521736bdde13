"""Merge late-arriving orders into an existing order fact table by order id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.etl import build_fact_orders, month_label
from marketlens.plans.common import raw
from marketlens.session import materialize


MONTH = "purchase_month"
#: What Spark names the folder of rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def latest_orders(increment: DataFrame) -> DataFrame:
    """One row per order id: the last one in the increment's own order."""
    seq = increment.withColumn("_seq", F.monotonically_increasing_id())
    return seq.groupBy("order_id").agg(F.max_by(F.struct(*increment.columns), "_seq").alias("r")).select("r.*")


def merge_into_table(spark: SparkSession, data_dir: str, table_path: str, increment_orders: DataFrame) -> DataFrame:
    """Merge an order increment into the order fact at ``table_path``, which has a folder per purchase month.

    New ids are inserted and known ids replaced by the increment's row, rebuilt as the order fact
    defines it. Only rows of the increment's orders are summarised, and only the months that lose or
    gain rows are rewritten. The new rows are written aside first, and rows leave a month only after they are in their new
    one, so a merge that was cut short can be run again.
    """
    latest = materialize(latest_orders(increment_orders), "increment")
    ids = latest.select("order_id")
    t = raw(spark, data_dir, "shop_customers", "order_payments", "order_reviews", "order_items")

    def own(name: str) -> DataFrame | None:
        rows = t.get(name)
        return None if rows is None else rows.join(ids, "order_id", "left_semi")

    rebuilt = build_fact_orders(latest, t.get("shop_customers"), own("order_payments"), own("order_reviews"), own("order_items"))
    rebuilt = materialize(rebuilt.withColumn(MONTH, month_label("purchase_date")), "merged-orders")
    table = spark.read.schema(rebuilt.schema).parquet(table_path)
    before = table.join(ids, "order_id", "left_semi").select(MONTH)
    # One row per calendar month, so the list stays small.
    months = [r[0] for r in before.union(rebuilt.select(MONTH)).distinct().collect()]
    touched = F.col(MONTH).isin([m for m in months if m is not None]) | (F.col(MONTH).isNull() & F.lit(None in months))
    kept = table.where(touched).join(ids, "order_id", "left_anti")
    changed = materialize(kept.unionByName(rebuilt), "changed-months")
    changed.repartitionByRange(MONTH, "order_id").sortWithinPartitions(MONTH, "order_id") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table_path)
    # A month that lost all its rows has none to replace them, so its folder gets an empty table.
    for month in set(months) - {r[0] for r in changed.select(MONTH).distinct().collect()}:
        folder = f"{table_path.rstrip('/')}/{MONTH}={NO_MONTH if month is None else month}"
        changed.drop(MONTH).limit(0).write.mode("overwrite").parquet(folder)
    return spark.read.schema(rebuilt.schema).parquet(table_path).drop(MONTH)
