"""Reports on payments and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.etl import category_by_product
from marketlens.operators.finance import gross_margins, payment_differences
from marketlens.plans.common import raw


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from goods plus freight."""
    t = raw(spark, data_dir, "shop_orders", "order_items", "order_payments")
    return payment_differences(t.require("shop_orders"), t.require("order_items"), t.require("order_payments"))


def gross_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per month and category, from prices, discounts and booked costs."""
    t = raw(spark, data_dir, "shop_orders", "order_items", "products", "category_translation")
    costs = spark.read.parquet(f"{data_dir}/item_costs.parquet")
    return gross_margins(t.require("shop_orders"), t.require("order_items"), costs, category_by_product(t.require("products"), t.get("category_translation")))
