"""Reports on returning buyers, sellers and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import buying as B
from marketlens.operators.etl import category_by_product
from marketlens.operators.reviews import complaint_terms
from marketlens.plans.common import FACT_INPUTS, fact_orders, fact_orders_from, output_dir, raw
from marketlens.sources import write_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's first-time buyers buy again in later months, and for how much."""
    return B.cohort_retention(fact_orders(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, delivery delay, late share and mean review of every seller."""
    t = raw(spark, data_dir, *FACT_INPUTS, "sellers")
    return B.seller_performance(fact_orders_from(t), t.require("order_items"), t.require("sellers"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together, for cross-selling."""
    t = raw(spark, data_dir, "shop_orders", "order_items", "products", "category_translation")
    categories = category_by_product(t.require("products"), t.get("category_translation"))
    return B.category_affinity(t.require("shop_orders"), t.require("order_items"), categories)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long first-time buyers take to buy again, those still waiting included."""
    return B.repurchase_curve(fact_orders(spark, data_dir))


def category_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write up to five new categories for every buyer, for cross-selling."""
    t = raw(spark, data_dir, "shop_orders", "shop_customers", "order_items", "products", "category_translation")
    categories = category_by_product(t.require("products"), t.get("category_translation"))
    advice = B.category_recommendations(t.require("shop_orders"), t.require("shop_customers"), t.require("order_items"), categories)
    return spark.read.parquet(write_table(advice, output_dir(spark, out_dir), "category_recommendations"))


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set bad reviews apart in each category."""
    t = raw(spark, data_dir, "order_reviews", "order_items", "products", "category_translation")
    return complaint_terms(t.require("order_reviews"), t.require("order_items"), category_by_product(t.require("products"), t.get("category_translation")))
