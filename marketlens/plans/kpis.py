"""Revenue KPI jobs over the order fact built from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import kpi as K
from marketlens.operators.etl import clean_orders, payments_by_order
from marketlens.plans.common import FACT_INPUTS, fact_orders, fact_orders_from, raw


def revenue_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.revenue_kpi_report(fact_orders(spark, data_dir))


def total_gmv(spark: SparkSession, data_dir: str, statuses: Sequence[str] = K.DEFAULT_STATUSES) -> DataFrame:
    return K.total_gmv(fact_orders(spark, data_dir), statuses)


def order_volume(spark: SparkSession, data_dir: str, statuses: Sequence[str] = K.DEFAULT_STATUSES) -> DataFrame:
    return K.order_volume(fact_orders(spark, data_dir), statuses)


def average_order_value(
    spark: SparkSession, data_dir: str, statuses: Sequence[str] = K.DEFAULT_STATUSES
) -> DataFrame:
    return K.average_order_value(fact_orders(spark, data_dir), statuses)


def revenue_over_time(
    spark: SparkSession, data_dir: str, period: str = "M", statuses: Sequence[str] = K.DEFAULT_STATUSES
) -> DataFrame:
    return K.revenue_over_time(fact_orders(spark, data_dir), period, statuses)


def revenue_by_category_top_n(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    t = raw(spark, data_dir, "shop_orders", "order_items", "products", "category_translation")
    return K.revenue_by_category_top_n(
        t.require("shop_orders"), t.require("order_items"), t.require("products"),
        t.get("category_translation"), top_n,
    )


def cancellation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cancellation_metrics(fact_orders(spark, data_dir))


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.delivery_metrics(fact_orders(spark, data_dir))


def repeat_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir, "shop_orders", "shop_customers")
    return K.repeat_purchase_stats(t.require("shop_orders"), t.require("shop_customers"))


def monthly_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_active_customers_approx(fact_orders(spark, data_dir))


def delivery_days_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir, *FACT_INPUTS)
    return K.delivery_days_quantiles_by_state(
        fact_orders_from(t), t.require("shop_orders"), t.require("shop_customers")
    )


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir, "shop_orders", "order_payments")
    fact = clean_orders(t.require("shop_orders")).join(
        payments_by_order(t.require("order_payments")), "order_id", "inner"
    )
    return K.box_plot_stats(fact)
