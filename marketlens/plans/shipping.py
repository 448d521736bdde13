"""Report on shipping lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.shipping import shipping_lanes
from marketlens.plans.common import FACT_INPUTS, fact_orders_from, raw


def shipping_lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight, delivery time and late share between each pair of states."""
    t = raw(spark, data_dir, *FACT_INPUTS, "sellers", "geolocation")
    return shipping_lanes(fact_orders_from(t), t.require("shop_orders"), t.require("order_items"), t.require("shop_customers"),
                          t.require("sellers"), t.require("geolocation"))
