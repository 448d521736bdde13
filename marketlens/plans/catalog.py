"""Feature-availability job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.catalog import feature_availability
from marketlens.plans.common import raw

SOURCE_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews", "shop_customers",
                 "products", "sellers", "geolocation")


def feature_availability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir, *SOURCE_TABLES)
    return feature_availability(spark, {n: t.get(n) for n in SOURCE_TABLES})
