"""Shared plumbing for jobs: raw inputs, output folders, the order fact."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.etl import build_fact_orders
from marketlens.session import shared_root
from marketlens.sources import RawTables, read_raw_tables

log = logging.getLogger("marketlens")

FACT_INPUTS = ("shop_orders", "shop_customers", "order_payments", "order_reviews", "order_items")


def raw(spark: SparkSession, data_dir: str, *names: str) -> RawTables:
    return read_raw_tables(spark, data_dir, names)


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder for written tables: the given one, else ``marketlens.output.dir``,
    else a new run folder under the shared checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = spark.conf.get("marketlens.output.dir", None)
    base = configured.rstrip("/") if configured else f"{shared_root(spark)}/marketlens-runs"
    return f"{base}/{uuid.uuid4().hex}"


def fact_orders_from(tables: RawTables) -> DataFrame:
    return build_fact_orders(
        tables.require("shop_orders"),
        tables.get("shop_customers"),
        tables.get("order_payments"),
        tables.get("order_reviews"),
        tables.get("order_items"),
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact built from the raw tables in ``data_dir``."""
    return fact_orders_from(raw(spark, data_dir, *FACT_INPUTS))
