"""Load the star schema into a relational store over JDBC.

Tables are replaced in dependency order (dimensions before facts), rows
go in batches of 10 000 and money columns become decimal(12,2). The store
is probed first, so an unreachable store fails the job before any write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.etl import STAR_TABLES, star_schema

BATCH_ROWS = 10000

# Columns holding money amounts, stored as decimal(12,2) in the relational schema.
MONEY_COLUMNS = {
    "dim_customers": ("total_spend_brl",),
    "fact_orders": ("total_payment_brl", "item_total_brl", "freight_total_brl"),
    "fact_order_items": ("price_brl", "freight_value_brl"),
}


def relational_projection(name: str, df: DataFrame) -> DataFrame:
    """The table as the relational schema stores it (money as decimal(12,2))."""
    money = MONEY_COLUMNS.get(name, ())
    return df.select(*[
        F.round(F.col(c), 2).cast(T.DecimalType(12, 2)).alias(c) if c in money else F.col(c)
        for c in df.columns
    ])


def probe(spark: SparkSession, url: str, properties: Mapping[str, str]) -> None:
    """Fail unless the store answers a trivial query."""
    reader = spark.read.format("jdbc").option("url", url).option("query", "SELECT 1 AS ok")
    for k, v in properties.items():
        reader = reader.option(k, v)
    reader.load().collect()


def relational_export(
    spark: SparkSession, data_dir: str, url: str, properties: Mapping[str, str] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Replace the six star-schema tables in the store at ``url``; one row per table in load order."""
    props = dict(properties or {})
    probe(spark, url, props)
    built = tables or star_schema(spark, data_dir)
    rows = []
    for position, name in enumerate(STAR_TABLES, start=1):
        df = relational_projection(name, built[name])
        writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", name).option(
            "batchsize", BATCH_ROWS).option("truncate", "false")
        for k, v in props.items():
            writer = writer.option(k, v)
        writer.save()
        rows.append((position, name, df.count()))
    return spark.createDataFrame(rows, "position int, table_name string, rows_written bigint")
