"""Feature-table jobs for the churn and lifetime-value models, and their splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import features as FE
from marketlens.operators import metrics as ME
from marketlens.operators.rfm import english_category_by_product
from marketlens.operators.validation import CHURN_RANGES, validate_ranges
from marketlens.plans.common import FACT_INPUTS, fact_orders, fact_orders_from, output_dir, raw
from marketlens.session import materialize
from marketlens.sources import write_table

FEATURE_INPUTS = (*FACT_INPUTS, "products", "category_translation")


def _inputs(spark, data_dir):
    """Inputs of the feature tables. The categories are written first, so Spark knows their size when it joins
    the items: it broadcasts a small table, and splits popular products of a large one."""
    t = raw(spark, data_dir, *FEATURE_INPUTS)
    categories = materialize(english_category_by_product(t.require("products"), t.get("category_translation")), "product-categories")
    return dict(fact_orders=fact_orders_from(t), items=t.require("order_items"), products=None, translation=None,
                customers=t.require("shop_customers"), categories=categories)


def churn_feature_table(spark: SparkSession, data_dir: str, horizon_days: int = 90,
                        keep_first_purchase: bool = False) -> DataFrame:
    return FE.churn_features(**_inputs(spark, data_dir), horizon_days=horizon_days,
                             keep_first_purchase=keep_first_purchase)


def clv_feature_table(spark: SparkSession, data_dir: str, horizon_days: int = 365,
                      keep_first_purchase: bool = False) -> DataFrame:
    return FE.clv_features(**_inputs(spark, data_dir), horizon_days=horizon_days,
                           keep_first_purchase=keep_first_purchase)


def churn_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the churn feature table; write it as ``customer_features`` and return it."""
    path = write_table(churn_feature_table(spark, data_dir), output_dir(spark, out_dir), "customer_features")
    return spark.read.parquet(path)


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_feature_table(spark, data_dir)


def future_spend_window(spark: SparkSession, data_dir: str, horizon_days: int = 365) -> DataFrame:
    return FE.future_spend_window(fact_orders(spark, data_dir), horizon_days)


def time_ordered_split(spark: SparkSession, data_dir: str, split_by: str = "first_purchase") -> DataFrame:
    feats = churn_feature_table(spark, data_dir, keep_first_purchase=True)
    return FE.time_ordered_split(feats, split_by=split_by).select("customer_unique_id", "split")


def stratified_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    feats = churn_feature_table(spark, data_dir).select("customer_unique_id", "churned_90d")
    return FE.stratified_split(feats, "churned_90d", seed=seed).select(
        "customer_unique_id", "churned_90d", "split"
    )


def binary_classification_metrics(scored: DataFrame) -> DataFrame:
    """Metrics of a ``score`` column against a 0/1 ``label`` column."""
    return ME.binary_metrics(scored, "label", "score")


def regression_metrics(rows: DataFrame) -> DataFrame:
    """Metrics of a ``predicted`` column against an ``actual`` column."""
    return ME.regression_metrics(rows, "actual", "predicted")


def request_range_validation(spark: SparkSession, rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Check feature rows against accepted ranges; write failing rows to ``rejected_rows``."""
    checked = validate_ranges(rows, CHURN_RANGES)
    write_table(checked.where(~checked["is_valid"]), output_dir(spark, out_dir), "rejected_rows")
    return checked.select("customer_unique_id", "is_valid", "reasons")
