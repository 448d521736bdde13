"""Which figures of this library the given raw tables can support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each figure, with the raw columns that the job computing it reads.
NEEDS: dict[str, dict[str, str]] = {
    "delivered revenue": {"shop_orders": "order_id order_status", "order_payments": "order_id payment_value"},
    "revenue by month": {"shop_orders": "order_id order_status order_purchase_timestamp", "order_payments": "order_id payment_value"},
    "revenue by category": {"shop_orders": "order_id order_status", "order_items": "order_id product_id price", "products": "product_id product_category_name"},
    "freight share": {"order_items": "price freight_value"},
    "items per order": {"order_items": "order_id order_item_id"},
    "cancelled share": {"shop_orders": "order_status"},
    "days to approval": {"shop_orders": "order_purchase_timestamp order_approved_at"},
    "days to carrier": {"shop_orders": "order_purchase_timestamp order_delivered_carrier_date"},
    "days to customer": {"shop_orders": "order_purchase_timestamp order_delivered_customer_date"},
    "late deliveries": {"shop_orders": "order_delivered_customer_date order_estimated_delivery_date"},
    "repeat buyers": {"shop_orders": "order_id customer_id", "shop_customers": "customer_id customer_unique_id"},
    "recency segments": {"shop_orders": "customer_id order_purchase_timestamp", "shop_customers": "customer_id customer_unique_id"},
    "spend segments": {"shop_orders": "order_id customer_id", "shop_customers": "customer_id customer_unique_id", "order_payments": "order_id payment_value"},
    "customers by state": {"shop_customers": "customer_unique_id customer_state"},
    "customers by city": {"shop_customers": "customer_unique_id customer_city"},
    "preferred payment": {"order_payments": "order_id payment_type"},
    "mean instalments": {"order_payments": "order_id payment_installments"},
    "preferred category": {"order_items": "order_id product_id", "products": "product_id product_category_name"},
    "mean review score": {"order_reviews": "order_id review_score review_creation_date"},
    "share of comments": {"order_reviews": "order_id review_comment_message"},
    "product volume": {"products": "product_length_cm product_height_cm product_width_cm"},
    "product weight": {"products": "product_weight_g"},
    "sellers by state": {"sellers": "seller_id seller_state"},
    "seller revenue": {"order_items": "seller_id price", "sellers": "seller_id"},
    "map position": {"geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng"},
    "gross margin": {"order_items": "order_id price unit_cost"},
}


def feature_availability(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """A row per figure: ``status``, the columns it needs and lacks, and the least share (%) of rows with a value among them.

    A figure is ``available`` if all its columns exist, ``partial`` if some do and ``missing`` if none does.
    """
    filled: dict[str, float | None] = {}
    for name, df in tables.items():
        columns = [] if df is None else sorted({c for needs in NEEDS.values() for c in needs.get(name, "").split()} & set(df.columns))
        if columns:
            row = df.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns]).first()
            filled |= {f"{name}.{c}": 100 * row[f"n_{c}"] / row["rows"] if row["rows"] else None for c in columns}
    rows = []
    for figure, needs in NEEDS.items():
        sources = [f"{table}.{c}" for table, columns in needs.items() for c in columns.split()]
        lacking = [s for s in sources if s not in filled]
        status = "available" if not lacking else "missing" if len(lacking) == len(sources) else "partial"
        rows.append((figure, status, sources, lacking, min((filled[s] for s in sources if filled.get(s) is not None), default=None)))
    return spark.createDataFrame(rows, "feature string, status string, sources array<string>, lacking array<string>, min_coverage_pct double")
