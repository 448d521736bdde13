"""Star-schema transforms: order summaries, facts and dimensions.

Order-grain summaries (payments, first review, items) are aggregated per
``order_id`` before they meet the orders, so no join fans out; the three
summaries and the deduplicated orders all hash-partition on ``order_id``
and Spark joins them without re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import clip, hours_between, parse_time, title_case, whole_days

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Order statuses the marketplace defines; anything else is reported by the rule checks.
KNOWN_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
)

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_unique_id", "order_status", "purchase_date",
    *ORDER_TIME_COLUMNS,
    "delivery_days", "delay_days", "approval_hours", "is_late_delivery",
    "total_payment_brl", "payment_installments", "payment_type", "review_score",
    "item_count", "item_total_brl", "freight_total_brl",
)

MAX_DELIVERY_DAYS = 365


def normalise_status(c: Column | str) -> Column:
    """Status as compared everywhere downstream: trimmed and lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Per order: payment total floored at 0, most instalments, prevailing type.

    The prevailing type is the most frequent non-null type; ties go to the
    alphabetically smallest (deterministic ``mode``). Every payment row
    counts as it comes, negatives included.
    """
    return payments.groupBy("order_id").agg(
        clip(F.sum("payment_value"), lo=0.0).alias("total_payment_brl"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
        F.mode("payment_type", True).alias("payment_type"),
    )


def first_review_by_order(reviews: DataFrame) -> DataFrame:
    """Per order: score of the review with the earliest creation time.

    Ties go to the smallest ``review_id`` then the lowest score; reviews
    whose date does not parse rank after every parsed one.
    """
    created = parse_time("review_creation_date")
    order_key = F.struct(
        created.isNull().alias("unparsed"), created.alias("created"),
        F.col("review_id"), F.col("review_score"),
    )
    return reviews.groupBy("order_id").agg(
        F.min_by(F.col("review_score"), order_key).cast("int").alias("review_score")
    )


def items_by_order(items: DataFrame) -> DataFrame:
    """Per order: item rows, goods total and freight total (unclipped)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("item_total_brl"),
        F.sum("freight_value").alias("freight_total_brl"),
    )


def clean_orders(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders with normalised status and parsed times (bad time text → null), and the ``extra`` columns as they are."""
    return orders.select(
        "order_id",
        "customer_id",
        normalise_status("order_status").alias("order_status"),
        *[parse_time(c).alias(c) for c in ORDER_TIME_COLUMNS],
        *extra,
    )


def _typed_nulls(fields: dict[str, str]) -> list[Column]:
    return [F.lit(None).cast(t).alias(n) for n, t in fields.items()]


def build_fact_orders(
    orders: DataFrame,
    customers: DataFrame | None,
    payments: DataFrame | None,
    reviews: DataFrame | None,
    items: DataFrame | None,
) -> DataFrame:
    """Order fact: one row per order with timings, payment, review and item summaries.

    Missing optional inputs give typed null columns. The person id comes
    from the customer table by ``customer_id`` (null when absent).
    """
    o = clean_orders(orders)
    if customers is not None:
        # One row per customer_id: the join cannot fan out, and Spark can drop it
        # from plans that never use the person id (the grouping shares the join's partitioning).
        people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
        o = o.join(people, "customer_id", "left")
    else:
        o = o.withColumn("customer_unique_id", F.lit(None).cast("string"))

    if payments is not None:
        o = o.join(payments_by_order(payments), "order_id", "left")
    else:
        o = o.select("*", *_typed_nulls(
            {"total_payment_brl": "double", "payment_installments": "int", "payment_type": "string"}))
    if reviews is not None:
        o = o.join(first_review_by_order(reviews), "order_id", "left")
    else:
        o = o.select("*", *_typed_nulls({"review_score": "int"}))
    if items is not None:
        o = o.join(items_by_order(items), "order_id", "left")
    else:
        o = o.select("*", *_typed_nulls(
            {"item_count": "bigint", "item_total_brl": "double", "freight_total_brl": "double"}))

    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    delay = whole_days(delivered, "order_estimated_delivery_date")
    o = o.select(
        "*",
        F.to_date(purchase).alias("purchase_date"),
        clip(whole_days(delivered, purchase), 0, MAX_DELIVERY_DAYS).alias("delivery_days"),
        delay.alias("delay_days"),
        hours_between("order_approved_at", purchase).alias("approval_hours"),
        F.coalesce(delay > 0, F.lit(False)).alias("is_late_delivery"),
    )
    return o.select(*FACT_ORDERS_COLUMNS)


def build_fact_order_items(items: DataFrame) -> DataFrame:
    """Item fact: one row per item row, limit date parsed, money floored at 0."""
    return items.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_date"),
        clip("price", lo=0.0).alias("price_brl"),
        clip("freight_value", lo=0.0).alias("freight_value_brl"),
    )


def month_label(c: Column | str) -> Column:
    """Month of a date or time as ``yyyy-MM``, the name of its folder."""
    return F.date_format(c, "yyyy-MM")


def with_purchase_month(rows: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Rows with an ``order_id`` plus the purchase month of that order (null without a known order or time)."""
    if orders is None:
        return rows.withColumn("purchase_month", F.lit(None).cast("string"))
    months = orders.groupBy("order_id").agg(month_label(F.min(parse_time("order_purchase_timestamp"))).alias("purchase_month"))
    return rows.join(months, "order_id", "left")


def delivered_customer_totals(fact_orders: DataFrame) -> DataFrame:
    """Per person over delivered orders: first/last purchase, count, spend, mean review."""
    return (
        fact_orders.where(F.col("order_status") == "delivered")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_order_date"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_payment_brl").alias("total_spend_brl"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )


def build_dim_customers(customers: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Customer dimension: one row per person with location and delivered-order totals.

    A person with several customer rows takes location from the row with
    the smallest ``customer_id`` (deterministic choice).
    """
    location = customers.groupBy("customer_unique_id").agg(
        F.min_by(
            F.struct("customer_state", "customer_city", "customer_zip_code_prefix"),
            F.col("customer_id"),
        ).alias("loc")
    )
    people = location.select(
        "customer_unique_id",
        F.upper(F.trim("loc.customer_state")).alias("customer_state"),
        title_case("loc.customer_city").alias("customer_city"),
        F.col("loc.customer_zip_code_prefix").alias("customer_zip_prefix"),
    )
    totals = delivered_customer_totals(fact_orders)
    return people.join(totals, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_state", "customer_city", "customer_zip_prefix",
        "first_order_date", "last_order_date",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("total_spend_brl", F.lit(0.0)).alias("total_spend_brl"),
        "avg_review_score",
    )


PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def dedupe_products(products: DataFrame) -> DataFrame:
    """One row per product id (the smallest whole row when an id repeats)."""
    cols = [c for c in products.columns if c != "product_id"]
    return products.groupBy("product_id").agg(F.min(F.struct(*cols)).alias("r")).select(
        "product_id", "r.*"
    )


def build_dim_products(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Product dimension: English category, corrected names, median-filled measures.

    Each null measure takes the exact median of its column over the
    deduplicated products; the seven medians come from one aggregate that
    Spark runs once as a scalar subquery.
    """
    p = dedupe_products(products).select(
        "product_id", "product_category_name",
        *[F.col(src).alias(dst) for src, dst in PRODUCT_MEASURES],
    )
    medians = p.agg(*[F.percentile(dst, 0.5).alias(dst) for _, dst in PRODUCT_MEASURES])
    filled = [
        F.coalesce(F.col(dst), medians.select(dst).scalar()).alias(dst) for _, dst in PRODUCT_MEASURES
    ]
    if translation is not None:
        names = F.broadcast(
            translation.select(
                "product_category_name",
                F.col("product_category_name_english").alias("product_category_en"),
            )
        )
        p = p.join(names, "product_category_name", "left")
    else:
        p = p.withColumn("product_category_en", F.lit(None).cast("string"))
    return p.select("product_id", "product_category_name", *filled, "product_category_en")


def build_dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension: one row per seller with title-cased city and upper-case state."""
    one = sellers.groupBy("seller_id").agg(
        F.min(F.struct("seller_zip_code_prefix", "seller_city", "seller_state")).alias("r")
    )
    return one.select(
        "seller_id",
        F.col("r.seller_zip_code_prefix").alias("seller_zip_prefix"),
        title_case("r.seller_city").alias("seller_city"),
        F.upper(F.trim("r.seller_state")).alias("seller_state"),
    )


def build_dim_date(orders: DataFrame) -> DataFrame:
    """Calendar from the first purchase day to the ceiling day of the last purchase."""
    ts = parse_time("order_purchase_timestamp")
    bounds = orders.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    last_day = F.when(
        F.col("hi") > F.to_date("hi").cast("timestamp_ntz"), F.date_add(F.to_date("hi"), 1)
    ).otherwise(F.to_date("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.to_date("lo"), last_day)).alias("date_id")
    )
    d = F.col("date_id")
    dow = F.weekday(d)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.isin(5, 6).alias("is_weekend"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def category_by_product(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Product id → reporting category: English name, else native name, else 'unknown'.

    A product id with several rows keeps one (they share the category).
    """
    p = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    if translation is not None:
        p = p.join(F.broadcast(translation), "product_category_name", "left")
        name = F.coalesce("product_category_name_english", "product_category_name")
    else:
        name = F.col("product_category_name")
    return p.select("product_id", F.coalesce(name, F.lit("unknown")).alias("category"))


__all__ = [
    "FACT_ORDERS_COLUMNS",
    "KNOWN_STATUSES",
    "build_dim_customers",
    "build_dim_date",
    "build_dim_products",
    "build_dim_sellers",
    "build_fact_order_items",
    "build_fact_orders",
    "category_by_product",
    "clean_orders",
    "delivered_customer_totals",
    "first_review_by_order",
    "items_by_order",
    "month_label",
    "normalise_status",
    "payments_by_order",
    "with_purchase_month",
]
