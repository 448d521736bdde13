"""Leakage-safe per-person feature tables for churn and lifetime-value models.

All features come from orders strictly before a snapshot; labels and
targets come from the window [snapshot, end]. Observation features and the
label are computed in one conditional aggregation per person, with the
snapshot as a scalar subquery, so each input is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio_or_zero, whole_days
from marketlens.operators.rfm import buying_orders, english_category_by_product
from marketlens.operators.stats import global_rank

CHURN_COLUMNS = (
    "customer_unique_id", "recency_days", "frequency", "monetary_brl", "avg_review_score",
    "avg_delivery_days", "avg_installments", "item_count_mean", "late_delivery_count",
    "late_delivery_rate", "customer_state", "preferred_payment_type", "top_category",
    "unique_categories", "unique_sellers", "pct_credit_card", "churned_90d",
)

CLV_COLUMNS = (
    "customer_unique_id", "recency_days", "frequency", "monetary_brl", "avg_order_value",
    "max_order_value", "min_order_value", "std_order_value", "avg_review_score",
    "avg_delivery_days", "avg_installments", "late_delivery_count", "late_delivery_rate",
    "customer_age_days", "avg_inter_purchase_days", "customer_state", "preferred_payment_type",
    "top_category", "unique_categories", "unique_sellers", "pct_credit_card", "clv_12m_brl",
)


def person_state(customers: DataFrame) -> DataFrame:
    """Person → state as the customer dimension has it (row with the smallest customer_id)."""
    return customers.groupBy("customer_unique_id").agg(
        F.upper(F.trim(F.min_by("customer_state", F.col("customer_id")))).alias("customer_state")
    )


def _snapshot(orders: DataFrame, horizon_days: int, end: Column | None = None) -> tuple[Column, Column]:
    if end is None:
        end = orders.agg(F.max("order_purchase_timestamp")).scalar()
    return end, F.timestamp_add("DAY", F.lit(-horizon_days), end)


def _observation_aggs(obs: Column) -> list[Column]:
    def w(c):
        return F.when(obs, F.col(c))

    credit = F.coalesce(F.col("payment_type") == "credit_card", F.lit(False)).cast("double")
    return [
        F.max(w("order_purchase_timestamp")).alias("_last"),
        F.min(w("order_purchase_timestamp")).alias("first_purchase"),
        F.count_if(obs).alias("frequency"),
        F.coalesce(F.sum(w("total_payment_brl")), F.lit(0.0)).alias("monetary_brl"),
        F.avg(w("review_score")).alias("avg_review_score"),
        F.avg(w("delivery_days")).alias("avg_delivery_days"),
        F.avg(w("payment_installments")).alias("avg_installments"),
        F.avg(w("item_count")).alias("item_count_mean"),
        F.count_if(obs & F.col("is_late_delivery")).alias("late_delivery_count"),
        F.mode(w("payment_type"), True).alias("preferred_payment_type"),
        F.avg(F.when(obs, credit)).alias("pct_credit_card"),
        F.avg(w("total_payment_brl")).alias("avg_order_value"),
        F.max(w("total_payment_brl")).alias("max_order_value"),
        F.min(w("total_payment_brl")).alias("min_order_value"),
        F.stddev_samp(w("total_payment_brl")).alias("_std"),
    ]


def _item_profile(obs_orders: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    it = items.select("order_id", "product_id", "seller_id").join(
        obs_orders.select("order_id", "customer_unique_id"), "order_id", "inner"
    ).join(categories, "product_id", "left")
    return it.groupBy("customer_unique_id").agg(
        F.mode("category_en", True).alias("top_category"),
        F.count_distinct("category_en").alias("unique_categories"),
        F.count_distinct("seller_id").alias("unique_sellers"),
    )


def person_features(
    fact_orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame | None,
    customers: DataFrame,
    horizon_days: int,
    categories: DataFrame | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Observation features (purchase < snapshot) plus window figures in [snapshot, end].

    Carries ``first_purchase``, ``_window_orders`` and ``_window_spend`` for
    the label/target and ordered splits; callers pick their columns.
    ``categories`` (product_id, category_en) may stand in for the product tables. ``end`` is the
    time of the latest purchase, unless given; later orders don't count.
    """
    d = buying_orders(fact_orders)
    end, snapshot = _snapshot(d, horizon_days, end)
    ts = F.col("order_purchase_timestamp")
    obs = ts < snapshot
    in_window = (ts >= snapshot) & (ts <= end)
    per = d.groupBy("customer_unique_id").agg(
        *_observation_aggs(obs),
        F.count_if(in_window).alias("_window_orders"),
        F.coalesce(F.sum(F.when(in_window, F.col("total_payment_brl"))), F.lit(0.0)).alias("_window_spend"),
    ).where(F.col("frequency") > 0)
    if categories is None:
        categories = english_category_by_product(products, translation)
    ip = _item_profile(d.where(obs), items, categories)
    j = per.join(ip, "customer_unique_id", "left").join(person_state(customers), "customer_unique_id", "left")
    age = whole_days("_last", "first_purchase")
    return j.select(
        "*",
        whole_days(snapshot, "_last").alias("recency_days"),
        ratio_or_zero("late_delivery_count", "frequency").alias("late_delivery_rate"),
        F.coalesce("_std", F.lit(0.0)).alias("std_order_value"),
        age.alias("customer_age_days"),
        ratio_or_zero(age, "frequency").alias("avg_inter_purchase_days"),
    ).withColumn("top_category", F.coalesce("top_category", F.lit("unknown"))).withColumn(
        "unique_categories", F.coalesce("unique_categories", F.lit(1).cast("bigint"))
    ).withColumn(
        "unique_sellers", F.coalesce("unique_sellers", F.lit(1).cast("bigint"))
    ).withColumn("pct_credit_card", F.coalesce("pct_credit_card", F.lit(0.0)))


def churn_features(fact_orders, items, products, translation, customers, horizon_days: int = 90,
                   keep_first_purchase: bool = False, categories: DataFrame | None = None,
                   end: Column | None = None) -> DataFrame:
    """One row per person with history before the snapshot; ``churned_90d`` = no order in the window."""
    p = person_features(fact_orders, items, products, translation, customers, horizon_days, categories, end)
    p = p.withColumn("churned_90d", F.when(F.col("_window_orders") > 0, 0).otherwise(1).cast("int"))
    extra = ["first_purchase"] if keep_first_purchase else []
    return p.select(*CHURN_COLUMNS, *extra)


def clv_features(fact_orders, items, products, translation, customers, horizon_days: int = 365,
                 keep_first_purchase: bool = False, categories: DataFrame | None = None) -> DataFrame:
    """One row per person with history; ``clv_12m_brl`` = spend in the following window."""
    p = person_features(fact_orders, items, products, translation, customers, horizon_days, categories)
    p = p.withColumn("clv_12m_brl", F.col("_window_spend"))
    extra = ["first_purchase"] if keep_first_purchase else []
    return p.select(*CLV_COLUMNS, *extra)


def future_spend_window(fact_orders: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Per person with orders in [end − horizon, end]: spend and order count there."""
    d = buying_orders(fact_orders)
    end, snapshot = _snapshot(d, horizon_days)
    ts = F.col("order_purchase_timestamp")
    return d.where((ts >= snapshot) & (ts <= end)).groupBy("customer_unique_id").agg(
        F.coalesce(F.sum("total_payment_brl"), F.lit(0.0)).alias("future_spend_brl"),
        F.count(F.lit(1)).alias("future_orders"),
    )


def time_ordered_split(
    features: DataFrame, train_share: float = 0.8, split_by: str = "first_purchase",
    id_col: str = "customer_unique_id",
) -> DataFrame:
    """Label each row train/test: the first floor(share·n) rows in time order go to train.

    ``split_by='first_purchase'`` orders by first observation purchase
    ascending; ``'recency'`` by recency_days descending. Ties by id.
    """
    if split_by == "first_purchase":
        order = [F.col("first_purchase").asc(), F.col(id_col).asc()]
    elif split_by == "recency":
        order = [F.col("recency_days").desc(), F.col(id_col).asc()]
    else:
        raise ValueError(f"unknown split_by {split_by!r}")
    n = features.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(features, order, "_pos")
    cut = F.floor(n * F.lit(train_share))
    return ranked.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test")).drop("_pos")


def stratified_split(
    features: DataFrame, label_col: str, test_share: float = 0.2, seed: int = 42,
    id_col: str = "customer_unique_id",
) -> DataFrame:
    """Seeded random split keeping the label mix: round(share·m) test rows per class.

    The order inside a class is a seeded hash of the id, so the same seed
    and input always give the same split. Positions inside a class come
    from one distributed rank over (label, hash, id) minus the class start.
    """
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    ranked = global_rank(features.withColumn("_h", key), [F.col(label_col), F.col("_h"), F.col(id_col)], "_pos")
    sizes = features.groupBy(label_col).agg(F.count(F.lit(1)).alias("_m"))
    # One row per class: a tiny single-partition window.
    starts = sizes.select(
        label_col, "_m",
        F.coalesce(F.sum("_m").over(Window.orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    j = ranked.join(F.broadcast(starts), label_col, "left")
    inside = F.col("_pos") - F.col("_start")
    n_test = F.round(F.col("_m") * F.lit(test_share))
    return j.withColumn("split", F.when(inside <= n_test, "test").otherwise("train")).drop(
        "_h", "_pos", "_m", "_start"
    )
