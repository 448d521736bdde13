"""Recency / frequency / monetary scoring, segments and the customer 360 profile.

Scores follow quintiles with linear-interpolated edges:

* R: edges of the recency values themselves; score 5 = most recent.
* F and M: persons are ranked 1..n by the value with ties broken by id,
  and the rank is bucketed among ranks 1..n — so heavy ties (most people
  buy once) still spread evenly across scores.

Ranks come from :func:`marketlens.operators.stats.global_rank`, which
range-partitions instead of running one un-partitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio_or_zero, round_half_up, whole_days
from marketlens.operators.etl import dedupe_products
from marketlens.operators.stats import bucket_by_edges, global_rank, quintile_of_rank, rank_within
from marketlens.session import materialize

QUINTILE_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)

RFM_COLUMNS = (
    "customer_unique_id", "frequency", "monetary_brl", "recency_days", "snapshot_date",
    "recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_segment",
)


def segment_ten(r: Column, f: Column, m: Column) -> Column:
    """Ten-label rule cascade; the first rule that holds wins (order matters).

    Champions R,F,M≥4; Loyal Customers R≥3,F≥4; Recent Customers R≥4,F≤2;
    Potential Loyalists R,F,M≥3; Promising R≥3,F≤2,M≥3; At Risk R≤2,F≥3,M≥3;
    Cannot Lose Them R≤2,F≥4,M≥4; Hibernating R≤2,F≤2,M≥3; Lost R+F+M≤6;
    otherwise Need Attention.
    """
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "Recent Customers")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
        .when((r >= 3) & (f <= 2) & (m >= 3), "Promising")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f >= 4) & (m >= 4), "Cannot Lose Them")
        .when((r <= 2) & (f <= 2) & (m >= 3), "Hibernating")
        .when(r + f + m <= 6, "Lost")
        .otherwise("Need Attention")
    )


def segment_seven(r: Column, f: Column, m: Column) -> Column:
    """Seven-label cascade used for uploaded tables; first match wins.

    Champions R,F,M≥4; Loyal Customers R≥3,F≥4; Recent Customers R≥4,F≤2;
    Potential Loyalists R,F,M≥3; At Risk R≤2,F≥3,M≥3; Lost / Hibernating
    R≤2,F≤2; otherwise Need Attention.
    """
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "Recent Customers")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost / Hibernating")
        .otherwise("Need Attention")
    )


def score_rfm(
    per_person: DataFrame,
    id_col: str,
    recency_col: str,
    frequency_col: str,
    monetary_col: str,
) -> DataFrame:
    """Add recency_score, frequency_score, monetary_score and rfm_score.

    ``per_person`` has one row per id. Recency edges come from one global
    ``percentile`` (the recency domain is whole days, so its value map is
    small); F and M use distributed ranks.
    """
    edges = per_person.agg(
        F.percentile(F.col(recency_col), F.array(*[F.lit(p) for p in QUINTILE_EDGES]))
    ).scalar()
    n = per_person.agg(F.count(F.lit(1))).scalar()
    with_r = per_person.withColumn("recency_score", (F.lit(6) - bucket_by_edges(recency_col, edges)).cast("int"))
    ranked = global_rank(with_r, [F.col(frequency_col), F.col(id_col)], "_f_rank")
    ranked = global_rank(ranked, [F.col(monetary_col), F.col(id_col)], "_m_rank")
    return ranked.select(
        "*",
        quintile_of_rank("_f_rank", n).alias("frequency_score"),
        quintile_of_rank("_m_rank", n).alias("monetary_score"),
    ).drop("_f_rank", "_m_rank").withColumn(
        "rfm_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    )


def buying_orders(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders with a parsed purchase time and a known person."""
    return fact_orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("customer_unique_id").isNotNull()
    )


def rfm_segmentation(fact_orders: DataFrame, strict_order: bool = True) -> DataFrame:
    """One row per buying person with R/F/M values, scores and segment.

    snapshot = latest delivered purchase + 1 day. Monetary is rounded to
    2 dp only after scoring. ``strict_order=False`` checks "Cannot Lose
    Them" before "At Risk" so that label can occur.
    """
    d = buying_orders(fact_orders)
    snapshot = d.agg(F.timestamp_add("DAY", F.lit(1), F.max("order_purchase_timestamp"))).scalar()
    per = d.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_payment_brl"), F.lit(0.0)).alias("_monetary"),
    ).select(
        "customer_unique_id",
        "frequency",
        "_monetary",
        whole_days(snapshot, "_last").alias("recency_days"),
        F.to_date(snapshot).alias("snapshot_date"),
    )
    scored = score_rfm(per, "customer_unique_id", "recency_days", "frequency", "_monetary")
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    seg = segment_ten(r, f, m)
    if not strict_order:
        seg = F.when((r <= 2) & (f >= 4) & (m >= 4), "Cannot Lose Them").otherwise(seg)
    return scored.select(
        "customer_unique_id",
        "frequency",
        round_half_up("_monetary", 2).alias("monetary_brl"),
        "recency_days",
        "snapshot_date",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
        seg.alias("rfm_segment"),
    )


def segments_at(orders: DataFrame, days: int) -> DataFrame:
    """Each person's segment at the latest snapshot and at every one ``days`` days before, as long as orders precede it.

    Returns ``customer_unique_id``, ``back`` (0 for the latest snapshot), ``snapshot_date`` and ``rfm_segment``. An order counts at
    all snapshots after it, so orders are first summed by person and by the earliest snapshot that they count at.
    """
    d = buying_orders(orders)
    latest = d.agg(F.timestamp_add("DAY", F.lit(1), F.max("order_purchase_timestamp"))).scalar()
    age = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), latest)
    earliest = F.floor((age - 1) / F.lit(days * 86_400_000_000)).cast("int")
    summed = d.groupBy("customer_unique_id", earliest.alias("earliest")).agg(
        F.max("order_purchase_timestamp").alias("last"), F.count("*").alias("orders"), F.sum("total_payment_brl").alias("spent"))
    snapshot = F.timestamp_add("DAY", -days * F.col("back"), latest)
    per = summed.select("*", F.explode(F.sequence(F.lit(0), "earliest")).alias("back")).groupBy("customer_unique_id", "back").agg(
        F.max("last").alias("last"), F.sum("orders").alias("frequency"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("monetary"))
    per = materialize(per.select("*", whole_days(snapshot, "last").alias("recency_days"), F.to_date(snapshot).alias("snapshot_date")), "persons-by-snapshot")
    edges = per.groupBy("back").agg(F.percentile("recency_days", F.array(*[F.lit(p) for p in QUINTILE_EDGES])).alias("edges"))
    ranked = rank_within(per, "back", ["frequency", "customer_unique_id"], "f_rank", "persons")
    ranked = rank_within(ranked.drop("persons"), "back", ["monetary", "customer_unique_id"], "m_rank", "persons")
    r = F.lit(6) - bucket_by_edges("recency_days", F.col("edges"))
    # One row for each snapshot.
    return ranked.join(F.broadcast(edges), "back").select(
        "customer_unique_id", "back", "snapshot_date",
        segment_ten(r, quintile_of_rank("f_rank", "persons"), quintile_of_rank("m_rank", "persons")).alias("rfm_segment"))


def segment_migration(fact_orders: DataFrame, days: int = 90) -> DataFrame:
    """Persons by segment at one snapshot and at the next, ``days`` days later; ``New`` are those without an order before the first."""
    at = segments_at(fact_orders, days)
    # One entry for each snapshot.
    person = materialize(at.groupBy("customer_unique_id").agg(F.map_from_entries(F.collect_list(F.struct("back", F.struct("snapshot_date", "rfm_segment")))).alias("at")), "segments")
    oldest = person.agg(F.max(F.array_max(F.map_keys("at")))).scalar()
    moves = person.select(F.explode("at").alias("back", "now"), "at").where(F.col("back") < oldest)
    before = F.try_element_at("at", F.col("back") + 1)["rfm_segment"]
    counts = moves.groupBy(F.col("now.snapshot_date").alias("snapshot_date"), F.coalesce(before, F.lit("New")).alias("from_segment"),
                           F.col("now.rfm_segment").alias("to_segment")).agg(F.count("*").alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("snapshot_date", "from_segment"))
    return counts.withColumn("pct", 100.0 * F.col("persons") / total)


def english_category_by_product(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Product id → English category name as the product dimension has it (null when untranslated or missing)."""
    p = dedupe_products(products).select("product_id", "product_category_name")
    if translation is None:
        return p.select("product_id", F.lit(None).cast("string").alias("category_en"))
    # The translation table is a fixed list of category names: safe to broadcast.
    return p.join(F.broadcast(translation), "product_category_name", "left").select(
        "product_id", F.col("product_category_name_english").alias("category_en")
    )


def order_profile(orders: DataFrame) -> DataFrame:
    """Per person over the given orders: reviews, delivery, basket and payment preference.

    Null-safe: empty bases give null here; callers apply their defaults.
    """
    credit = F.coalesce(F.col("payment_type") == "credit_card", F.lit(False)).cast("double")
    return orders.groupBy("customer_unique_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("review_score").alias("review_count"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("is_late_delivery")).alias("late_delivery_count"),
        F.avg("item_count").alias("avg_item_count"),
        F.avg("freight_total_brl").alias("avg_freight_brl"),
        F.avg("payment_installments").alias("avg_installments"),
        F.mode("payment_type", True).alias("preferred_payment_type"),
        F.avg(credit).alias("pct_credit_card"),
    )


def item_profile(orders: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Per person over the items of the given orders: favourite category, category and seller spread."""
    owned = orders.select("order_id", "customer_unique_id")
    it = items.select("order_id", "product_id", "seller_id").join(owned, "order_id", "inner")
    it = it.join(categories, "product_id", "left")
    return it.groupBy("customer_unique_id").agg(
        F.mode("category_en", True).alias("top_category"),
        F.count_distinct("category_en").alias("unique_categories"),
        F.count_distinct("seller_id").alias("unique_sellers"),
    )


def customer_360(
    rfm: DataFrame,
    fact_orders: DataFrame,
    items: DataFrame,
    products: DataFrame | None,
    translation: DataFrame | None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """RFM plus review, delivery, basket, payment, category and seller profile per person.

    Two aggregations (order grain and item grain) keyed by person, joined
    to the RFM rows; all three sides hash-partition on the person id.
    ``categories`` (product_id, category_en) may be passed instead of the
    raw products and translation, e.g. from the product dimension.
    """
    delivered = fact_orders.where(
        (F.col("order_status") == "delivered") & F.col("customer_unique_id").isNotNull()
    )
    op = order_profile(delivered)
    if categories is None:
        categories = english_category_by_product(products, translation)
    ip = item_profile(delivered, items, categories)
    j = rfm.join(op, "customer_unique_id", "left").join(ip, "customer_unique_id", "left")
    return j.select(
        *RFM_COLUMNS,
        F.coalesce("avg_review_score", F.lit(0.0)).alias("avg_review_score"),
        F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
        F.coalesce("avg_delivery_days", F.lit(0.0)).alias("avg_delivery_days"),
        F.coalesce("late_delivery_count", F.lit(0).cast("bigint")).alias("late_delivery_count"),
        F.coalesce("avg_item_count", F.lit(1.0)).alias("avg_item_count"),
        F.coalesce("avg_freight_brl", F.lit(0.0)).alias("avg_freight_brl"),
        F.coalesce("avg_installments", F.lit(1.0)).alias("avg_installments"),
        ratio_or_zero(F.coalesce("late_delivery_count", F.lit(0)), "review_count").alias("late_delivery_rate"),
        "preferred_payment_type",
        F.coalesce("pct_credit_card", F.lit(0.0)).alias("pct_credit_card"),
        F.coalesce("top_category", F.lit("unknown")).alias("top_category"),
        F.coalesce("unique_categories", F.lit(1).cast("bigint")).alias("unique_categories"),
        F.coalesce("unique_sellers", F.lit(1).cast("bigint")).alias("unique_sellers"),
    )


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Persons and share per segment; ``total`` repeated on every row."""
    counts = rfm.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    # At most ten segments: a single-partition window over ten rows.
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select(
        "rfm_segment",
        "customer_count",
        round_half_up(F.col("customer_count") * 100.0 / total, 2).alias("pct"),
        total.alias("total"),
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: size, mean R/F/M and score, share (1 dp) and position by mean score."""
    g = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary_brl").alias("avg_monetary_brl"),
        F.avg("rfm_score").alias("avg_rfm_score"),
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    return g.select(
        "rfm_segment", "customer_count", "avg_recency_days", "avg_frequency", "avg_monetary_brl",
        "avg_rfm_score",
        round_half_up(F.col("customer_count") * 100.0 / total, 1).alias("pct"),
        F.row_number().over(Window.orderBy(F.desc("avg_rfm_score"), F.asc("rfm_segment"))).cast("int").alias("position"),
    )


def top_customers(rfm: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` persons with the highest score, ties by spend then id."""
    order = [F.desc("rfm_score"), F.desc("monetary_brl"), F.asc("customer_unique_id")]
    top = rfm.orderBy(*order).limit(n)
    return top.select(*RFM_COLUMNS, F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def rfm_lookup(rfm: DataFrame, ids: DataFrame, id_col: str = "customer_unique_id") -> DataFrame:
    """RFM rows for a list of person ids; ``found`` flags ids without a row.

    Exact matching; repeated ids give one row.
    """
    wanted = ids.select(F.col(id_col).alias("customer_unique_id")).distinct()
    hit = rfm.withColumn("found", F.lit(True))
    j = wanted.join(hit, "customer_unique_id", "left")
    return j.select(*RFM_COLUMNS, F.coalesce("found", F.lit(False)).alias("found"))
