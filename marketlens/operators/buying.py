"""How persons come back, how sellers perform and which categories sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import whole_days
from marketlens.operators.etl import normalise_status
from marketlens.operators.rfm import buying_orders
from marketlens.session import materialize


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Activity of each month's first-time buyers in that month and every later one, quiet months included.

    The last month is that of the latest purchase of all.
    """
    orders = buying_orders(fact_orders).select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"), "total_payment_brl")
    per_month = orders.groupBy("customer_unique_id", "month").agg(F.sum("total_payment_brl").alias("spent"))
    # A person has one row per month here, so no partition of this window is large.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = materialize(per_month.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_persons"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("gmv_brl")), "cohort-months")
    last = active.agg(F.max("month")).scalar()
    months = F.months_between(last, F.col("cohort_month")).cast("int")
    grid = active.where("month = cohort_month").select(
        "cohort_month", F.col("active_persons").alias("cohort_size"), F.explode(F.sequence(F.lit(0), months)).alias("month_number"))
    grid = grid.withColumn("month", F.add_months("cohort_month", F.col("month_number")))
    persons = F.coalesce("active_persons", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month_number", "cohort_size", persons.alias("active_persons"),
        (100.0 * persons / F.col("cohort_size")).alias("retention_pct"), F.coalesce("gmv_brl", F.lit(0.0)).alias("gmv_brl"))


def seller_performance(fact_orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales, delays and reviews of every seller over delivered orders.

    An order counts once for each of its sellers. A seller's rows are summed before the sellers' states are joined.
    """
    orders = fact_orders.where("order_status = 'delivered'").select("order_id", "delay_days", "is_late_delivery", "review_score")
    sold = items.groupBy("order_id", "seller_id").agg(F.count("*").alias("items"), F.sum("price").alias("gmv"))
    per_seller = sold.join(orders, "order_id").groupBy("seller_id").agg(
        F.count("*").alias("order_count"), F.sum("items").alias("item_count"), F.sum("gmv").alias("gmv_brl"),
        F.avg("delay_days").alias("avg_delay_days"),
        (F.count_if("is_late_delivery") / F.count("*")).alias("late_delivery_rate"), F.avg("review_score").alias("avg_review_score"))
    states = sellers.groupBy("seller_id").agg(F.min(F.upper(F.trim("seller_state"))).alias("seller_state"))
    return per_seller.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "order_count", "item_count", "gmv_brl", "avg_delay_days", "late_delivery_rate", "avg_review_score")


def category_affinity(orders: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of categories bought together in delivered orders, with support, confidence and lift.

    ``categories`` has one row per product (``product_id``, ``category``); products without a known category are
    left out. A basket holds each category once, so its pairs are bounded by the number of categories.
    """
    delivered = orders.where(normalise_status("order_status") == "delivered").select("order_id")
    known = materialize(categories.where("category != 'unknown'"), "product-categories")
    baskets = items.select("order_id", "product_id").join(delivered, "order_id", "left_semi").join(known, "product_id") \
        .groupBy("order_id").agg(F.collect_set("category").alias("basket"))
    # Each basket counts once for itself (no names), for each category (one name) and for each pair.
    parts = F.expr("""concat(array(struct(cast(null as string) as a, cast(null as string) as b)),
        transform(basket, x -> struct(x as a, cast(null as string) as b)),
        flatten(transform(basket, x -> transform(filter(basket, y -> y > x), y -> struct(x as a, y as b)))))""")
    counts = materialize(baskets.select(F.explode(parts).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n")), "basket-counts")
    one = counts.where("a is not null and b is null")
    total = counts.where("a is null").agg(F.max("n")).scalar()
    pairs = counts.where("b is not null").select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("orders_together")) \
        .join(one.select(F.col("a").alias("category_a"), F.col("n").alias("n_a")), "category_a") \
        .join(one.select(F.col("a").alias("category_b"), F.col("n").alias("n_b")), "category_b")
    both = F.col("orders_together")
    return pairs.select("category_a", "category_b", "orders_together", (both / total).alias("support"),
                        (both / F.col("n_a")).alias("confidence_a_b"), (both / F.col("n_b")).alias("confidence_b_a"),
                        (both / F.col("n_a") / (F.col("n_b") / total)).alias("lift"))


def repurchase_curve(fact_orders: DataFrame) -> DataFrame:
    """Kaplan–Meier estimate of the share of first-time buyers who haven't bought again after so many days.

    Only persons with several orders are read a second time, for the order after their first.
    """
    orders = materialize(buying_orders(fact_orders).select("customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("at")), "purchases")
    first = orders.groupBy("customer_unique_id").agg(F.min(F.struct("at", "order_id")).alias("first"), F.count("*").alias("n"))
    again = orders.join(first.where("n > 1"), "customer_unique_id").where("order_id != first.order_id") \
        .groupBy("customer_unique_id").agg(F.min("at").alias("second"))
    end = orders.agg(F.max("at")).scalar()
    waited = first.join(again, "customer_unique_id", "left").select(
        whole_days(F.coalesce("second", end), "first.at").alias("days"), F.col("second").isNotNull().alias("back"))
    per_day = waited.groupBy("days").agg(F.count("*").alias("persons"), F.count_if("back").alias("returned"))
    # One row a day from here on, so one task can hold them all.
    days = Window.partitionBy(F.lit(0)).orderBy("days")
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("days"))
    risk = per_day.withColumn("at_risk", F.sum("persons").over(later)).where("returned > 0")
    return risk.select("days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(days).alias("waiting_share"))


def category_recommendations(orders: DataFrame, customers: DataFrame, items: DataFrame, categories: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` categories for each person that others buy together with one that the person has bought.

    Persons who bought the same categories get the same advice, so it is worked out once for each set of categories.
    """
    known = materialize(categories.where("category != 'unknown'"), "product-categories")
    pairs = materialize(category_affinity(orders, items, known), "category-pairs")
    advice = pairs.select(F.col("category_a").alias("because_of"), F.col("category_b").alias("category"), F.col("confidence_a_b").alias("score")) \
        .union(pairs.select("category_b", "category_a", "confidence_b_a"))
    persons = customers.where("customer_unique_id is not null").select("customer_id", "customer_unique_id").distinct()
    bought = items.select("order_id", "product_id").join(orders.where(normalise_status("order_status") == "delivered").select("order_id", "customer_id"), "order_id") \
        .join(known, "product_id").join(persons, "customer_id")
    # A set holds each category once, so it is bounded by their number.
    owned = materialize(bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("category")).alias("owned")), "owned-categories")
    best = owned.select("owned").distinct().select("owned", F.explode("owned").alias("because_of")).join(advice, "because_of") \
        .where(~F.array_contains("owned", F.col("category"))).groupBy("owned", "category") \
        .agg(F.min(F.struct((-F.col("score")).alias("score"), "because_of")).alias("best"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("owned").orderBy("best.score", "category"))).where(F.col("rank") <= most)
    return owned.join(ranked, "owned").select("customer_unique_id", "rank", "category", (-F.col("best.score")).alias("score"), "best.because_of")
