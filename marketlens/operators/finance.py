"""Whether payments match the goods, and what the goods earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parse_time
from marketlens.operators.etl import normalise_status
from marketlens.session import materialize


def payment_differences(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from goods plus freight, with the likeliest reason.

    The three tables are summed in one grouping by order, so nothing is joined. Amounts count as they are, refunds included.
    """
    none, zero = F.lit(None).cast("string"), F.lit(0.0)
    due = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    rows = orders.select("order_id", normalise_status("order_status").alias("status"), zero.alias("due"), zero.alias("paid"), F.lit("order").alias("kind")) \
        .union(items.select("order_id", none, due, zero, F.lit("item"))) \
        .union(payments.select("order_id", none, zero, F.coalesce("payment_value", zero), F.lit("payment")))
    sums = rows.where("order_id is not null").groupBy("order_id").agg(
        F.max("status").alias("order_status"), F.round(F.sum("due"), 2).alias("due_brl"), F.round(F.sum("paid"), 2).alias("paid_brl"),
        F.round(F.sum("paid") - F.sum("due"), 2).alias("difference_brl"),
        *[F.bool_or(F.col("kind") == kind).alias(kind) for kind in ("order", "item", "payment")])
    issue = F.when(~F.col("order"), "unknown_order").when(~F.col("payment"), "no_payment").when(~F.col("item"), "no_items") \
        .when(F.col("difference_brl") < 0, "underpaid").otherwise("overpaid")
    return sums.where("difference_brl != 0").select("order_id", "order_status", "due_brl", "paid_brl", "difference_brl", issue.alias("issue"))


def gross_margins(orders: DataFrame, items: DataFrame, costs: DataFrame, categories: DataFrame) -> DataFrame:
    """Margin per purchase month and category over delivered items, for those with a known cost.

    The latest booking of an item counts. Items are summed by product before the categories
    (``product_id``, ``category``) are joined, so a popular product is one row a month there.
    """
    delivered = orders.where(normalise_status("order_status") == "delivered") \
        .select("order_id", F.trunc(parse_time("order_purchase_timestamp").cast("date"), "month").alias("month")).where("month is not null")
    booked = costs.groupBy("order_id", "order_item_id").agg(F.max(F.struct("cost_id", "unit_cost_brl", "discount_brl")).alias("booking"))
    cost, price = F.col("booking.unit_cost_brl"), F.col("price")
    net = price - F.coalesce("booking.discount_brl", F.lit(0.0))
    sold = items.select("order_id", "order_item_id", "product_id", "price").join(delivered, "order_id").join(booked, ["order_id", "order_item_id"], "left")
    by_product = sold.groupBy("month", "product_id").agg(
        F.count("*").alias("items"), F.sum(price).alias("revenue"), F.count(cost).alias("costed"),
        F.sum(F.when(cost.isNotNull(), net)).alias("net"), F.sum(cost).alias("cost"))
    total = by_product.join(materialize(categories, "product-categories"), "product_id", "left") \
        .groupBy("month", F.coalesce("category", F.lit("unknown")).alias("category")).agg(*[F.sum(c).alias(c) for c in ("items", "revenue", "costed", "net", "cost")])
    amount = {c: F.round(F.coalesce(c, F.lit(0.0)), 2) for c in ("revenue", "net", "cost")}
    margin = F.round(F.coalesce(F.col("net") - F.col("cost"), F.lit(0.0)), 2)
    return total.select(
        "month", "category", F.col("items").alias("item_count"), amount["revenue"].alias("revenue_brl"), F.col("costed").alias("costed_items"),
        amount["net"].alias("net_revenue_brl"), amount["cost"].alias("cost_brl"), margin.alias("gross_margin_brl"),
        F.when(amount["net"] != 0, 100 * margin / amount["net"]).alias("gross_margin_pct"))
