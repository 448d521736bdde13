"""Shipping lanes between states: distances from postcodes, freight and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.stats import exact_quantiles
from marketlens.session import materialize

EARTH_RADIUS_KM = 6371.0


def postcode(prefix: Column | str) -> Column:
    """A postcode prefix of five characters; exports lose leading zeros."""
    short = F.trim(prefix)
    return F.when(F.length(short) < 5, F.lpad(short, 5, "0")).otherwise(short)


def postcode_places(geolocation: DataFrame) -> DataFrame:
    """Where each postcode lies: the median latitude and the median longitude of its distinct points.

    Points far off, as typing errors make them, hardly move a median.
    """
    points = materialize(geolocation.select(postcode("geolocation_zip_code_prefix").alias("postcode"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")).distinct(), "points")
    lat, lng = (exact_quantiles(points, ["postcode"], c, {c: 0.5}).select("postcode", c) for c in ("lat", "lng"))
    return lat.join(lng, "postcode")


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance over a sphere between two places, each with ``lat`` and ``lng`` in degrees."""
    half = [F.sin(F.radians(b[c] - a[c]) / 2) for c in ("lat", "lng")]
    chord = half[0] * half[0] + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes(fact_orders: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per pair of seller's and customer's state, over delivered orders.

    What one seller sends for one order is one shipment. Shipments of unknown sellers or customers are left out; those from or to
    an unknown postcode count, but have no distance.
    """
    delivered = fact_orders.where("order_status = 'delivered'").select("order_id", "delivery_days", "is_late_delivery")
    freight = items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    places = materialize(postcode_places(geolocation).select("postcode", F.struct("lat", "lng").alias("place")), "postcodes")

    def ends(people: DataFrame, key: str, name: str) -> DataFrame:
        own = people.select(key, F.upper(F.trim(f"{name}_state")).alias(f"{name}_state"), postcode(f"{name}_zip_code_prefix").alias("postcode"))
        return own.join(places.withColumnRenamed("place", f"{name}_place"), "postcode", "left").drop("postcode")

    shipments = freight.join(delivered, "order_id").join(orders.select("order_id", "customer_id"), "order_id") \
        .join(ends(customers, "customer_id", "customer"), "customer_id").join(ends(sellers, "seller_id", "seller"), "seller_id")
    lane = ["seller_state", "customer_state"]
    located = materialize(shipments.select(*lane, "freight", "delivery_days", "is_late_delivery", great_circle_km(F.col("seller_place"), F.col("customer_place")).alias("km")), "shipments")
    totals = located.groupBy(*lane).agg(
        F.count("*").alias("shipments"), F.count("km").alias("located_shipments"), F.avg("freight").alias("avg_freight_brl"),
        F.avg("delivery_days").alias("avg_delivery_days"), (F.count_if("is_late_delivery") / F.count("*")).alias("late_delivery_rate"))
    middle = exact_quantiles(located, lane, "km", {"median_distance_km": 0.5}).select(*[F.col(c).alias(f"_{c}") for c in lane], "median_distance_km")
    same = F.col(lane[0]).eqNullSafe(F.col(f"_{lane[0]}")) & F.col(lane[1]).eqNullSafe(F.col(f"_{lane[1]}"))
    return totals.join(middle, same, "left").select(
        *lane, "shipments", "located_shipments", "median_distance_km", "avg_freight_brl", "avg_delivery_days", "late_delivery_rate")
