"""Visits of web users from their raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longest pause within a visit, in minutes.
PAUSE = 30


def usable_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct events with user and time, and those without."""
    rows, known = events.distinct(), F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    return rows.where(known), rows.where(~known)


def web_sessions(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit: a user's events with no pause of more than ``pause`` minutes between them.

    Events in the same slot of ``pause`` minutes always belong together, so they are summed first. What the window
    then sorts for a user is bounded by the days covered, however many events a busy user or robot sends.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.col("ts").cast("timestamp_ntz")
    slot = F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / (pause * 60_000_000))
    bought = F.col("event_type") == "purchase"
    slots = events.groupBy("user_id", slot.alias("slot")).agg(
        F.min(ts).alias("start"), F.max(ts).alias("end"), F.count("*").alias("events"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.col("value"))).alias("spent"))
    ordered = Window.partitionBy("user_id").orderBy("slot")
    gap = F.timestamp_diff("MICROSECOND", F.lag("end").over(ordered), F.col("start"))
    marked = slots.withColumn("gap", gap).withColumn("visit", F.sum((F.col("gap") > pause * 60_000_000).cast("int")).over(ordered)) \
        .fillna(0, ["visit"])
    return marked.groupBy("user_id", "visit").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("event_count"),
        F.sum("purchases").alias("purchase_count"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("purchase_value")).select(
        "user_id", "session_start", "session_end", (F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1_000_000).alias("duration_seconds"),
        "event_count", "purchase_count", "purchase_value")
