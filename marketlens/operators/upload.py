"""RFM and profiling for tables that users upload (CSV with arbitrary headers).

Column roles are sniffed from the headers (case, spaces and underscores
ignored) — only schema metadata is inspected on the driver; all row work
stays in Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import parse_time, round_half_up, whole_days
from marketlens.operators.rfm import score_rfm, segment_seven
from marketlens.session import materialize

# Rows whose values a task counts at a time when an upload is profiled.
PROFILED_ROWS = 100_000

# Header spellings accepted for each role, after lower-casing and dropping spaces/underscores.
ROLE_ALIASES: dict[str, tuple[str, ...]] = {
    "customer": ("customerid", "customeruniqueid", "customer", "clientid", "client", "userid"),
    "order_date": ("orderdate", "orderpurchasetimestamp", "purchasedate", "purchasetimestamp", "date"),
    "order_value": ("ordervalue", "value", "amount", "paymentvalue", "totalpaymentbrl", "revenue", "total"),
    "order_status": ("orderstatus", "status"),
    "recency": ("recencydays", "recency"),
    "frequency": ("frequency", "orders", "ordercount"),
    "monetary": ("monetaryvalue", "monetary", "monetarybrl", "spend", "totalspend"),
}


def normalise_header(name: str) -> str:
    return re.sub(r"[\s_]+", "", name.strip().lower())


def sniff_columns(df: DataFrame) -> dict[str, str]:
    """Map each role to the first header that matches one of its aliases."""
    by_norm = {}
    for c in df.columns:
        by_norm.setdefault(normalise_header(c), c)
    found: dict[str, str] = {}
    for role, aliases in ROLE_ALIASES.items():
        for a in aliases:
            if a in by_norm:
                found[role] = by_norm[a]
                break
    if "order_date" not in found:
        dated = [c for c in df.columns if "date" in normalise_header(c)]
        if dated:
            found["order_date"] = dated[0]
    return found


def upload_mode(df: DataFrame) -> str:
    """``customer`` when recency, frequency and monetary columns exist, else ``order``."""
    roles = sniff_columns(df)
    if {"customer", "recency", "frequency", "monetary"} <= roles.keys():
        return "customer"
    if {"customer", "order_date", "order_value"} <= roles.keys():
        return "order"
    raise ValueError(f"cannot tell the upload's layout from its headers: {df.columns}")


def _number(df: DataFrame, name: str) -> Column:
    """Numeric value of a column; text that is not a number counts 0."""
    c = F.col(f"`{name}`")
    if not isinstance(df.schema[name].dataType, T.NumericType):
        c = c.cast("string").try_cast("double")
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _timestamp(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dt = df.schema[name].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp_ntz")
    if isinstance(dt, T.DateType):
        return c.cast("timestamp_ntz")
    return parse_time(c.cast("string"))


def orders_upload_rfm(df: DataFrame) -> DataFrame:
    """RFM over an order-level upload with the seven-label scheme.

    Rows with null customer or date are dropped; every status counts.
    snapshot = latest date + 1 day.
    """
    roles = sniff_columns(df)
    rows = df.select(
        F.col(f"`{roles['customer']}`").cast("string").alias("customer_id"),
        _timestamp(df, roles["order_date"]).alias("_ts"),
        _number(df, roles["order_value"]).alias("_value"),
    ).where(F.col("customer_id").isNotNull() & F.col("_ts").isNotNull())
    snapshot = rows.agg(F.timestamp_add("DAY", F.lit(1), F.max("_ts"))).scalar()
    per = rows.groupBy("customer_id").agg(
        F.max("_ts").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_value").alias("monetary"),
    ).select("customer_id", "frequency", "monetary", whole_days(snapshot, "_last").alias("recency_days"))
    scored = score_rfm(per, "customer_id", "recency_days", "frequency", "monetary")
    seg = segment_seven(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score", "rfm_score", seg.alias("segment"),
    )


def customers_upload_rfm(df: DataFrame) -> DataFrame:
    """RFM over a customer-level upload that already carries R, F and M values."""
    roles = sniff_columns(df)
    rows = df.select(
        F.col(f"`{roles['customer']}`").cast("string").alias("customer_id"),
        _number(df, roles["recency"]).alias("_r"),
        _number(df, roles["frequency"]).alias("_f"),
        _number(df, roles["monetary"]).alias("_m"),
    )
    scored = score_rfm(rows, "customer_id", "_r", "_f", "_m")
    seg = segment_seven(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    return scored.select(
        "customer_id", "recency_score", "frequency_score", "monetary_score", "rfm_score", seg.alias("segment")
    )


def upload_rfm(df: DataFrame) -> DataFrame:
    """Choose order- or customer-level RFM from the headers and run it."""
    return customers_upload_rfm(df) if upload_mode(df) == "customer" else orders_upload_rfm(df)


def numbered_rows(df: DataFrame) -> DataFrame:
    """The rows with their place in file order (``_pos``), dealt over partitions of about ``PROFILED_ROWS``.

    A CSV file whose fields may hold line breaks is read by one task, which would otherwise count the values of the whole file.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    rows = materialize(df.toDF(*names).select(F.monotonically_increasing_id().alias("_pos"), *names), "upload-rows")
    return rows.repartition(rows.count() // PROFILED_ROWS + 1, "_pos").toDF("_pos", *df.columns)


def upload_profile(df: DataFrame) -> DataFrame:
    """Per column: inferred type, non-null count, null share (1 dp), distinct count,
    first non-null value in file order, and the mean null share of all columns.

    File order is the order of ``monotonically_increasing_id`` over the
    scan (split order within a file).
    """
    tagged = numbered_rows(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"nn__{c}"),
            F.count_distinct(col).alias(f"d__{c}"),
            F.min_by(col.cast("string"), F.when(col.isNotNull(), F.col("_pos"))).alias(f"s__{c}"),
        ]
    wide = tagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("inferred_type"),
            F.col(f"`nn__{c}`").alias("non_null"),
            F.col(f"`d__{c}`").alias("distinct_count"),
            F.col(f"`s__{c}`").alias("sample_value"),
        )
        for c in df.columns
    ]
    flat = wide.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    null_share = F.when(F.col("_rows") > 0, (F.col("_rows") - F.col("non_null")) / F.col("_rows")).otherwise(0.0)
    # One row per column: a single-partition window over a handful of rows.
    mean_null = F.avg(null_share).over(Window.partitionBy())
    return flat.select(
        "column_name",
        "inferred_type",
        "non_null",
        round_half_up(null_share * 100.0, 1).alias("null_pct"),
        "distinct_count",
        "sample_value",
        round_half_up(mean_null * 100.0, 1).alias("mean_null_pct"),
    )
