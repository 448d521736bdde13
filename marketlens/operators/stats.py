"""Exact quantiles and distributed ranks that hold up on very large inputs.

``percentile`` keeps a value→count map per group in memory, which is fine
for small value domains (delivery days) but not for money or coordinates.
``exact_quantiles`` instead counts (group, value) pairs — a map-side
combined aggregation — and walks the counts in value order inside
range-partitioned slices, so no task holds a whole group.

``global_rank`` numbers rows 1..n by a total order without funnelling all
rows through one task: rows are range-partitioned on the order columns
(ties spread because the order includes a unique key), sorted within each
partition and materialised once so the sampled range bounds cannot change;
each row's rank is then its partition's offset plus its position inside the
partition. Only one count per partition travels to the broadcast side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact quantiles with linear interpolation (pandas/numpy default) per group.

    Null values are ignored. For quantile p over n values sorted ascending,
    position h = p·(n−1); result = v[floor h] + (h − floor h)·(v[ceil h] − v[floor h]).
    Returns one row per group with ``n`` and one column per name in ``probs``.

    Values are first counted per (group, value) with map-side combining.
    The counts are range-partitioned on (group, value) and materialised, so
    a group with a third of all rows — or millions of distinct values — is
    spread over many tasks; running counts are computed inside each range
    slice and shifted by the slice's offset within its group (one total
    per group and slice).
    """
    keys = list(group_cols)
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = [*keys, value_col]
    ordered = cut_lineage(counts.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    slices = tagged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_pc"))
    w_slices = Window.partitionBy(*keys).orderBy("_pid")
    offsets = slices.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"),
        F.coalesce(F.sum("_pc").over(w_slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    cond = F.col("_pid") == F.col("_k_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    j = tagged.join(offsets, cond, "inner")
    w_run = Window.partitionBy(*keys, "_pid").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    running = F.col("_off") + F.sum("_c").over(w_run)
    ranked = j.select(
        *keys,
        F.col(value_col).alias("_v"),
        (running - F.col("_c")).alias("_lo"),  # 0-based first position
        running.alias("_hi"),  # exclusive end position
        "_n",
    )
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        h = F.lit(p) * (F.col("_n") - 1)
        lo_pos, hi_pos = F.floor(h), F.ceil(h)
        at_lo = (F.col("_lo") <= lo_pos) & (lo_pos < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_pos) & (hi_pos < F.col("_hi"))
        v_lo = F.max(F.when(at_lo, F.col("_v")))
        v_hi = F.max(F.when(at_hi, F.col("_v")))
        frac = F.max(h - F.floor(h))
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    if keys:
        return ranked.groupBy(*keys).agg(*aggs)
    return ranked.agg(*aggs)


def global_rank(df: DataFrame, order_cols: list[Column | str], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n by ``order_cols`` ascending (must form a total order)."""
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(
        df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    )
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return joined.withColumn(rank_col, F.col("_offset") + within + 1).drop("_pid", "_mid", "_offset")


def rank_within(df: DataFrame, group_col: str, order_cols: list[Column | str], rank_col: str = "rank",
                size_col: str = "group_size") -> DataFrame:
    """Add each row's rank 1..n by ``order_cols`` within its group, and the group's size.

    One distributed rank over group and order, minus the rows of all groups before, so a group may be spread over many
    tasks. There must be few groups: a row for each goes through one task. Groups must not be null.
    """
    ranked = global_rank(df, [F.col(group_col), *order_cols], "_place")
    sizes = df.groupBy(F.col(group_col).alias("_group")).agg(F.count("*").alias(size_col))
    before = F.sum(size_col).over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_group", size_col, F.coalesce(before, F.lit(0)).alias("_start"))
    joined = ranked.join(F.broadcast(starts), F.col(group_col) == F.col("_group"))
    return joined.withColumn(rank_col, F.col("_place") - F.col("_start")).drop("_place", "_start", "_group")


def quintile_of_rank(rank: Column | str, n: Column | str) -> Column:
    """Quintile 1..5 of a rank among ranks 1..n with linear-interpolated edges.

    Edge k is 1 + k(n−1)/5; a rank goes to the lowest k whose edge it does
    not exceed. Integer arithmetic: ceil(5(r−1)/(n−1)), at least 1.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    m = F.col(n) if isinstance(n, str) else n
    raw = F.floor((F.lit(5) * (r - 1) + m - 2) / (m - 1))
    return F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def bucket_by_edges(value: Column | str, edges: Column) -> Column:
    """Bucket 1..5 of ``value`` given an array of six ascending edges e0..e5.

    Bucket k holds (e(k−1), e(k)], the first also e0; with coinciding edges
    the value takes the lowest k.
    """
    v = F.col(value) if isinstance(value, str) else value
    out = F.lit(5)
    for k in (4, 3, 2, 1):
        out = F.when(v <= edges[k], F.lit(k)).otherwise(out)
    return out.cast("int")
