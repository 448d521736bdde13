"""Groups of linked rows, and a fixed-size filter for rows worth a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import discard, intermediate

BITMAP_BITS = 24


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node points at one root that points nowhere."""
    ends = links.select(F.col("node").alias("n"), F.lit(1).alias("up")).union(links.select("root", F.lit(0)))
    return ends.groupBy("n").agg(F.sum("up").alias("up"), F.count("*").alias("all")).where(
        "up > 1 or (up = 1 and all > 1)").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest id reachable) for every node but the roots.

    Alternates two steps until each component is a star: link the larger neighbours of a node to its
    smallest one, then the smaller neighbours. The number of steps grows with the logarithm of the
    longest chain. Links with a null or equal ends are ignored; every step is written to the shared folder, and the one before deleted.
    """
    now = intermediate(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                       .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    while not _is_star_forest(now):
        both = now.union(now.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()
        large = intermediate(large, "links")
        low = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(low, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        before, now = now, intermediate(small.union(low).distinct(), "links")
        discard(before, large)
    return now


def linked_groups(tables: DataFrame, sketches: DataFrame, alike: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame],
                  narrow: Callable[[DataFrame], DataFrame] | None = None, first_key: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Groups of nodes that are similar, directly or over others, among those that meet in a hash table.

    ``tables`` has ``key``, ``node`` and ``weight`` (a node with more weight is likelier in the middle of a group), and
    ``sketches`` a ``sketch`` for each ``node``. ``alike`` says from two sketches whether a pair (a, b) is worth a look, and
    ``confirm`` returns the pairs that are similar indeed. The result is that of ``connected_components``.
    ``narrow`` may take the nodes left for the second step and return closer sketches of them, without nodes that can't have links.
    ``first_key`` says from two such sketches which of the common keys makes the pair, so that it is made once.

    First each key links its nodes to its heaviest one, which settles a large group with one
    comparison for each member. Then nodes that share a key but not yet a group are compared pair by pair. No pair
    that could join two groups is left out, and pairs within a group are never made.
    """
    hubs = tables.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = intermediate(tables.join(hubs.select("key", F.col("hub.node").alias("hub")), "key").select("key", "node", "hub"), "met")
    stars = met.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct() \
        .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a").join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b")
    pairs = intermediate(stars.where(alike(F.col("x"), F.col("y"))).select("a", "b"), "pairs")
    similar = confirm(pairs)
    links = intermediate(similar, "links")
    discard(pairs, similar)
    groups = connected_components(links, "a", "b")
    discard(links)
    placed = met.select("key", "node").join(groups, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi").select("key")
    rest = several = placed.join(apart, "key")
    if narrow:
        rest = several = intermediate(rest, "apart")
        sketches = intermediate(narrow(rest.select("node").distinct()), "closer-sketches")
    rest = intermediate(rest.join(sketches.select("node", "sketch"), "node"), "apart")
    discard(met, several, *([sketches] if narrow else []))
    s, t = rest.alias("s"), rest.alias("t")
    sketch = F.col("s.sketch"), F.col("t.sketch")
    wanted = (F.col("s.node") < F.col("t.node")) & (F.col("s.root") != F.col("t.root")) & alike(*sketch)
    if first_key:
        wanted &= F.col("s.key") == first_key(*sketch)
    pairs = s.join(t, (F.col("s.key") == F.col("t.key")) & wanted)
    pairs = intermediate(pairs.select(F.col("s.node").alias("a"), F.col("t.node").alias("b")).distinct(), "pairs")
    discard(rest)
    if pairs.isEmpty():
        discard(pairs)
        return groups
    similar = confirm(pairs)
    more = intermediate(similar, "links")
    discard(pairs, similar)
    if more.isEmpty():
        discard(more)
        return groups
    whole = connected_components(more.union(groups.select("node", "root")), "a", "b")
    discard(more, groups)
    return whole


def membership_bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``2**bits`` bits with the low bits of every key set.

    It tells a scan which rows can't match, before they are shuffled; its size is fixed (2 MB by
    default), so it may be sent to every task however many keys there are.
    """
    low = F.col(column).bitwiseAND((1 << bits) - 1)
    rows = keys.select(low.alias("low")).selectExpr("low >> 6 as at", "1L << cast(low & 63 as int) as bit") \
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def repeated_keys(keyed: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """The rows of ``keyed`` whose ``key`` other rows have too, and a few more.

    Only counts of the keys are shuffled. They set bits in a map of ``2**bits`` bits; as its size is fixed, it may be
    broadcast however many keys there are. The fuller it is, the more single keys stay.
    """
    low = F.col("key").bitwiseAND((1 << bits) - 1)
    at, bit = F.shiftright(low, 6), F.expr("1L << cast(key & 63 as int)")
    several = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    marks = intermediate(several.groupBy(at.alias("__at")).agg(F.bit_or(bit).alias("__bits")), "repeated-keys")
    return keyed.join(F.broadcast(marks), at == F.col("__at")).where(F.col("__bits").bitwiseAND(bit) != 0).drop("__at", "__bits")


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys (64-bit) may be members."""
    low = keys.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) > 0
