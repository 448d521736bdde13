"""Near-duplicate vectors by an index of their nearest reference points."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import materialize

#: Least cosine of a link.
COSINE = 0.9
#: Reference points are chosen among SAMPLE vectors, no two with a cosine over APART; each vector is described by its NEAREST ones.
PIVOTS, SAMPLE, APART, NEAREST = 256, 4096, 0.6, 10
#: A reference point's list is cut in blocks of the mean list's length, but of TILE vectors at least and TILE_BYTES of numbers at most.
TILE, TILE_BYTES = 1024, 64 << 20
#: Cosines that a task holds at a time.
CELLS = 1 << 22


def choose_pivots(vectors: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Unit vectors that lie well apart, in the order given, but two at least: vectors are compared only if they share two.

    With so few, all vectors share them, so none of their links is missed.
    """
    chosen = np.zeros((0, vectors.shape[1]))
    for v in vectors:
        if len(chosen) == most:
            break
        if not len(chosen) or (chosen @ v).max() <= APART:
            chosen = np.vstack([chosen, v])
    if len(chosen) == 1 < len(vectors):
        chosen = np.vstack([chosen, vectors[1 + np.argmin(vectors[1:] @ chosen[0])]])
    return chosen


def _units(vectors: pa.Array | pa.ChunkedArray, norms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors, all of one width, scaled to length 1; a row each."""
    parts = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([v.flatten().to_numpy() for v in parts]).astype(float).reshape(len(vectors), -1) / norms.to_numpy()[:, None]


def _describe(pivots):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = _units(batch.column("v"), batch.column("norm"))
                near = np.argsort(-(x @ pivots.value.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), near.reshape(-1))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    return run


def _second_shared(a: np.ndarray, b: np.ndarray, first: int) -> np.ndarray:
    """The second smallest pivot that two descriptions share, or -1 if ``first`` isn't the smallest."""
    least, second = np.full(len(a), 1 << 30), np.full(len(a), 1 << 30)
    for i in range(a.shape[1]):
        shared = np.where((b == a[:, i : i + 1]).any(1), a[:, i], 1 << 30)
        second = np.minimum(second, np.maximum(least, shared))
        least = np.minimum(least, shared)
    return np.where(least == first, second, -1)


def _close(x: np.ndarray, y: np.ndarray | None, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` with a cosine of ``limit`` or more, a part at a time; without ``y``, each pair of rows of ``x`` once."""
    other = x if y is None else y
    step = max(1, CELLS // max(len(other), 1))
    for lo in range(0, len(x), step):
        first = lo if y is None else 0
        near = x[lo : lo + step] @ other[first:].T >= limit
        a, b = np.nonzero(np.triu(near, 1) if y is None else near)
        if len(a):
            yield a + lo, b + first


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each row's smallest linked row) after the links between ``a`` and ``b``."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _compare(limit: float):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Links among the vectors of one or between those of two blocks of a pivot's list, if they share a second pivot."""
        pivot, low, high = (k.as_py() for k in key)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        unit = _units(rows["v"], rows["norm"])
        near = np.concatenate([c.flatten().to_numpy() for c in rows["near"].chunks]).reshape(len(node), -1)
        left = rows["block"].to_numpy() == low
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        order = np.argsort(near, axis=None, kind="stable")
        bounds = np.searchsorted(near.reshape(-1)[order], np.arange(pivot + 1, near.max() + 2))
        for q, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), pivot + 1):
            own = order[lo:hi] // near.shape[1]
            one, two = (own, own) if low == high else (own[left[own]], own[~left[own]])
            for a, b in _close(unit[one], None if low == high else unit[two], limit):
                a, b = one[a], two[b]
                new = _second_shared(near[a], near[b], pivot) == q  # a pair counts only at the first two pivots it shares
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = _join(root, a, b)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    return run


def _tiles(described: DataFrame, width: int) -> DataFrame:
    """The vectors of each pivot's list, once for each pair of blocks (``lo``, ``hi``) that their own ``block`` is in."""
    lengths = materialize(described.select(F.explode("near").alias("pivot")).groupBy("pivot").count(), "list-lengths")
    tile = min(max(TILE, math.ceil(lengths.agg(F.avg("count")).first()[0])), max(TILE, TILE_BYTES // (8 * width)))
    blocks = lengths.select("pivot", F.ceil(F.col("count") / F.lit(tile)).cast("int").alias("n"))
    cut = described.select("*", F.explode("near").alias("pivot")).join(F.broadcast(blocks), "pivot") \
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")).cast("int"))  # a row per pivot
    return cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))) \
        .select("pivot", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "block", "node", "v", "norm", "copies", "near")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more.

    Returns a row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (the row is that one). Vectors that are null, empty, zero or hold null or
    non-finite numbers are linked with nothing, and so are those whose length isn't the most common one's. Rows
    without an id have no group, count for nothing and are kept. Other columns are not read.

    Each vector is described by its nearest reference points; two vectors are compared if they share at
    least two of them. Equal vectors are one entry with a count. A list much longer than the others is cut in blocks, and each
    pair of blocks is a task. As blocks grow with the lists, so that most lists are one or two, the vectors sent to tasks grow with the input.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("v"))
    exact = F.col("v").cast("array<double>")
    sized = given.withColumn("norm", F.sqrt(F.aggregate(exact, F.lit(0.0), lambda s, x: s + x * x)))
    good = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm") & F.col("id").isNotNull(), F.lit(False))
    rows = materialize(sized.select("id", F.when(good, F.col("v")).alias("v"), "norm", F.when(good, F.xxhash64(exact)).alias("node")), "vectors")
    width = rows.where("node is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not width:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    rows = rows.withColumn("node", F.when(F.size("v") == width[0].n, F.col("node")))
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.first("norm").alias("norm"), F.count("*").alias("copies")), "vector-nodes")
    some = materialize(nodes.select("node").orderBy(F.xxhash64("node"), "node").limit(SAMPLE), "sample")
    units = nodes.join(F.broadcast(some), "node").select("node", F.transform(exact, lambda x: x / F.col("norm")).alias("unit"))
    sample = np.array([r.unit for r in sorted(units.collect())])
    pivots = spark.sparkContext.broadcast(choose_pivots(sample))
    described = materialize(nodes.select("node", "v", "norm", "copies").mapInArrow(_describe(pivots), f"node long, v array<{kind}>, norm double, copies long, near array<int>"), "described")
    found = materialize(_tiles(described, width[0].n).groupBy("pivot", "lo", "hi").applyInArrow(_compare(cosine), "node long, links long, root long"), "vector-links")
    groups = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(links, "node", "left").join(groups, "node", "left") \
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    member = rows.select("id", "node").join(known, "node", "left")
    least = member.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return member.join(least, "root", "left").select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                                                     F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
