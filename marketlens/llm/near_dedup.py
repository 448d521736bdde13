"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import in_bitmap, linked_groups, membership_bitmap
from marketlens.llm.words import NOT_SPACE, distinct, find_words, hashes, mix, seeds, shingles, sums, text_slices
from marketlens.session import materialize

#: Words in a shingle, and the least similarity in percent.
WORDS, PERCENT = 5, 80
#: Each of the two collections has PARTS keys of HASHES minimum hashes; their pairs make PARTS * PARTS tables.
PARTS, HASHES = 16, 3
_LONGS = 2 * 2 * PARTS * HASHES // 64
#: Bits that tell which of this many classes hold an odd number of a text's shingles.
ODD = 512


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingle hashes and their row bounds, for runs of rows."""
    for lo, _, rows, data in text_slices(texts):
        start, end, first = find_words(data, rows, NOT_SPACE)
        yield lo, *shingles(hashes(sums(data), start, end), first, words)


def _node(values: np.ndarray) -> int:
    """One number for a set of shingles (distinct hashes)."""
    return int(mix(np.array([values.sum(dtype=np.uint64) ^ np.uint64(len(values))])).view(np.int64)[0])


def _odd_classes(values: np.ndarray) -> np.ndarray:
    """``ODD`` bits for a set of shingles. Two sets differ in at least as many shingles as bits."""
    counts = np.bincount((values >> np.uint64(32)).astype(np.int64) % ODD, minlength=ODD)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _signatures(words: int):
    family = seeds(2 * PARTS * HASHES, 3) | np.uint64(1)
    place = seeds(2 * PARTS, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, node = np.zeros(n, np.int64), np.zeros(n, np.int64)
            parts, sketch = np.zeros((n, 2 * PARTS), np.uint64), np.zeros((n, _LONGS + ODD // 64), np.uint64)
            for lo, values, at in _sets(batch.column(1), words):
                full = np.flatnonzero(np.diff(at))
                for i in full:
                    own = distinct(values[at[i] : at[i + 1]])
                    size[lo + i], node[lo + i] = len(own), _node(own)
                    sketch[lo + i, _LONGS:] = _odd_classes(own)
                if not len(full):
                    continue
                least = np.stack([np.minimum.reduceat(values * a, at[full]) for a in family], 1)
                least = mix(least)
                key = least.reshape(len(full), 2 * PARTS, HASHES)
                parts[lo + full] = mix(reduce(lambda x, y: mix(x) + y, np.moveaxis(key, 2, 0)) ^ place)
                two = np.unpackbits((least & np.uint64(3)).astype(np.uint8)[:, :, None], axis=2, bitorder="little")[:, :, :2]
                sketch[lo + full, :_LONGS] = np.packbits(two.reshape(len(full), -1), axis=1).view(np.uint64)
            short = (parts >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = [pa.ListArray.from_arrays(np.arange(0, n * x.shape[1] + 1, x.shape[1], dtype=np.int32), x.reshape(-1)) for x in (short, sketch.view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(node), *lists], ["id", "n_shingles", "node", "parts", "sketch"])

    return run


def _full_sets(words: int, bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, values, at in _sets(batch.column(0), words):
                nodes, sets = [], []
                for i in np.flatnonzero(np.diff(at)):
                    own = distinct(values[at[i] : at[i + 1]])
                    node = _node(own)
                    if node not in seen and in_bitmap(bitmap.value, np.array([node], np.int64))[0]:
                        seen.add(node)
                        nodes.append(node)
                        sets.append(own.view(np.int64))
                if nodes:
                    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(bounds, np.concatenate(sets))], ["node", "shingles"])

    return run


def _alike(percent: int):
    """Whether two sketches leave the similarity possible.

    The sizes, the number of shingles that can be in common and the least number that must differ decide for
    certain; the minimum hashes leave 4 standard deviations of room.
    """
    n = PARTS * HASHES * 2
    miss = 0.75 * (1 - percent / 100)
    limit = int(n * miss + 4 * (n * miss * (1 - miss)) ** 0.5) + 1

    def test(x: Column, y: Column) -> Column:
        most = F.least(x["shared"], y["shared"])
        # Two bits stand for each minimum hash; it differs if either bit does.
        apart = [x["bits"][i].bitwiseXOR(y["bits"][i]) for i in range(_LONGS + ODD // 64)]
        differ = reduce(lambda a, b: a + b, [F.bit_count(o.bitwiseOR(F.shiftrightunsigned(o, 1)).bitwiseAND(0x5555555555555555)) for o in apart[:_LONGS]])
        other = reduce(lambda a, b: a + b, [F.bit_count(o) for o in apart[_LONGS:]])
        both = x["size"] + y["size"]
        return (100 * most >= percent * (both - most)) & ((100 + percent) * other <= (100 - percent) * both) & (differ <= limit)

    return test


def _first_key(x: Column, y: Column) -> Column:
    """Key of the first table that two nodes share, from their parts."""
    return F.xxhash64(*[F.get(F.array_intersect(x[side], y[side]), F.lit(0)) for side in ("left", "right")])


def _closer_sketches(nodes: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sketches with the parts of the keys, in which ``shared`` leaves out the shingles that none of the other ``nodes`` has.

    Copies with many edits of their own are far from each other though every one is close to the
    original; they drop out here, before pairs are made.
    """
    alone = sets.join(nodes, "node").select("node", F.explode("shingles").alias("shingle")).groupBy("shingle") \
        .agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    size = F.col("sketch.size")
    left = sketches.join(nodes, "node").join(alone, "node", "left").withColumn("shared", size - F.coalesce("alone", F.lit(0)))
    return left.where(100 * F.col("shared") >= percent * size).select("node", F.struct(
        "sketch.bits", "sketch.size", "shared", F.slice("parts", 1, PARTS).alias("left"), F.slice("parts", PARTS + 1, PARTS).alias("right")).alias("sketch"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    both = F.size(F.array_intersect("x", "y"))
    return one.where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the
    group) and ``kept`` (the document is that one). Texts without words, and null texts, are linked
    with nothing. Rows without an id take part in no group and are kept. Repeated rows come back as often
    as they occur. Other columns are not read.

    Each document gets two collections of short MinHash keys; a table key is a pair with one of
    each, so 32 keys of 3 hashes (96 hashes) serve 256 tables of 6 hashes. A pair at the limit meets in some table but for
    about 2 in 100,000. Equal sets become one node first. Then every table links its members to its most
    connected node, which settles large groups with one comparison a member; what is then in a common
    table but not in a common group is compared pair by pair. Links count only after a comparison of the full sets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(texts.mapInArrow(_signatures(words), "id long, n_shingles long, node long, parts array<int>, sketch array<long>"), "minhash")
    nodes = materialize(signed.where("n_shingles > 0 and id is not null").groupBy("node")
                        .agg(F.first(F.struct("parts", F.struct(F.col("sketch").alias("bits"), F.col("n_shingles").alias("size"), F.col("n_shingles").alias("shared")).alias("sketch"))).alias("s"))
                        .select("node", "s.*"), "nodes")
    part = nodes.select("node", F.posexplode("parts").alias("at", "part"))
    shared = part.groupBy("at", "part").count().where("count > 1").select("at", "part")
    sides = part.join(shared, ["at", "part"]).groupBy("node").agg(*[
        F.collect_list(F.when(F.col("at") < PARTS if left else F.col("at") >= PARTS, F.col("part"))).alias(name)
        for left, name in ((True, "left"), (False, "right"))])
    tables = materialize(sides.withColumn("weight", F.size("left") * F.size("right")).select("node", "weight", F.explode("left").alias("l"), "right")
                         .select("node", "weight", "l", F.explode("right").alias("r")).select("node", "weight", F.xxhash64("l", "r").alias("key")), "tables")
    # Only nodes with a part of either collection in common with others are in a table.
    bitmap = spark.sparkContext.broadcast(membership_bitmap(tables.select("node").distinct(), "node"))
    sets = materialize(texts.where("id is not null").select("text").mapInArrow(_full_sets(words, bitmap), "node long, shingles array<long>")
                       .groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")
    groups = linked_groups(tables, nodes.select("node", "sketch"), _alike(percent), lambda pairs: _confirm(pairs, sets, percent),
                           lambda left: _closer_sketches(left, nodes, sets, percent), _first_key)
    member = signed.select("id", "n_shingles", "node").join(groups, "node", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    least = member.where("root is not null and id is not null").groupBy("root").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    out = member.join(least.select("root", "least"), "root", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, with all its columns. Rows without an id stay; of rows with equal id and text, one stays."""
    kept = near_duplicates(docs, id_col, text_col, **options).where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(materialize(kept, "kept"), id_col, "left_semi").withColumn("__text", F.xxhash64(text_col))
    return named.dropDuplicates([id_col, "__text"]).select(docs.columns).union(docs.where(F.col(id_col).isNull()))
