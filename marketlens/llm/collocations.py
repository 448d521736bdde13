"""Phrases whose words occur together more often than apart, mined shard by shard and counted exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import in_bitmap, membership_bitmap
from marketlens.llm.words import byte_class, find_words, hashes, mix, seeds, sums, text_slices
from marketlens.session import materialize

#: Most words in a phrase, and how often it must occur in its group.
WORDS, SUPPORT = 3, 10
#: The corpus is mined in so many shards; a phrase that occurs SUPPORT times does so SUPPORT / SHARDS times in one of them.
SHARDS = 5
#: A phrase is part of a longer one if that makes up this share of its occurrences, in percent.
PART = 50
#: Bits of the map that tells tasks which phrases may be candidates (4 MB).
MAP_BITS = 25
#: Distinct phrases that a task counts before it passes the counts on.
_HELD = 1_000_000
#: Ranges of keys for each task that looks for frequent ones.
BUCKETS = 16
#: Bytes of text whose phrases are found at once.
_SLICE = 1 << 19
_GAP = byte_class((0x20, 0x20), (0x09, 0x09))
_BREAK = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _phrases(texts: pa.Array, groups: pa.Array) -> Iterator[tuple]:
    """For runs of rows: the words joined by single spaces, their number in each row, and each phrase's row, key, start and end.

    ``groups`` has a number for each row that sets the keys of different groups apart.
    """
    groups = groups.to_numpy().view(np.uint64)
    for lo, hi, rows, data in text_slices(texts, _SLICE):
        start, end, first = find_words(data, rows, ~(_GAP | _BREAK))
        if not len(start):
            continue
        row = np.repeat(np.arange(lo, hi), np.diff(first))
        # Neighbouring words are in one piece if no break lies between them.
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        joined = (row[1:] == row[:-1]) & (breaks[start[1:]] == breaks[end[:-1]])
        size = end - start
        at = np.cumsum(size + 1) - size - 1
        word = np.repeat(np.arange(len(size)), size + 1)
        inside = np.arange(len(word)) - at[word]
        letters = inside < size[word]
        plain = np.full(len(word), 0x20, np.uint8)
        plain[letters] = _LOWER[data[(start[word] + inside)[letters]]]
        words = hashes(sums(plain), at, at + size)
        whole, key, found = np.ones(len(words), bool), np.zeros(len(words), np.uint64), []
        for k, factor in enumerate((seeds(WORDS, 6) | np.uint64(1))[: len(words)]):
            if k:
                whole = whole[:-1] & joined[k - 1 :]
            key = key[: len(words) - k] + words[k:] * factor
            some = np.flatnonzero(whole)
            found.append((row[some], mix(key[some] ^ groups[row[some]]), at[some], (at + size)[some + k]))
        yield plain, np.bincount(row, minlength=len(texts)), *(np.concatenate(x) for x in zip(*found))


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the index at which each first occurs, and their total counts."""
    own, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return own, first, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _mine(buckets: int):
    starts = (np.arange(buckets) * ((1 << 64) // buckets)).astype(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of all phrases with their counts, packed by range of keys, and the shard of this task."""
        shard = TaskContext.get().partitionId() % SHARDS
        held, waiting = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal held, waiting
            keys, _, counts = _add_up(*zip(*held))
            held, waiting = [], 0
            at = np.append(np.searchsorted(keys, starts), len(keys)).astype(np.int32)
            packed = [pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer(8 * at), pa.py_buffer(x)]) for x in (keys, counts)]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(np.full(buckets, shard)), *packed], ["bucket", "shard", "keys", "counts"])

        for batch in batches:
            for _, _, _, keys, _, _ in _phrases(batch.column(2), batch.column(1)):
                held.append(np.unique(keys, return_counts=True))
                waiting += len(held[-1][0])
                if waiting > _HELD:
                    yield flush()
        if held:
            yield flush()

    return run


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that some shard finds often enough, and that may be frequent in all. Rows come sorted by bucket."""
    support = -(-SUPPORT // SHARDS)
    shards: dict[int, list] = {}
    now, waiting = None, 0

    def flush() -> pa.RecordBatch:
        nonlocal waiting
        found = []
        for parts in shards.values():
            keys, _, counts = _add_up(*zip(*parts))
            found.append((keys[counts >= support], counts[counts >= support]))
        shards.clear()
        waiting = 0
        # A shard that hasn't found a phrase has at most one occurrence too few.
        keys, _, spare = _add_up(*zip(*((k, n - (support - 1)) for k, n in found)))
        return pa.RecordBatch.from_arrays([pa.array(keys[spare + SHARDS * (support - 1) >= SUPPORT].view(np.int64))], ["key"])

    for batch in batches:
        for bucket, shard, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2), batch.column(3)):
            if bucket != now and waiting > _HELD:
                yield flush()
            now = bucket
            if keys.as_buffer().size:
                shards.setdefault(shard, []).append((np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64)))
                waiting += len(shards[shard][-1][0])
    if waiting:
        yield flush()


def _count(bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers of the phrases that may be candidates; a null phrase stands for all words."""
        held, waiting = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal held, waiting
            keys, counts, names, phrases = zip(*held)
            held, waiting = [], 0
            _, at, total = _add_up(keys, counts)
            return pa.RecordBatch.from_arrays([*(pa.concat_arrays(x).take(pa.array(at)) for x in (names, phrases)), pa.array(total)], ["grp", "phrase", "n"])

        for batch in batches:
            names, groups = batch.column(0), batch.column(1).to_numpy().view(np.uint64)
            for plain, n_words, row, keys, start, end in _phrases(batch.column(2), batch.column(1)):
                some = np.flatnonzero(in_bitmap(bitmap.value, keys))
                own, at, counts = np.unique(keys[some], return_index=True, return_counts=True)
                at = some[at]
                size = end[at] - start[at]
                bounds = np.concatenate([[0], np.cumsum(size)])
                text = plain[np.arange(bounds[-1]) + np.repeat(start[at] - bounds[:-1], size)]
                phrases = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])
                held.append((own, counts, names.take(pa.array(row[at])), phrases))
                full = np.flatnonzero(n_words)
                held.append((groups[full], n_words[full], names.take(pa.array(full)), pa.nulls(len(full), pa.string())))
                waiting += len(own) + len(full)
                if waiting > _HELD:
                    yield flush()
        if held:
            yield flush()

    return run


def count_phrases(texts: DataFrame) -> DataFrame:
    """How often each phrase that does so at least ``SUPPORT`` times occurs, by group; the row without a phrase counts all words.

    ``texts`` has ``grp``, a number ``id`` for it, and ``text``. The corpus is split in ``SHARDS`` shards. What is frequent
    in the whole corpus is so in proportion in at least one shard; so each shard is mined for phrases of that lower support, and a
    second pass counts all phrases that some shard has found. It leaves out those that can't reach ``SUPPORT`` even if every
    shard that hasn't reported them has just too few. Tasks tell phrases apart by
    64-bit hashes, which fails about three times in 100 million for every million phrases that a task holds at once.
    """
    spark = texts.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Tasks send packed keys, not a row for each; a task holds the keys of one bucket at a time.
    packed = texts.mapInArrow(_mine(BUCKETS * n), "bucket long, shard long, keys binary, counts binary").repartition(n, "bucket").sortWithinPartitions("bucket")
    found = materialize(packed.mapInArrow(_frequent, "key long"), "shard-phrases")
    bitmap = spark.sparkContext.broadcast(membership_bitmap(found, "key", MAP_BITS))
    counted = texts.mapInArrow(_count(bitmap), "grp string, phrase string, n long").groupBy("grp", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counted.where(F.col("phrase").isNull() | (F.col("n") >= SUPPORT)), "phrases")


def _part(words: Column, first: int, n: Column | int) -> Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(docs: DataFrame, most: int, group_col: str = "lang", text_col: str = "text", no_group: str = "und") -> DataFrame:
    """The ``most`` phrases of two or three words in each group that hold together best.

    Punctuation and line breaks end a phrase; A-Z count as a-z. With ``a`` occurrences of a phrase, and ``l`` and ``r`` of
    the parts before and after a cut, the score is a million times a * a / (l * r), rounded down, at the worst cut (the first
    of equals). Phrases that mostly occur within a longer frequent one (``PART`` percent) are left out.

    Returns ``group_col``, ``rank`` (by score, then ``a``, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in
    the group) and ``score``. Rows without a group are in ``no_group``. Null and empty texts have no phrases; repeated rows count
    each time; other columns are not read.
    """
    grp = F.coalesce(F.col(group_col).cast("string"), F.lit(no_group))
    counts = count_phrases(docs.select(grp.alias("grp"), F.xxhash64(grp).alias("id"), F.col(text_col).cast("string").alias("text")))
    frequent = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    long = frequent.where(F.size(words) > 1).select("grp", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = long.select("grp", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .select("grp", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    cuts = cuts.join(frequent.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l")), ["grp", "left"]) \
        .join(frequent.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r")), ["grp", "right"])
    # Products of counts pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"))
    scored = cuts.groupBy("grp", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = [F.when(F.size("words") >= first + size - 1, _part(F.col("words"), first, size)) for size in range(2, WORDS) for first in range(1, WORDS - size + 2)]
    parts = long.where(F.size("words") > 2).select("grp", F.explode(F.array(*inner)).alias("phrase"), "a").where("phrase is not null") \
        .groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(parts, ["grp", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < PART * F.col("a")))

    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(counts.where("phrase is null").select("grp", F.col("n").alias("words")), "grp").select(
        F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
