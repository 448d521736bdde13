"""Quality filter by importance resampling: hashed n-gram models of good and of all text, and Gumbel top-k."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.held import release
from marketlens.llm.words import ALNUM, NOT_SPACE, find_words, hashes, mix, seeds, sums, text_slices
from marketlens.session import materialize

#: Buckets of each n-gram model.
BUCKETS = 1 << 16
#: At most so many labelled rows are learnt from.
LABELLED_ROWS = 20_000
#: Weights count as if each document had so many n-grams, so long and short ones compete alike.
NGRAMS = 100
_PUNCTUATION = NOT_SPACE & ~ALNUM
_AGAIN = seeds(1, 6)[0]


def ngrams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the tokens and token pairs of each row, and their rows.

    Tokens are runs of letters and digits, and runs of punctuation. One that repeats one of the two before it counts as
    a sign of repetition instead, whatever word it is.
    """
    spans = [np.stack(find_words(data, rows, kind)[:2]) for kind in (ALNUM, _PUNCTUATION)]
    start, end = np.concatenate(spans, 1)[:, np.argsort(np.concatenate([s[0] for s in spans]), kind="stable")]
    token = hashes(sums(data), start, end)
    again = np.zeros(len(token), bool)
    again[1:] = token[1:] == token[:-1]
    again[2:] |= (token[2:] == token[:-2]) & ALNUM[data[start[2:]]]
    token = np.where(again, _AGAIN, token)
    row = np.searchsorted(rows, start, "right") - 1
    same = row[1:] == row[:-1]
    pairs = mix(token[1:] * np.uint64(3) + token[:-1])[same]
    return (np.concatenate([token, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[1:][same]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each bucket in all texts and in the good ones of one task."""
    release()
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False) == 1
        for lo, hi, rows, data in text_slices(batch.column(0)):
            bucket, row = ngrams(data, rows)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[good[lo:hi][row]], minlength=BUCKETS)
    some = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], ["bucket", "raw", "good"])


def _weigh(ratio):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            weight = np.full(batch.num_rows, np.nan)
            for lo, hi, rows, data in text_slices(batch.column(0)):
                bucket, row = ngrams(data, rows)
                n = np.bincount(row, minlength=hi - lo)
                weight[lo:hi] = np.where(n > 0, np.bincount(row, ratio.value[bucket], minlength=hi - lo) / np.maximum(n, 1), np.nan)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(weight, mask=np.isnan(weight))], [*batch.schema.names[1:], "weight"])

    return run


def _least_good(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight midway between the labelled bad texts and the good ones, past the outer thousandth of each."""
    if not good.any():
        return -np.inf
    low = np.quantile(weights[good], 0.001)
    return float(low if good.all() else (low + min(low, np.quantile(weights[~good], 0.999))) / 2)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest number of a column. Every step counts the rows in 1024 equal parts of the
    range that holds it, and goes on with one part, until that has a single value."""
    rows = rows.select(F.col(column).alias("x")).where("x is not null")
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    while lo < hi:
        width = (hi - lo) / 1024
        part = F.least(F.floor((F.col("x") - lo) / width), F.lit(1023))
        for r in rows.where((F.col("x") >= lo) & (F.col("x") <= hi)).groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy(F.desc("part")).collect():
            if r.n >= k:
                lo, hi = r.lo, r.hi
                break
            k -= r.n
    return lo


def _noise(id_col: str, text_col: str) -> Column:
    """Gumbel noise that depends on the id and the text alone."""
    return -F.log(-F.log((F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string")), F.lit(1 << 40)) + 0.5) / (1 << 40)))


def _fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> tuple[Broadcast, DataFrame, float]:
    """The log ratio of each bucket, the weight of each document, and the least key that is kept."""
    spark = docs.sparkSession
    sample = labels.select(F.col(id_col).cast("long").alias("id"), F.col("quality").cast("int").alias("quality")).where("id is not null and quality in (0, 1)") \
        .groupBy("id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("id"))
    known = texts.join(F.broadcast(materialize(sample, "labels")), "id", "left")  # no more rows than LABELLED_ROWS
    counts = np.zeros((BUCKETS, 2))
    for r in known.select("text", "quality").mapInArrow(_count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect():
        counts[r[0]] = r[1:]
    share = np.log((counts + 1) / (counts.sum(0) + BUCKETS))
    ratio = spark.sparkContext.broadcast(share[:, 1] - share[:, 0] if counts[:, 1].any() else np.zeros(BUCKETS))
    weighed = materialize(known.select("text", "id", "quality", _noise("id", "text").alias("noise")).mapInArrow(_weigh(ratio), "id long, quality int, noise double, weight double"), "weights")
    # One row for each labelled id, however often its document is repeated.
    seen = weighed.where("quality is not null and weight is not null").groupBy("id").agg(F.min("weight").alias("weight"), F.min("quality").alias("quality")).toPandas()
    least = _least_good(seen["weight"].to_numpy(float), seen["quality"].to_numpy() == 1)
    keyed = weighed.withColumn("key", F.col("weight") * NGRAMS + F.col("noise"))
    k = weighed.where(F.col("weight") >= least).count()
    return ratio, keyed, kth_largest(keyed, "key", k) if k else float("inf")


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose the documents that resemble good text.

    Returns a row per input row: the id, ``log_weight`` and ``kept``. The weight is the mean logarithm, over the
    document's n-grams, of how much likelier each is in texts labelled good (``quality`` 1) than in all texts. As many documents are
    kept as weigh more than labelled bad texts do; which ones is drawn by weight with Gumbel noise. The
    noise depends on the id and text alone, so a repeated run draws the same documents.

    Texts without words (or null) have no weight and aren't kept. Without good labels all others are kept. Null
    labels don't count; if an id has several, the lowest does. All documents are counted; at most ``LABELLED_ROWS`` labels are used.
    """
    _, keyed, least = _fit(docs, labels, id_col, text_col)
    return keyed.select(F.col("id").alias(id_col), F.col("weight").alias("log_weight"), F.coalesce(F.col("key") >= least, F.lit(False)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that ``resample`` keeps. They are weighed again where they are, which is cheaper than to shuffle texts."""
    ratio, _, least = _fit(docs, labels, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            two = pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(text_col)), batch.column(batch.num_columns - 1)], ["text", "noise"])
            for own in _weigh(ratio)(iter([two])):
                key = own.column(1).to_numpy(zero_copy_only=False) * NGRAMS + own.column(0).to_numpy()
                yield batch.select(batch.schema.names[:-1]).filter(pa.array(key >= least))

    columns = [F.col(text_col).cast("string").alias(text_col) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    plain = docs.select(*columns)
    return plain.withColumn("__noise", _noise(id_col, text_col)).mapInArrow(run, plain.schema)
