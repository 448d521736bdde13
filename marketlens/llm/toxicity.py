"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.words import ALNUM, find_words, hashes, mix, seeds, sums, text_slices

#: At most so many labelled documents of each class are learnt from, so many characters of them in all, and none with more than LONGEST.
CLASS_DOCS, CLASS_CHARS, LONGEST = 600, 2_500_000, 250_000
#: Places for traits with a weight of their own; all others share the one after them.
BUCKETS = 1 << 18
#: A word of a toxic document is labelled toxic in training if a trait of it occurs in clean ones at most at this share of its rate in toxic ones.
CLEAN_SHARE = 0.05
STEPS = 30
#: Words with at least this marginal are reported.
OFFENDING = 0.5
_PREFIXES = (3, 4, 5, 6)
_SALT = seeds(len(_PREFIXES) + 3, 7)


def traits(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and first word of each row, and a row of hashed traits for each word: itself and its beginnings."""
    start, end, first = find_words(data, rows, ALNUM)
    totals = sums(data)
    spans = [hashes(totals, start, np.minimum(start + n, end)) for n in _PREFIXES]
    all_ = np.stack([hashes(totals, start, end), *spans], 1)
    return start, end, first, mix(all_ ^ _SALT[: all_.shape[1]])


@dataclass
class Field:
    """Weights of a chain with two labels per word: ``traits`` and ``bias`` for toxic, ``moves[a, b]`` from one label to the next."""

    traits: np.ndarray
    bias: float
    moves: np.ndarray
    #: The trait that has each place.
    owner: np.ndarray
    #: Document score: logit = scale[0] + scale[1] * log(sum of squared marginals + 0.001).
    #: The squares keep the many faint marginals of a long clean text from adding up.
    scale: tuple[float, float] = (0.0, 1.0)

    def places(self, own: np.ndarray) -> np.ndarray:
        """Where the weights of hashed traits are."""
        at = own % np.uint64(BUCKETS)
        return np.where(self.owner[at] == own, at, np.uint64(BUCKETS)).astype(np.int32)

    def marginals(self, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of toxic for each word, and its odds from the words up to it and from it on.

        The messages along all chains are updated at once until none moves; the influence of a far word
        shrinks with each step, so this takes a few sweeps even for long texts.
        """
        odds = np.exp(np.clip(self.traits[at].sum(1) + self.bias, -30, 30))
        begins = np.zeros(len(odds) + 1, bool)
        begins[first] = True
        inner, m = ~begins[1:-1], np.exp(self.moves)
        left, right = np.ones(len(odds)), np.ones(len(odds))
        for _ in range(500):
            x, y = (left * odds)[:-1], (right * odds)[1:]
            new_left, new_right = np.ones(len(odds)), np.ones(len(odds))
            np.divide(m[0, 1] + m[1, 1] * x, m[0, 0] + m[1, 0] * x, out=new_left[1:], where=inner)
            np.divide(m[1, 0] + m[1, 1] * y, m[0, 0] + m[0, 1] * y, out=new_right[:-1], where=inner)
            still = np.allclose(left, new_left, 1e-5, 0) and np.allclose(right, new_right, 1e-5, 0)
            left, right = new_left, new_right
            if still:
                break
        all_ = left * odds * right
        return all_ / (1 + all_), left * odds, odds * right

    def score(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Document scores from 0 to 1."""
        total = np.concatenate([[0], np.cumsum(toxic**2)])
        expected = np.log(np.maximum(total[first[1:]] - total[first[:-1]], 0) + 1e-3)
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * expected, -40, 40)))


def _owners(own: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The trait for each place: that with the most documents, which must be three at least."""
    seen = np.unique(np.stack([own.reshape(-1), np.repeat(row, own.shape[1]).astype(np.uint64)], 1).view([("trait", "u8"), ("row", "u8")]))
    trait, docs = np.unique(seen["trait"], return_counts=True)
    order = np.argsort(docs, kind="stable")
    order = order[docs[order] >= 3]
    owner = np.zeros(BUCKETS, np.uint64)
    owner[trait[order] % np.uint64(BUCKETS)] = trait[order]  # the last one stays
    return owner


def _word_labels(at: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Labels of words, from those of documents: toxic where a trait hardly ever occurs in clean documents.

    The trait must also occur so often that chance wouldn't give one such trait among all.
    """
    share, n = toxic.mean(), BUCKETS + 1
    signal = np.zeros(len(row), bool)
    for column in at.T:
        seen = np.unique(row * n + column)
        counts = [np.bincount(seen[toxic[seen // n] == t] % n, minlength=n) for t in (False, True)]
        rate = [c / max(1, (toxic == t).sum()) for t, c in enumerate(counts)]
        both = np.maximum(counts[0] + counts[1], 1)
        part = np.clip(counts[1] / both, 1e-9, 1 - 1e-9)
        surprise = both * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
        marked = (surprise > np.log(BUCKETS)) & (rate[0] <= CLEAN_SHARE * rate[1])
        marked[BUCKETS] = False
        signal |= marked[column]
    return signal & toxic[row]


def fit(texts: list[str], toxic: np.ndarray) -> Field:
    """Fit the field to labelled documents by gradient steps on the likelihood of the word labels."""
    field = Field(np.zeros(BUCKETS + 1), -4.0, np.zeros((2, 2)), np.zeros(BUCKETS, np.uint64))
    parts = [(first, own) for _, _, rows, data in text_slices(pa.array(texts, pa.string()), 1 << 30) for _, _, first, own in [traits(data, rows)]]
    if not parts or not len(parts[0][1]) or toxic.all() or not toxic.any():
        field.scale = (4.0 if len(toxic) and toxic.all() else -4.0, 0.0)
        return field
    first, own = parts[0]
    row = np.repeat(np.arange(len(toxic)), np.diff(first))
    field.owner = _owners(own, row)
    own = field.places(own)
    label = _word_labels(own, row, toxic)
    inner = row[1:] == row[:-1]
    seen_moves = np.array([[np.count_nonzero(inner & (label[:-1] == a) & (label[1:] == b)) for b in (0, 1)] for a in (0, 1)], float)
    flat, squares, move_squares = own.reshape(-1), np.full(BUCKETS + 1, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(STEPS):
        chance, left, right = field.marginals(own, first)
        slope = np.bincount(flat, np.repeat(label - chance, own.shape[1]), minlength=BUCKETS + 1) - 1e-3 * field.traits
        squares += slope**2
        field.traits += 0.5 * slope / np.sqrt(squares)
        m = np.exp(field.moves)
        x, y = left[:-1][inner], right[1:][inner]
        pair = np.stack([np.full(len(x), m[0, 0]), m[0, 1] * y, m[1, 0] * x, m[1, 1] * x * y])
        slope = seen_moves - (pair / pair.sum(0)).sum(1).reshape(2, 2)
        move_squares += slope**2
        field.moves = np.clip(field.moves + 0.1 * slope / np.sqrt(move_squares), -3, 3)
    total = np.concatenate([[0], np.cumsum(field.marginals(own, first)[0] ** 2)])
    x = np.stack([np.ones(len(toxic)), np.log(total[first[1:]] - total[first[:-1]] + 1e-3)], 1)
    w = np.zeros(2)
    for _ in range(30):  # logistic regression by Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * w)
    field.scale = (float(w[0]), float(w[1]))
    return field


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Fit a field to a sample of at most ``CLASS_DOCS`` labelled documents of each class (``toxic`` 0 or 1), chosen by a hash of the id.

    Texts are learnt from as a whole, up to ``CLASS_CHARS`` characters in each class. Of rows with equal ids one counts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(CLASS_DOCS) for t in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    found = texts.where(F.length("text") <= LONGEST).join(F.broadcast(chosen[0].union(chosen[1])), "id")  # no more ids than twice CLASS_DOCS
    single = found.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0)
    sized = single.withColumn("chars", F.sum(F.length("text")).over(before)).where(F.col("chars") <= CLASS_CHARS)
    rows = sorted(sized.select("id", "text", "toxic").collect())
    return fit([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def _tag(field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for lo, hi, rows, data in text_slices(batch.column(batch.num_columns - 1)):
                start, end, first, own = traits(data, rows)
                toxic = field.value.marginals(field.value.places(own), first)[0]
                scores[lo:hi] = field.value.score(toxic, first)
                for w in np.flatnonzero(toxic >= OFFENDING).tolist():
                    i = int(np.searchsorted(first, w, "right")) - 1
                    spans[lo + i].append((int(start[w] - rows[i]), int(end[w] - rows[i])))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores), pa.array(spans, kind)], [*batch.schema.names[:-1], "score", "offending"])

    return run


def score_toxicity(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) and ``offending``, the byte offsets of toxic words, for every whole text.

    All rows and other columns stay. Texts without words, and null texts, get the score of no toxic word.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "offending", text_col)]
    out = docs.select(*kept, F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("offending"))
    return docs.select(*kept, F.col(text_col).cast("string").alias("__text")).mapInArrow(_tag(sent), out.schema)
