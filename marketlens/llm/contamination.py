"""Find and remove benchmark text in documents with a suffix automaton of the benchmark's items."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.held import hold
from marketlens.llm.words import ALNUM, distinct, find_words, hashes, seeds, sums, text_slices

#: Words in a window; a shorter item is one window.
WINDOW = 10
#: Shorter items are cut from texts only from so many words on; fewer are common phrases.
SHORT_ITEM = 5
#: Bytes of items in one automaton; a larger benchmark is split over several passes.
BLOCK_BYTES = 1 << 20
_GRAM = 4
_SPANS = "array<struct<first:int,last:int,start:int,end:int>>"


def _words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, first = find_words(data, rows, ALNUM)
    return start, end, first, hashes(sums(data), start, end)


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words, whatever row they are in."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for j, factor in enumerate(seeds(n, 5) | np.uint64(1)):
        out += words[j : j + len(out)] * factor
    return out


class ItemAutomaton:
    """Suffix automaton of all items: follows a text word by word and knows the longest item passage that ends there."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window, found = window, []
        for _, _, rows, data in text_slices(pa.array([t for _, t in items], pa.string())):
            _, _, first, words = _words(data, rows)
            found += [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.vocabulary = distinct(np.concatenate([np.zeros(0, np.uint64), *found]))
        texts = [(i, np.searchsorted(self.vocabulary, w).tolist(), w) for (i, _), w in zip(items, found) if len(w)]
        self.gram = min([_GRAM, *(len(w) for _, w, _ in texts)])
        self.grams = distinct(np.concatenate([np.zeros(0, np.uint64), *(_grams(w, self.gram) for _, _, w in texts)]))
        self.next, self.link, self.length = [{}], [-1], [0]
        last = 0
        for n, (_, words, _) in enumerate(texts):
            for w in [*words, -1 - n]:  # a mark of its own ends each item, so no match reaches into the next
                last = self._extend(last, w)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        #: The state that holds the last ``window`` words of a state's texts.
        self.last_window = [0] * len(self.link)
        for s in order:
            self.last_window[s] = s if self.length[self.link[s]] < window else self.last_window[self.link[s]]
        self.windows: dict[int, set[str]] = {}
        whole: dict[int, list[tuple[int, str | None]]] = {}
        for item, words, _ in texts:
            state = 0
            for at, w in enumerate(words):
                state = self.next[state][w]
                if at + 1 >= window and item is not None:
                    self.windows.setdefault(self.last_window[state], set()).add(item)
            if len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        #: Short items that end wherever a state does.
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for s in order if whole else []:
            if ends := whole.get(s, []) + self.short.get(self.link[s], []):
                self.short[s] = ends

    def _extend(self, last: int, word: int) -> int:
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            if self.length[old] != self.length[last] + 1:
                copy = self._state(dict(self.next[old]), self.link[old], self.length[last] + 1)
                self.link[old] = copy
                while last >= 0 and self.next[last].get(word) == old:
                    self.next[last][word] = copy
                    last = self.link[last]
                old = copy
            self.link[new] = old
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def follow(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside windows (first, end), and the items with such windows."""
        state = matched = 0
        runs, items = [], set()
        for at, w in enumerate(words, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state, matched = self.next[state][w], matched + 1
            covered = 0
            if matched >= self.window:
                covered = matched
                items |= self.windows.get(self.last_window[state], set())
            for n, item in self.short.get(state, ()):
                if n <= matched:
                    covered = max(covered, n)
                    items |= {item} - {None}
            if covered:
                first = at - covered
                while runs and runs[-1][1] >= first:
                    first = min(first, runs.pop()[0])
                runs.append((first, at))
        return runs, items

    def candidates(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Marks words in passages all of whose short word groups occur in some item: no match lies outside them."""
        grams = _grams(words, self.gram)
        at = np.searchsorted(self.grams, grams).clip(max=len(self.grams) - 1)
        known = np.flatnonzero(self.grams[at] == grams)
        row = np.searchsorted(first, known, "right")
        known = known[known + self.gram <= first[row]]
        out = np.zeros(len(words), bool)
        for j in range(self.gram):
            out[known + j] = True
        return out


def _scan(items, window: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = hold("items", (items.value, window), lambda: ItemAutomaton(items.value, window))
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            spans, met = (c.to_pylist() for c in batch.columns[-2:])
            spans = [[tuple(s.values()) for s in x] for x in spans]
            texts = batch.column(batch.schema.get_field_index(text_col))
            for lo, hi, rows, data in text_slices(texts):
                start, end, first, words = _words(data, rows)
                counts[lo:hi] = np.diff(first)
                if not len(own.grams) or len(words) < own.gram:
                    continue
                near = own.candidates(words, first)
                for i in np.unique(np.searchsorted(first, np.flatnonzero(near), "right") - 1):
                    a, b = first[i], first[i + 1]
                    ids = np.where(near[a:b], np.searchsorted(own.vocabulary, words[a:b]), -1)
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], near[a:b], [False]])))
                    for x, y in zip(edge[::2].tolist(), edge[1::2].tolist()):
                        runs, items_met = own.follow(ids[x:y].tolist())
                        spans[lo + i] = _merge(spans[lo + i], [(x + p, x + q, int(start[a + x + p] - rows[i]), int(end[a + x + q - 1] - rows[i])) for p, q in runs])
                        met[lo + i] = sorted({*met[lo + i], *items_met})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(counts), pa.array(spans, _SPAN_TYPE), pa.array(met, pa.list_(pa.string()))], batch.schema.names)

    return run


_SPAN_TYPE = pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")]))


def _merge(old: list, new: list[tuple[int, int, int, int]]) -> list:
    """Join runs that overlap (first word, word after the last, first byte, byte after the last)."""
    out: list = []
    for run in sorted([*old, *new]):
        if out and run[0] < out[-1][1]:
            a = out.pop()
            run = (a[0], max(a[1], run[1]), a[2], max(a[3], run[3]))
        out.append(run)
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append what each document shares with the items of a benchmark.

    New columns: ``n_words``, ``spans`` (runs of words inside windows: ``first`` and ``last``
    word, the latter not included, and the same as byte offsets ``start`` and ``end``) and ``items`` (ids, as
    text, of items with a window in the document). Existing columns of these names are replaced; all rows and
    other columns stay. Null texts have no words; items without words never match, and items without an
    id match but aren't listed.

    Items are cut in blocks of about ``BLOCK_BYTES``. Each block is an automaton that every task gets, and each
    is one more pass over the documents, without a shuffle.
    """
    spark = docs.sparkSession
    names = ("n_words", "spans", "items")
    kept = [F.col(text_col).cast("string").alias(text_col) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in names]
    out = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.expr(f"cast(array() as {_SPANS})").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / BLOCK_BYTES))
    for block in range(n):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).distinct().collect()
        sent = spark.sparkContext.broadcast([(r.id, r.text) for r in sorted(own, key=lambda r: (r.id or "", r.text))])
        out = out.mapInArrow(_scan(sent, window, text_col), out.schema)
    return out


def _cut(least_words: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                long = [s for s in spans if s["last"] - s["first"] >= least_words]
                if long:
                    raw = texts[i].encode()
                    ends = [0, *(s["end"] for s in long)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(ends, [*(s["start"] for s in long), len(raw)])).decode()
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return run


def remove_contamination(docs: DataFrame, items: DataFrame, least_words: int = SHORT_ITEM, most_coverage: float = 0.5, text_col: str = "text", **options) -> DataFrame:
    """Cut benchmark passages, and drop documents that consist of them by more than ``most_coverage`` of their words.

    A passage is a window of an item, or a whole shorter item of ``least_words`` or more words. All columns stay as they are,
    those named like the columns of ``find_contamination`` too.
    """
    own = {c: f"__own_{c}" for c in ("n_words", "spans", "items") if c in docs.columns and c != text_col}
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"])
    found = find_contamination(docs.withColumnsRenamed(own), items, text_col=text_col, **options).where(hit <= most_coverage * F.col("n_words"))
    columns = [F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]
    return found.select(*columns, F.col("spans").alias("__spans")).mapInArrow(_cut(least_words, text_col), found.select(*columns).schema)
