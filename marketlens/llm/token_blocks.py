"""Token id files in patched frame-of-reference blocks, with an index of block starts."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.held import hold
from marketlens.llm.recent import Recent
from marketlens.llm.storage import create, new_folder, open_file
from marketlens.session import materialize

MAGIC = b"PFORIDS1"
#: Ids in a block, the share of them that the packed width must hold, and about how many ids a file gets.
BLOCK, SHARE, FILE_IDS = 128, 0.9, 2_000_000
#: Bytes of encoded words that a process remembers, and the longest such word in characters.
KEPT_BYTES, KEPT_CHARS = 128 << 20, 64
_READ_ROWS = 1000
#: Runs without white space; a full stop or comma after letters is apart, as in the tokenizer, so that fewer words differ.
#: Not so after İ: in lower case it ends in a combining dot, which the tokenizer keeps with the punctuation.
_WORDS = re.compile(r"[^\W\d_İ]+(?=[.,]+(?:[\x20\x09-\x0D]|\Z))|[^\x20\x09-\x0D]+")


def _by_width(width: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The blocks of each packed width, at most 1024 at a time."""
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        for lo in range(0, len(rows), 1024):
            yield w, rows[lo : lo + 1024]


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack unsigned 32-bit ids in blocks; returns the bytes and the byte offset at which each block starts."""
    parts, starts, size = [], [np.zeros(0, np.int64)], 0
    for lo in range(0, len(ids), 1024 * BLOCK):
        data, start = _pack(ids[lo : lo + 1024 * BLOCK])
        parts.append(data)
        starts.append(start + size)
        size += len(data)
    return b"".join(parts), np.concatenate(starts)


def _pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack up to 1024 blocks.

    A block is: its minimum (4 bytes), the packed width in bits (1), the number of outliers (1), the
    low ``width`` bits of every difference to the minimum, the outliers' positions (1 byte
    each) and their bits above the width (4 bytes each). The last block is filled up with its last id.
    """
    full = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)]).reshape(-1, BLOCK).astype(np.int64)
    least = full.min(1)
    over = full - least[:, None]
    bits = np.ceil(np.log2(over + 1)).astype(np.int64)  # exact for values under 2**32
    width = np.partition(bits, int(BLOCK * SHARE), axis=1)[:, int(BLOCK * SHARE)]
    high = over >> width[:, None]
    outliers = (high > 0).sum(1)
    size = 6 + width * (BLOCK // 8) + 5 * outliers
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)

    def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
        out[(start[rows] + at)[:, None] + np.arange(values.shape[1])] = values

    every = np.arange(len(full))
    put(every, np.zeros(1, np.int64), np.column_stack([least.astype("<u4").view(np.uint8).reshape(-1, 4), width, outliers]).astype(np.uint8))
    for w, rows in _by_width(width):
        planes = (over[rows][:, :, None] >> np.arange(w)) & 1
        put(rows, np.full(1, 6), np.packbits(planes.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little"))
    row, place = np.nonzero(high)
    nth = np.arange(len(row)) - (np.cumsum(outliers) - outliers)[row]
    tail = 6 + width[row] * (BLOCK // 8)
    put(row, tail + nth, place[:, None].astype(np.uint8))
    put(row, tail + outliers[row] + 4 * nth, high[row, place].astype("<u4").view(np.uint8).reshape(-1, 4))
    return out.tobytes(), start


def unpack(data: bytes, start: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks that begin at the given offsets."""
    raw = np.frombuffer(data, np.uint8)
    head = raw[start[:, None] + np.arange(6)] if len(start) else np.zeros((0, 6), np.uint8)
    least, width, outliers = head[:, :4].copy().view("<u4")[:, 0].astype(np.int64), head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    over = np.zeros((len(start), BLOCK), np.int64)
    for w, rows in _by_width(width):
        planes = np.unpackbits(raw[(start[rows] + 6)[:, None] + np.arange(w * (BLOCK // 8))], axis=1, bitorder="little")
        over[rows] = planes.reshape(len(rows), BLOCK, w) @ (1 << np.arange(w))
    row = np.repeat(np.arange(len(start)), outliers)
    nth = np.arange(len(row)) - (np.cumsum(outliers) - outliers)[row]
    tail = start[row] + 6 + width[row] * (BLOCK // 8)
    high = raw[(tail + outliers[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4")[:, 0].astype(np.int64) if len(row) else np.zeros(0, np.int64)
    over[row, raw[tail + nth]] |= high << width[row]
    return (over + least[:, None]).astype(np.uint32).reshape(-1)[:n]


class WordEncoder:
    """Ids of whole texts. This kind of tokenizer never joins characters across white space, so words are encoded once."""

    def __init__(self, tokenizer: str, end_id: int):
        self.own, self.end = Tokenizer.from_str(tokenizer), np.array([end_id], np.uint32).tobytes()
        self.known = Recent(KEPT_BYTES, KEPT_CHARS, self._encode)
        self.closes = np.zeros(self.own.get_vocab_size(), bool)
        self.closes[[i for t, i in self.own.get_vocab().items() if t.endswith("</w>")]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.own.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Those of letters alone are encoded as one text, which is much cheaper than a call for each:
        such a word ends with the only one of its ids that closes a word."""
        plain = [w for w in words if w.lower().isalpha()]
        ids = self._ids(" ".join(plain))
        ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
        known = {w: ids[a:b].tobytes() for w, a, b in zip(plain, [0, *ends], ends)} if len(ends) == len(plain) else {}
        return [known[w] if w in known else self._ids(w).tobytes() for w in words]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as bytes."""
        split = [_WORDS.findall(t or "") for t in texts]
        ids = self.known.look_up(set().union(*split))
        return [b"".join([*map(ids.__getitem__, words), self.end]) for words in split]


def _write(tokenizer, end_id: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = hold("words", (tokenizer.value, end_id), lambda: WordEncoder(tokenizer.value, end_id))
        number, held, size = 0, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal number, held, size
            uri, file = create(folder, number, "ids")
            with file:
                ids = np.frombuffer(b"".join(x for _, x in held), np.uint32)
                blocks, start = pack(ids)
                names = np.array([0 if i is None else i for i, _ in held], "<i8")
                counts = np.array([len(x) // 4 for _, x in held], "<i8")
                for part in (MAGIC, struct.pack("<qqq", len(held), len(start), len(blocks)), names.tobytes(),
                             bytes(i is not None for i, _ in held), counts.tobytes(), start.astype("<i8").tobytes(), blocks):
                    file.write(part)
            row = [TaskContext.get().partitionId(), number, uri, len(held), size]
            number, held, size = number + 1, [], 0
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "number", "path", "n_docs", "n_ids"])

        for whole in batches:
            for lo in range(0, whole.num_rows, _READ_ROWS):
                batch = whole.slice(lo, _READ_ROWS)
                for i, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                    held.append((i, ids))
                    size += len(ids) // 4
                    if size >= FILE_IDS:
                        yield flush()
        if held:
            yield flush()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``id_col``.

    ``tokenizer`` is the content of a tokenizer file of the word kind (white space dropped). ``end_id``
    follows each document. Null texts count as empty, rows without an id come first, and repeated
    rows are each written. Returns the list of files (also written as a table): ``path``, ``n_docs``,
    ``n_ids`` and ``start``, the number of ids in all files before it.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-ids")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.repartitionByRange(n, "id").sortWithinPartitions("id")
    sent = spark.sparkContext.broadcast(tokenizer)
    files = materialize(rows.mapInArrow(_write(sent, end_id, folder), "part long, number long, path string, n_docs long, n_ids long"), "token-files")
    # One row for each file of some million ids, so one task can number them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("path", "n_docs", "n_ids", "start")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with open_file(path) as file:
                if file.read(8) != MAGIC:
                    raise ValueError(f"{path} isn't a token id file")
                docs, blocks, size = struct.unpack("<qqq", file.read(24))
                names, given, counts, start = (np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind) for n, kind in ((docs, "<i8"), (docs, "?"), (docs, "<i8"), (blocks, "<i8")))
                base = file.tell()
                end = np.concatenate([[0], np.cumsum(counts)])
                for lo in range(0, docs, _READ_ROWS):
                    hi = min(docs, lo + _READ_ROWS)
                    first, last = end[lo] // BLOCK, -(-end[hi] // BLOCK)  # the blocks that hold these documents
                    file.seek(base + start[first])
                    data = file.read((start[last] if last < blocks else size) - start[first])
                    ids = unpack(data, start[first:last] - start[first], (last - first) * BLOCK).astype("<u4").tobytes()
                    at = 4 * (end[lo : hi + 1] - first * BLOCK)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[lo:hi], mask=~given[lo:hi]), pa.array(before + end[lo:hi]), pa.array(counts[lo:hi]),
                        pa.array([ids[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())], ["id", "start", "n_tokens", "ids"])


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read files listed by ``write_token_files``: a row per document with its ``start`` among
    all ids, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers as binary)."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = files.select("path", "start").repartition(n, "path")
    return listed.mapInArrow(_read, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)
