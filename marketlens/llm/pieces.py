"""Exact subword encoding and decoding with a merge-type (BPE) SentencePiece model."""

from __future__ import annotations

import codecs
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.held import hold
from marketlens.llm.recent import Recent

SPACE = "▁"
#: Bytes of encoded chunks of text that a process remembers, and the longest chunk that it does.
KEPT_BYTES, KEPT_CHARS = 48 << 20, 64
#: Pairs of pieces whose test a process remembers.
KEPT_PAIRS = 150_000
_SLICE = 500

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTable:
    """A vocabulary with the table of last pieces.

    Each prefix of a text has one encoding, and the encoding of a prefix is the encoding of a shorter one
    plus its last piece. So it is enough to store the last piece of each prefix. Among the pieces that end at a
    position (found by an automaton), the right one is that which merging leaves next to the
    last piece before it. Reading the table backwards gives the ids.
    """

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = own.get_piece_size()
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in range(n) if own.is_byte(i)}
        special = {i for i in range(n) if own.is_control(i) or own.is_unknown(i) or own.is_unused(i) or own.is_byte(i)}
        self.ids = {own.id_to_piece(i): i for i in range(n) if i not in special}
        self.scores = {own.id_to_piece(i): own.get_score(i) for i in self.ids.values()}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.ids):
            raise ValueError("pieces that reach over white space aren't supported")
        self.automaton = ahocorasick.Automaton()
        #: The score and the halves of each piece's last merge; a character needs none.
        self.halves: dict[str, tuple[float, str, str]] = {}
        for piece in self.ids:
            parts = self.merge(piece, 2)
            if len(parts) <= 2:  # others never come out of merging
                self.automaton.add_word(piece, (piece, len(piece)))
                self.halves[piece] = (self.scores[piece], *parts) if len(parts) == 2 else (math.inf, piece, piece)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known = Recent(KEPT_BYTES, KEPT_CHARS, lambda chunks: map(self._encode_chunk, chunks))

    def merge(self, text: str, least: int = 1) -> list[str]:
        """Merge the neighbours whose union has the best score (the leftmost of equals) until none is left, or ``least`` parts are."""
        parts = list(text)
        while len(parts) > least:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: str, piece: str) -> bool:
        """Whether merging their joined text gives just these two pieces.

        It takes back the merges of both, the last one first. Parts that meet at the border must not have a union that would have been merged earlier.
        """
        if len(self.fits) >= KEPT_PAIRS:
            self.fits.clear()
        a, b, next_merge, before_equal = left, piece, -math.inf, False
        while True:
            union = self.scores.get(a + b)
            if union is not None and (union > next_merge or (before_equal and union == next_merge)):
                out = False
                break
            (x, _, end), (y, start, _) = self.halves[a], self.halves[b]
            if x == y == math.inf:
                out = True
                break
            # Of equal merges, the left one comes first.
            a, b, next_merge, before_equal = (end, b, x, False) if x < y else (a, start, y, True)
        self.fits[left, piece] = out
        return out

    def _encode_chunk(self, text: str) -> bytes:
        last: list[str | None] = [None] * (len(text) + 1)  # the entry more is what stands before the text
        known, ids = self.fits.get, self.ids
        for end, (piece, n) in self.automaton.iter(text):  # the longest first; one of them fits
            if last[end] is None:
                left = last[end - n]
                if left is None or (fit := known((left, piece))) or (fit is None and self._fit(left, piece)):
                    last[end] = piece
        out, at = [], len(text)
        while at:
            piece = last[at - 1]
            if piece is None:
                out += [self.bytes[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                out.append(ids[piece])
                at -= len(piece)
        return array("i", out[::-1]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, without begin or end ids."""
        split = [_CHUNKS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        ids = self.known.look_up(set().union(*split))
        return [np.frombuffer(b"".join(map(ids.__getitem__, chunks)), np.int32) for chunks in split]


class PieceTexts:
    """The text of each piece, for decoding."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)

        def surface(i: int) -> bytes:
            if own.is_byte(i):
                return bytes([int(own.id_to_piece(i)[3:5], 16)])
            return b"" if own.is_control(i) else " ⁇ ".encode() if own.is_unknown(i) else own.id_to_piece(i).replace(SPACE, " ").encode()

        self.surface = [surface(i) for i in range(own.get_piece_size())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space put before the first word goes, and a byte that forms no character becomes U+FFFD."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "each_byte")


#: Merging never crosses the start of a run of spaces or a line break, so these encode independently.
_CHUNKS = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")



def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *values]))


def _add_column(df: DataFrame, source: str, target: str, kind: str, change) -> DataFrame:
    """Append a column that ``change`` (a list of slices' values to an Arrow array) makes of another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(lo, _SLICE)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], change(batch.column(batch.num_columns - 1))], [*batch.schema.names[:-1], target])

    kept = [c for c in df.columns if c != target]
    plain = df.select(*[F.col(f"`{c}`") for c in kept], F.col(source).alias("__source"))
    schema = df.select(*[F.col(f"`{c}`") for c in kept], F.expr(f"cast(null as {kind})").alias(target)).schema
    return plain.mapInArrow(run, schema)


def encode_pieces(df: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Append the piece ids of every whole text; null and empty texts give an empty list.

    All rows and columns stay; a column named like ``ids_col`` is replaced. ``model`` is the content of a model file.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    return _add_column(df, text_col, ids_col, "array<int>", lambda x: _lists(hold("pieces", sent.value, lambda: PieceTable(sent.value)).encode(x.to_pylist())))


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Append the text of every list of piece ids; null lists give an empty text."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def texts(lists: pa.Array) -> pa.Array:
        lists = lists if not lists.null_count else pc.if_else(lists.is_null(), pa.scalar([], lists.type), lists)
        at, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        own = hold("piece texts", sent.value, lambda: PieceTexts(sent.value))
        return pa.array([own.decode(ids[a:b]) for a, b in zip(at[:-1], at[1:])], pa.string())

    return _add_column(df, ids_col, text_col, "string", texts)
