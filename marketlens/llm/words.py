"""Words of many texts at once: numpy finds and hashes them in the Arrow buffers of a column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) * np.uint64(_ODD))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values that is true within the given ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


#: Anything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_lower = np.arange(256)
_lower[0x41:0x5B] += 32
#: A number for each byte; A-Z share those of a-z.
_BYTE = seeds(256, 1)[_lower]
_NO_DIGITS = np.where(byte_class((0x30, 0x39)), _BYTE[0x30], _BYTE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    out = _powers[kind]
    if len(out) < n:
        base = _ODD if kind == "up" else pow(_ODD, -1, 1 << 64)
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        out = np.cumprod(steps)
        if n <= SLICE_BYTES + 1:  # those for longer texts would fill the memory of all later stages
            _powers[kind] = out
    return out


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields first row, end row, the rows' byte offsets and their bytes. Null counts as empty.
    """
    n = len(texts)
    if not n:
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = min(n, max(lo + 1, int(np.searchsorted(at, at[lo] + limit, "right")) - 1))
        yield lo, hi, at[lo : hi + 1] - at[lo], raw[at[lo] : at[hi]]
        lo = hi


def find_words(data: np.ndarray, rows: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the bytes that ``inside`` marks; a run ends with its row.

    Returns starts, ends and, for each row, the index of its first word (one more entry at the end).
    """
    within = inside[data]
    begins, stops = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    stops[:-1] &= ~within[1:]
    first = rows[:-1][rows[:-1] < len(data)]
    begins[first] = within[first]
    last = rows[1:][rows[1:] > 0] - 1
    stops[last] = within[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(stops) + 1, np.searchsorted(start, rows)


def running(values: np.ndarray) -> np.ndarray:
    """Running hash sums of 64-bit numbers, from which ``hashes`` reads the hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values))[: len(values)], out=out[1:])
    return out


def sums(data: np.ndarray, digits: bool = True) -> np.ndarray:
    """Running hash sums of bytes, blind to the case of A-Z; without ``digits``, all digits are alike."""
    return running((_BYTE if digits else _NO_DIGITS)[data])


def hashes(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans."""
    return mix((totals[end] - totals[start]) * _power("down", len(totals))[start])


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of each row; a shorter row gives one hash of all its words.

    Returns the hashes and, for each row, the index of its first one (one more entry at the end).
    """
    n, counts = len(words), np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros(n, np.uint64)
    for j, factor in enumerate(seeds(k, 2) | np.uint64(1)):
        if j < n:
            out[: n - j] += np.where(row[j:] == row[: n - j], words[j:] * factor, np.uint64(0))
    at = np.arange(n)
    whole = (at + k <= first[1:][row]) | (at == first[:-1][row])
    return mix(out[whole]), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(1, counts - k + 1), 0))])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
