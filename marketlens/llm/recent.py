"""A bounded memory of results by key, in which keys in frequent use stay."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: About what an entry takes besides the characters of its key and the bytes of its result.
_ENTRY = 220


class Recent:
    """Two generations: a key that is used again moves to the young one; when that is full, the old one goes.

    ``size`` bounds both together, in bytes.
    """

    def __init__(self, size: int, longest: int, make: Callable[[list[str]], Iterable[bytes]]):
        self.size, self.longest, self.make = size, longest, make
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.used = 0

    def look_up(self, keys: set[str]) -> dict[str, bytes]:
        """The results for all keys; those not known are made together. Keys over the longest length aren't kept."""
        young, old = self.young, self.old
        out = {k: v for k in keys if (v := young.get(k)) is not None}
        if len(out) < len(keys):
            rest = [k for k in keys if k not in out]
            new = {k: v for k in rest if (v := old.get(k)) is not None}
            missing = [k for k in rest if k not in new]
            new.update(zip(missing, self.make(missing)))
            out.update(new)
            if self.used > self.size // 2:
                self.old, self.young, self.used = young, {}, 0
            kept = {k: v for k, v in new.items() if len(k) <= self.longest}
            self.young.update(kept)
            self.used += sum(map(len, kept)) + sum(map(len, kept.values())) + _ENTRY * len(kept)
        return out
