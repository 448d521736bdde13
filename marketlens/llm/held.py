"""One large object in each Python process, so that those of earlier stages don't pile up."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

_held: list = [None, None, None]


def hold(kind: str, source: Any, make: Callable[[], Any]) -> Any:
    """The object of this kind made from ``source``; kept for the next task until another one is asked for."""
    if _held[0] != kind or not (_held[1] is source or _held[1] == source):
        release()  # the old one goes before the new one is made
        _held[:] = kind, source, make()
    return _held[2]


def release() -> None:
    """Free what the process holds, for tasks that need no such object."""
    if _held[0] is not None:
        _held[:] = None, None, None
        gc.collect()  # the objects may refer to themselves
