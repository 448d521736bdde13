"""Independent SQL statements of what some jobs return, for tests.

Each ``<name>.sql`` file beside this module states a job's result in plain
SQL (DuckDB dialect) over the raw tables registered as views under their
own names. Shared building blocks (the order fact) are spliced in with
``{fact_orders}``-style placeholders so every statement stays standalone.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"

_BLOCKS = ("fact_orders", "rfm_base")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _BLOCKS)


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The standalone SQL text for ``name`` with shared blocks spliced in."""
    text = _raw(name)
    for block in _BLOCKS:
        marker = "{" + block + "}"
        if marker in text:
            inner = _raw(block)
            for b2 in _BLOCKS:
                m2 = "{" + b2 + "}"
                if m2 in inner:
                    inner = inner.replace(m2, _raw(b2))
            text = text.replace(marker, inner)
    return text.strip().rstrip(";")
