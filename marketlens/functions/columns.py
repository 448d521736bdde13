"""Column helpers.

All helpers return Spark ``Column`` expressions made of built-in functions,
so they stay inside whole-stage code generation and push down like any
other expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every time value in the raw exports.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``, whatever the session's time zone; anything else is null."""
    return F.when(_col(c).rlike(TIME_PATTERN), _col(c).try_cast("timestamp_ntz"))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (null if either is null)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Floored day difference ``end - start`` in 24-hour steps, as int.

    A parcel 7 hours late gives 0 and one 14 hours early gives -1, unlike
    ``datediff`` which counts calendar-day boundaries.
    """
    secs = seconds_between(end, start)
    return F.floor(secs / F.lit(_SECONDS_PER_DAY)).cast("int")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return seconds_between(end, start).cast("double") / F.lit(3600.0)


def clip(c: Column | str, lo=None, hi=None) -> Column:
    """Clamp to ``[lo, hi]`` keeping nulls null (``greatest``/``least`` would drop them)."""
    out = _col(c)
    expr = out
    if lo is not None:
        expr = F.when(out < F.lit(lo), F.lit(lo)).otherwise(expr)
    if hi is not None:
        expr = F.when(out > F.lit(hi), F.lit(hi)).otherwise(expr)
    return expr


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, 0 when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(
        n.cast("double") / d.cast("double")
    )


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals (Spark ``round``)."""
    return F.round(_col(c), digits)


def title_case(c: Column | str) -> Column:
    """Title case per run of letters, then trim.

    The text is lower-cased and split into alternating runs of letters
    (accented ones included) and non-letters; each letter run gets an upper
    first character. So ``d'oeste`` gives ``D'Oeste`` and ``-mirim`` gives
    ``-Mirim``, which ``initcap`` (word starts after spaces only) does not.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30))
    )
    return F.trim(F.array_join(cased, ""))


def period_start(ts: Column | str, period: str) -> Column:
    """First day of the period (D, W = Monday, M, Q) containing ``ts``, as date."""
    unit = {"D": "DAY", "W": "WEEK", "M": "MONTH", "Q": "QUARTER"}[period.upper()]
    return F.to_date(F.date_trunc(unit, _col(ts)))


def period_label(start: Column | str, period: str) -> Column:
    """Text label of a period given its first day.

    D ``2022-01-31``, W ``2022-01-31/2022-02-06`` (Monday/Sunday),
    M ``2022-01``, Q ``2022Q1``.
    """
    s = _col(start)
    p = period.upper()
    if p == "D":
        return F.date_format(s, "yyyy-MM-dd")
    if p == "W":
        return F.concat(
            F.date_format(s, "yyyy-MM-dd"), F.lit("/"), F.date_format(F.date_add(s, 6), "yyyy-MM-dd")
        )
    if p == "M":
        return F.date_format(s, "yyyy-MM")
    if p == "Q":
        return F.concat(F.year(s).cast("string"), F.lit("Q"), F.quarter(s).cast("string"))
    raise ValueError(f"unknown period {period!r}; expected D, W, M or Q")
