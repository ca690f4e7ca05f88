"""Numeric Column helpers: signs, non-finite handling, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest relative step of a double (2**-52); a zero actual is divided by it
# in the mean absolute percentage error instead of by zero.
MACHINE_EPSILON = 2.0 ** -52


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sign_int(c: str | Column) -> Column:
    """-1, 0 or 1 as INT; null stays null."""
    return F.signum(_col(c)).cast("int")


def is_finite(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """NaN and +-inf become null; everything else is kept."""
    c = _col(c)
    return F.when(is_finite(c), c)


def zero_fill(c: str | Column) -> Column:
    """Null, NaN and +-inf become 0."""
    return F.coalesce(finite_or_null(c), F.lit(0.0))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero on the double's value, the same way an SQL
    oracle can (``floor(|x| * 10^k + 0.5) / 10^k`` with the sign put back)."""
    c = _col(c)
    scale = float(10 ** digits)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale


def fixed_text(c: str | Column, digits: int = 2, suffix: str = "") -> Column:
    """Display text with exactly ``digits`` decimals, rounded half away from
    zero, a minus only on negative values and no grouping; null if not finite."""
    c = _col(c)
    r = round_half_up(c, digits)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    text = F.format_string(f"%.{digits}f", r)
    if suffix:
        text = F.concat(text, F.lit(suffix))
    return F.when(is_finite(c), text)


def safe_pct_change(cur: str | Column, prev: str | Column) -> Column:
    """``100 * (cur / prev - 1)``; null when either side is null or prev is 0."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev.isNotNull() & cur.isNotNull() & (prev != 0),
                  (cur / prev - 1.0) * 100.0)
