"""Numeric expressions: lenient parsing, half-even rounding, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enumera.functions.text import py_strip

# A decimal number with optional sign, fraction and exponent.  Casting alone
# would also accept Java forms such as "1.5d" or "Infinity".
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

EPS = 1e-9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Text that reads as a decimal number becomes that double, else null.

    Numeric input is passed through as a double.
    """
    col = _col(c)
    raw = col.cast("string")
    text = py_strip(raw)
    # Most values are already bare numbers; only the rest pay for the
    # white-space strip (a match has no white space to strip).
    return (F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
            .when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even on the scaled double, the way NumPy does."""
    col = _col(c)
    if digits == 0:
        return F.rint(col)
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio_or_inf(num, den) -> Column:
    """``num / den`` with +Infinity for x/0 (x > 0) and null for 0/0."""
    n, d = _col(num), _col(den)
    return (F.when(d != 0, n / d)
            .when(n > 0, F.lit(float("inf")))
            .when(n < 0, F.lit(float("-inf"))))


def clip_at_zero(c) -> Column:
    """Raise negative values to 0; null stays null."""
    col = _col(c)
    return F.when(col < 0, F.lit(0)).otherwise(col)
