"""Numeric column expressions.

``round_tenth`` rounds to one decimal the way Python's ``round(x, 1)`` does:
half to even on the exact binary value of the double, not on its decimal
text.  Spark's ``round`` and ``bround`` work on the decimal text, so the
double nearest 17.95 (just below the tie) would wrongly go up to 18.0.

The expression stays in plain double arithmetic.  ``10 * |x|`` is formed as
``8|x| + 2|x|``; both terms are exact, so the rounding error of the sum is
recovered exactly (Fast2Sum).  The sum, its floor and the exact error then
decide the rounding without any decimal conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this magnitude every double is already a multiple of one tenth's
# precision, so rounding returns the value unchanged.
_LARGE = 1e15


def round_tenth(x: Column) -> Column:
    """Round a double to one decimal, ties to the even tenth on its binary value."""
    a = F.abs(x)
    s = a * 8.0 + a * 2.0
    err = (a * 8.0 - s) + a * 2.0
    whole = F.floor(s)
    frac = s - whole
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(whole, F.lit(2)) == 1))))
    tenth = F.when(up, whole + 1).otherwise(whole).cast("double") / 10.0
    rounded = F.when(x < 0, -tenth).otherwise(tenth)
    return F.when(a >= _LARGE, x).otherwise(rounded)


def is_finite(x: Column) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
