"""Exact money arithmetic, rounding and guarded ratios.

Sums stay decimal until the last step: scaling multiplies by a decimal power
of ten (never ``power``, which yields a double), and rounding is half away
from zero on the exact value. Ratios never fail on a zero divisor; they
return NULL so one empty group cannot fail a large job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import col

MILLIONS = 6
THOUSANDS = 3

# Sums of decimal(18,4) are decimal(28,4); dividing two such values keeps ten
# fractional digits, enough that rounding to a few places is exact in practice.
_RATIO_OPERAND = T.DecimalType(28, 4)


def total(c) -> Column:
    """Exact decimal sum widened to decimal(38,4)."""
    return F.sum(col(c)).cast(T.DecimalType(38, 4))


def scale_round(x, exponent: int, places: int, scale: int = 4) -> Column:
    """x / 10**exponent rounded half away from zero, computed in decimal, as double.

    The operand is narrowed to decimal(28, scale) so the product keeps every
    digit (28 + 6 + 1 <= 38): the rounding sees the exact scaled value.
    """
    factor = F.lit(Decimal(1).scaleb(-exponent))
    value = col(x).cast(T.DecimalType(28, scale))
    return F.round(value * factor, places).cast("double")


def millions(x, places: int = 2) -> Column:
    return scale_round(x, MILLIONS, places)


def thousands(x, places: int = 1) -> Column:
    return scale_round(x, THOUSANDS, places)


def scale_truncate(n, exponent: int) -> Column:
    """Whole units of 10**exponent, truncated toward zero (SQL ``div``)."""
    return F.call_function("div", col(n).cast("long"), F.lit(10 ** exponent)).cast("long")


def ratio(part, whole) -> Column:
    """part / whole as a double, NULL when whole is NULL or zero."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double"))


def rounded_ratio(part, whole, places: int) -> Column:
    """part / whole rounded half away from zero on the exact decimal quotient."""
    q = F.try_divide(col(part).cast(_RATIO_OPERAND), col(whole).cast(_RATIO_OPERAND))
    return F.round(q, places).cast("double")


def growth_rate(cur, prev, places: int | None = None) -> Column:
    """(cur - prev) / prev; NULL when prev is NULL or zero. Optionally rounded."""
    change = col(cur) - col(prev)
    if places is None:
        return ratio(change, prev)
    return rounded_ratio(change, prev, places)


def whole_units(x) -> Column:
    """Round a decimal to whole units, half away from zero, as decimal(38,0)."""
    return F.round(col(x), 0).cast(T.DecimalType(38, 0))


def switch_bands(rules, default=None) -> Column:
    """First matching (predicate, label) wins, like a SWITCH(TRUE(), ...) measure."""
    expr = None
    for predicate, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(predicate, value) if expr is None else expr.when(predicate, value)
    if expr is None:
        return F.lit(default)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))
