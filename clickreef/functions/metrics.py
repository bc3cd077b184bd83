"""The three kinds of division the reports use, as JVM-side column expressions.

* :func:`percent` -- ``round(100 * n / d, 2)`` on exact decimals, halves away
  from zero, NULL when ``d`` is 0.
* :func:`whole_percent` -- ``100 * n div d``, truncated like integer division.
* :func:`ratio_percent` -- the unrounded decimal ``100 * n / d`` for averaging
  ratios before a single final rounding.

All of them stay inside whole-stage codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any row count, narrow enough that Spark keeps 15 decimals
# in the quotient, so rounding to two places is exact for real counts.
_COUNT_DECIMAL = "decimal(20,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(num: Column, den: Column) -> Column:
    den = den.cast(_COUNT_DECIMAL)
    return F.try_divide(num, F.nullif(den, F.lit(0).cast(_COUNT_DECIMAL)))


def ratio_percent(n, d) -> Column:
    """Exact decimal ``100 * n / d``; NULL when ``d`` is 0 or NULL."""
    return _exact_quotient(_col(n).cast(_COUNT_DECIMAL) * F.lit(100), _col(d))


def round_half_up(x, places: int = 2) -> Column:
    """Round a decimal to ``places`` with halves away from zero, returned as double."""
    return F.round(_col(x), places).cast("double")


def percent(n, d, places: int = 2) -> Column:
    """``round(100 * n / d, places)`` computed on exact decimals, as double."""
    return round_half_up(ratio_percent(n, d), places)


def truncate(x: Column) -> Column:
    """Drop the fraction of a decimal, towards zero, as bigint."""
    return F.when(x < 0, F.ceil(x)).otherwise(F.floor(x)).cast("bigint")


def int_div(n, d) -> Column:
    """Truncating integer division ``n div d`` as bigint; NULL when ``d`` is 0."""
    return truncate(_exact_quotient(_col(n).cast(_COUNT_DECIMAL), _col(d)))


def whole_percent(n, d) -> Column:
    """``100 * n div d``: the percentage truncated to a whole number; NULL when ``d`` is 0."""
    return truncate(ratio_percent(n, d))
