"""Column expressions of the sales layer; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_prefix(column: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``: all of it without one, '' for a leading one.

    A NULL input gives NULL.  Used as the make prefix of a ``Model_ID``.
    """
    return F.substring_index(F.col(column) if isinstance(column, str) else column, sep, 1)


def cast_column(column: Column | str, data_type: str) -> Column:
    """Cast, e.g. ``Year`` to its decimal text with ``cast_column('Year', 'string')``."""
    return (F.col(column) if isinstance(column, str) else column).cast(data_type)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when either side is NULL or the divisor is 0.

    ``try_divide`` keeps the job from failing under ANSI arithmetic.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def revenue_per_unit(revenue: Column | str = "Revenue",
                     units: Column | str = "Units_Sold") -> Column:
    """``RevPerUnit``: revenue divided by units sold, unrounded."""
    return ratio(revenue, units)


def iso_day(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``YYYY-MM-DD`` with zero padding; NULL when a part is NULL."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.format_string("%04d-%02d-%02d", y, m, d))


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where NULL equals NULL, so a NULL key is an ordinary member."""
    return left.eqNullSafe(right)
