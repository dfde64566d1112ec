"""Column expressions for measures, months and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medsupply.functions.text import _col, strip_ws

# Exact type for summed measures: sums are order independent, so results do
# not depend on partitioning or file order.
MEASURE_TYPE = DecimalType(38, 6)

# A valid month text: four digits, then a month 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def parse_measure(c: str | Column, default: float | None = 0) -> Column:
    """Read measure text as ``decimal(38,6)``.

    Surrounding white space is removed first; blank, null or unreadable text
    (``nan``, ``x``, ``n/a``, ``-``, ``1,2``, ``#VALUE!``) gives ``default``.
    Casting to decimal rather than double keeps ``nan`` and ``1d`` unreadable.
    """
    parsed = strip_ws(c).try_cast(MEASURE_TYPE)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(MEASURE_TYPE))


def zero_measure() -> Column:
    return F.lit(0).cast(MEASURE_TYPE)


def valid_month(c: str | Column) -> Column:
    """True when the trimmed text is ``yyyyMM`` with a month 01 to 12."""
    return strip_ws(c).rlike(MONTH_PATTERN)


def parse_month(c: str | Column) -> Column:
    """First day of the ``yyyyMM`` month, or null when the text is not valid."""
    s = strip_ws(c)
    return F.when(s.rlike(MONTH_PATTERN), F.to_date(s, "yyyyMM"))


def pct(part: Column, whole: Column, digits: int) -> Column:
    """``100 × part / whole`` rounded half to even; null when ``whole`` is 0."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)

