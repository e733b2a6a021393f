"""Integer ``yyyymmdd`` dates as stored in the extracts.

``99999999`` means open or unknown and ``0`` means missing; both, and any
value that is not a real calendar date, become null.  ``as_of`` is always an
explicit integer date, never the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting day used by the jobs: data runs to 2024-12-31.
AS_OF = 20250101


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c) -> Column:
    """``yyyymmdd`` integer to ``DATE``; sentinels and impossible dates to null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN `{c}` BETWEEN 10000101 AND 99991231 "
                      f"THEN try_to_date(CAST(`{c}` AS STRING), 'yyyyMMdd') END")
    return F.when(c.between(10000101, 99991231),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def valid_int_date(c) -> Column:
    """The integer itself when it is a real date, else null."""
    c = _col(c)
    return F.when(int_to_date(c).isNotNull(), c)


def as_of_date(as_of: int = AS_OF) -> Column:
    return F.to_date(F.lit(str(as_of)), "yyyyMMdd")


def completed_years(birth, as_of: int = AS_OF) -> Column:
    """Completed years between a ``yyyymmdd`` birth and ``as_of``."""
    b = valid_int_date(birth)
    return F.floor((F.lit(as_of) - b) / F.lit(10000)).cast("int")


def days_between(start, end) -> Column:
    """Days from ``start`` to ``end`` (both DATE columns)."""
    return F.datediff(_col(end), _col(start))


def month_boundaries(start, end) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (DATEs)."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def date_to_int(c) -> Column:
    """``DATE`` to its ``yyyymmdd`` integer."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def parse_date(c, pattern: str, latest_year: int = 2068) -> Column:
    """Text to ``DATE`` by a pattern such as ``dd/MM/yy``; other text gives null.

    Years of two digits fall in the hundred years up to ``latest_year``.
    """
    found = F.try_to_date(_col(c), pattern)
    if "yy" in pattern and "yyy" not in pattern:
        return F.when(F.year(found) > latest_year, F.add_months(found, -1200)).otherwise(found)
    return found
