"""Keys, padded strings and portable hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c) -> Column:
    """Trimmed string key (the extracts pad keys and codes with blanks)."""
    if isinstance(c, str):
        return F.expr(f"trim(`{c}`)")
    return F.trim(c)


def key_upper(c) -> Column:
    if isinstance(c, str):
        return F.expr(f"upper(trim(`{c}`))")
    return F.upper(F.trim(c))


def blank_to_null(c) -> Column:
    """Trimmed value, null when empty."""
    if isinstance(c, str):
        return F.expr(f"nullif(trim(`{c}`), '')")
    t = F.trim(c)
    return F.when(F.length(t) > 0, t)


def pad_key(c, width: int = 8) -> Column:
    """Left zero-pad a key to ``width``; longer keys are never truncated."""
    c = _col(c).cast("string")
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def hash_value(c, seed) -> Column:
    """First 8 hex digits of ``md5(seed || ':' || id)`` as an unsigned integer.

    The value depends only on the seed and the id, never on partitioning or
    row order, and any SQL engine with ``md5`` computes the same number.
    """
    prefix = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(prefix, F.lit(":"), _col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(c, seed=42) -> Column:
    """``hash_value`` scaled into [0, 1)."""
    return hash_value(c, seed) / F.lit(float(2 ** 32))
