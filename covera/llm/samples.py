"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out() -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, expected: int) -> DataFrame:
    """Rows to learn from: about ``expected`` per label value, chosen by a hash of doc_id.

    Held-out rows and rows without id, label or text never enter.  The counts
    read no texts, and a label with fewer rows keeps them all.
    """
    known = docs.where(~held_out()).where(f"doc_id is not null and {label} is not null and text is not null")
    shares = known.groupBy(label).agg((F.lit(expected) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.join(F.broadcast(shares), label).where(chance < F.col("share")).drop("share")
