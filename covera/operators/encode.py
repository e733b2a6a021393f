"""Categorical encodings and numeric scalings fitted with one aggregate.

Fitted state (sorted levels, means, quantiles) is small and bounded by the
number of levels or columns; it is either collected once to build column
expressions or kept as a one-row table cross-joined to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covera.operators import profile
from covera.operators.relational import union_all
from covera.session import fresh_path

MAX_LEVELS = 100_000


def fit_levels(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list:
    """Distinct non-null values of ``col`` in ascending order."""
    rows = (df.select(col).where(F.col(col).isNotNull()).distinct()
            .orderBy(col).limit(max_levels + 1).collect())
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return [r[0] for r in rows]


def level_table(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Every distinct non-null value of ``col`` with its 0-based position in ascending order.

    The values are sorted in ranges, so there may be any number of them; only
    the sizes of the ranges are added up in one place.
    """
    path = fresh_path(df.sparkSession, "levels")
    (df.select(F.col(col)).where(F.col(col).isNotNull()).distinct().repartitionByRange(col).sortWithinPartitions(col)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(F.broadcast(sizes), "_range").select(col, (F.col("_at") + F.col("_shift")).cast("int").alias(name))


def with_codes(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the position of each column's value among its sorted levels; null for null."""
    for col, name in names.items():
        df = df.join(level_table(df, col, name), col, "left")
    return df


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """``(id, feature, value)``: one row per input row and level, named ``<col>_<level>``."""
    levels = [level_table(df, c).where(F.col("code") >= int(drop_first)).select(
        F.lit(i).alias("_place"), F.col(c).cast("string").alias("_level"), F.concat(F.lit(f"{c}_"), c).alias("feature"))
        for i, c in enumerate(cols)]
    held = F.array(*[F.col(c).cast("string") for c in cols])[F.col("_place")]
    return (df.select(id_col, *cols).crossJoin(union_all(levels))  # the result has all these rows
            .select(id_col, "feature", F.coalesce((held == F.col("_level")).cast("int"), F.lit(0)).alias("value")))


def binary_bits(df: DataFrame, col: str, name: str = "bits") -> DataFrame:
    """``df`` with the bits of the 1-based sorted ordinal of ``col``, most significant first; null is 0."""
    levels = level_table(df, col, "_code")
    width = max(1, levels.count().bit_length())
    ordinal = F.coalesce(F.col("_code") + 1, F.lit(0))
    bits = F.array(*[F.shiftright(ordinal, width - 1 - b).bitwiseAND(1).cast("int") for b in range(width)])
    return df.join(levels, col, "left").select(*df.columns, bits.alias(name))


def backward_difference(df: DataFrame, col: str) -> DataFrame:
    """Each of the K sorted levels with its contrasts: ``-(K-j)/K`` for level i <= j, else ``j/K``."""
    levels = level_table(df, col)
    k = levels.count()
    return levels.select(col, F.expr(f"""transform(filter(sequence(0, {k} - 1), j -> j > 0),
        j -> CASE WHEN code < j THEN -({k} - j) / {k}D ELSE j / {k}D END)""").alias("contrasts"))


def backward_difference_table(df: DataFrame | None, levels: Sequence) -> list[tuple]:
    """The same for levels that are few enough to become model columns."""
    k = len(levels)
    return [(lv, [(-(k - j) / k) if i <= j else (j / k) for j in range(1, k)]) for i, lv in enumerate(levels, start=1)]


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with mean, population std, min, max, max |x| and quartiles."""
    m = profile.moments(df, cols)
    q = profile.column_quantiles(df, cols, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    return m.crossJoin(q)


def standard(c: str) -> Column:
    return F.when(F.col(f"{c}__std_pop") > 0,
                  (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std_pop")).otherwise(F.lit(0.0))


def minmax(c: str) -> Column:
    rng = F.col(f"{c}__max") - F.col(f"{c}__min")
    return F.when(rng > 0, (F.col(c) - F.col(f"{c}__min")) / rng).otherwise(F.lit(0.0))


def robust(c: str) -> Column:
    iqr = F.col(f"{c}__q75") - F.col(f"{c}__q25")
    return F.when(iqr != 0, (F.col(c) - F.col(f"{c}__median")) / iqr).otherwise(F.lit(0.0))


def maxabs(c: str) -> Column:
    return F.when(F.col(f"{c}__maxabs") > 0, F.col(c) / F.col(f"{c}__maxabs")).otherwise(F.lit(0.0))


def unit_norm(cols: Sequence[str]) -> list[Column]:
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    return [F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)) for c in cols]


def shifted_log_fit(df: DataFrame, col: str) -> DataFrame:
    """One-row table with the shift ``|min|``."""
    return df.agg(F.abs(F.min(col)).alias(f"{col}__shift"))


def shifted_log(c: str) -> Column:
    return F.log1p(F.col(c) + F.col(f"{c}__shift"))


def shifted_log_inverse(y: Column, c: str) -> Column:
    return F.expm1(y) - F.col(f"{c}__shift")
