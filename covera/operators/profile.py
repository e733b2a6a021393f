"""Profiling: quantiles, modes, summaries, missing values, repeats, shapes.

Reduced intermediates (distinct values with counts, their positions) are
persisted because each is read several times by the lookups below.

Exact quantiles are computed without buffering a group in one task: rows are
first reduced to distinct ``(group, value, count)``; each group's distinct
values are split into ranges by an approximate sketch; values are ranked
within their range and offset by the sizes of earlier ranges.  The value at
any rank can then be found by an equi-join on ``(group, range)``, so a group
holding a third of the rows is spread over many tasks like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_G = "_grp"


def _grouped(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a non-null string group key, so null group values join like others."""
    if not by:
        return df.withColumn(_G, F.lit("*"))
    return df.withColumn(_G, F.to_json(F.struct(*[F.col(c) for c in by])))


def _group_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(_G).agg(*[F.first(c).alias(c) for c in by])


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), ranges: int = 64
                ) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their cumulative position inside each group.

    Returns ``(located, groups)``: ``located`` has ``by, value, _c`` (count),
    ``_b`` (range) and ``_cum`` (rows before this value in the group);
    ``groups`` has ``by, _n`` (non-null rows) and ``_cuts``.
    """
    counts = (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    probs = [i / ranges for i in range(1, ranges)]
    groups = counts.groupBy(*by).agg(
        F.sum("_c").alias("_n"),
        F.percentile_approx(value, probs, 10000).alias("_cuts"))
    located = (counts.join(groups.drop("_n"), list(by))
               .withColumn("_b", F.size(F.filter("_cuts", lambda q: q < F.col(value))))
               .drop("_cuts"))
    within = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    located = located.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    sizes = located.groupBy(*by, "_b").agg(F.sum("_c").alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    located = (located.join(offsets.select(*by, "_b", "_off"), [*by, "_b"])
               .withColumn("_cum", F.col("_off") + F.col("_before"))
               .drop("_off", "_before").persist(StorageLevel.MEMORY_AND_DISK))
    return located, groups.persist(StorageLevel.MEMORY_AND_DISK)


def _value_at(located: DataFrame, offsets: DataFrame, targets: DataFrame, by: list[str],
              value: str, rank_col: str, out: str) -> DataFrame:
    """Value at 0-based ``rank_col`` per target row (equi-join on range)."""
    t = targets.join(offsets, by).where(
        (F.col(rank_col) >= F.col("_off")) & (F.col(rank_col) < F.col("_off") + F.col("_size")))
    t = t.drop("_off", "_size")
    hit = t.join(located, [*by, "_b"]).where(
        (F.col(rank_col) >= F.col("_cum")) & (F.col(rank_col) < F.col("_cum") + F.col("_c")))
    return hit.select(*[c for c in targets.columns], F.col(value).cast("double").alias(out))


def quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
              names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q (n - 1)``.

    One row per group with one double column per quantile (``names`` or
    ``q<percent>``); groups with no non-null value are absent.
    """
    names = list(names or [f"q{int(round(q * 100)):02d}" for q in qs])
    data, keys = _grouped(df, by), [_G]
    located, groups = value_ranks(data, value, keys)
    sizes = located.groupBy(*keys, "_b").agg(F.sum("_c").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    spec = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(qs)])
    targets = (groups.select(*keys, "_n", F.explode(spec).alias("t"))
               .select(*keys, "_n", "t.qi", "t.q")
               .withColumn("_pos", F.col("q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos").cast("long"))
               .withColumn("_hi", F.ceil("_pos").cast("long")))
    lo = _value_at(located, offsets, targets, keys, value, "_lo", "_vlo")
    hi = _value_at(located, offsets, targets.select(*keys, "qi", "_hi"), keys, value, "_hi", "_vhi")
    both = lo.join(hi.drop("_hi"), [*keys, "qi"])
    interp = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    long = both.select(*keys, "qi", interp.alias("_v"))
    wide = long.groupBy(*keys).agg(*[F.max(F.when(F.col("qi") == i, F.col("_v"))).alias(n)
                                     for i, n in enumerate(names)])
    if by:
        wide = wide.join(_group_values(data, by), _G)
    return wide.select(*by, *names)


def mode(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "mode",
         with_count: bool = False) -> DataFrame:
    """Most frequent non-null value per group; ties take the smallest value."""
    data, keys = _grouped(df, by), [_G]
    counts = data.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_c")).alias("_neg"),
                                                    F.col(value).alias("_v"))).alias("_m"))
    cols = [F.col("_m._v").alias(name)]
    if with_count:
        cols.append((-F.col("_m._neg")).alias(f"{name}_count"))
    out = best.select(*keys, *cols)
    if by:
        out = out.join(_group_values(data, by), _G)
    return out.select(*by, *[c for c in out.columns if c not in (_G, *by)])


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: count, mean, population and sample std, min, max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_pop(x).alias(f"{c}__std_pop"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.max(F.abs(x)).alias(f"{c}__maxabs")]
    return df.agg(*aggs)


def adjusted_skew(x: Column) -> Column:
    """Bias-adjusted sample skewness ``g1 sqrt(n(n-1))/(n-2)``; null if n < 3."""
    n = F.count(x)
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.stddev_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def missing_counts(df: DataFrame, table: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """``(table_name, column_name, n_missing, share)`` for every column.

    Nulls count as missing, so do blank strings and any sentinel condition
    given in ``extra`` for a column.
    """
    extra = extra or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cond = c.isNull()
        if field.dataType.simpleString() == "string":
            cond = cond | (F.trim(c) == "")
        if field.name in extra:
            cond = cond | extra[field.name]
        aggs.append(F.count_if(cond).alias(field.name))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         F.col(f"`{f.name}`").cast("bigint").alias("n_missing"))
                                for f in df.schema.fields]))
    return (wide.select("_rows", stack.alias("s"))
            .select(F.lit(table).alias("table_name"), "s.column_name", "s.n_missing",
                    (F.col("s.n_missing") / F.col("_rows")).alias("share")))


def repeat_counts(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows, repeats beyond the first of whole rows, and of the key."""
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_d"))
    distinct_keys = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("_k"))
    return (n.crossJoin(distinct_rows).crossJoin(distinct_keys)
            .select(F.lit(table).alias("table_name"), "n_rows",
                    (F.col("n_rows") - F.col("_d")).alias("exact_repeats"),
                    (F.col("n_rows") - F.col("_k")).alias("key_repeats")))


def histogram(df: DataFrame, value: str, bins: int, by: str) -> DataFrame:
    """Equal-width bin counts from the overall min to max; max in the last bin.

    Every (group, bin) pair is returned, zero counts included.
    """
    x = F.col(value)
    rng = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    with_bin = df.crossJoin(F.broadcast(rng)).withColumn(
        "bin", F.least(F.lit(bins), F.when(w > 0, F.floor((x - F.col("_lo")) / w) + 1)
                       .otherwise(F.lit(1))).cast("int"))
    counts = with_bin.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (df.select(by).distinct().crossJoin(
        F.broadcast(rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))))
    w2 = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counts, [by, "bin"], "left")
            .select(by, "bin", (F.col("_lo") + (F.col("bin") - 1) * w2).alias("lo"),
                    (F.col("_lo") + F.col("bin") * w2).alias("hi"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def gaussian_kde(df: DataFrame, value: str, by: str, grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density on a fixed grid per group.

    Bandwidth ``1.06 s n^(-1/5)`` (Silverman) per group.  Equal values are
    counted first, so each distinct value, not each row, meets the grid points.
    """
    data = _grouped(df, [by])
    stats = data.groupBy(_G).agg(F.count(value).alias("_n"), F.stddev_samp(value).alias("_s"))
    stats = stats.withColumn("_h", 1.06 * F.col("_s") * F.pow(F.col("_n"), -0.2))
    g = F.array(*[F.lit(float(v)) for v in grid])
    x = data.groupBy(_G, by, value).agg(F.count("*").alias("_c")).join(stats, _G)
    z = (F.col("grid") - F.col(value)) / F.col("_h")
    pts = x.select(_G, by, value, "_c", "_n", "_h", F.explode(g).alias("grid"))
    dens = pts.groupBy(_G, "grid").agg(F.first(by).alias(by),
        (F.sum(F.col("_c") * F.exp(-0.5 * z * z)) / (F.first("_n") * F.first("_h") * math.sqrt(2 * math.pi)))
        .alias("density"))
    return dens.select(by, "grid", "density")


def column_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float],
                     names: Sequence[str]) -> DataFrame:
    """Exact quantiles of several columns in one job.

    The columns are melted into ``(column, value)`` rows and ranked as groups
    of one pass, instead of one plan per column.  Returns one row with
    ``<col>__<name>`` columns.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_x")) for c in cols
    ])).alias("_m")).select("_m._col", "_m._x")
    q = quantiles(long, "_x", qs, by=["_col"], names=list(names))
    return q.agg(*[F.max(F.when(F.col("_col") == c, F.col(n))).alias(f"{c}__{n}")
                   for c in cols for n in names])
