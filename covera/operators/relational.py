"""Relational building blocks: latest versions, child aggregates, ranks, bands.

Every operator here is expressed with DataFrame operations so Catalyst can
push filters and prune columns into the scans.  Group statistics are
computed with ``groupBy`` (partial aggregation before the shuffle) and joined
back, rather than with whole-partition windows, so that a key holding a large
share of the rows is pre-reduced on the map side and the join that follows
can be split by AQE's skew handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def large(side: DataFrame) -> DataFrame:
    """Mark one side of a join as having a row per policy, client or other item of the book.

    Both sides are then shuffled.  Compressed files make such a table look small enough to
    broadcast, but its copy on the driver and on each executor grows with the book.
    """
    return side.hint("merge")


def latest(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose ``version`` equals the highest version of their key.

    Ties (distinct rows sharing the top version) are all kept.
    """
    top = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(large(top), on=[*keys, version], how="left_semi").select(*df.columns)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             descending: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order``.

    The choice is made with ``min``/``max`` over a struct whose leading fields
    are the order columns and whose remaining fields are all other columns,
    so it is deterministic and runs as a partial aggregate.
    """
    other = [c for c in df.columns if c not in keys]
    if all(isinstance(o, str) for o in order):
        fields = ", ".join([f"`{o}` AS _o{i}" for i, o in enumerate(order)] + [f"`{c}`" for c in other])
        pick = F.expr(f"{'max' if descending else 'min'}(struct({fields}))")
    else:
        order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
        packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                          *[F.col(c) for c in other])
        pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.selectExpr(*[f"`{k}`" for k in keys], *[f"_row.`{c}` AS `{c}`" for c in other])


def attach_aggregates(base: DataFrame, child: DataFrame, on: Sequence[str],
                      aggs: dict[str, Column], defaults: dict[str, object] | None = None
                      ) -> DataFrame:
    """Aggregate ``child`` per ``on`` first, then left-join onto ``base``.

    Aggregating before the join prevents fan-out; ``defaults`` fills keys
    with no child rows (e.g. 0 for counts and sums).
    """
    agg = child.groupBy(*on).agg(*[expr.alias(name) for name, expr in aggs.items()])
    out = base.join(agg, on=list(on), how="left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(out.schema[name].dataType)))
    return out


def flag_exists(a: DataFrame, b: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add a 0/1 column telling whether a matching row exists in ``b``."""
    hit = b.select(*on).distinct().withColumn(name, F.lit(1))
    return a.join(hit, on=list(on), how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def interval_join(a: DataFrame, b: DataFrame, keys: Sequence[str], lo: str, hi: str,
                  t: str, how: str = "left") -> DataFrame:
    """Join on ``keys`` with the range residual ``lo <= t < hi``."""
    bk = b.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                  *[c for c in b.columns if c not in keys])
    cond = [a[k] == bk[f"_k_{k}"] for k in keys] + [bk[t] >= a[lo], bk[t] < a[hi]]
    return a.join(bk, cond, how).drop(*[f"_k_{k}" for k in keys])


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str],
         closed: str = "right") -> Column:
    """First matching contiguous band of a value; null stays null.

    With ``closed='right'`` band i holds ``edges[i-1] < x <= edges[i]``;
    with ``closed='left'`` it holds ``edges[i-1] <= x < edges[i]``.  There is
    one more label than edges; the last label is open above.
    """
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for edge, label in zip(edges, labels):
        cond = x <= edge if closed == "right" else x < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(x.isNotNull(), labels[len(edges)])
    return expr


def global_rank(df: DataFrame, value: str, name: str = "rank", buckets: int = 256,
                method: str = "min") -> DataFrame:
    """Rank of ``value`` over the whole table without a single-task window.

    Two phases: the rows are reduced to distinct values with their counts
    (so a value shared by a third of the rows becomes one row), the distinct
    values are split into ``buckets`` ranges by approximate quantiles, each
    range is ranked on its own, and small per-range offsets are added.
    ``method='min'`` gives SQL ``rank()`` (ties share the lowest rank),
    ``'max'`` the highest rank of the tie.  Null values get a null rank.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_n")))
    cuts = counts.agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)],
                                          10000).alias("_cuts"))
    located = (counts.crossJoin(F.broadcast(cuts))
               .withColumn("_b", F.size(F.filter("_cuts", lambda q: q < F.col(value))))
               .drop("_cuts"))
    w = Window.partitionBy("_b").orderBy(value)
    located = located.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = located.groupBy("_b").agg(F.sum("_n").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_size")
    ranked = located.join(F.broadcast(offsets), "_b")
    if method == "min":
        r = F.col("_offset") + F.col("_before") + 1
    else:
        r = F.col("_offset") + F.col("_before") + F.col("_n")
    ranked = ranked.select(value, r.alias(name))
    return df.join(large(ranked), on=value, how="left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name."""
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def columns_by_type(df: DataFrame, kind: str) -> list[str]:
    """Names of numeric (``kind='numeric'``) or other (``'categorical'``) columns."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    out = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        is_num = t in numeric or t.startswith("decimal")
        if (kind == "numeric") == is_num:
            out.append(f.name)
    return out


def parse_range(c: Column | str) -> Column:
    """``'20-40'`` to ``struct(start, end, mid)``; malformed text gives nulls."""
    x = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.trim(x), r"\s*-\s*")
    lo = F.when(F.size(parts) == 2, parts.getItem(0)).try_cast("double")
    hi = F.when(F.size(parts) == 2, parts.getItem(1)).try_cast("double")
    return F.struct(lo.alias("start"), hi.alias("end"), ((lo + hi) / 2).alias("mid"))


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def head(df: DataFrame, n: int, order: Sequence[str], last: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in a total order; a top-k, not a full sort."""
    cols = [F.desc(c) if last else F.asc(c) for c in order]
    return df.orderBy(*cols).limit(n)


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Reproducible sample: rows whose id hash falls below ``fraction``."""
    from covera.functions.keys import unit_hash
    return df.where(unit_hash(F.col(id_col).cast("string"), seed) < fraction)
