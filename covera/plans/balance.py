"""Training tables whose classes are balanced by synthetic rows between neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.keys import unit_hash
from covera.operators import encode, profile
from covera.operators.metric_index import nearest_points
from covera.operators.sample import hash_rank
from covera.plans.marts import Book, lapse_life_mart
from covera.session import fresh_path

LAPSE_NUMBERS = ["entry_age", "smoker", "q1", "q2", "q3", "q4"]
LAPSE_CATEGORIES = ["product", "frequency", "bmi_band", "sex", "marital", "life_stage"]


def scaled_features(df: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``df`` with ``features``: numbers, then an indicator per sorted level, each scaled to [0, 1].

    A missing number counts as the median, a missing level has no indicator,
    and a column that never varies is 0.
    """
    medians = profile.column_quantiles(df.select(*[F.col(c).cast("double").alias(c) for c in numbers]), numbers, [0.5],
                                       ["median"])
    cells = [F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median")) for c in numbers]
    cells += [F.when(F.col(c) == v, 1.0).otherwise(0.0) for c in categories for v in encode.fit_levels(df, c)]
    raw = df.crossJoin(F.broadcast(medians)).select(*df.columns, F.array(*cells).alias("features"))
    ends = raw.agg(*[F.array(*[f(F.col("features")[i]) for i in range(len(cells))]).alias(n)
                     for n, f in (("low", F.min), ("high", F.max))])
    scaled = F.expr("""transform(features, (v, i) -> CASE WHEN high[i] > low[i] THEN (v - low[i]) / (high[i] - low[i])
                                                          WHEN high[i] = low[i] THEN 0D END)""")
    return raw.crossJoin(F.broadcast(ends)).select(*df.columns, scaled.alias("features"))


def balanced(rows: DataFrame, id_col: str, label: str, ratio: float = 1.0, k: int = 5, seed: int = 42) -> DataFrame:
    """``rows`` (id, label 0 or 1, features) and synthetic ones, until the rarer class has ``ratio`` times the other.

    A synthetic row lies at a random share of the way from a random row of the
    rarer class to one of its ``k`` nearest others; all three are equally
    likely draws by hash, so a repeated run gives the same table.  Input rows
    have no neighbour_id and share.  Nothing is added if the class is large
    enough or has fewer than two rows.
    """
    path = fresh_path(rows.sparkSession, "scaled-rows")
    rows.select(id_col, label, "features").write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    rare = 1 if sizes.get(1, 0) <= sizes.get(0, 0) else 0
    few, many = sizes.get(rare, 0), sizes.get(1 - rare, 0)
    missing = int(ratio * many + 0.5) - few
    kept = rows.select(id_col, F.lit(None).cast("string").alias("neighbour_id"), F.lit(None).cast("double").alias("share"),
                       label, "features")
    if missing <= 0 or few < 2:
        return kept
    points = rows.where(F.col(label) == rare).select(F.col(id_col).alias("id"), F.col("features").alias("x"))
    near = (nearest_points(points, points, k).groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id"))).alias("near")))
    numbered = hash_rank(points.withColumn("one", F.lit(1)).withColumn("h", F.expr("xxhash64(id) & 4294967295")),
                         ["one"], "h", "id", "number")
    draws = rows.sparkSession.range(missing).select(
        F.floor(unit_hash("id", f"{seed}/row") * few).alias("number"), unit_hash("id", f"{seed}/near").alias("pick"),
        unit_hash("id", f"{seed}/share").alias("share"))
    other = points.select(F.col("id").alias("neighbour_id"), F.col("x").alias("y"))
    made = (draws.join(numbered.select("number", "id", "x"), "number").join(near, "id")
            .select("id", "x", "share", F.expr("near[cast(floor(pick * size(near)) as int)].neighbour_id").alias("neighbour_id"))
            .join(other, "neighbour_id"))
    return kept.unionByName(made.select(
        F.col("id").alias(id_col), "neighbour_id", "share", F.lit(rare).cast(rows.schema[label].dataType).alias(label),
        F.expr("zip_with(x, y, (a, b) -> a + share * (b - a))").alias("features")))


def balance_lapse_training_job(spark: SparkSession, base_dir: str, ratio: float = 1.0) -> DataFrame:
    """Training rows of the lapse model, balanced; medians, scaling and neighbours see no test row."""
    training = lapse_life_mart(Book(spark, base_dir)).where(unit_hash("policy_id", 42) >= 0.3)
    path = fresh_path(spark, "lapse-training")
    training.write.parquet(path)
    return balanced(scaled_features(spark.read.parquet(path), LAPSE_NUMBERS, LAPSE_CATEGORIES), "policy_id", "lapsed", ratio)
