"""Item-based recommendation from 0/1 holdings.

Each user's holdings are scaled to unit length (``x(u,i) = 1/sqrt(n_u)``),
items are compared by cosine similarity and every unheld item is scored by
its similarity to the user's items.

Both the similarity and the score of a user depend only on the *set* of
items the user holds.  The jobs therefore group users by basket signature
first: item pairs are expanded once per distinct basket (bounded by the
catalogue size squared), never once per user, so a user or a basket holding
a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covera.operators.sizing import broadcast_if_small


def baskets(holdings: DataFrame, user: str, item: str) -> DataFrame:
    """``(user, basket)`` where basket is the sorted distinct item set."""
    return (holdings.where(F.col(item).isNotNull())
            .groupBy(user).agg(F.sort_array(F.collect_set(item)).alias("basket")))


def basket_counts(user_baskets: DataFrame) -> DataFrame:
    """Distinct baskets with their number of users."""
    return user_baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("users"))


def item_similarity(signatures: DataFrame) -> DataFrame:
    """Cosine similarity ``(item_i, item_j, sim)`` from basket counts.

    ``sum_u x(u,i) x(u,j)`` is the sum over baskets holding both items of
    ``users / basket size``; norms are the diagonal of the same sum.
    """
    weighted = signatures.select(
        "basket", (F.col("users") / F.size("basket")).alias("w"))
    pairs = (weighted
             .select("basket", "w", F.explode("basket").alias("item_i"))
             .select("item_i", "w", F.explode("basket").alias("item_j"))
             .groupBy("item_i", "item_j").agg(F.sum("w").alias("dot")))
    norms = pairs.where(F.col("item_i") == F.col("item_j")).select(
        F.col("item_i").alias("_item"), F.sqrt("dot").alias("_norm"))
    ni = norms.withColumnsRenamed({"_item": "item_i", "_norm": "norm_i"})
    nj = norms.withColumnsRenamed({"_item": "item_j", "_norm": "norm_j"})
    return (pairs.join(ni, "item_i").join(nj, "item_j")
            .select("item_i", "item_j",
                    (F.col("dot") / (F.col("norm_i") * F.col("norm_j"))).alias("sim")))


def basket_scores(signatures: DataFrame, sim: DataFrame, k: int) -> DataFrame:
    """Top-``k`` unheld items per basket.

    ``score(B, i) = sum_{j in B} S(i, j) / sum_j S(i, j)``; held items are left
    out.  Ties on the score rounded to 6 decimals go to the smaller item.
    Items that share no user with the basket score 0; they fill the places
    that better ones leave, so only the first few of them are ever needed.
    """
    sim_small = broadcast_if_small(sim, 1_000_000)
    totals = sim.groupBy("item_i").agg(F.sum("sim").alias("total"))
    held = signatures.select("basket", F.explode("basket").alias("item_j"))
    scored = (held.join(sim_small, "item_j")
              .groupBy("basket", "item_i").agg(F.sum("sim").alias("num"))
              .join(F.broadcast(totals), "item_i")
              .where(~F.array_contains("basket", F.col("item_i")))
              .select("basket", F.col("item_i").alias("item"),
                      F.round(F.col("num") / F.col("total"), 6).alias("score"))
              .where(F.col("score") > 0))
    found = scored.groupBy("basket").agg(F.collect_set("item").alias("found"))
    short = signatures.join(found, "basket", "left").where(f"coalesce(size(found), 0) < {k}")
    longest = signatures.agg(F.max(F.size("basket"))).first()[0] or 0
    first = totals.select("item_i").orderBy("item_i").limit(longest + 2 * k).agg(
        F.sort_array(F.collect_list("item_i")).alias("first"))
    others = F.expr(f"slice(array_except(first, concat(basket, coalesce(found, array()))), 1, {k})")
    scored = scored.unionByName(short.crossJoin(F.broadcast(first)).select(
        "basket", F.explode(others).alias("item"), F.lit(0.0).alias("score")))
    w = Window.partitionBy("basket").orderBy(F.desc("score"), F.asc("item"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def recommend(holdings: DataFrame, user: str, item: str, k: int = 3) -> DataFrame:
    """``(user, item, score, rank)``: the ``k`` best items each user lacks."""
    user_baskets = baskets(holdings, user, item)
    signatures = basket_counts(user_baskets)
    sim = item_similarity(signatures)
    top = basket_scores(signatures, sim, k)
    top = broadcast_if_small(top, 2_000_000)
    return (user_baskets.join(top, "basket")
            .select(user, "item", "score", F.col("rank").cast("int").alias("rank")))
