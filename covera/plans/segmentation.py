"""Client and reviewer segmentation: k-means elbow, Ward clusters,
k-prototypes, reviewer segments and their profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.dates import completed_years
from covera.operators import cluster, models, profile
from covera.operators.relational import large
from covera.plans import feedback as fb
from covera.plans.marts import Book, churn_mart, net_profit

VALUE_FEATURES = ["f_premium", "f_claims"]


def value_features(book: Book) -> DataFrame:
    """z-scored log(1 + premium) and log(1 + claims paid) of person clients."""
    x = net_profit(book).select(
        "client_id", F.log1p(F.col("premium").cast("double")).alias("f_premium"),
        F.log1p(F.col("claims_paid").cast("double")).alias("f_claims"))
    x = x.where(F.col("f_premium").isNotNull() & F.col("f_claims").isNotNull()
                & ~F.isnan("f_premium") & ~F.isnan("f_claims"))
    st = x.agg(*[F.avg(c).alias(f"m_{c}") for c in VALUE_FEATURES],
               *[F.stddev_pop(c).alias(f"s_{c}") for c in VALUE_FEATURES]).collect()[0]
    return x.select("client_id", *[
        (((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"]) if (st[f"s_{c}"] or 0) > 0 else F.lit(0.0)).alias(c)
        for c in VALUE_FEATURES])


def kmeans_elbow_job(spark: SparkSession, base_dir: str, max_k: int = 10, starts: int = 10
                     ) -> DataFrame:
    x = models.packed(value_features(Book(spark, base_dir)).select(*VALUE_FEATURES))
    one = x.agg(*[(F.var_pop(c) * F.count(F.lit(1))).alias(c) for c in VALUE_FEATURES]).collect()[0]
    rows = [(1, float(sum(one[c] for c in VALUE_FEATURES)))]
    runs = [(k, seed) for k in range(2, max_k + 1) for seed in range(starts)]
    costs = [cost for cost, _ in cluster.kmeans_runs(x, VALUE_FEATURES, runs)]
    rows += [(k, min(costs[(k - 2) * starts:(k - 1) * starts])) for k in range(2, max_k + 1)]
    return spark.createDataFrame(rows, "k int, inertia double")


def ward_clusters_job(spark: SparkSession, base_dir: str, k: int = 4, micro: int = 200) -> DataFrame:
    """Ward clustering, re-aimed at scale: k-means micro-clusters (at most
    ``micro``) are merged with Ward's criterion, and clients take the group
    of their micro-cluster."""
    x = cluster.assemble(value_features(Book(spark, base_dir)), VALUE_FEATURES).cache()
    n = x.count()
    m = max(k, min(micro, n))
    _, model = cluster.best_kmeans(x, m, [42])
    centres = np.array([c for c in model.clusterCenters()])
    assigned = model.transform(x).withColumnRenamed("prediction", "micro")
    weights = dict((r["micro"], r["n"]) for r in assigned.groupBy("micro").agg(
        F.count(F.lit(1)).alias("n")).collect())
    idx = sorted(weights)
    label, _ = cluster.ward_merge(centres[idx], np.array([weights[i] for i in idx]), k)
    mapping = spark.createDataFrame([(int(idx[i]), int(g)) for i, g in label.items()],
                                    "micro int, cluster int")
    return assigned.join(F.broadcast(mapping), "micro").select("client_id", *VALUE_FEATURES, "cluster")


PROTO_NUMBERS = ["elapsed_days", "amount_paid"]
PROTO_CATEGORIES = ["sex", "marital", "entry_age_band", "amount_band"]


def kprototypes_segments_job(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """k-prototypes: squared distance on z-scored numbers plus gamma per
    categorical mismatch; prototypes are member means and modes.

    Rounds go on until the prototypes stay as they are.  Each lowers the total
    cost, so they end; a round is one aggregation by cluster and categories.
    """
    mart = churn_mart(Book(spark, base_dir))
    st = mart.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in PROTO_NUMBERS],
                  *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in PROTO_NUMBERS]
                  ).collect()[0]
    x = mart.select("client_id", *[
        (((F.col(c).cast("double") - st[f"m_{c}"]) / st[f"s_{c}"]) if (st[f"s_{c}"] or 0) > 0
         else F.lit(0.0)).alias(c) for c in PROTO_NUMBERS],
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in PROTO_CATEGORIES]).cache()
    stds = x.agg(*[F.stddev_pop(c).alias(c) for c in PROTO_NUMBERS]).collect()[0]
    gamma = 0.5 * float(np.mean([stds[c] or 0.0 for c in PROTO_NUMBERS]))
    seeds = (x.withColumn("_h", F.xxhash64("client_id")).orderBy("_h").limit(k).collect())
    protos = [([r[c] for c in PROTO_NUMBERS], [r[c] for c in PROTO_CATEGORIES]) for r in seeds]

    def costs(ps):
        out = []
        for nums, cats in ps:
            d = sum(((F.col(c) - float(v)) ** 2 for c, v in zip(PROTO_NUMBERS, nums)), F.lit(0.0))
            mism = sum((F.when(F.col(c) != F.lit(v), 1.0).otherwise(0.0)
                        for c, v in zip(PROTO_CATEGORIES, cats)), F.lit(0.0))
            out.append(d + gamma * mism)
        best = F.array_min(F.array(*[F.struct(cst.alias("c"), F.lit(i).alias("i"))
                                     for i, cst in enumerate(out)]))
        return best

    settled = False
    while not settled:
        cells = (x.withColumn("cluster", costs(protos)["i"]).groupBy("cluster", *PROTO_CATEGORIES)
                 .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in PROTO_NUMBERS]).toPandas())
        updated = list(protos)
        for i, own in cells.groupby("cluster"):
            modes = [own.groupby(c)["n"].sum().idxmax() for c in PROTO_CATEGORIES]  # ties: the smallest
            updated[i] = ([own[c].sum() / own["n"].sum() for c in PROTO_NUMBERS], modes)
        # Sums may differ in their last digits from run to run.
        settled = all(a[1] == b[1] and np.allclose(a[0], b[0], rtol=1e-10, atol=1e-10)
                      for a, b in zip(protos, updated))
        protos = updated
    best = costs(protos)
    return x.withColumn("_b", best).select("client_id", F.col("_b.i").cast("int").alias("cluster"),
                                           F.col("_b.c").alias("cost"))


SEGMENT_FEATURES = ["f_age", "f_score"]


def reviewer_features(book: Book) -> DataFrame:
    """Age and lexicon score of identified reviewers, shifted-log then z-scored."""
    pol = fb.polarity_rows(book).select("feedback_id")
    lex = fb.lexicon_scores(book)
    users = fb.unique_feedback(book).select("feedback_id", F.trim("client_id").alias("client_id"),
                                            "category")
    clients = book.clients().select("client_id", completed_years(F.col("_birth")).alias("age"))
    x = (pol.join(large(users), "feedback_id").join(large(clients), "client_id").join(large(lex), "feedback_id")
         .where(F.col("age").isNotNull())
         .select("feedback_id", "category", F.col("age").cast("double").alias("age"),
                 F.col("score").alias("lexicon_score")))
    shifts = x.agg(F.abs(F.min("age")).alias("_sa"), F.abs(F.min("lexicon_score")).alias("_ss"))
    x = x.crossJoin(F.broadcast(shifts)).withColumns({
        "f_age": F.log1p(F.col("age") + F.col("_sa")),
        "f_score": F.log1p(F.col("lexicon_score") + F.col("_ss"))})
    st = x.agg(*[F.avg(c).alias(f"m_{c}") for c in SEGMENT_FEATURES],
               *[F.stddev_pop(c).alias(f"s_{c}") for c in SEGMENT_FEATURES]).collect()[0]
    return x.withColumns({c: ((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"]) if (st[f"s_{c}"] or 0) > 0
                          else F.lit(0.0) for c in SEGMENT_FEATURES})


def feedback_segments(book: Book, k: int = 4, starts: int = 10) -> DataFrame:
    x = models.packed(reviewer_features(book))
    _, centres = min(cluster.kmeans_runs(x, SEGMENT_FEATURES, [(k, seed) for seed in range(starts)]),
                     key=lambda run: run[0])
    c, d2 = cluster.nearest_centre(SEGMENT_FEATURES, centres)
    return x.select("feedback_id", "category", "age", "lexicon_score", c.cast("int"), d2)


def feedback_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_segments(Book(spark, base_dir)).select("feedback_id", "cluster", "distance2")


def cluster_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    seg = feedback_segments(Book(spark, base_dir)).cache()
    total = seg.agg(F.count(F.lit(1)).alias("_t"))
    base = seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("age_mean"),
        F.avg("lexicon_score").alias("score_mean"),
        F.count_if(F.col("category") == "complaint").alias("n_complaint"))
    med = profile.quantiles(seg, "age", [0.5], by=["cluster"], names=["age_median"])
    smed = profile.quantiles(seg, "lexicon_score", [0.5], by=["cluster"], names=["score_median"])
    out = base.join(med, "cluster", "left").join(smed, "cluster", "left").crossJoin(F.broadcast(total))
    return out.select("cluster", "n", (F.col("n") / F.col("_t")).alias("share"), "age_mean", "age_median",
                      "score_mean", "score_median", "n_complaint")
