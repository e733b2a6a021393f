"""Claim fraud models: Gaussian naive Bayes, L1 logistic regression on an
undersampled set, linear and kernel SVMs, and cluster-centroid undersampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covera.functions.dates import int_to_date
from covera.functions.keys import hash_value, unit_hash
from covera.operators import encode, evaluate, models, sample
from covera.plans.marts import Book

FEATURES = ["f_log_amount", "f_days"]


def fraud_rows(book: Book) -> DataFrame:
    """Investigated claims: log amount, days from policy start, status, split."""
    claims = book.claims().where(F.col("fraud_flag").isNotNull() & F.col("amount").isNotNull())
    starts = book.current_one().select("policy_id", "start_date")
    x = claims.join(starts, "policy_id", "left")
    return x.select(
        "claim_id", F.col("fraud_flag").cast("int").alias("fraud_flag"), "status",
        F.log1p(F.col("amount").cast("double")).alias("f_log_amount"),
        F.datediff(int_to_date("effective"), F.col("start_date")).cast("double").alias("f_days"),
        (unit_hash(F.col("claim_id").cast("string"), 42) < 0.3).alias("in_test"))


def gaussian_nb_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class mean, population variance and prior of the fraud features."""
    x = fraud_rows(Book(spark, base_dir))
    long = x.select("fraud_flag", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES])).alias("r")
    ).select("fraud_flag", "r.feature", "r.v")
    stats = long.groupBy("fraud_flag", "feature").agg(F.avg("v").alias("mean"),
                                                      F.var_pop("v").alias("variance"))
    prior = x.groupBy("fraud_flag").agg(F.count(F.lit(1)).alias("_c")).crossJoin(
        x.agg(F.count(F.lit(1)).alias("_n"))).select("fraud_flag", (F.col("_c") / F.col("_n")).alias("prior"))
    return stats.join(prior, "fraud_flag").select("fraud_flag", "feature", "mean", "variance", "prior")


def _design(x: DataFrame, train: DataFrame):
    """Status indicators plus features filled with training means."""
    levels = encode.fit_levels(train, "status")
    means = train.agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()[0]
    cols = {f: F.coalesce(F.col(f), F.lit(float(means[f] or 0.0))) for f in FEATURES}
    cols.update({f"status_{v}": F.when(F.col("status") == F.lit(v), 1.0).otherwise(0.0) for v in levels})
    names = list(cols)
    return x.withColumns(cols), names


def _standardise(x: DataFrame, train: DataFrame, names):
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in names],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in names]).collect()[0]
    out = {}
    for c in names:
        s = stats[f"s_{c}"] or 0.0
        out[c] = (F.col(c) - F.lit(float(stats[f"m_{c}"] or 0.0))) / F.lit(float(s)) if s > 0 else F.lit(0.0)
    return x.withColumns(out)


def prepared(spark, base_dir, standardise: bool = True):
    x = fraud_rows(Book(spark, base_dir)).cache()
    train = x.where(~F.col("in_test"))
    x, names = _design(x, train)
    if standardise:
        x = _standardise(x, x.where(~F.col("in_test")), names)
    x = VectorAssembler(inputCols=names, outputCol="features").transform(x)
    return x.withColumn("label", F.col("fraud_flag").cast("double")).cache(), names


def claim_fraud_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian NB on all training rows against L1 logistic regression trained
    on every fraud row plus as many non-fraud rows (smallest hash)."""
    x, _ = prepared(spark, base_dir)
    train, test = x.where(~F.col("in_test")), x.where("in_test")
    m = train.where(F.col("fraud_flag") == 1).count()
    n = train.count()
    # Thresholds equal to the class shares turn the decision into one with
    # equal priors, so a rare class is not swamped by its prior.
    share = m / n if n else 0.5
    nb = NaiveBayes(modelType="gaussian", featuresCol="features", labelCol="label",
                    thresholds=[max(1 - share, 1e-9), max(share, 1e-9)]).fit(train)
    clean = train.where(F.col("fraud_flag") == 0).withColumns({
        "_h": hash_value(F.col("claim_id"), 42),
        "_md5": F.md5(F.concat(F.lit("42:"), F.col("claim_id").cast("string")))})
    keep = sample.hash_rank(clean, [], "_h", "_md5").where(F.col("_rank") < m)
    balanced = train.where(F.col("fraud_flag") == 1).unionByName(keep.select(*train.columns))
    lr = LogisticRegression(featuresCol="features", labelCol="label", elasticNetParam=1.0,
                            regParam=0.001, maxIter=200).fit(balanced)
    parts = []
    for name, model in (("gaussian_nb", nb), ("logistic_l1", lr)):
        scored = model.transform(test).withColumn("_pred", F.col("prediction").cast("int"))
        parts.append(evaluate.binary_metrics(scored, "fraud_flag", "_pred").select(
            F.lit(name).alias("model"), "precision", "recall", "f1"))
    return parts[0].unionByName(parts[1])


def _svc(x: DataFrame, features: str = "features", standardise: bool = True, penalty: float = 1.0):
    """Margins of the ``in_test`` rows by a machine trained on the others, with C = 1 / ``penalty``."""
    train, test = x.where(~F.col("in_test")), x.where("in_test")
    train = models.balanced_weights(train, "fraud_flag")
    n = train.count()
    svc = LinearSVC(featuresCol=features, labelCol="label", weightCol="weight",
                    regParam=penalty / max(n, 1), maxIter=50, standardization=standardise).fit(train)
    scored = svc.transform(test).withColumn("margin", vector_to_array("rawPrediction")[1])
    return scored.select("claim_id", "margin", (F.col("margin") > 0).cast("int").alias("predicted"))


def linear_svc_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hinge-loss classifier with balanced class weights, C = 1."""
    x, _ = prepared(spark, base_dir)
    return _svc(x)


def random_fourier_features(x: DataFrame, cols, dim: int = 256, gamma: float | None = None,
                            seed: int = 42) -> DataFrame:
    """``sqrt(2/D) cos(W x + b)`` approximating an RBF kernel.

    W and b are drawn once on the driver (D x d, small) and applied per
    Arrow batch with NumPy.
    """
    d = len(cols)
    gamma = gamma if gamma is not None else 1.0 / d
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(d, dim))
    b = rng.uniform(0.0, 2 * math.pi, size=dim)
    keep = [c for c in x.columns if c not in ("features",)]
    schema = x.select(*keep).schema.add("rff", T.ArrayType(T.DoubleType()))

    def apply(batches):
        for pdf in batches:
            z = np.sqrt(2.0 / dim) * np.cos(pdf[list(cols)].to_numpy(dtype=float) @ w + b)
            out = pdf[keep].copy()
            out["rff"] = list(z)
            yield out

    return x.select(*keep).mapInPandas(apply, schema).withColumn("features", array_to_vector("rff"))


def kernel_svc_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """RBF-kernel SVM approximated by 256 random Fourier features.

    The features stay on their own scale: their inner products are the kernel,
    and scaling each to unit variance would all but remove the penalty.  The
    penalty is chosen on training rows alone.
    """
    x, names = prepared(spark, base_dir)
    z = random_fourier_features(x, names, dim=256).cache()
    return _svc(z, standardise=False, penalty=kernel_penalty(z.where(~F.col("in_test"))))


def kernel_penalty(train: DataFrame, candidates=(1.0, 10.0, 100.0)) -> float:
    """The strongest penalty whose balanced accuracy on a held-back 40% of ``train`` is within one standard error
    of the best; 1 if a class is missing there."""
    split = train.withColumn("in_test", unit_hash(F.col("claim_id").cast("string"), 7) < 0.4)
    labels = split.select("claim_id", "fraud_flag")
    found = []
    for penalty in candidates:
        right = (_svc(split, standardise=False, penalty=penalty).join(labels, "claim_id").groupBy("fraud_flag")
                 .agg(F.avg((F.col("predicted") == F.col("fraud_flag")).cast("int")).alias("share"),
                      F.count("*").alias("n")).collect())
        if len(right) < 2:
            return 1.0
        error = math.sqrt(sum(r["share"] * (1 - r["share"]) / r["n"] for r in right)) / 2
        found.append((sum(r["share"] for r in right) / 2, error, penalty))
    best, error, _ = max(found)
    return max(penalty for accuracy, _, penalty in found if accuracy >= best - error)


def cluster_centroid_undersample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training fraud rows plus as many k-means centroids of non-fraud rows."""
    x = fraud_rows(Book(spark, base_dir)).where(~F.col("in_test"))
    x = x.where(F.col("f_log_amount").isNotNull() & F.col("f_days").isNotNull()).cache()
    fraud = x.where(F.col("fraud_flag") == 1).select(*FEATURES, "fraud_flag")
    m = fraud.count()
    clean = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        x.where(F.col("fraud_flag") == 0))
    km = KMeans(k=max(2, m), seed=42, maxIter=300, tol=0.0, featuresCol="features").fit(clean)
    centres = [(float(c[0]), float(c[1]), 0) for c in km.clusterCenters()[:m]]
    cdf = spark.createDataFrame(centres, "f_log_amount double, f_days double, fraud_flag int")
    return fraud.unionByName(cdf)


def isolation_forest_scores_job(spark: SparkSession, base_dir: str, trees: int = 100,
                                sample: int = 100) -> DataFrame:
    """Isolation-forest score of claims from log amount and days since start.

    Missing features (no current policy, non-positive amount) take the
    column mean so that every claim with an amount is scored.
    """
    from covera.operators import isolation
    book = Book(spark, base_dir)
    claims = book.claims().where(F.col("amount").isNotNull())
    starts = book.current_one().select("policy_id", "start_date")
    x = claims.join(starts, "policy_id", "left").select(
        "claim_id", F.ln(F.col("amount").cast("double")).alias("f_log_amount"),
        F.datediff(int_to_date("effective"), F.col("start_date")).cast("double").alias("f_days"))
    means = x.agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()[0]
    x = x.withColumns({c: F.coalesce(F.col(c), F.lit(float(means[c] or 0.0))) for c in FEATURES}).cache()
    forest = isolation.fit_trees(x, "claim_id", FEATURES, trees=trees, sample=sample)
    scored = isolation.score(x, "claim_id", FEATURES, forest, sample)
    return scored.select("claim_id", "score", (F.col("score") > 0.5).alias("outlier"))
