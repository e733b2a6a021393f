"""Cover premium models: PCA of cover and life numbers, least squares,
a full preprocessing-PCA-regression pipeline, linear SVR, and a forest
regressor of claim amounts."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, MinMaxScaler, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.dates import int_to_date
from covera.functions.keys import key_upper, unit_hash
from covera.operators import encode, evaluate, linear, models, profile
from covera.plans.marts import Book, covers_by_policy, latest_main_life

PCA_COLUMNS = ["log_sum_insured", "log_premium", "entry_age", "bmi"]


def cover_life_rows(book: Book) -> DataFrame:
    """Current covers with positive amounts joined to the main life's numbers."""
    covers = book.covers()
    life = latest_main_life(book).select("policy_id", "entry_age", "bmi")
    x = covers.join(life, "policy_id").where(
        F.col("sum_insured").isNotNull() & F.col("premium").isNotNull() & F.col("entry_age").isNotNull()
        & F.col("bmi").isNotNull() & (F.col("bmi") != 0))
    return x.select("policy_id", "cover_code",
                    F.log1p(F.col("sum_insured").cast("double")).alias("log_sum_insured"),
                    F.log1p(F.col("premium").cast("double")).alias("log_premium"),
                    F.col("entry_age").cast("double").alias("entry_age"),
                    F.col("bmi").cast("double").alias("bmi"))


def pca_components_job(spark: SparkSession, base_dir: str, target: float = 0.95) -> DataFrame:
    """Eigen-decomposition of the covariance of the z-scored columns."""
    x = cover_life_rows(Book(spark, base_dir))
    stats = x.agg(*[F.avg(c).alias(f"m_{c}") for c in PCA_COLUMNS],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in PCA_COLUMNS]).collect()[0]
    z = x.select(*[((F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"]).alias(c) for c in PCA_COLUMNS])
    cov, _ = linear.covariance(z, PCA_COLUMNS)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    k95 = int(np.argmax(cum >= target - 1e-12) + 1)
    rows = [(i + 1, float(v), float(r), float(c), k95) for i, (v, r, c) in enumerate(zip(vals, ratio, cum))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_ratio double, "
                                       "cumulative double, k95 int")


def linear_regression_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of log premium on log sum insured and entry age."""
    x = cover_life_rows(Book(spark, base_dir))
    beta, se, _, _ = linear.ols(x, "log_premium", ["log_sum_insured", "entry_age"])
    terms = ["intercept", "log_sum_insured", "entry_age"]
    rows = [(t, float(b), float(s), float(b / s) if s > 0 else None) for t, b, s in zip(terms, beta, se)]
    return spark.createDataFrame(rows, "term string, coef double, se double, t double")


PREMIUM_CATEGORIES = ["cover_code", "product", "line", "smoking"]
PREMIUM_NUMBERS = ["entry_age", "bmi", "log_sum_insured"]


def premium_rows(book: Book) -> DataFrame:
    covers = book.covers().where(F.col("premium").isNotNull())
    pol = book.current_one().select("policy_id", "product", "line")
    life = latest_main_life(book).select(
        "policy_id", F.col("entry_age").cast("double").alias("entry_age"),
        F.when(F.col("bmi") != 0, F.col("bmi")).cast("double").alias("bmi"),
        key_upper("smoking").alias("smoking"))
    x = covers.join(pol, "policy_id", "left").join(life, "policy_id", "left")
    return x.select("policy_id", "cover_code", "product", "line", "smoking", "entry_age", "bmi",
                    F.log1p(F.col("sum_insured").cast("double")).alias("log_sum_insured"),
                    F.log1p(F.col("premium").cast("double")).alias("y"),
                    (unit_hash(F.concat(F.col("policy_id"), F.col("cover_code")), 42) < 0.3).alias("in_test"))


def encoded_premium_rows(book: Book):
    """Training-fitted fills and backward-difference codes of the premium rows."""
    x = premium_rows(book).cache()
    train = x.where(~F.col("in_test"))
    med = profile.column_quantiles(train, PREMIUM_NUMBERS, [0.5], ["med"]).collect()[0]
    fills = {c: F.coalesce(F.col(c), F.lit(float(med[f"{c}__med"] or 0.0))) for c in PREMIUM_NUMBERS}
    fills.update({c: F.coalesce(F.col(c), F.lit("missing")) for c in PREMIUM_CATEGORIES})
    x = x.withColumns(fills)
    names = list(PREMIUM_NUMBERS)
    cols = {}
    for c in PREMIUM_CATEGORIES:
        levels = encode.fit_levels(x.where(~F.col("in_test")), c)
        table = dict(encode.backward_difference_table(None, levels))
        for j in range(len(levels) - 1):
            name = f"{c}_bd{j + 1}"
            expr = None
            for lv in levels:
                v = F.lit(float(table[lv][j]))
                expr = F.when(F.col(c) == F.lit(lv), v) if expr is None else expr.when(F.col(c) == F.lit(lv), v)
            cols[name] = expr.otherwise(F.lit(0.0))
            names.append(name)
    return x.withColumns(cols), names


def premium_pipeline(names, k: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_raw"),
        MinMaxScaler(inputCol="_raw", outputCol="_mm"),
        StandardScaler(inputCol="_mm", outputCol="_centred", withMean=True, withStd=False),
        PCA(k=k, inputCol="_centred", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", predictionCol="f")])


def premium_fit(spark: SparkSession, base_dir: str, components: int = 25):
    """Fit the premium pipeline on training rows, with at most ``components`` principal components."""
    x, names = encoded_premium_rows(Book(spark, base_dir))
    k = min(components, len(names))
    return premium_pipeline(names, k).fit(x.where(~F.col("in_test")).cache()), x, k


def premium_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    model, x, _ = premium_fit(spark, base_dir)
    scored = model.transform(x.where("in_test"))
    return scored.select("policy_id", "cover_code", F.expm1("y").alias("actual"),
                         F.expm1("f").alias("predicted"))


def regression_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    model, x, _ = premium_fit(spark, base_dir)
    inputs = len(model.stages[0].getInputCols())
    return evaluate.regression_metrics(model.transform(x.where("in_test")), "y", "f", inputs)


def svr_fit_job(spark: SparkSession, base_dir: str, epsilon: float = 0.1, c: float = 1.0,
                rounds: int = 12) -> DataFrame:
    """Linear epsilon-insensitive regression of log premium.

    Minimises ``|w|^2 / 2 + C sum max(0, |y - f| - epsilon)`` by iteratively
    reweighted least squares: each round is one pass over the rows for a weighted
    Gram matrix and a small solve.  It approaches the SVR optimum and is not
    bit-identical to a dual (SMO) solver.
    """
    x, names = encoded_premium_rows(Book(spark, base_dir))
    train = x.where(~F.col("in_test"))
    stats = train.agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
                      *[F.stddev_pop(n).alias(f"s{i}") for i, n in enumerate(names)]).collect()[0]
    z = {f"z{i}": ((F.col(n) - float(stats[f"m{i}"] or 0)) / float(stats[f"s{i}"]))
         if (stats[f"s{i}"] or 0) > 0 else F.lit(0.0) for i, n in enumerate(names)}
    zx = x.withColumns(z).withColumn("_one", F.lit(1.0))
    cols = ["_one", *z]
    tr = zx.where(~F.col("in_test")).select(*cols, "y").cache()
    p = len(cols)
    reg = np.eye(p)
    reg[0, 0] = 0.0
    g = linear.weighted_gram(tr, cols, "y", lambda x, y: (np.ones(len(y)), y))
    beta = np.linalg.solve(g[:p, :p] + 1e-6 * np.eye(p), g[:p, p])
    for _ in range(rounds):
        def tube(x, y, beta=beta):
            """Rows outside the tube pull towards its nearer edge, the others not at all."""
            r = y - x @ beta
            away = np.abs(r)
            weights = np.where(away > epsilon, c / np.maximum(away - epsilon, 1e-4), 0.0)
            return weights, np.where(r > 0, y - epsilon, y + epsilon)

        gw = linear.weighted_gram(tr, cols, "y", tube)
        new = np.linalg.solve(gw[:p, :p] + reg, gw[:p, p])
        if np.max(np.abs(new - beta)) < 1e-8:
            beta = new
            break
        beta = new
    pred = zx.where("in_test").withColumn("predicted", linear.dot_expr(cols, beta))
    return pred.select("policy_id", "cover_code", F.col("y").alias("actual"), "predicted")


def forest_regressor_fit_job(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Random forest of log claim amount on product, line, days and sum insured.

    Depth is chosen by cross-validation on training rows: the smallest whose error lies within
    one standard error of the best.  Deep trees fit noise where the columns explain little of the
    amount; depth 0 predicts the training mean.
    """
    book = Book(spark, base_dir)
    claims = book.claims().where(F.col("amount") > 0)
    pol = book.current_one().select("policy_id", "product", "line", "start_date")
    si = covers_by_policy(book.covers()).select("policy_id", F.col("sum_insured").cast("double").alias("si"))
    x = claims.join(pol, "policy_id", "left").join(si, "policy_id", "left").select(
        "claim_id", F.ln(F.col("amount").cast("double")).alias("y"),
        F.coalesce("product", F.lit("missing")).alias("product"),
        F.coalesce("line", F.lit("missing")).alias("line"),
        F.coalesce(F.datediff(int_to_date("effective"), F.col("start_date")).cast("double"), F.lit(-1.0)).alias("days"),
        F.coalesce("si", F.lit(-1.0)).alias("si"),
        (unit_hash(F.col("claim_id").cast("string"), 42) < 0.3).alias("in_test"))
    x = models.packed(x)
    train = x.where(~F.col("in_test"))
    levels = train.agg(F.greatest(F.countDistinct("product"), F.countDistinct("line"))).first()[0]
    forest = RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=100, minInstancesPerNode=20,
                                   maxBins=max(64, levels + 1), seed=42)  # a bin per level and one for unseen ones
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["product", "line"], outputCols=["product_i", "line_i"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["product_i", "line_i", "days", "si"], outputCol="features"),
        forest])
    depths = [{forest.maxDepth: d, forest.bootstrap: d > 0} for d in (0, 1, 3, 8)]
    search = CrossValidator(estimator=pipe, estimatorParamMaps=depths, numFolds=folds, seed=42,
                            evaluator=RegressionEvaluator(labelCol="y")).fit(train)
    best = int(np.argmin(search.avgMetrics))
    most = search.avgMetrics[best] + search.stdMetrics[best] / folds ** 0.5
    chosen = next(p for p, error in zip(depths, search.avgMetrics) if error <= most)
    out = pipe.fit(train, chosen).transform(x.where("in_test"))
    return out.select("claim_id", F.col("y").alias("actual"), F.col("prediction").alias("predicted"))
