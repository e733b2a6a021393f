"""Lapse and propensity scoring models, their evaluation and tuning.

Every job splits rows by a hash of the id before anything is fitted.
Encoders, scalers, class weights and tuning folds see training rows only;
fitted pipelines are saved under the shared root and reloaded for scoring.
Model search fits run from a small thread pool: each fit is a distributed
Spark job and the pool only overlaps their scheduling.
"""

from __future__ import annotations

import random
import re
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.operators import encode, evaluate, logistic, models, sample
from covera.plans.marts import Book, lapse_general_mart, lapse_life_mart, propensity_mart
from covera.session import table_path

LIFE_CATEGORIES = ["product", "frequency", "bmi_band", "sex", "marital", "life_stage"]
LIFE_NUMBERS = ["entry_age", "smoker", "q1", "q2", "q3", "q4"]
GENERAL_CATEGORIES = ["product", "sex", "life_stage"]
GENERAL_NUMBERS = ["n_claims", "approved_claims", "claims_amount", "n_covers", "sum_insured",
                   "premium", "days_to_first_claim", "tenure_days"]
PROPENSITY_CATEGORIES = ["life_stage", "sex"]
PROPENSITY_NUMBERS = ["n_policies", "n_covers", "premium", "n_claims", "claims_amount",
                      "q1", "q2", "q3", "q4"]


def _numeric(df: DataFrame, numbers) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in numbers})


def tuned_classifier(train: DataFrame, id_col: str, label: str, categories, numbers, path: str,
                     folds: int = 3) -> PipelineModel:
    """Weighted logistic pipeline tuned by cross-validated AUC, saved and reloaded.

    Each of its fits passes over the rows up to 50 times, so they are packed first.
    """
    train = models.balanced_weights(train, label)
    train = models.packed(models.with_folds(train, id_col, folds, seed=7), 100_000)
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight", maxIter=50,
                            tol=1e-6)
    pipe = Pipeline(stages=models.tabular_stages(categories, numbers) + [lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, foldCol="fold",
                        evaluator=BinaryClassificationEvaluator(labelCol=label),
                        parallelism=3)
    best = cv.fit(train).bestModel
    return models.save_and_reload(best, path)


def _score(model: PipelineModel, rows: DataFrame, id_col: str, name: str) -> DataFrame:
    scored = models.positive_probability(model.transform(rows), name=name)
    return scored.select(id_col, name, (F.col(name) > 0.5).cast("int").alias("predicted"),
                         "in_test", *[c for c in ("lapsed", "status", "multi_product") if c in rows.columns])


def lapse_life_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mart row with p_lapse, predicted, in_test, lapsed and status."""
    mart = _numeric(lapse_life_mart(Book(spark, base_dir), with_status=True), LIFE_NUMBERS)
    mart = models.with_split(mart, "policy_id").cache()
    model = tuned_classifier(mart.where(~F.col("in_test")), "policy_id", "lapsed", LIFE_CATEGORIES, LIFE_NUMBERS,
                             table_path(spark, "models/lapse_life", base_dir))
    return _score(model, mart, "policy_id", "p_lapse").cache()


def lapse_life_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    s = lapse_life_scores(spark, base_dir)
    return s.where(F.col("status") == "IF").select("policy_id", "p_lapse", "predicted", "in_test")


def lapse_general_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = _numeric(lapse_general_mart(Book(spark, base_dir), with_status=True), GENERAL_NUMBERS)
    mart = models.with_split(mart, "policy_id").cache()
    model = tuned_classifier(mart.where(~F.col("in_test")), "policy_id", "lapsed", GENERAL_CATEGORIES,
                             GENERAL_NUMBERS, table_path(spark, "models/lapse_general", base_dir))
    s = _score(model, mart, "policy_id", "p_lapse")
    return s.where(F.col("status") == "IF").select("policy_id", "p_lapse", "predicted", "in_test")


def propensity_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = propensity_mart(Book(spark, base_dir)).drop("n_products")
    mart = models.with_split(_numeric(mart, PROPENSITY_NUMBERS), "client_id").cache()
    model = tuned_classifier(mart.where(~F.col("in_test")), "client_id", "multi_product", PROPENSITY_CATEGORIES,
                             PROPENSITY_NUMBERS, table_path(spark, "models/propensity", base_dir))
    s = _score(model, mart, "client_id", "p_buy")
    return s.where(F.col("multi_product") == 0).select("client_id", "p_buy", "predicted", "in_test")


# --------------------------------------------------------------------------
# evaluation of the life lapse scores on test rows
# --------------------------------------------------------------------------

def _test_rows(spark, base_dir) -> DataFrame:
    return lapse_life_scores(spark, base_dir).where("in_test")


def confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _test_rows(spark, base_dir)
    return evaluate.confusion(t, "lapsed", "predicted", [0, 1])


def binary_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.binary_metrics(_test_rows(spark, base_dir), "lapsed", "predicted")


def roc_auc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate.roc(_test_rows(spark, base_dir), "lapsed", "p_lapse")


def threshold_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _test_rows(spark, base_dir)
    cuts = [round(0.1 * i, 1) for i in range(1, 10)]
    x = t.select("lapsed", "p_lapse", F.explode(F.array(*[F.lit(c) for c in cuts])).alias("cut"))
    a, p = F.col("lapsed") == 1, F.col("p_lapse") > F.col("cut")
    agg = x.groupBy("cut").agg(F.count_if(a & p).cast("double").alias("_tp"),
                               F.count_if(~a & p).cast("double").alias("_fp"),
                               F.count_if(a & ~p).cast("double").alias("_fn"),
                               F.count_if(~a & ~p).cast("double").alias("_tn"))
    return agg.select("cut", *evaluate.binary_metric_columns(F.col("_tp"), F.col("_fp"),
                                                             F.col("_fn"), F.col("_tn")))


# --------------------------------------------------------------------------
# logistic regression on encoded features, CV, grid search
# --------------------------------------------------------------------------

def encoded_life(spark: SparkSession, base_dir: str):
    """Training/test split of the life mart with the encoded feature columns.

    Indicators of product and BMI band (levels of the whole mart, first
    dropped), entry age filled by the training mean and min-max scaled on
    training rows, and q1..q4.
    """
    mart = models.packed(lapse_life_mart(Book(spark, base_dir)))
    split = sample.holdout(mart.select("policy_id", "lapsed"), "policy_id", "lapsed")
    mart = mart.join(split.select("policy_id", "plain_test"), "policy_id")
    levels = {c: encode.fit_levels(mart, c)[1:] for c in ("product", "bmi_band")}
    names = [f"{c}_{v}" for c, lv in levels.items() for v in lv]
    ind = {f"{c}_{v}": F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)
           for c, lv in levels.items() for v in lv}
    train_stats = mart.where(~F.col("plain_test")).agg(
        F.avg("entry_age").alias("_mu"), F.min("entry_age").alias("_lo"), F.max("entry_age").alias("_hi"))
    x = mart.crossJoin(F.broadcast(train_stats))
    age = F.coalesce(F.col("entry_age").cast("double"), F.col("_mu"))
    rng = F.col("_hi") - F.col("_lo")
    x = x.withColumns(ind).withColumn(
        "entry_age_scaled", F.when(rng > 0, (age - F.col("_lo")) / rng).otherwise(0.0))
    for i in range(1, 5):
        x = x.withColumn(f"q{i}", F.col(f"q{i}").cast("double"))
    feats = names + ["entry_age_scaled"] + [f"q{i}" for i in range(1, 5)]
    x = VectorAssembler(inputCols=feats, outputCol="features").transform(x)
    return x.select("policy_id", F.col("lapsed").cast("double").alias("label"), "lapsed", "plain_test",
                    "features").cache(), feats


def logistic_regression_fit_job(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    x, feats = encoded_life(spark, base_dir)
    weights = logistic.fit_one(models.packed(x.where(~F.col("plain_test"))), c)
    rows = [(f, float(w)) for f, w in zip(["intercept", *feats], weights)]
    return spark.createDataFrame(rows, "term string, coef double")


def with_strat_folds(rows: DataFrame, k: int, repeats=(0,), most: int | None = None) -> DataFrame:
    """Training rows with a column ``fold_<repeat>`` per repeat, cached for many fits.

    Folds are dealt over all rows, so they agree with the fold assignment of the mart.
    ``most`` bounds the partitions.
    """
    folds = sample.folds(rows.select("policy_id", "lapsed"), "policy_id", "lapsed", k, repeats)
    wide = folds.groupBy("policy_id").agg(
        *[F.max(F.when(F.col("repeat") == r, F.col("strat_fold"))).alias(f"fold_{r}") for r in repeats])
    return models.packed(rows.where(~F.col("plain_test")).join(wide, "policy_id"), most=most)


def fold_aucs(train: DataFrame, tasks, threads: int = 8) -> list[float | None]:
    """Held-out AUC of each ``(estimator, repeat, fold)``; null if the fold or the rest lacks a class.

    The exact curve is used (no bins), so ties count one half.
    """
    repeats = sorted({r for _, r, _ in tasks})
    whole = {r["label"] for r in train.select("label").distinct().collect()}
    classes = {(r, row["fold"]): row["n"] for r in repeats for row in
               train.groupBy(F.col(f"fold_{r}").alias("fold")).agg(F.countDistinct("label").alias("n")).collect()}
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", numBins=0)

    def run(task):
        estimator, repeat, fold = task
        if len(whole) < 2 or classes.get((repeat, fold), 0) < 2:
            return None
        held = F.col(f"fold_{repeat}") == fold
        return auc.evaluate(estimator.fit(train.where(~held)).transform(train.where(held)))

    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(run, tasks))


def mean_std(values) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of the values that are not null."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    return statistics.fmean(vals), statistics.stdev(vals) if len(vals) > 1 else None


def cross_validate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    train = with_strat_folds(encoded_life(spark, base_dir)[0], 10)
    aucs = logistic.held_out_aucs(train, [logistic.Fit(1.0, "fold_0", f) for f in range(10)])
    rows = [(i, a, None) for i, a in enumerate(aucs)] + [(-1, *mean_std(aucs))]
    return spark.createDataFrame(rows, "fold int, auc double, std double")


GRID_C = [10.0 ** e for e in range(-3, 7)]


def grid_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    train = with_strat_folds(encoded_life(spark, base_dir)[0], 10, (0, 1, 2))
    splits = [(f"fold_{r}", f) for r in range(3) for f in range(10)]
    aucs = logistic.held_out_aucs(train, [logistic.Fit(c, r, f) for c in GRID_C for r, f in splits])
    rows = [(c, *mean_std(aucs[i * len(splits):(i + 1) * len(splits)])) for i, c in enumerate(GRID_C)]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -1, -r[0]))
    logistic.fit_all(train, [logistic.Fit(best[0], "fold_0", -1)])  # the refit leaves no fold out
    return spark.createDataFrame([(c, m, s, c == best[0]) for c, m, s in rows],
                                 "c double, mean_auc double, std_auc double, best boolean")


# --------------------------------------------------------------------------
# trees and forests
# --------------------------------------------------------------------------

def onehot_life(spark: SparkSession, base_dir: str):
    """Life mart with all-level indicators and numbers assembled, plus names."""
    mart = models.packed(_numeric(lapse_life_mart(Book(spark, base_dir)), LIFE_NUMBERS))
    split = sample.holdout(mart.select("policy_id", "lapsed"), "policy_id", "lapsed")
    mart = mart.join(split.select("policy_id", "plain_test"), "policy_id")
    levels = {c: encode.fit_levels(mart, c) for c in LIFE_CATEGORIES}
    ind = {f"{c}_{v}": F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)
           for c, lv in levels.items() for v in lv}
    nums = {c: F.coalesce(F.col(c), F.lit(-1.0)) for c in LIFE_NUMBERS}
    x = mart.withColumns(ind).withColumns(nums)
    feats = list(ind) + LIFE_NUMBERS
    x = VectorAssembler(inputCols=feats, outputCol="features").transform(x)
    return x.select("policy_id", F.col("lapsed").cast("double").alias("label"), "lapsed",
                    "plain_test", "features").cache(), feats


def _leaf_rules(model, feats: list[str]) -> list[str]:
    """Walk the debug string keeping the condition path of each leaf."""
    text = model.toDebugString.splitlines()[1:]
    out, path = [], []
    pat = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
    for ln in text:
        if not ln.strip():
            continue
        m = pat.match(ln)
        if m:
            depth = len(m.group(1))
            cond = f"{feats[int(m.group(3))]} {m.group(4)} {m.group(5)}"
            path = [p for p in path if p[0] < depth]
            path.append((depth, cond))
        elif ln.strip().startswith("Predict"):
            out.append(" AND ".join(c for _, c in path) if path else "TRUE")
    return out


def decision_tree_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    x, feats = onehot_life(spark, base_dir)
    train = x.where(~F.col("plain_test"))
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5,
                                minInstancesPerNode=20, impurity="gini", leafCol="leaf", seed=42)
    model = dt.fit(train)
    rules = _leaf_rules(model, feats)
    leaves = model.transform(train).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("share_lapsed"))
    rule_df = spark.createDataFrame(list(enumerate(rules)), "leaf int, rule string")
    return leaves.join(rule_df, "leaf").select(
        "leaf", "rule", "n", "share_lapsed",
        F.when(F.col("share_lapsed") > 0.5, 1).otherwise(0).alias("predicted"))


def random_forest_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    x, _ = onehot_life(spark, base_dir)
    # Each partition shuffles a histogram per tree node, so more partitions than cores only add traffic.
    train = models.packed(x.where(~F.col("plain_test")), most=spark.sparkContext.defaultParallelism)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=200, maxDepth=10,
                                featureSubsetStrategy="sqrt", seed=42)
    model = rf.fit(train)
    scored = models.positive_probability(model.transform(x.where("plain_test")), name="p_lapse")
    return scored.select("policy_id", "p_lapse")


def feature_importances_job(spark: SparkSession, base_dir: str) -> DataFrame:
    x, feats = onehot_life(spark, base_dir)
    # Every split may use every feature, so one-hot levels of the same
    # attribute do not take each other's share of the importance.
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, seed=42,
                                featureSubsetStrategy="all")
    imp = rf.fit(x).featureImportances.toArray()
    rows = sorted(((f, float(v)) for f, v in zip(feats, imp)), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def random_search_job(spark: SparkSession, base_dir: str, n_configs: int = 20, k: int = 5
                      ) -> DataFrame:
    train = with_strat_folds(onehot_life(spark, base_dir)[0], k, most=spark.sparkContext.defaultParallelism)
    rng = random.Random(42)
    configs = [(i, rng.randint(50, 300), rng.randint(3, 12), rng.randint(1, 50)) for i in range(n_configs)]
    forests = [RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                      minInstancesPerNode=leaf, seed=42) for _, trees, depth, leaf in configs]
    aucs = fold_aucs(train, [(forest, 0, f) for forest in forests for f in range(k)])
    rows = [(*cfg, mean_std(aucs[i * k:(i + 1) * k])[0]) for i, cfg in enumerate(configs)]
    best = max(rows, key=lambda r: (r[4] if r[4] is not None else -1, -r[0]))
    return spark.createDataFrame([(*r, r[0] == best[0]) for r in rows],
                                 "config int, trees int, depth int, min_leaf int, mean_auc double, best boolean")


LDA_FEATURES = ["entry_age", "q1", "q2", "q3", "q4"]


def linear_discriminant_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class means and pooled within-class covariance (divisor n - K); each row
    gets ``x' S^-1 m_c - m_c' S^-1 m_c / 2 + ln(prior_c)`` per class."""
    import numpy as np
    from covera.operators import linear
    mart = lapse_life_mart(Book(spark, base_dir)).where(F.col("entry_age").isNotNull())
    x = mart.select("policy_id", "lapsed", *[F.col(c).cast("double").alias(c) for c in LDA_FEATURES]).cache()
    classes = sorted(r[0] for r in x.select("lapsed").distinct().collect())
    p = len(LDA_FEATURES)
    n_tot, scatter, means, counts = 0.0, np.zeros((p, p)), {}, {}
    for c in classes:
        n, s, g = linear.gram(x.where(F.col("lapsed") == c), LDA_FEATURES)
        m = s / n
        scatter += g - n * np.outer(m, m)
        means[c], counts[c] = m, n
        n_tot += n
    cov = scatter / (n_tot - len(classes))
    inv = np.linalg.pinv(cov)
    scores = {}
    for c in (0, 1):
        if c in means:
            w = inv @ means[c]
            const = -0.5 * means[c] @ inv @ means[c] + np.log(counts[c] / n_tot)
            scores[c] = from_weights(LDA_FEATURES, w, const)
        else:
            scores[c] = F.lit(None).cast("double")
    return x.select("policy_id", scores[0].alias("score_0"), scores[1].alias("score_1")).withColumn(
        "predicted", F.when(F.col("score_1") > F.col("score_0"), 1).otherwise(0))


def from_weights(cols, w, b):
    from covera.operators.linear import dot_expr
    return dot_expr(cols, w, b)
