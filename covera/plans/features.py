"""Feature preparation jobs: imputation, outliers, encodings, scalings,
splits, folds, rebalancing and univariate feature selection."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.keys import blank_to_null, key, key_upper
from covera.operators import encode, profile, sample
from covera.plans.marts import Book, agent_churn_mart, lapse_life_mart
from covera.plans.reports import CORRELATION_COLUMNS, correlation_matrix_job

# --------------------------------------------------------------------------
# imputation
# --------------------------------------------------------------------------


def impute_life_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean entry age, median BMI and modal smoking status fill the gaps."""
    lives = Book(spark, base_dir).raw("lives").select(
        key("policy_id").alias("policy_id"), key("life_no").alias("life_no"),
        F.col("entry_age").cast("double").alias("entry_age"),
        F.when(F.col("bmi") != 0, F.col("bmi")).alias("bmi"),
        F.upper(blank_to_null("smoking")).alias("smoking"))
    mean_age = lives.agg(F.avg("entry_age").alias("_age"))
    median_bmi = profile.quantiles(lives, "bmi", [0.5], names=["_bmi"])
    modal = profile.mode(lives, "smoking", name="_smk")
    # Left joins: a column without any value has no median or mode, and its gaps stay.
    fills = mean_age.join(median_bmi, F.lit(True), "left").join(modal, F.lit(True), "left")
    return lives.crossJoin(F.broadcast(fills)).select(
        "policy_id", "life_no",
        F.coalesce("entry_age", "_age").alias("entry_age"),
        F.coalesce("bmi", "_bmi").alias("bmi"),
        F.coalesce("smoking", "_smk").alias("smoking"))


def impute_group_median_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing BMI takes the median BMI of lives with the same occupation."""
    lives = Book(spark, base_dir).raw("lives").select(
        key("policy_id").alias("policy_id"), key("life_no").alias("life_no"),
        key("occupation").alias("occupation"),
        F.when(F.col("bmi") != 0, F.col("bmi")).alias("bmi"))
    med = profile.quantiles(lives, "bmi", [0.5], by=["occupation"], names=["_med"])
    out = lives.join(med, lives["occupation"].eqNullSafe(med["occupation"]), "left")
    return out.select("policy_id", "life_no", lives["occupation"],
                      F.coalesce(lives["bmi"], F.col("_med")).alias("bmi"))


# --------------------------------------------------------------------------
# outliers
# --------------------------------------------------------------------------


def outliers_sigma_job(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Claims more than ``k`` population standard deviations from the mean."""
    claims = Book(spark, base_dir).claims().where(F.col("amount").isNotNull()).select(
        "claim_id", F.col("amount").cast("double").alias("amount"))
    stats = claims.agg(F.avg("amount").alias("_m"), F.stddev_pop("amount").alias("_s"))
    x = claims.crossJoin(F.broadcast(stats))
    lo, hi = F.col("_m") - k * F.col("_s"), F.col("_m") + k * F.col("_s")
    return (x.where((F.col("amount") < lo) | (F.col("amount") > hi))
            .select("claim_id", "amount", ((F.col("amount") - F.col("_m")) / F.col("_s")).alias("z")))


def outliers_iqr_job(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Covers whose premium lies outside the Tukey fences of their cover code."""
    covers = Book(spark, base_dir).raw("covers").where(F.col("premium").isNotNull()).select(
        key("policy_id").alias("policy_id"), key("cover_code").alias("cover_code"),
        F.col("premium").cast("double").alias("premium"))
    q = profile.quantiles(covers, "premium", [0.25, 0.75], by=["cover_code"], names=["_q1", "_q3"])
    q = q.select("cover_code", (F.col("_q1") - k * (F.col("_q3") - F.col("_q1"))).alias("lower_fence"),
                 (F.col("_q3") + k * (F.col("_q3") - F.col("_q1"))).alias("upper_fence"))
    x = covers.join(q, "cover_code")
    return x.where((F.col("premium") < F.col("lower_fence")) | (F.col("premium") > F.col("upper_fence"))
                   ).select("policy_id", "cover_code", "premium", "lower_fence", "upper_fence")


def outliers_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covers kept after dropping values one 5-95 spread beyond those quantiles."""
    covers = Book(spark, base_dir).raw("covers").where(
        F.col("sum_insured").isNotNull() & F.col("premium").isNotNull()).select(
        key("policy_id").alias("policy_id"), key("cover_code").alias("cover_code"),
        F.col("sum_insured").cast("double").alias("sum_insured"),
        F.col("premium").cast("double").alias("premium"))
    qs = profile.column_quantiles(covers, ["sum_insured", "premium"], [0.05, 0.95], ["q05", "q95"])
    x = covers.crossJoin(F.broadcast(qs))
    bad = F.lit(False)
    for c in ("sum_insured", "premium"):
        d = F.col(f"{c}__q95") - F.col(f"{c}__q05")
        bad = bad | (F.col(c) < F.col(f"{c}__q05") - d) | (F.col(c) > F.col(f"{c}__q95") + d)
    return x.where(~bad).select("policy_id", "cover_code", "sum_insured", "premium")


# --------------------------------------------------------------------------
# encodings and scalings
# --------------------------------------------------------------------------


def label_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted-level integer codes of product, sex and BMI band."""
    mart = lapse_life_mart(Book(spark, base_dir)).cache()
    cols = {"product": "product_code", "sex": "sex_code", "bmi_band": "bmi_band_code"}
    return encode.with_codes(mart.select("policy_id", *cols), cols).select("policy_id", *cols.values())


def one_hot_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form 0/1 indicators of product and BMI band, first level dropped."""
    mart = lapse_life_mart(Book(spark, base_dir)).cache()
    return encode.one_hot_long(mart, "policy_id", ["product", "bmi_band"], drop_first=True)


def binary_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation as the bits of its 1-based sorted ordinal (null is 0)."""
    lives = Book(spark, base_dir).raw("lives").select(
        key("policy_id").alias("policy_id"), key("life_no").alias("life_no"),
        key("occupation").alias("occupation"))
    return encode.binary_bits(lives, "occupation").select("policy_id", "life_no", "bits")


def backward_difference_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backward-difference contrasts of the sorted cover codes."""
    covers = Book(spark, base_dir).raw("covers").select(key("cover_code").alias("cover_code"))
    return encode.backward_difference(covers, "cover_code")


def scale_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard, min-max, robust, max-abs and unit-norm scalings of covers."""
    covers = Book(spark, base_dir).raw("covers").where(
        F.col("sum_insured").isNotNull() & F.col("premium").isNotNull()).select(
        key("policy_id").alias("policy_id"), key("cover_code").alias("cover_code"),
        F.col("sum_insured").cast("double").alias("si"),
        F.col("premium").cast("double").alias("pr"))
    stats = encode.scaling_stats(covers, ["si", "pr"])
    x = covers.crossJoin(F.broadcast(stats))
    l2 = encode.unit_norm(["si", "pr"])
    return x.select("policy_id", "cover_code",
                    encode.standard("si").alias("z_si"), encode.standard("pr").alias("z_pr"),
                    encode.minmax("si").alias("mm_si"), encode.minmax("pr").alias("mm_pr"),
                    encode.robust("si").alias("rb_si"), encode.robust("pr").alias("rb_pr"),
                    encode.maxabs("si").alias("ma_si"), encode.maxabs("pr").alias("ma_pr"),
                    l2[0].alias("l2_si"), l2[1].alias("l2_pr"))


def shifted_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``ln(1 + amount + |min|)`` of claim amounts and its inverse."""
    claims = Book(spark, base_dir).claims().where(F.col("amount").isNotNull()).select(
        "claim_id", F.col("amount").cast("double").alias("amount"))
    x = claims.crossJoin(F.broadcast(encode.shifted_log_fit(claims, "amount")))
    y = encode.shifted_log("amount")
    return x.select("claim_id", y.alias("y"), encode.shifted_log_inverse(y, "amount").alias("back"))


AGENT_NUMBERS = ["n_policies", "in_force", "policies_with_claims", "premium_collected",
                 "commission", "age"]
AGENT_CATEGORIES = ["agent_type", "level", "commission_class", "pay_method"]


def preprocess(df: DataFrame, id_col: str, numbers, categories, fit_on: DataFrame | None = None
               ) -> DataFrame:
    """Median fill + z-score for numbers, 'missing' fill + one-hot for categories.

    Statistics are fitted on ``fit_on`` (default: ``df``) and applied to
    ``df``; the result is long ``(id, feature, value)``.
    """
    fit_on = fit_on if fit_on is not None else df
    num = [F.col(c).cast("double").alias(c) for c in numbers]
    cat = [F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in categories]
    x, fx = df.select(id_col, *num, *cat), fit_on.select(id_col, *num, *cat)
    medians = profile.column_quantiles(fx, numbers, [0.5], ["med"])
    filled_fit = fx.crossJoin(F.broadcast(medians)).select(
        id_col, *[F.coalesce(F.col(c), F.col(f"{c}__med")).alias(c) for c in numbers])
    stats = filled_fit.agg(*[F.avg(c).alias(f"{c}__mean") for c in numbers],
                           *[F.stddev_pop(c).alias(f"{c}__std_pop") for c in numbers])
    levels = {c: encode.fit_levels(fx, c) for c in categories}
    y = x.crossJoin(F.broadcast(medians.crossJoin(stats)))
    y = y.select(id_col, *categories,
                 *[F.coalesce(F.col(c), F.col(f"{c}__med")).alias(c) for c in numbers],
                 *[F.col(f"{c}__{s}") for c in numbers for s in ("mean", "std_pop")])
    parts = [F.array(*[F.struct(F.lit(c).alias("feature"), encode.standard(c).alias("value"))
                       for c in numbers])]
    for c in categories:
        parts.append(F.array(*[F.struct(F.lit(f"{c}_{v}").alias("feature"),
                                        F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0).alias("value"))
                               for v in levels[c]]))
    return y.select(id_col, F.explode(F.concat(*parts)).alias("f")).select(
        id_col, "f.feature", "f.value")


def fitted_preprocessing(train: DataFrame, numbers, categories) -> tuple[SQLTransformer, list[str]]:
    """The same preparation as a stage that can be saved with a model, and the names of the columns it adds.

    Medians, means, deviations and levels of ``train`` are part of the stage,
    so it prepares rows that come later exactly like the training rows.
    """
    median = profile.column_quantiles(train, numbers, [0.5], ["med"]).first()
    filled = {c: f"coalesce(cast(`{c}` AS double), {float(median[f'{c}__med'] or 0.0)!r}D)" for c in numbers}
    moments = train.agg(*[F.expr(f"{f}({x})").alias(f"{f}_{c}") for c, x in filled.items()
                          for f in ("avg", "stddev_pop")]).first()
    cells = [f"({x} - {moments[f'avg_{c}']!r}D) / {moments[f'stddev_pop_{c}']!r}D" if moments[f"stddev_pop_{c}"] else "0D"
             for c, x in filled.items()]
    for c in categories:
        for level in encode.fit_levels(train.select(F.coalesce(c, F.lit("missing")).alias(c)), c):
            text = level.replace("\\", "\\\\").replace("'", "\\'")
            cells.append(f"CASE WHEN coalesce(`{c}`, 'missing') = '{text}' THEN 1D ELSE 0D END")
    names = [f"c{i}" for i in range(len(cells))]
    columns = ", ".join(f"{cell} AS {name}" for cell, name in zip(cells, names))
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"), names


def preprocess_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = agent_churn_mart(Book(spark, base_dir)).cache()
    return preprocess(mart, "agent_id", AGENT_NUMBERS, AGENT_CATEGORIES)


def drop_constant_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the preprocessed agent table whose non-null values never vary."""
    long = preprocess_features_job(spark, base_dir)
    stats = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return stats.where(F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi"))).select("feature")


# --------------------------------------------------------------------------
# splits, folds, rebalancing, weights
# --------------------------------------------------------------------------


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir))
    return sample.holdout(mart.select("policy_id", "lapsed"), "policy_id", "lapsed").select(
        "policy_id", "plain_test", "strat_test")


def kfold_assign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir))
    return sample.folds(mart.select("policy_id", "lapsed"), "policy_id", "lapsed", 10,
                        (0, 1, 2)).select("policy_id", F.col("repeat").cast("int"), "fold",
                                          "strat_fold")


def rebalance_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir)).select("policy_id", "lapsed").cache()
    sizes = {r["lapsed"]: r["n_c"] for r in sample.class_sizes(mart, "lapsed").collect()}
    minority = min(sizes, key=lambda c: (sizes[c], -c))
    n_min = sizes[minority]
    n_maj = max((v for c, v in sizes.items() if c != minority), default=n_min)
    return sample.rebalance_copies(mart, "policy_id", "lapsed", 42, minority, n_min, n_maj)


def class_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir))
    sizes = sample.class_sizes(mart, "lapsed")
    tot = sizes.agg(F.sum("n_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return sizes.crossJoin(tot).select(
        "lapsed", F.col("n_c").alias("n"), (F.col("_n") / (F.col("_k") * F.col("n_c"))).alias("weight"))


# --------------------------------------------------------------------------
# feature selection
# --------------------------------------------------------------------------


def chi2_scores(long: DataFrame, labels: DataFrame, id_col: str, label: str) -> DataFrame:
    """Chi-square of per-class feature sums (observed vs total times class share)."""
    x = long.join(labels, id_col)
    per_class = x.groupBy("feature", label).agg(F.sum("value").alias("_o"))
    totals = x.groupBy("feature").agg(F.sum("value").alias("_t"))
    shares = labels.groupBy(label).agg(F.count(F.lit(1)).alias("_nc")).crossJoin(
        labels.agg(F.count(F.lit(1)).alias("_n")))
    grid = totals.crossJoin(F.broadcast(shares)).join(per_class, ["feature", label], "left")
    e = F.col("_t") * F.col("_nc") / F.col("_n")
    o = F.coalesce(F.col("_o"), F.lit(0)).cast("double")
    return grid.groupBy("feature").agg(
        F.sum(F.when(e > 0, (o - e) * (o - e) / e)).alias("chi2"))


def _rank_desc(df: DataFrame, score: str, tie: str) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last(score), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def select_chi2_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir)).cache()
    onehot = encode.one_hot_long(mart, "policy_id", ["product", "bmi_band"], drop_first=False)
    quarters = mart.select("policy_id", F.explode(F.array(*[
        F.struct(F.lit(f"q{i}").alias("feature"), F.col(f"q{i}").cast("int").alias("value"))
        for i in range(1, 5)])).alias("f")).select("policy_id", "f.feature", "f.value")
    long = onehot.unionByName(quarters)
    scores = chi2_scores(long, mart.select("policy_id", "lapsed"), "policy_id", "lapsed")
    return _rank_desc(scores, "chi2", "feature").where(F.col("rank") <= k).select(
        "feature", "chi2", "rank")


ANOVA_FEATURES = ["entry_age", "smoker", "q1", "q2", "q3", "q4"]


def anova_f(df: DataFrame, features, label: str) -> DataFrame:
    """One-way ANOVA F of each feature against the label (non-null rows)."""
    long = df.select(label, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("f")).select(label, "f.feature", "f.x").where(F.col("x").isNotNull())
    grp = long.groupBy("feature", label).agg(F.count("x").alias("_n"), F.avg("x").alias("_m"),
                                             (F.var_pop("x") * F.count("x")).alias("_ssw"))
    tot = long.groupBy("feature").agg(F.count("x").alias("_tn"), F.avg("x").alias("_tm"))
    g = grp.join(tot, "feature")
    out = g.groupBy("feature").agg(
        F.sum(F.col("_n") * (F.col("_m") - F.col("_tm")) * (F.col("_m") - F.col("_tm"))).alias("_ssb"),
        F.sum("_ssw").alias("_ssw"), F.count(F.lit(1)).alias("_k"), F.first("_tn").alias("_tn"))
    f = F.when((F.col("_k") > 1) & (F.col("_tn") > F.col("_k")) & (F.col("_ssw") > 0),
               (F.col("_ssb") / (F.col("_k") - 1)) / (F.col("_ssw") / (F.col("_tn") - F.col("_k"))))
    return out.select("feature", f.alias("f"))


def select_anova_job(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = lapse_life_mart(Book(spark, base_dir))
    return _rank_desc(anova_f(mart, ANOVA_FEATURES, "lapsed"), "f", "feature")


def select_by_correlation_job(spark: SparkSession, base_dir: str, min_r: float = 0.1,
                              max_collinear: float = 0.8) -> DataFrame:
    """Greedy filter over the (small) correlation matrix of the lapse mart."""
    corr = correlation_matrix_job(spark, base_dir).collect()
    r = {(row["col_a"], row["col_b"]): row["r"] for row in corr}
    cands = [(f, r.get((f, "lapsed"))) for f in CORRELATION_COLUMNS if f != "lapsed"]
    cands = [(f, v) for f, v in cands if v is not None and abs(v) >= min_r]
    cands.sort(key=lambda t: (-abs(t[1]), t[0]))
    kept, rows = [], []
    for f, v in cands:
        ok = all(r.get((f, g)) is None or abs(r[(f, g)]) <= max_collinear for g in kept)
        if ok:
            kept.append(f)
        rows.append((f, float(v), ok))
    return spark.createDataFrame(rows, "feature string, r_label double, kept boolean")
