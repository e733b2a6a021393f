"""Exact model evaluation as DataFrame aggregations.

ROC points and AUC are computed from per-score counts with a running sum in
score order.  The running sum is bucketed by approximate score quantiles and
offset by bucket totals, so no global window ever runs in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order: str, cols: Sequence[str], descending: bool = False,
                ranges: int = 64, suffix: str = "_before", by: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over rows strictly earlier (within ``by``).

    ``order`` must be distinct per row of a group (pre-aggregate ties first).
    """
    key = -F.col(order) if descending else F.col(order)
    x = df.withColumn("_o", key.cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = x.agg(F.percentile_approx("_o", probs, 10000).alias("_cuts"))
    x = x.crossJoin(F.broadcast(cuts)).withColumn(
        "_b", F.size(F.filter("_cuts", lambda q: q < F.col("_o")))).drop("_cuts")
    w = Window.partitionBy(*by, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        x = x.withColumn(f"_in_{c}", F.coalesce(F.sum(c).over(w), F.lit(0)))
    totals = x.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    ow = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(ow), F.lit(0)).alias(f"_off_{c}")
                                         for c in cols])
    x = x.join(offsets if by else F.broadcast(offsets), [*by, "_b"])
    for c in cols:
        x = x.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return x.drop("_o", "_b", *[f"_in_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(score).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("_neg"))


def roc(df: DataFrame, label: str, score: str) -> DataFrame:
    """``(threshold, fpr, tpr, auc)``: one row per distinct score plus the start.

    Predicting 1 when ``p >= threshold``; tied scores move in one step; the
    trapezoid AUC is repeated on every row.
    """
    counts = score_counts(df, label, score)
    cum = running_sum(counts, score, ["_pos", "_neg"], descending=True)
    tot = counts.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    cum = cum.crossJoin(F.broadcast(tot))
    tp = F.col("_pos_before") + F.col("_pos")
    fp = F.col("_neg_before") + F.col("_neg")
    area = cum.agg(F.sum(F.col("_neg") * (F.col("_pos_before") + F.col("_pos") / 2)).alias("_a"))
    points = cum.select(F.col(score).cast("double").alias("threshold"),
                        F.when(F.col("_N") > 0, fp / F.col("_N")).alias("fpr"),
                        F.when(F.col("_P") > 0, tp / F.col("_P")).alias("tpr"))
    start = tot.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                       F.lit(0.0).alias("tpr"))
    auc = area.crossJoin(tot).select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_a") / (F.col("_P") * F.col("_N"))).alias("auc"))
    return points.unionByName(start).crossJoin(F.broadcast(auc))


def auc_value(df: DataFrame, label: str, score: str) -> DataFrame:
    """One-row ``auc`` (ties count one half)."""
    counts = score_counts(df, label, score)
    cum = running_sum(counts, score, ["_pos"], descending=True)
    tot = counts.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    area = cum.agg(F.sum(F.col("_neg") * (F.col("_pos_before") + F.col("_pos") / 2)).alias("_a"))
    return area.crossJoin(tot).select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_a") / (F.col("_P") * F.col("_N"))).alias("auc"))


def grouped_auc(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """``(group, auc)``: exact AUC per group; null if a group lacks a class."""
    counts = df.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("_neg"))
    cum = running_sum(counts, score, ["_pos"], descending=True, by=[group])
    return cum.groupBy(group).agg(
        F.when((F.sum("_pos") > 0) & (F.sum("_neg") > 0),
               F.sum(F.col("_neg") * (F.col("_pos_before") + F.col("_pos") / 2))
               / (F.sum("_pos") * F.sum("_neg"))).alias("auc"))


def confusion(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """Actual x predicted counts over ``classes``, zero-filled."""
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                     for a in classes for p in classes])
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = df.sparkSession.range(1).select(F.explode(grid).alias("c")).select("c.*")
    return (cells.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def binary_metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    n = tp + fp + fn + tn
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    return [_safe(tp + tn, n).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), _safe(2 * precision * recall, precision + recall).alias("f1")]


def binary_metrics(df: DataFrame, actual: str, predicted: str, positive=1) -> DataFrame:
    a, p = F.col(actual) == positive, F.col(predicted) == positive
    agg = df.agg(F.count_if(a & p).cast("double").alias("_tp"),
                 F.count_if(~a & p).cast("double").alias("_fp"),
                 F.count_if(a & ~p).cast("double").alias("_fn"),
                 F.count_if(~a & ~p).cast("double").alias("_tn"))
    return agg.select(*binary_metric_columns(F.col("_tp"), F.col("_fp"), F.col("_fn"), F.col("_tn")))


def classification_report(df: DataFrame, actual: str, predicted: str, classes: Sequence[str]
                          ) -> DataFrame:
    """Per-class precision, recall, F1 and support; micro, macro, weighted rows."""
    per = []
    for c in classes:
        a, p = F.col(actual) == c, F.col(predicted) == c
        per.append(df.agg(F.lit(c).alias("label"),
                          F.count_if(a & p).cast("double").alias("_tp"),
                          F.count_if(~a & p).cast("double").alias("_fp"),
                          F.count_if(a & ~p).cast("double").alias("_fn")))
    rows = per[0]
    for r in per[1:]:
        rows = rows.unionByName(r)
    prec = _safe(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = _safe(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    rows = rows.select("label", "_tp", "_fp", "_fn", prec.alias("precision"), rec.alias("recall"),
                       (F.col("_tp") + F.col("_fn")).cast("bigint").alias("support"))
    rows = rows.withColumn("f1", _safe(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))
    tot = rows.agg(F.sum("_tp").alias("tp"), F.sum("_fp").alias("fp"), F.sum("_fn").alias("fn"),
                   F.sum("support").alias("n"), F.avg("precision").alias("mp"),
                   F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                   F.sum(F.col("precision") * F.col("support")).alias("wp"),
                   F.sum(F.col("recall") * F.col("support")).alias("wr"),
                   F.sum(F.col("f1") * F.col("support")).alias("wf"))
    mp = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    mr = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    micro = tot.select(F.lit("micro").alias("label"), mp.alias("precision"), mr.alias("recall"),
                       _safe(2 * mp * mr, mp + mr).alias("f1"), F.col("n").alias("support"))
    macro = tot.select(F.lit("macro").alias("label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = tot.select(F.lit("weighted").alias("label"), _safe(F.col("wp"), F.col("n")).alias("precision"),
                          _safe(F.col("wr"), F.col("n")).alias("recall"),
                          _safe(F.col("wf"), F.col("n")).alias("f1"), F.col("n").alias("support"))
    return (rows.select("label", "precision", "recall", "f1", "support")
            .unionByName(micro).unionByName(macro).unionByName(weighted))


def regression_metrics(df: DataFrame, y: str, f: str, p: int) -> DataFrame:
    """n, MAE, MSE, RMSE, RSS, R squared and adjusted R squared."""
    e = F.col(y) - F.col(f)
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
                 F.avg(e * e).alias("mse"), F.sum(e * e).alias("rss"),
                 (F.var_pop(y) * F.count(F.lit(1))).alias("_tss"))
    r2 = 1 - F.col("rss") / F.col("_tss")
    return agg.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"), "rss", r2.alias("r2"),
                      (1 - (1 - r2) * (F.col("n") - 1) / (F.col("n") - p - 1)).alias("adj_r2"))
