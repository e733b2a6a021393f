"""Streaming premium collections into exactly-once daily totals.

The feed is a folder of ledger files read with ``readStream``.  Each
micro-batch is handled by ``foreachBatch``:

1. keep premium collections with a real effective date and an amount;
2. drop repeats of a ``txn_id`` inside the batch;
3. anti-join against the rows already accepted, reading only the accepted
   partitions of the batch's posting months (a repeated posting carries the
   same ``posted`` time), so a re-delivered or replayed batch adds nothing;
4. append the new rows to the accepted table, partitioned by posting month.

Daily totals are an aggregation of the accepted rows, so rows posted long
after their effective date are counted like any other, and the result after
any stop and restart from the checkpoint equals the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.functions.dates import int_to_date
from covera.functions.keys import key
from covera.plans.ingest import PAYMENT_SCHEMA, is_premium_collection


def _accepted_days(spark: SparkSession, accepted: str, days: list) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(accepted)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    existing = spark.read.parquet(accepted)
    return existing.where(F.col("posted_month").isin(days)).select("txn_id")


def accept_batch(batch: DataFrame, batch_id: int, accepted: str) -> None:
    spark = batch.sparkSession
    rows = (batch.where(is_premium_collection() & (F.col("effective") != 0) & F.col("amount").isNotNull())
            .select("txn_id", key("policy_id").alias("policy_id"),
                    int_to_date("effective").alias("pay_date"), "amount", "posted",
                    F.date_format("posted", "yyyy-MM").alias("posted_month"))
            .where(F.col("pay_date").isNotNull())
            .dropDuplicates(["txn_id"]))
    rows = rows.cache()
    days = [r[0] for r in rows.select("posted_month").distinct().collect()]
    if not days:
        rows.unpersist()
        return
    seen = _accepted_days(spark, accepted, days)
    new = rows if seen is None else rows.join(seen, "txn_id", "left_anti")
    # Months are dealt over the tasks, and large ones split, so that a batch adds few files and no task gets most of it.
    new.hint("rebalance", F.col("posted_month")).write.mode("append").partitionBy("posted_month").parquet(accepted)
    rows.unpersist()


def start_daily_premiums(spark: SparkSession, feed_dir: str, accepted: str, checkpoint: str,
                         files_per_trigger: int = 1):
    """Start the stream; it processes what is available and stops."""
    stream = (spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(feed_dir))
    return (stream.writeStream.foreachBatch(lambda df, bid: accept_batch(df, bid, accepted))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_totals(spark: SparkSession, accepted: str) -> DataFrame:
    """One row per policy and payment day: distinct collections and their sum."""
    rows = spark.read.parquet(accepted)
    return rows.groupBy("policy_id", "pay_date").agg(
        F.count_distinct("txn_id").alias("n_payments"),
        F.sum("amount").cast("decimal(27,2)").alias("total_amount"))


def run_daily_premiums(spark: SparkSession, feed_dir: str, accepted: str, checkpoint: str,
                       target: str, files_per_trigger: int = 1) -> DataFrame:
    """Run the stream to the end of the feed and write the daily totals table."""
    q = start_daily_premiums(spark, feed_dir, accepted, checkpoint, files_per_trigger)
    q.awaitTermination()
    daily_totals(spark, accepted).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
