"""Ingest: typed, trimmed, de-duplicated dimensions and ledgers.

The raw extracts pad keys with blanks, repeat rows, keep several versions of
a policy and encode missing dates as 0 or 99999999.  The functions here turn
them into the clean tables every other job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covera.functions.dates import int_to_date
from covera.functions.keys import blank_to_null, key, key_upper
from covera.operators.relational import first_by, latest
from covera.session import fresh_path, table_path
from covera.sources.tables import read_table
from covera.sources.versioned import merge_by_key, read_current, write_version

POLICY_COLUMNS = ["policy_id", "client_id", "agent_id", "company", "line", "product",
                  "status", "version", "start_date", "status_date", "expiry_date",
                  "next_bill_date"]


# --------------------------------------------------------------------------
# policies
# --------------------------------------------------------------------------

def clean_policies(policies: DataFrame) -> DataFrame:
    """Trim keys and codes, upper-case product, turn integer dates into dates."""
    return policies.select(
        key("policy_id").alias("policy_id"),
        key("client_id").alias("client_id"),
        key("agent_id").alias("agent_id"),
        key("company").alias("company"),
        key("line").alias("line"),
        key_upper("product").alias("product"),
        key("status").alias("status"),
        F.col("version").cast("bigint").alias("version"),
        int_to_date("start").alias("start_date"),
        int_to_date("status_date").alias("status_date"),
        int_to_date("expiry").alias("expiry_date"),
        int_to_date("next_bill").alias("next_bill_date"),
    )


def current_policies(policies: DataFrame) -> DataFrame:
    """Latest version of every policy (validity flags are ignored).

    Exact repeats count once; distinct rows sharing the top version are all
    kept, so a policy may have more than one current row.
    """
    return latest(clean_policies(policies).distinct(), ["policy_id"], "version")


def one_per_policy(current: DataFrame) -> DataFrame:
    """Break ties of the current table: the row with the smallest status."""
    return first_by(current, ["policy_id"], ["status"])


def policy_owners(current: DataFrame) -> DataFrame:
    """One owner per policy (ties by the smallest client id)."""
    return current.groupBy("policy_id").agg(F.min("client_id").alias("client_id"))


def merge_policy_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of (clean) policy rows to a current-state table.

    A policy's stored rows are replaced by the batch's top-version rows only
    when the batch holds a strictly higher version; equal or lower versions
    change nothing, so applying the same batch twice is a no-op.
    """
    incoming = latest(batch.distinct(), ["policy_id"], "version")
    stored_top = stored.groupBy("policy_id").agg(F.max("version").alias("_stored"))
    newer = (incoming.join(stored_top, "policy_id", "left")
             .where(F.col("_stored").isNull() | (F.col("version") > F.col("_stored")))
             .drop("_stored"))
    kept = stored.join(newer.select("policy_id").distinct(), "policy_id", "left_anti")
    return kept.unionByName(newer)


# --------------------------------------------------------------------------
# holders
# --------------------------------------------------------------------------

def clean_holders(holders: DataFrame) -> DataFrame:
    """Current client dimension: one row per trimmed client id.

    Valid rows only; exact repeats once; among several distinct valid rows
    the one with the greatest (birth, surname) wins.
    """
    valid = holders.where(F.col("valid") == 1).distinct()
    best = first_by(valid.withColumn("client_id", key("client_id")), ["client_id"],
                    ["birth", "surname", "given_name", "client_type", "sex", "marital",
                     "occupation", "region", "death"], descending=True)
    given = F.trim("given_name")
    return best.select(
        "client_id",
        key("client_type").alias("client_type"),
        F.when(F.coalesce(given, F.lit("")) == "", F.trim("surname"))
         .otherwise(F.concat(given, F.lit(" "), F.trim("surname"))).alias("full_name"),
        F.upper(blank_to_null("sex")).alias("sex"),
        blank_to_null("marital").alias("marital"),
        F.col("occupation"),
        F.upper(blank_to_null("region")).alias("region"),
        int_to_date("birth").alias("birth_date"),
        int_to_date("death").alias("death_date"),
        (F.col("death") == 99999999).alias("alive"),
        F.col("birth").alias("_birth"),
    )


def client_dimension(holders: DataFrame) -> DataFrame:
    return clean_holders(holders).drop("_birth")


# --------------------------------------------------------------------------
# payments
# --------------------------------------------------------------------------

PAYMENT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("policy_id", T.StringType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("txn_code", T.StringType()),
    T.StructField("effective", T.LongType()),
    T.StructField("amount", T.DecimalType(17, 2)),
    T.StructField("posted", T.TimestampType()),
])


def is_premium_collection(account_code="account_code", account_type="account_type",
                          txn_code="txn_code"):
    """Premium collection: account LP, type S, transaction B522."""
    return ((F.trim(F.col(account_code)) == "LP") & (F.col(account_type) == "S")
            & (F.col(txn_code) == "B522"))


def premium_collections(payments: DataFrame) -> DataFrame:
    """Raw premium collections, one row per transaction, policy id trimmed."""
    return (payments.where(is_premium_collection())
            .select("txn_id", key("policy_id").alias("policy_id"), "effective", "amount")
            .dropDuplicates(["txn_id"]))


def payment_problems(payments: DataFrame):
    """Reason a raw posting is rejected, or null when it is good."""
    return (F.when(F.col("amount").isNull(), F.lit("amount missing"))
            .when(int_to_date("effective").isNull(), F.lit("effective not a date"))
            .when(F.coalesce(F.trim("policy_id"), F.lit("")) == "", F.lit("policy_id blank")))


def split_ledger(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ledger (one row per txn_id) and quarantine of rejected rows."""
    checked = payments.withColumn("reason", payment_problems(payments))
    quarantine = checked.where(F.col("reason").isNotNull())
    good = (checked.where(F.col("reason").isNull()).drop("reason")
            .dropDuplicates(["txn_id"])
            .select("txn_id", key("policy_id").alias("policy_id"),
                    key("account_code").alias("account_code"), "account_type", "txn_code",
                    int_to_date("effective").alias("effective"), "amount", "posted",
                    is_premium_collection().alias("is_premium")))
    return good, quarantine


def premium_ledger(payments: DataFrame) -> DataFrame:
    """Premium collections of the clean ledger."""
    good, _ = split_ledger(payments)
    return good.where("is_premium")


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def policy_current_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current-state policy table and return it as stored."""
    current = current_policies(read_table(spark, base_dir, "policies"))
    path = table_path(spark, "policy_current", base_dir)
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_holders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the client dimension into the client table keyed by client id."""
    dim = client_dimension(read_table(spark, base_dir, "holders"))
    path = table_path(spark, "clients", base_dir)
    existing = read_current(spark, path)
    merged = dim if existing is None else merge_by_key(existing, dim, ["client_id"])
    return write_version(spark, merged, path)


def ingest_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed premium ledger with quarantine; rerunning rewrites the same table."""
    raw = spark.read.schema(PAYMENT_SCHEMA).parquet(f"{base_dir.rstrip('/')}/payments.parquet")
    good, quarantine = split_ledger(raw)
    quarantine.write.mode("overwrite").parquet(table_path(spark, "ledger_quarantine", base_dir))
    path = table_path(spark, "ledger", base_dir)
    good.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_policy_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the policy table from an initial load, then merge later arrivals.

    The initial load holds policies starting before 2020; the rest arrive as
    one batch.  The merged table equals the snapshot of the whole extract.
    """
    policies = read_table(spark, base_dir, "policies")
    initial = policies.where(F.col("start") < 20200101)
    arrivals = clean_policies(policies.where(~(F.col("start") < 20200101)))
    path = fresh_path(spark, "policy_versions")
    stored = write_version(spark, current_policies(initial), path)
    merged = merge_policy_versions(stored, arrivals)
    return write_version(spark, merged, path)
