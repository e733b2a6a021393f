"""Exports and document round trips of the current policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covera.operators.relational import first_by
from covera.plans.marts import Book
from covera.session import fresh_path
from covera.sources import files

EXPORT_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("start_date", T.DateType())])


def export_scored_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current policies as CSV with a header and read them back."""
    rows = Book(spark, base_dir).current().select("policy_id", "product", "status", "start_date")
    path = fresh_path(spark, "policies_csv")
    files.write_csv(rows, path)
    return files.read_csv(spark, path, EXPORT_SCHEMA)


COVER = T.StructType([T.StructField("cover_code", T.StringType()),
                      T.StructField("sum_insured", T.DecimalType(17, 2)),
                      T.StructField("premium", T.DecimalType(17, 2))])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("policy_id", T.StringType()), T.StructField("client_id", T.StringType()),
    T.StructField("product", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("covers", T.ArrayType(COVER))])


def policy_documents(book: Book) -> DataFrame:
    """One document per policy with its current covers in a sorted array."""
    pol = first_by(book.current(), ["policy_id"], ["product"]).select(
        "policy_id", "client_id", "product", "status")
    covers = book.covers().select("policy_id", F.struct("cover_code", "sum_insured", "premium").alias("c"))
    per_policy = covers.groupBy("policy_id").agg(F.array_sort(F.collect_list("c")).alias("covers"))
    return pol.join(per_policy, "policy_id", "left").select(
        "policy_id", "client_id", "product", "status",
        F.coalesce("covers", F.array().cast(T.ArrayType(COVER))).alias("covers"))


def policies_to_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write policy documents as JSON lines, read them back and flatten."""
    docs = policy_documents(Book(spark, base_dir))
    path = fresh_path(spark, "policy_documents")
    files.write_documents(docs, path)
    back = files.read_documents(spark, path, DOCUMENT_SCHEMA)
    return back.select("policy_id", "client_id", "product", "status",
                       F.explode_outer("covers").alias("c")).select(
        "policy_id", "client_id", "product", "status", "c.cover_code", "c.sum_insured", "c.premium")


def list_source_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets of a source folder with their columns and row counts."""
    rows = []
    for name in files.list_datasets(spark, base_dir):
        df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
        rows.append(df.agg(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("n_columns"),
                           F.lit(", ".join(df.columns)).alias("columns"),
                           F.count(F.lit(1)).alias("n_rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
