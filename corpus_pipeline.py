"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables.  Its result is written as Parquet and read again, so a
stage that fails can be repeated alone and a lost executor costs no finished
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm import byte_pairs, decontamination, languages, near_duplicates, toxicity
from covera.llm.tables import read_text, without, written
from covera.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learned from the ``labels`` table finds toxic."""
    return toxicity.without_toxic(docs, *toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that ``docs`` is labelled with."""
    return languages.in_known_language(docs, languages.learn_profiles(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id in each group linked by 80 percent of shared five-word shingles.

    Rows that repeat a doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    groups = written(near_duplicates.near_duplicates(docs, threshold=80).where("not kept").select("doc_id"), "copies")
    return without(docs, "doc_id", groups)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    leaks = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return without(docs, "doc_id", written(leaks, "leaks"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text that they decode to.

    Workers remember fewer words than an encoder that runs alone, as executors
    still hold memory that the earlier stages took.
    """
    definition = read_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_pairs.encode_decode(docs, definition, most_words=100_000).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
