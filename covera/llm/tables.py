"""Written intermediate tables and typed Arrow batches for the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from complete files that every executor sees, so
    a lost executor costs only its running tasks and nothing is computed
    twice by plans that read the result several times.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def batch(columns: dict[str, list | pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch with exactly the columns and types of ``schema``."""
    arrays = [columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
              for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


_held: dict = {}


def per_worker(make, *args):
    """What ``make(*args)`` builds, kept until this Python worker needs something else.

    Workers outlive tasks and jobs; holding one encoder or model at a time
    keeps a job of several stages from adding up their caches.
    """
    key = (make, args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]


def release_held() -> None:
    """Drop what ``per_worker`` keeps; steps that need no model call it, so that none waits beside their own data."""
    _held.clear()


_SLOTS = 1 << 17


def _marked(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``_probable``: whether ``key`` may occur in the column of the same name of ``wanted``.

    The Bloom filter behind it has at most 2**17 longs whatever the size of
    ``wanted``.  No match is missed; a full filter only marks more rows.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_SLOTS)).alias("_slot")
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}, 1), 64) as int))")
    bits = wanted.select(slot, bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot", "left")
            .withColumn("_probable", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_slot", "_bits"))


def probable_matches(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may occur in ``wanted``: wide rows are left out before they are shuffled to an exact join."""
    return _marked(rows, key, wanted).where("_probable").drop("_probable")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` does not occur in ``dropped``; a null key stays.

    Only rows that may occur there are shuffled and joined, all others pass.
    """
    marked, names = _marked(rows, key, dropped), rows.columns
    unsure = marked.where("_probable").join(dropped.select(key).distinct(), key, "left_anti")
    return marked.where("NOT _probable").select(names).unionByName(unsure.select(names))


def text_slices(rows: pa.RecordBatch, column: str, limit: int = 8 << 20):
    """Cut a batch into slices of about ``limit`` text bytes (one row at least).

    Python holds the results of one slice at a time, so a run of very long
    texts does not raise a task's memory with the number of rows in a batch.
    """
    sizes = pc.fill_null(pc.binary_length(rows.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > limit:
            yield rows.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < rows.num_rows:
        yield rows.slice(start)


def read_text(path: str) -> str:
    """A small model or vocabulary file that the caller names, such as a tokenizer."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Recent(dict):
    """Results of ``make`` for words used lately, in two generations of bounded size.

    Words longer than ``longest`` are worked out each time and not kept.
    """

    def __init__(self, make, most: int, longest: int = 100):
        super().__init__()
        self.make, self.most, self.longest, self.older = make, most, longest, {}

    def __missing__(self, key: str):
        if len(key) > self.longest:
            return self.make(key)
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = {}  # frees the oldest words before the others are copied
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
