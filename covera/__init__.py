"""covera: customer and policy analytics for insurance books on Apache Spark.

The package is organised by what a data team does with the ledger:

* ``covera.sources``   reading and writing tables, files and documents;
* ``covera.functions`` column expressions (dates, keys, hashing, text);
* ``covera.operators`` reusable DataFrame operators and fitted stages
  (profiling, cleaning, encoding, sampling, models, text, time series);
* ``covera.plans``     the business jobs composed from them (ingest, marts,
  scoring models, reports), each a function ``(spark, base_dir) -> DataFrame``;
* ``covera.streaming`` Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
