"""File sources and sinks: CSV exports, JSON documents, workbooks, labelled
binary files, JDBC tables and source catalogs."""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated files with a header: quotes doubled inside quoted
    fields, dates as yyyy-MM-dd, nulls as empty fields."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))


def write_headerless(df: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Comma-separated files without a header line; characters that ``encoding`` lacks become ``?``."""
    (df.write.option("encoding", encoding).option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_headerless(spark: SparkSession, path: str, width: int, columns: dict[int, str],
                    encoding: str = "ISO-8859-1") -> DataFrame:
    """Chosen columns of comma-separated files without header, as text.

    ``columns`` names the wanted positions, counted from 0, of rows with
    ``width`` fields.  Quoted fields may hold line breaks, so a file is read by
    one task; empty fields are null.
    """
    schema = ", ".join(f"`{columns.get(i, f'_{i}')}` string" for i in range(width))
    return (spark.read.schema(schema).option("header", False).option("encoding", encoding).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("maxCharsPerColumn", -1).option("mode", "FAILFAST")
            .csv(path).select(*[f"`{name}`" for _, name in sorted(columns.items())]))


def read_column_documents(spark: SparkSession, path: str, keys: dict[str, str], columns: dict[str, str],
                          data: str = "data") -> DataFrame:
    """Rows of JSON documents that hold a table column by column.

    The field ``data`` of a document has the shape {column: {row number:
    value}}.  Cells with one row number form a row, a missing cell is null.
    ``keys`` are further fields, repeated on every row of their document; both
    arguments map names to types.
    """
    cells = ", ".join(f"`{c}`: map<string, {t}>" for c, t in columns.items())
    docs = (spark.read.schema(", ".join(f"`{k}` {t}" for k, t in keys.items()) + f", `{data}` struct<{cells}>").json(path)
            .withColumn("_document", F.monotonically_increasing_id()))
    values = F.explode(F.concat(*[F.expr(f"""transform(coalesce(map_entries(`{data}`.`{c}`), array()), e -> struct(
        e.key AS row, {i} AS place, cast(e.value AS string) AS value))""") for i, c in enumerate(columns)]))
    rows = docs.select("_document", *keys, values.alias("cell")).groupBy("_document", "cell.row").agg(
        *[F.first(k).alias(k) for k in keys],
        *[F.max(F.when(F.col("cell.place") == i, F.col("cell.value"))).cast(t).alias(c)
          for i, (c, t) in enumerate(columns.items())])
    return rows.select(*keys, *columns)


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row (JSON lines)."""
    df.write.mode("overwrite").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def list_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<name>.parquet`` datasets in a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def write_sql(df: DataFrame, url: str, table: str, properties: dict[str, str],
              batch_size: int = 1000) -> None:
    """Append rows to a relational table through JDBC, in batches."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties)


def read_sql(spark: SparkSession, url: str, query: str, properties: dict[str, str],
             partition_column: str | None = None, lower: int = 0, upper: int = 0,
             partitions: int = 1) -> DataFrame:
    """Read a query through JDBC, split by a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    return reader.load()


# --------------------------------------------------------------------------
# spreadsheet workbooks (xlsx) parsed with the standard library per file
# --------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_xlsx(data: bytes, sheet: int = 1) -> list[list[str | None]]:
    """Rows of one worksheet as strings (shared and inline strings, numbers)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        root = ElementTree.fromstring(z.read(f"xl/worksheets/sheet{sheet}.xml"))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            idx = _col_index(_REF.match(c.get("r")).group(1))
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if kind == "s" and val is not None:
                    val = shared[int(val)]
            cells[idx] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, pattern: str, columns: list[str], sheet: int = 1) -> DataFrame:
    """First sheet of every workbook matching ``pattern`` as string rows.

    Files are read with ``binaryFile``; each task parses its own workbooks,
    so the folder may hold any number of them.  The header row is checked
    against ``columns`` and skipped.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    schema = T.StructType([T.StructField("source_file", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in columns])

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = parse_xlsx(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if h else h for h in rows[0]]
                pos = [header.index(c) if c in header else None for c in columns]
                for r in rows[1:]:
                    out.append([path] + [r[p] if p is not None and p < len(r) else None for p in pos])
            yield pd.DataFrame(out, columns=["source_file", *columns])

    return files.mapInPandas(parse, schema)


def read_labelled_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file below ``root`` with its parent folder name as the label."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(root))
    return files.select("path", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("label"),
                        "length", "modificationTime")
