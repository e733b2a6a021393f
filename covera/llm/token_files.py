"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in doc_id order and joined into one stream, which is cut
into sequences of a fixed length.  A shard is an Arrow IPC file whose batches
hold fixed-size lists of ids and of mask bits (false only in the padding at
the shard's end), so any sequence is a zero-copy slice of the mapped file.  A
second file per shard says where each document starts.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covera.llm.byte_pairs import byte_letters
from covera.llm.files import attempt_file, open_input, open_output
from covera.llm.tables import Recent, batch, per_worker, read_text, text_slices, written
from covera.session import fresh_path
from covera.sources.tables import read_table

SEQUENCE = 1024
SEQUENCES_PER_BATCH = 512
_PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
_MANIFEST = pa.schema([("shard", pa.int32()), ("tokens", pa.string()), ("documents", pa.string()),
                       ("n_documents", pa.int64()), ("n_tokens", pa.int64())])
_READ = pa.schema([("doc_id", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
                   ("ids_crc32", pa.int64())])


_LETTERS, _NUMBERS, _BLANKS = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: The tokenizer's own split into contractions, words, single digits and runs of marks, for Latin text.
_PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_BLANKS}{_LETTERS}{_NUMBERS}]+")
#: Other scripts, special tokens and the one letter whose lower case is a pair go through the library.
_UNUSUAL = re.compile(r"[^\x00-\u017f]|<\||İ")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that drops blanks and lower-cases.

    Its pieces do not depend on their surroundings, so a piece met before
    needs no second encoding.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = {b: c for c, b in byte_letters().items()}
        self.pieces = Recent(self.encode_piece, 600_000)

    def encode_piece(self, piece: str) -> bytes:
        spelled = piece if piece.isalpha() and piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text.lower())))


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes full batches as they fill."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        self.dtype, self.length = dtype, length
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = open_output(uri)
        self.out = pa.ipc.new_file(self.file, self.schema)
        self.held, self.size, self.total = [], 0, 0
        self.full = length * SEQUENCES_PER_BATCH * dtype.itemsize

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.total += len(ids) // self.dtype.itemsize
        if self.size >= self.full:
            data = b"".join(self.held)
            whole = len(data) // self.full * self.full
            for at in range(0, whole, self.full):
                self.put(data[at:at + self.full])
            self.held, self.size = [data[whole:]], len(data) - whole

    def put(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.dtype)
        padding = -len(ids) % self.length
        mask = np.concatenate((np.ones(len(ids), bool), np.zeros(padding, bool)))
        ids = np.concatenate((ids, np.zeros(padding, self.dtype)))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.out.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self.put(b"".join(self.held))
        self.out.close()
        self.file.close()


class SequenceReader:
    """Sequences and documents of one shard, sliced from the mapped file."""

    def __init__(self, uri: str):
        self.file = pa.ipc.open_file(open_input(uri))
        self.length = self.file.schema.field("ids").type.list_size
        self.per_batch = self.length * SEQUENCES_PER_BATCH
        self.at, self.flat = -1, None

    def column(self, k: int, name: str) -> pa.Array:
        return self.file.get_batch(k).column(name)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i`` of the shard."""
        k, row = divmod(i, SEQUENCES_PER_BATCH)
        ids, mask = (self.column(k, n).slice(row, 1).flatten() for n in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def span(self, start: int, length: int) -> np.ndarray:
        """Ids start .. start + length of the shard's stream."""
        parts = []
        while length > 0:
            k, inside = divmod(start, self.per_batch)
            if k != self.at:
                self.at, self.flat = k, self.column(k, "ids").flatten().to_numpy()
            parts.append(self.flat[inside:inside + length])
            start, length = start + len(parts[-1]), length - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, definition: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in doc_id order; returns the manifest, a row per shard.

    Null and empty texts become a lone ``end_id``.  Rows with a null doc_id
    come first, rows that repeat a doc_id follow each other in text order.
    """
    spark = docs.sparkSession
    folder, shipped = fresh_path(spark, "token-files"), spark.sparkContext.broadcast(definition)

    def run(batches):
        encoder = per_worker(WordEncoder, shipped.value)
        end, shard = np.array([end_id], encoder.dtype).tobytes(), TaskContext.get().partitionId()
        writer, places = None, []
        for rows in batches:
            for part in text_slices(rows, "text"):
                starts, sizes = [], []
                for text in part.column("text").to_pylist():
                    if writer is None:
                        tokens = attempt_file(folder, f"shard-{shard:06d}", ".tokens.arrow")
                        writer = SequenceWriter(tokens, encoder.dtype, length)
                    starts.append(writer.total)
                    writer.add(encoder.encode(text or "") + end)
                    sizes.append(writer.total - starts[-1])
                places.append(batch({"doc_id": part.column("doc_id"), "start": starts, "length": sizes}, _PLACES))
        if writer is None:
            return
        writer.close()
        documents = tokens.replace(".tokens.", ".documents.")
        with open_output(documents) as file, pa.ipc.new_file(file, _PLACES) as out:
            for b in places:
                out.write_batch(b)
        yield batch({"shard": [shard], "tokens": [tokens], "documents": [documents],
                     "n_documents": [sum(b.num_rows for b in places)], "n_tokens": [writer.total]}, _MANIFEST)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                   .mapInArrow(run, "shard int, tokens string, documents string, n_documents long, n_tokens long"),
                   "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """doc_id, start in the whole stream, n_tokens and ids_crc32 of every document in the files."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = manifest.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches):
        for rows in batches:
            for tokens, documents, offset in zip(*(rows.column(c).to_pylist()
                                                   for c in ("tokens", "documents", "offset"))):
                reader = SequenceReader(tokens)
                index = pa.ipc.open_file(open_input(documents))
                for k in range(index.num_record_batches):
                    b = index.get_batch(k)
                    starts = b.column("start").to_numpy()
                    crc = [zlib.crc32(reader.span(s, n).astype("<u4")) for s, n in
                           zip(starts.tolist(), b.column("length").to_pylist())]
                    yield batch({"doc_id": b.column("doc_id"), "shard_start": pa.array(starts + offset),
                                 "n_tokens": b.column("length"), "ids_crc32": crc}, _READ)

    spread = shards.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "shard")
    return (spread.mapInArrow(run, "doc_id long, shard_start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("shard_start", "start"))


def token_files_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and describe every document as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_token_files(write_token_files(read_table(spark, base_dir, "documents"),
                                              read_text(os.path.join(folder, "word_bpe_49k.json")), end_id=2))
