"""Benchmark passages in training documents, found through templates.

Words become lower-case tokens; numbers, names and units of measure become
typed placeholders.  A capitalised word that opens a sentence may be a name or
not, so windows over it are hashed in both readings.  Windows of tokens that hash alike in a document and in a
benchmark item are joined, and the values behind the placeholders are compared:
a re-parameterised question replaces each value by one other value throughout,
a chance match does not.
"""

from __future__ import annotations

import hashlib
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.shingles import run_hashes
from covera.llm.tables import Recent, batch, per_worker, text_slices, written
from covera.sources.tables import read_table

WINDOW = 8

UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons tonne
tonnes ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days week
weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts
""".split())
_NUMBER = re.compile(r"[$€£]?\d[\d.,:/]*(%?)([a-z]*)$")
_EDGE = re.compile(r"^[^\w$€£]+|[^\w%]+$")
_STOPS = frozenset(".!?:")
_NAME, _END = 1, 2  # flags in the low bits of a token: written like a name; ends a sentence
_WINDOWS = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), ("plain", pa.int64()),
                      ("literal", pa.bool_()), ("hash", pa.int64()), ("slots", pa.list_(pa.string()))])
_DDL = "id long, place long, size long, plain long, literal boolean, hash long, slots array<string>"


def _code(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "little") & ~7


_SLOTS = {kind: _code(f"<{kind}>") | 4 for kind in ("number", "name", "unit", "number-unit")}


def token(chunk: str) -> int:
    """Code of one blank-separated chunk; 0 for bare punctuation.  Bit 2 marks placeholders."""
    front = chunk.rstrip(string.punctuation)
    word = front.lstrip(string.punctuation)
    if word.isalpha() and (lower := word.lower()) not in UNITS:  # most chunks
        end = 0 if _STOPS.isdisjoint(chunk[len(front):]) else _END
        return _code(lower) | end | (_NAME if len(word) > 1 and word.istitle() else 0)
    word = _EDGE.sub("", chunk)
    end = _END if re.search(r"[.!?:]\W*$", chunk) else 0
    lower = word.lower()
    if not lower:
        return 0
    if number := _NUMBER.match(lower):
        return _SLOTS["number-unit" if number[1] or number[2] in UNITS else "number"] | end
    if lower in UNITS:
        return _SLOTS["unit"] | end
    return _code(lower) | end | (_NAME if len(word) > 1 and word.istitle() else 0)


def literal(chunk: str) -> int:
    """Code of a chunk as it is written, without a placeholder."""
    return _code(_EDGE.sub("", chunk).lower())


class Templates:
    """Window hashes of texts; remembers the codes of chunks met lately."""

    def __init__(self):
        self.tokens = Recent(token, 600_000)
        self.literals = Recent(literal, 50_000)

    def read(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Chunks, the chunk of each token, token codes, and which tokens are capitalised sentence openers.

        An opener keeps the code of its word.
        """
        chunks = text.split()
        codes = np.fromiter(map(self.tokens.__getitem__, chunks), np.uint64, len(chunks))
        at = np.flatnonzero(codes)
        codes = codes[at]
        begins = np.ones(len(codes), bool)
        begins[1:] = (codes[:-1] & np.uint64(_END)) > 0
        names = (codes & np.uint64(_NAME)) > 0
        codes &= ~np.uint64(_NAME | _END)
        codes[names & ~begins] = _SLOTS["name"]
        return chunks, at, codes, names & begins

    def readings(self, text: tuple, width: int):
        """For openers as words, then as names: window hashes, slot flag per token, literal and valid windows.

        ``text`` is what ``read`` returns.  A window with more placeholders
        than words would match by chance; it is hashed with its literal values.
        """
        chunks, at, codes, openers = text
        hashes, slot = run_hashes(codes, width), (codes & np.uint64(4)) > 0
        crowded = 2 * _inside(slot, width) > width
        if crowded.any():
            written_out, places = codes.copy(), np.flatnonzero(slot)
            written_out[places] = [self.literals[chunks[i]] for i in at[places]]
            hashes[crowded] = run_hashes(written_out, width)[crowded]
        yield hashes, slot, crowded, np.ones(len(hashes), bool)
        if openers.any():
            named = np.where(openers, np.uint64(_SLOTS["name"]), codes)
            slot = slot | openers
            valid = (_inside(openers, width) > 0) & (2 * _inside(slot, width) <= width)
            yield run_hashes(named, width), slot, crowded, valid


def _inside(flags: np.ndarray, width: int) -> np.ndarray:
    """How many tokens of each window have the flag."""
    if len(flags) < width:
        return np.zeros(0, np.int64)
    sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(flags)))
    return sums[width:] - sums[:-width]


class Wanted:
    """Bloom filter of hashes: 2**20 words of 64 bits (8 MB), however many hashes there are.

    A hash sets two bits; 20 of its own bits name the word and the next 6 the
    bit in it.  No hash is missed, and a fuller filter only lets more others
    pass.
    """

    PROBES = ((44, 38), (18, 12))  # how far to shift a hash for the word and for the bit

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Wanted:
        """The filter of a column of longs; Spark sets the bits, so at most 2**20 words are collected."""
        probes = [f"""struct(shiftrightunsigned({column}, {word}) & {(1 << 20) - 1} as word,
                             shiftleft(1L, cast(shiftrightunsigned({column}, {bit}) & 63 as int)) as bit)"""
                  for word, bit in cls.PROBES]
        found = (rows.select(F.explode(F.expr(f"array({', '.join(probes)})")).alias("p"))
                 .groupBy("p.word").agg(F.bit_or("p.bit").alias("bits")).toArrow())
        words = np.zeros(1 << 20, np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def places(self, found: np.ndarray) -> np.ndarray:
        """Where ``found`` may have one of the hashes."""
        at = np.arange(len(found))
        for word, bit in self.PROBES:
            some = found[at]
            words = self.words[(some >> np.uint64(word)) & np.uint64((1 << 20) - 1)]
            at = at[(words >> ((some >> np.uint64(bit)) & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return at


def template_windows(rows: DataFrame, width: int, sizes: list[int] | None = None, wanted=None) -> DataFrame:
    """Windows (id, place, size, plain, literal, hash, slots) of ``rows`` (id, text).

    Windows have ``width`` tokens, and a shorter text is one window; ``sizes``
    asks for the windows of each of these sizes instead.  A window with
    capitalised sentence openers has a row for each reading of them, as words
    and as names; ``plain`` is its hash with words, and ``literal`` says that
    this holds values.  ``wanted``, a broadcast filter, keeps only rows whose
    hash may be in it.
    """
    def run(batches):
        templates = per_worker(Templates)
        among = wanted.value if wanted else None
        for b in batches:
            for part in text_slices(b, "text"):
                out: dict[str, list] = {f.name: [] for f in _WINDOWS}
                for row, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    read = chunks, at, codes, _ = templates.read(text)
                    for size in sizes or [min(width, len(codes))] * (len(codes) > 0):
                        plain = None
                        for hashes, slot, crowded, valid in templates.readings(read, size):
                            plain = hashes if plain is None else plain
                            places = among.places(hashes) if among else np.arange(len(hashes))
                            for p in places[valid[places]].tolist():
                                out["id"].append(row)
                                out["place"].append(p)
                                out["size"].append(size)
                                out["plain"].append(int(plain[p].view(np.int64)))
                                out["literal"].append(bool(crowded[p]))
                                out["hash"].append(int(hashes[p].view(np.int64)))
                                out["slots"].append([] if crowded[p] else [_EDGE.sub("", chunks[at[p + k]]).lower()
                                                                           for k in np.flatnonzero(slot[p:p + size])])
                yield batch(out, _WINDOWS)

    return rows.select("id", "text").mapInArrow(run, _DDL)


#: Occurrences that a hit may belong to: the whole document, an unbroken copy, and a copy with words put in or left
#: out.  Copies of an item lie at least its length apart, so no band of that width holds two; bands overlap by half.
_RUNS = """array(struct(0 as kind, 0L as number), struct(1 as kind, place - item_place as number),
                 struct(2 as kind, floor((place - item_place) / span) as number),
                 struct(3 as kind, floor((place - item_place) / span + 0.5) as number))"""


def covered(hits: DataFrame, keys: list[str], totals: DataFrame, least: float) -> DataFrame:
    """Groups of ``hits`` that hold at least ``least`` of their item's distinct windows, with that coverage.

    Changed values change literal windows too, so it is enough to cover the others.
    """
    return (hits.select(*keys, "plain", "literal").distinct().groupBy(*keys)
            .agg(F.count("*").alias("shared"), F.count_if(~F.col("literal")).alias("alike")).join(totals, "item_id")
            .withColumn("coverage", F.greatest(F.col("shared") / F.col("windows"), F.try_divide("alike", "templates")))
            .where(F.col("coverage") >= least).select(*keys, "coverage", "span"))


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, least: float = 0.5,
                 agree: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it gives away.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored, as are rows without id or text.  Items shorter than ``width``
    tokens are found wherever their tokens stand side by side.  A pair is reported if some
    occurrence of the item holds at least ``least`` of its distinct windows and,
    among placeholder values, at least ``agree`` follow one substitution.
    Returns doc_id, item_id, and of the fullest such occurrence coverage,
    agreement and exact (no value was changed).
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string"))
    items = written(template_windows(items.where("id is not null and text is not null"), width), "item-windows")
    items = items.withColumnsRenamed({"id": "item_id", "place": "item_place"})
    totals = (items.groupBy("item_id", "plain", "literal").agg(F.max(F.col("item_place") + F.col("size")).alias("end"))
              .groupBy("item_id").agg(F.count("*").alias("windows"), F.count_if(~F.col("literal")).alias("templates"),
                                      F.max("end").alias("span")))
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    if not sizes:
        return spark.createDataFrame([], "doc_id long, item_id long, coverage double, agreement double, exact boolean")
    items = items.drop("size")
    wanted = spark.sparkContext.broadcast(Wanted.of(items, "hash"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    windows = template_windows(texts.where("id is not null and text is not null"), width, sizes, wanted)
    windows = windows.withColumnsRenamed({"id": "doc_id", "slots": "values", "plain": "words"}).drop("size", "literal")
    # Where both readings of a window match, its openers are equal words and no values.
    hits = written(windows.join(items, "hash").where("hash = plain or words <> plain").drop("words"), "window-hits")
    pair = ["doc_id", "item_id"]
    near = covered(hits, pair, totals, least).select(*pair, "span")
    runs = written(hits.join(near, pair).withColumn("run", F.explode(F.expr(_RUNS))), "occurrences")
    # For each placeholder value of an item, how often its most frequent substitute occurs.
    run = [*pair, "run"]
    slots = (runs.select(*run, F.explode(F.arrays_zip("slots", "values")).alias("swap"))
             .groupBy(*run, F.col("swap.slots").alias("old"), F.col("swap.values").alias("new"))
             .agg(F.count("*").alias("n"))
             .groupBy(*run, "old")
             .agg(F.max("n").alias("most"), F.sum("n").alias("all"), F.min(F.col("old") == F.col("new")).alias("same"))
             .groupBy(*run).agg((F.sum("most") / F.sum("all")).alias("agreement"), F.min("same").alias("exact")))
    return (covered(runs, run, totals, least).join(slots, run, "left")
            .select(*pair, "coverage", F.coalesce("exact", F.lit(True)).alias("exact"),
                    F.coalesce("agreement", F.lit(1.0)).alias("agreement")).where(F.col("agreement") >= agree)
            .groupBy(*pair).agg(F.max(F.struct("coverage", "exact", "agreement")).alias("best"))
            .select(*pair, "best.coverage", "best.agreement", "best.exact"))


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
