"""Near-duplicate documents by one-permutation MinHash.

Each text becomes the set of its hashed word shingles.  One pass splits the
hash range into bins and keeps the smallest hash of each bin; an empty bin
borrows from a bin chosen by universal hashing (optimal densification).  Runs
of bins form bands, and equal bands put texts into one bucket.  A bucket with
m texts gives m - 1 candidate pairs: a star around its most central text, the
one that shares most buckets with others.  Every candidate is checked on the
full shingle sets before it links two texts.  Texts that the centre does not
confirm may still resemble other members of its star, as texts of one template
do; they are compared with those where the star is checked.  A star too large
for one task is checked in blocks, and members that no link of their block
connects with the centre are then compared with all other blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.components import connected_components
from covera.llm.shingles import mix, shingle_set, utf8_rows
from covera.llm.tables import batch, probable_matches, release_held, written
from covera.sources.tables import read_table

BINS = 128
ROWS_PER_BAND = 5
BANDS = BINS // ROWS_PER_BAND
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_EDGES = np.arange(BINS, dtype=np.uint64) << _SHIFT
#: Members of a star that one verification block holds at most.
BLOCK = 512

_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                     ("low", pa.int64()), ("bands", pa.list_(pa.int64()))])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_CHECKED = pa.schema([*_LINK, ("linked", pa.bool_())])


def _donor(bins: np.ndarray, attempt: int) -> np.ndarray:
    """Bin that each empty bin asks at this attempt; the same for every text."""
    return (mix(bins.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt + 1)) >> _SHIFT).astype(np.int64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified bin minima of an ascending, non-empty shingle set."""
    first = np.searchsorted(shingles, _EDGES)
    full = first < np.append(first[1:], len(shingles))
    source, empty, attempt = np.arange(BINS), np.flatnonzero(~full), 0
    while len(empty):
        donor = _donor(empty, attempt)
        found = full[donor]
        source[empty[found]] = donor[found]
        empty, attempt = empty[~found], attempt + 1
    return shingles[first[source]]


def band_keys(sig: np.ndarray) -> np.ndarray:
    rows = sig[:BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint and band keys of every text."""
    def run(batches):
        release_held()
        for b in batches:
            out = {"doc_id": b.column("doc_id"), "n_shingles": [], "set_id": [], "low": [], "bands": []}
            for text in utf8_rows(b.column("text")):
                s = shingle_set(text, width)
                out["n_shingles"].append(len(s))
                out["set_id"].append(hashlib.blake2b(s, digest_size=16).digest() if len(s) else None)
                out["low"].append(s[0].astype(np.int64) if len(s) else None)
                out["bands"].append(band_keys(signature(s)) if len(s) else None)
            yield batch(out, _SKETCH)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_shingles long, set_id binary, low long, bands array<long>"))


def candidate_stars(sets: DataFrame) -> DataFrame:
    """Distinct (hub, member) pairs of the buckets of ``sets`` (node, set_id, low, bands); one per member at most."""
    keys = sets.select("node", "set_id", "low", F.explode("bands").alias("key"))
    shared = written(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared-bands")
    members = written(probable_matches(keys, "key", shared).join(shared, "key"), "buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("central"))
    hubs = (members.join(central, "node").groupBy("key")
            .agg(F.max(F.struct("central", (-F.col("node")).alias("order"), F.col("node").alias("hub"),
                                F.col("set_id").alias("hub_set"))).alias("h"))
            .select("key", "h.*"))
    return (members.join(hubs, "key").where("node <> hub")
            .select("hub", "hub_set", F.col("node").alias("member"), F.col("set_id").alias("member_set"), "low").distinct())


def _alike(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    if 100 * min(len(a), len(b)) < threshold * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold * (len(a) + len(b) - both)


def _near(signatures: np.ndarray, own: np.ndarray, threshold: int) -> list[int]:
    """Signatures that agree with ``own`` in enough bins for alike texts."""
    return np.flatnonzero((signatures == own).mean(1) >= threshold / 100 - 0.12).tolist()


def star_links(names: list[int], sets: list[np.ndarray], threshold: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Links that connect all alike texts of one star, whose centre stands first, and members left without the centre.

    Members that the centre does not confirm are compared with all others that
    they are not yet connected with, if their signatures come near enough.
    """
    group = [0 if _alike(sets[0], s, threshold) else i for i, s in enumerate(sets)]
    links = [(names[0], names[i]) for i in range(1, len(sets)) if group[i] == 0]
    apart = [i for i, g in enumerate(group) if g]
    if not apart or len(sets) == 2:
        return links, [names[i] for i in apart]
    signatures = np.stack([signature(s) for s in sets])
    for i in apart:
        for j in _near(signatures, signatures[i], threshold):
            if group[i] != group[j] and _alike(sets[i], sets[j], threshold):
                links.append((names[i], names[j]))
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return links, [names[i] for i in apart if group[i] != group[0]]


def _block_rows(docs: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """Texts of the ``wanted`` documents, the rows of a ``key`` together and by role."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return (probable_matches(texts, "doc_id", wanted).join(wanted, "doc_id").repartition(*key)
            .sortWithinPartitions(*key, "role", "doc_id").select(*key, "role", "doc_id", "set_id", "text"))


def _block_sets(batches, key: list[str], width: int):
    """Key, role, doc_id and shingle set of each wanted text; other rows may repeat its doc_id."""
    last = None
    for b in batches:
        for *at, role, doc, set_id, text in zip(*(b.column(n).to_pylist() for n in (*key, "role", "doc_id", "set_id")),
                                                utf8_rows(b.column("text"))):
            if last != (at, role, doc):
                s = shingle_set(text, width)
                if hashlib.blake2b(s, digest_size=16).digest() == set_id:
                    last = (at, role, doc)
                    yield at, role, doc, s


def confirmed_links(docs: DataFrame, pairs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Pairs of a star whose full sets satisfy 100 * intersection >= threshold * union.

    The members of a hub are dealt into blocks by their lowest shingle, which
    alike texts mostly share, and blocks that stay too large by member.  Each receives the hub's text once, so a
    hub with very many members is checked by many tasks.  ``links_across``
    finds what links members of different blocks.
    """
    def deal(rows: DataFrame, by: list[str], column: str, name: str) -> DataFrame:
        sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        return rows.join(sizes, by).withColumn(name, F.pmod(F.xxhash64(F.col(column)), "blocks")).drop("blocks")

    dealt = deal(deal(pairs, ["hub"], "low", "block"), ["hub", "block"], "member", "part")
    wanted = (dealt.select("hub", "block", "part", F.col("hub").alias("doc_id"), F.col("hub_set").alias("set_id"),
                           F.lit(0).alias("role")).distinct()
              .unionByName(dealt.select("hub", "block", "part", F.col("member").alias("doc_id"),
                                        F.col("member_set").alias("set_id"), F.lit(1).alias("role"))))
    key = ["hub", "block", "part"]

    def run(batches):
        star, names, sets = None, [], []

        def checked() -> pa.RecordBatch:
            found, apart = star_links(names, sets, threshold) if len(names) > 1 and names[0] == star[0] else ([], [])
            return batch({"a": [a for a, _ in found] + [star[0]] * len(apart), "b": [b for _, b in found] + apart,
                          "linked": [True] * len(found) + [False] * len(apart)}, _CHECKED)

        for at, _, doc, s in _block_sets(batches, key, width):
            if star != at:
                if names:
                    yield checked()
                star, names, sets = at, [], []
            names.append(doc)
            sets.append(s)
        if names:
            yield checked()

    found = written(_block_rows(docs, wanted, key).mapInArrow(run, "a long, b long, linked boolean"), "checked-stars")
    links = found.where("linked").select("a", "b")
    split = pairs.groupBy("hub").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
    apart = written(found.where("NOT linked").select(F.col("a").alias("hub"), F.col("b").alias("member"))
                    .join(split, "hub"), "apart")
    return links if apart.isEmpty() else links.unionByName(links_across(docs, pairs, apart, width, threshold))


def links_across(docs: DataFrame, pairs: DataFrame, apart: DataFrame, width: int, threshold: int) -> DataFrame:
    """Links between the ``apart`` members (hub, member, members of the hub) and all members of their star.

    Both sides are dealt into blocks and every block of one meets every block
    of the other, so no link is missed.  A task holds the sets of one block of
    ``apart``; the other texts pass by.
    """
    sizes = apart.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("rows"),
                                     F.ceil(F.first("members") / BLOCK).alias("columns"))
    stars = pairs.join(sizes, "hub")
    place = lambda n: F.pmod(F.xxhash64("member"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rest = [F.col("member").alias("doc_id"), F.col("member_set").alias("set_id")]
    wanted = (stars.join(apart.select("hub", "member"), ["hub", "member"], "left_semi")
              .select("hub", place("rows").alias("row"), every("columns").alias("column"), *rest, F.lit(0).alias("role"))
              .unionByName(stars.select("hub", every("rows").alias("row"), place("columns").alias("column"), *rest,
                                        F.lit(1).alias("role"))))
    key = ["hub", "row", "column"]

    def run(batches):
        block, names, sets, signatures, group = None, [], [], None, []
        for at, role, doc, s in _block_sets(batches, key, width):
            if block != at:
                block, names, sets, signatures, group = at, [], [], None, []
            if role == 0:
                names.append(doc)
                sets.append(s)
                continue
            if not names:
                continue
            if signatures is None:
                signatures, group = np.stack([signature(x) for x in sets]), list(range(len(names)))
            links, met = [], None
            for i in _near(signatures, signature(s), threshold):
                if names[i] != doc and group[i] != met and _alike(sets[i], s, threshold):
                    links.append((names[i], doc))
                    old, met = group[i], group[i] if met is None else met
                    group = [met if g == old else g for g in group]
            if links:
                yield batch({"a": [a for a, _ in links], "b": [b for _, b in links]}, _LINK)

    return _block_rows(docs, wanted, key).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles (set size), component_id (smallest doc_id
    reachable over links of at least ``threshold`` percent similarity) and
    kept (true for that smallest document).  Texts that are null, empty or
    without words have no shingles and stay alone; a text shorter than
    ``width`` words is one shingle.  Rows that repeat a doc_id count as one
    document of the graph; rows with a null doc_id are kept and get a null
    component.
    """
    rows = written(sketch(docs, width), "sketches")
    sets = (rows.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("node"), F.first("low").alias("low"),
                 F.first("bands").alias("bands")).where("node is not null"))
    sets = written(sets, "distinct-sets")
    pairs = written(candidate_stars(sets), "stars")
    links = written(confirmed_links(docs, pairs, width, threshold), "links")
    labels = connected_components(links)
    nodes = (sets.select("set_id", "node").join(labels, "node", "left")
             .select("set_id", F.coalesce("component", "node").alias("linked")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", "doc_id"))
    return (rows.select("doc_id", "n_shingles", "set_id").join(nodes, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from 85 percent similarity on."""
    return near_duplicates(read_table(spark, base_dir, "documents"), threshold=85)
