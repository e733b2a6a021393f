"""Alignment of two tokenizers' cuts of the same texts, and how often their tokens meet.

Both tokenizations of a text end at byte offsets, two ascending lists.  The
lists are merged along a path of single steps; binary searches on equally
spaced diagonals cut the path into pieces of equal work that advance side by
side.  Every step to a new offset is one pair of overlapping tokens, and an
offset in both lists closes a group.  A piece looks back one token, so groups
that cross pieces are stitched without a second pass.

Pair counts cover the whole corpus.  The most frequent pairs, a bounded
number, travel to the tasks; the few links of other pairs are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.tables import batch, per_worker, read_text, text_slices, written
from covera.sources.tables import read_table

#: Merge steps of one piece of the path.
PIECE = 256
#: Pairs whose counts every task holds, 17 bytes each.
FREQUENT = 1 << 20
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups", pa.string()), ("link_a", pa.list_(pa.int32())), ("link_b", pa.list_(pa.int32()))])
_COUNTS = pa.schema([("pair", pa.int64()), ("n", pa.int64())])


def byte_tokens(definition: str) -> dict[bytes, int]:
    """Ids of the tokens of a byte-level tokenizer file by their bytes, special tokens left out.

    The file writes a byte that has no visible character as one from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    parsed = json.loads(definition)
    special = {token["content"] for token in parsed["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


class Tokenizers:
    """Tokenizer A on bytes and tokenizer B on pieces, with the bytes of every token."""

    def __init__(self, definition: str, pieces: bytes):
        ranks = byte_tokens(definition)
        if any(bytes([b]) not in ranks for b in range(256)):  # with all of them no text is altered
            raise ValueError("the byte-level tokenizer lacks tokens for some bytes")
        self.a = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.vocab_size()) for p in [self.b.id_to_piece(i)]]
        most = max(max(ranks.values()) + 1, len(self.bytes_b))
        self.size_a = np.zeros(most, np.int64)
        self.size_a[list(ranks.values())] = list(map(len, ranks))
        self.size_b = np.array([len(t) for t in self.bytes_b])
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none if B alters the text."""
        if text:
            b = self.b.encode(text)
            if b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode():
                return self.a.encode_ordinary(" " + text), b
        return [], []


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, ...]:
    """Overlaps and common ends of two tokenizations, given by ascending end offsets.

    Returns the token numbers of all overlapping pairs (of a, of b), and the
    numbers of tokens of a and of b up to each common end.
    """
    steps = len(a) + len(b)
    diagonal = np.arange(0, steps, piece)
    far = np.iinfo(np.int64).max
    a_, b_ = np.append(a, [far, -1]), np.append(b, far)  # a_[-1] stands before the first token
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        i = (low + high) // 2
        early = (low < high) & (a_[i] <= b_[np.maximum(diagonal - i - 1, 0)])
        low, high = np.where(early, i + 1, low), np.where(early | (low >= high), high, i)
    i, j = low, diagonal - low
    at_a, at_b = np.empty((piece, len(i)), np.int64), np.empty((piece, len(i)), np.int64)
    kind = np.empty((piece, len(i)), np.int8)
    for step in range(piece):
        i, j = np.minimum(i, len(a)), np.minimum(j, len(b))
        end = b_[j]
        first = a_[i] <= end
        at_a[step], at_b[step] = i, j
        kind[step] = np.where(~first & (a_[i - 1] == end), 1, 0)  # the offset that a reached one step before
        i, j = i + first, j + ~first
    at_a, at_b, common = (x.T.ravel()[:steps] for x in (at_a, at_b, kind == 1))
    return at_a[~common], at_b[~common], at_a[common], at_b[common] + 1


def _aligned(tokenizers: Tokenizers, doc_ids: pa.Array, texts: list[str | None], digest: bool) -> pa.RecordBatch:
    both = [tokenizers.encode(t) for t in texts]
    n_a, n_b = (np.array([len(x[k]) for x in both], np.int64) for k in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(x[k] for x in both), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
    link_a, link_b, cut_a, cut_b = merge_path(np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b]))
    # groups in writing order: the tokens of a, then those of b
    most = len(tokenizers.names) // 3
    group_a, group_b = (np.repeat(np.arange(len(c)), np.diff(c, prepend=0)) for c in (cut_a, cut_b))
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[cut_a - 1], mark_b[cut_b - 1] = most, 2 * most
    line = np.empty(len(a) + len(b), object)
    line[np.arange(len(a)) + np.append(0, cut_b)[group_a]] = tokenizers.names[a + mark_a]
    line[np.arange(len(b)) + cut_a[group_b]] = tokenizers.names[b + mark_b]
    ends_a, ends = np.cumsum(n_a), np.cumsum(n_a + n_b)
    groups = ["".join(line[e - n:e].tolist())[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    places = pa.array(np.append(0, np.searchsorted(link_a, ends_a)).astype(np.int32))
    return batch({"doc_id": doc_ids, "n_a": pa.array(n_a), "n_b": pa.array(n_b),
                  "n_groups": pa.array(np.diff(np.searchsorted(cut_a, ends_a, "right"), prepend=0)), "groups": groups,
                  "link_a": pa.ListArray.from_arrays(places, pa.array(a[link_a].astype(np.int32))),
                  "link_b": pa.ListArray.from_arrays(places, pa.array(b[link_b].astype(np.int32)))}, _ALIGNED)


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, digest: bool = False) -> DataFrame:
    """Both tokenizations of every row of ``docs`` (doc_id, text), cut into groups where both end.

    ``definition`` is the file of a byte-level tokenizer (A, which reads the
    text after a blank) and ``pieces`` a piece model (B, which adds the blank
    itself).  Returns doc_id, n_a, n_b, n_groups, groups (``a1,a2|b1;a3|b2``,
    or its SHA-256 with ``digest``) and the ids of all overlapping token pairs in link_a and link_b.  Texts
    that are null, empty or altered by a tokenizer have no tokens.  Special
    tokens inside a text are plain text.  Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((definition, pieces))

    def run(batches):
        tokenizers = per_worker(Tokenizers, *shipped.value)
        for rows in batches:
            for part in text_slices(rows, "text", 1 << 19):
                yield _aligned(tokenizers, part.column("doc_id"), part.column("text").to_pylist(), digest)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, "
                             "link_a array<int>, link_b array<int>"))


def _parts(batches, links: int = 1 << 20):
    """Rows in slices of about ``links`` links (one row at least), each with the pairs of its links."""
    for rows in batches:
        ends, start = np.cumsum(rows.column("link_a").value_lengths().to_numpy()), 0
        while start < rows.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + links, "right")))
            part, start = rows.slice(start, stop - start), stop
            pairs = part.column("link_a").flatten().to_numpy().astype(np.int64)
            pairs <<= 32
            pairs |= part.column("link_b").flatten().to_numpy()
            yield part, pa.array(pairs)


def pair_counts(links: DataFrame) -> DataFrame:
    """Links of every pair of ids in the whole corpus: pair (A's id * 2^32 + B's), n and best.

    ``best`` tells whether no other pair of the same id of B has more links.
    """
    def run(batches):
        for _, pairs in _parts(batches):
            counted = pairs.value_counts()
            yield batch({"pair": counted.field("values"), "n": counted.field("counts")}, _COUNTS)

    counts = written(links.select("link_a", "link_b").mapInArrow(run, "pair long, n long")
                     .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    id_b = F.expr("pair & 4294967295").alias("id_b")
    top = counts.groupBy(id_b).agg(F.max("n").alias("top"))  # one row per id of the vocabulary
    return counts.withColumn("id_b", id_b).join(F.broadcast(top), "id_b").select("pair", "n", (F.col("n") == F.col("top"))
                                                                                 .alias("best"))


def link_totals(links: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``links`` (row, link_a, link_b): n_links, n_best and count_sum over its links.

    The ``frequent`` most frequent pairs are looked up in the tasks.  Links of
    all others are joined; none of those pairs is frequent enough to be a hot key.
    """
    table = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    shipped = links.sparkSession.sparkContext.broadcast(
        tuple(table.column(name).to_numpy() for name in ("pair", "n", "best")))

    def run(batches):
        known, n, best = shipped.value
        for rows, coded in _parts(batches):
            sizes, coded = rows.column("link_a").value_lengths().to_numpy(), coded.dictionary_encode()
            pairs, where = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            at = np.searchsorted(known, pairs)
            at[at == len(known)] = 0
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            ends = np.append(0, np.cumsum(sizes))

            def up_to(of_pair: np.ndarray) -> np.ndarray:
                """Sum over all links before each row, and before the end."""
                return np.append(0, np.cumsum(of_pair[where], dtype=np.int64))[ends]

            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(sizes.astype(np.int64)),
                 pa.array(np.diff(up_to(found & best[at] if len(known) else found))),
                 pa.array(np.diff(up_to(np.where(found, n[at], 0) if len(known) else found))),
                 pa.ListArray.from_arrays(pa.array(up_to(~found).astype(np.int32)), pa.array(pairs[where[~found[where]]]))],
                ["row", "n_links", "n_best", "count_sum", "rare"])

    sums = written(links.select("row", "link_a", "link_b")
                   .mapInArrow(run, "row long, n_links long, n_best long, count_sum long, rare array<long>"), "link-sums")
    rest = (sums.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"),
                 F.sum(F.col("times") * F.col("best").cast("int")).alias("more_best")))
    return sums.join(rest, "row", "left").select(
        "row", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def alignment_report(docs: DataFrame, definition: str, pieces: bytes, frequent: int = FREQUENT) -> DataFrame:
    """Token, group and link figures of every row of ``docs``, with a digest of its groups.

    ``n_best`` counts links whose pair is the most frequent one of its id of B
    in the corpus, ``count_sum`` adds up the corpus-wide counts of all links.
    """
    links = written(align_tokens(docs, definition, pieces, digest=True)
                    .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                            F.col("groups").alias("groups_sha256"), "link_a", "link_b"), "token-links")
    totals = link_totals(links, written(pair_counts(links), "scored-pairs"), frequent)
    return links.join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return alignment_report(read_table(spark, base_dir, "documents"),
                            read_text(os.path.join(folder, "byte_bpe_50k.json")), pieces)
