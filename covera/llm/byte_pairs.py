"""Byte-pair encoding and decoding of texts with a public vocabulary.

The merges of a pre-token come from a segment tree over the ranks of its
adjacent pairs: the root names the leftmost pair of lowest rank, and a merge
updates three leaves.  Long pre-tokens so take n log n steps.  Workers remember
the ids of the words they have met.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.tables import Recent, batch, per_worker, read_text, text_slices
from covera.sources.tables import read_table

_CUT = re.compile(r"(?<=\S) ")
_NONE = 1 << 62
MARKS = string.punctuation.replace("'", "")  # after a letter, a run of these is one pre-token
LATIN_END = "\u0250"  # letters before it are letters in every version of Unicode
#: Words, and pre-tokens, whose ids a worker keeps per generation.
_MOST_WORDS = 400_000
_CODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def merge_pairs(ids: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Apply the lowest-ranked merge, leftmost first, until none is left.

    ``ranks`` holds the rank of each mergeable pair, shifted left by 32 bits;
    ``merged`` the id that each rank produces.  Every node of the segment tree
    covers 16 nodes of the level below, so a common word has a single level.
    """
    n = len(ids)
    if n < 2:
        return ids
    get = ranks.get
    # Leaf i: rank of the pair that begins at symbol i, with i in the low bits.
    leaves = [get(pair, _NONE) | i for i, pair in enumerate(zip(ids, ids[1:]))]
    levels = [leaves]
    while len(levels[-1]) > 16:
        below = levels[-1]
        levels.append([min(below[k:k + 16]) for k in range(0, len(below), 16)])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (low := min(levels[-1])) < _NONE:
        i = low & 0xFFFFFFFF
        j = after[i]
        ids[i], ids[j] = merged[low >> 32], -1
        after[i] = k = after[j]
        if j < n - 1:
            leaves[j] = _NONE
        if k < n:
            before[k] = i
            leaves[i] = get((ids[i], ids[k]), _NONE) | i
        else:
            leaves[i] = _NONE
        k = before[i]
        if k >= 0:
            leaves[k] = get((ids[k], ids[i]), _NONE) | k
        if len(levels) > 1:
            changed = {i, j, max(k, 0)}
            for below, level in zip(levels, levels[1:]):
                changed = {c >> 4 for c in changed if c < len(below)}
                for c in changed:
                    level[c] = min(below[c * 16:c * 16 + 16])
    return [x for x in ids if x >= 0]


def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteCodec:
    """Encoder and decoder of one vocabulary; ids are passed as int32 bytes.

    ``most`` bounds each generation of remembered words.
    """

    def __init__(self, definition: str, most: int = _MOST_WORDS):
        from tokenizers import pre_tokenizers

        self.words = Recent(lambda word: self.encode_word(" " + word), most)
        self.parts = Recent(self.encode_part, most)
        model = json.loads(definition)
        self.vocab: dict[str, int] = model["model"]["vocab"]
        merges = model["model"]["merges"]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank << 32 for rank, (a, b) in enumerate(merges)}
        self.merged = [self.vocab[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pre = pre_tokenizers.ByteLevel(add_prefix_space=False)  # splits and spells bytes as the vocabulary does
        self.letters = letters = byte_letters()
        self.first = [self.vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]  # ids of single bytes
        self.bytes = [b""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, i in self.vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()

    def encode_part(self, part: str) -> bytes:
        """Ids of one pre-token."""
        return array("i", merge_pairs([self.first[b] for b in part.encode()], self.ranks, self.merged)).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a text in which no blank follows a non-blank.

        ``words`` keeps what this returns, so a word of one pre-token is not kept a second time in ``parts``.
        """
        body = word.rstrip(MARKS)
        if word[:1] == " " and body[1:].isalpha() and max(body) < LATIN_END:  # a blank with its word, and the rest
            if len(body) == len(word):
                return self.encode_part(word)
            return self.words[body[1:]] + self.parts[word[len(body):]]
        parts = [bytes([self.letters[c] for c in p]).decode() for p, _ in self.pre.pre_tokenize_str(word)]
        return self.encode_part(parts[0]) if len(parts) == 1 else b"".join([self.parts[p] for p in parts])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as int32 bytes."""
        parts = self.split_special.split(text) if self.split_special else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                # A blank after a non-blank always begins a new pre-token.
                words = _CUT.split(part)
                words[0] = self.encode_word(words[0])
                words[1:] = map(self.words.__getitem__, words[1:])
                out += words
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        table = self.bytes
        return b"".join([table[i] for i in np.frombuffer(ids, np.int32).tolist()]).decode("utf-8", "replace")


def encode_decode(docs: DataFrame, definition: str, most_words: int = _MOST_WORDS) -> DataFrame:
    """doc_id, ids and the text decoded from them, for every row of ``docs``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  Its special
    tokens are recognised in texts.  A null text counts as empty: no ids and
    an empty decoded text.  Columns other than doc_id and text are ignored.
    Fewer remembered words (``most_words``) take less memory and more time.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        codec = per_worker(ByteCodec, shipped.value, most_words)
        for rows in batches:
            for part in text_slices(rows, "text"):
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                flat = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield batch({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets, flat),
                             "decoded": [codec.decode(x) for x in ids]}, _CODED)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string"))


def encode_decode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_decode(docs, read_text(os.path.join(folder, "byte_bpe_50k.json")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_decode_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-pair round trip of all documents."""
    return encode_decode_documents(read_table(spark, base_dir, "documents"), tokenizer_dir)
