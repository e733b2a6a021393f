"""Document fingerprints from Lempel-Ziv phrases.

A text is cut into the phrases that Lempel-Ziv compression would store: each
is the shortest stretch not seen as a phrase before.  Two texts share many
phrases when one would help to compress the other.  The phrase set is reduced
to the smallest hash in each of 128 bins, so fingerprints have one size and
the share of equal bins estimates the share of common phrases.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covera.llm.shingles import mix, span_hashes
from covera.llm.tables import text_slices

BINS = 128
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_NONE = np.uint64(2**64 - 1)
#: Hexadecimal digits kept of each bin's smallest hash.
DIGITS = 4
#: Phrases after which the dictionary starts anew, as compressors do to bound its memory.
DICTIONARY = 1 << 18


def phrase_ends(text: str) -> list[int]:
    """Where each phrase of ``text`` ends; the last one may repeat an earlier phrase."""
    seen, phrase, ends = set(), "", []
    for at, letter in enumerate(text, 1):
        phrase += letter
        if phrase not in seen:
            if len(seen) == DICTIONARY:
                seen.clear()
            seen.add(phrase)
            ends.append(at)
            phrase = ""
    if phrase:
        ends.append(len(text))
    return ends


def signatures(hashes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Smallest hash in each bin for every text; an empty bin borrows from a bin that depends on its number."""
    lowest = np.full(texts * BINS, _NONE)
    np.minimum.at(lowest, text_of * BINS + (hashes >> _SHIFT).astype(np.int64), hashes)
    empty = np.flatnonzero(lowest == _NONE)
    out, attempt = lowest.copy(), 0
    while len(empty):
        attempt += 1
        donor = (mix((empty % BINS).astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt)) >> _SHIFT)
        out[empty] = lowest[empty // BINS * BINS + donor.astype(np.int64)]
        empty = empty[out[empty] == _NONE]
    return out.reshape(texts, BINS)


def fingerprints(texts: list[str]) -> list[str]:
    """Four hexadecimal digits for each bin; an empty text has an empty fingerprint."""
    held = [t for t in texts if t]
    ends = [phrase_ends(t) for t in held]
    begins = np.cumsum([0] + [len(t) for t in held])
    text_of = np.repeat(np.arange(len(held)), list(map(len, ends)))
    letters = np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
    cuts = np.fromiter(chain.from_iterable(ends), np.int64, len(text_of)) + begins[text_of]
    found = signatures(span_hashes(mix(letters + np.uint64(1)), cuts), text_of, len(held))
    digits = iter((found & np.uint64(0xFFFF)).astype(">u2"))
    return [next(digits).tobytes().hex() if t else "" for t in texts]


def with_fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",)) -> DataFrame:
    """``docs`` with each column of ``texts`` replaced by its fingerprint.

    Equal texts have equal fingerprints; null counts as empty.
    """
    fields = ", ".join(f"`{f.name}` {'string' if f.name in texts else f.dataType.simpleString()}" for f in docs.schema)

    def run(batches):
        for rows in batches:
            for part in text_slices(rows, texts[0], 1 << 20):
                held = {name: [t or "" for t in part.column(name).to_pylist()] for name in texts}
                distinct = list(dict.fromkeys(chain.from_iterable(held.values())))
                known = dict(zip(distinct, fingerprints(distinct)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([known[t] for t in held[n]], pa.string()) if n in held else part.column(n)
                     for n in part.schema.names], part.schema.names)

    return docs.mapInArrow(run, fields)


def likeness(a: str, b: str) -> Column:
    """Estimated share of common phrases (0 to 1) of the texts behind two fingerprint columns.

    Two empty texts are alike, an empty one and another are not.
    """
    return F.expr(f"""CASE WHEN {a} = {b} THEN 1D WHEN {a} = '' OR {b} = '' THEN 0D ELSE
        size(filter(sequence(0, {BINS - 1}), i -> substr({a}, {DIGITS} * i + 1, {DIGITS})
                                                = substr({b}, {DIGITS} * i + 1, {DIGITS}))) / {BINS}D END""")
