"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
ends marked) by rank.  A text belongs to the language whose profile has its
n-grams least out of place.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covera.llm.samples import held_out, labelled_sample
from covera.llm.tables import batch, release_held, text_slices
from covera.sources.tables import read_table

UNKNOWN = "und"
PROFILE_SIZE = 400
_CHUNK = 1 << 20
_BITS = np.uint64(21)  # a code point
_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
_GRAMS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()),
                    ("score", pa.float64())])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, packed into integers, with their counts."""
    found, at = [], 0
    while at < len(text):
        stop = min(at + _CHUNK, len(text))
        while stop < len(text) and text[stop - 1].isalpha():  # long texts are cut between words
            stop += 1
        code = np.frombuffer(f" {text[at:stop].lower()} ".encode("utf-32-le", "replace"), np.uint32)
        code = np.where(_LETTER[code], code, 1).astype(np.uint64)  # 1 is the end of a word
        letter = code > 1
        pair = code[:-1] << _BITS | code[1:]
        triple = code[:-2] << _BITS << _BITS | pair[1:]
        found.append(np.unique(np.concatenate((code[letter], pair[letter[:-1] | letter[1:]], triple[letter[1:-1]])),
                               return_counts=True))
        at = stop
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found] or [np.zeros(0, np.uint64)]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found] or [[]])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; ties in n-gram order."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


class Profiles:
    """Rank tables of all languages over the union of their n-grams."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1)
        for row, name in zip(self.ranks, self.names):
            row[np.searchsorted(self.grams, np.array(profiles[name], np.uint64))] = np.arange(len(profiles[name]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Closest language and 1 minus the share of the largest possible distance."""
        top = ranked(*gram_counts(text)) if text else ()
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, top)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != top] = len(self.grams)
        rank = self.ranks[:, at]
        away = np.where(rank < 0, PROFILE_SIZE, np.abs(rank - np.arange(len(top)))).sum(1)
        best = int(away.argmin())
        return self.names[best], 1.0 - float(away[best]) / (PROFILE_SIZE * len(top))


def learn_profiles(docs: DataFrame, per_language: int = 2000) -> dict[str, list[int]]:
    """Profiles from about ``per_language`` documents for each value of ``lang``.

    N-grams are counted in the tasks and summed by Spark; only the ranked
    profiles, PROFILE_SIZE integers a language, reach the driver.
    """
    def run(batches):
        for rows in batches:
            for part in text_slices(rows, "text"):
                held: dict[str, list] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    held.setdefault(lang, []).append(gram_counts(text))
                for lang, found in held.items():
                    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                    n = np.bincount(where, np.concatenate([c for _, c in found])).astype(np.int64)
                    yield batch({"lang": [lang] * len(grams), "gram": pa.array(grams.view(np.int64)), "n": pa.array(n)},
                                _GRAMS)

    sample = labelled_sample(docs.select("doc_id", "text", F.col("lang").cast("string")), "lang", per_language)
    counts = (sample.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= PROFILE_SIZE).collect()
    profiles: dict[str, list[int]] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) for every row of ``docs`` (doc_id, text).

    Texts that are null or without a letter are ``und`` with score 0, as are
    all texts when no language was learned.  Other columns are ignored.
    """
    def run(batches):
        known = Profiles(profiles)
        for rows in batches:
            for part in text_slices(rows, "text"):
                found = [known.classify(t) for t in part.column("text").to_pylist()]
                yield batch({"doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                             "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}, _FOUND)

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double"))


def in_known_language(docs: DataFrame, profiles: dict[str, list[int]], least: float = 0.2) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a learned language.

    Texts without a letter go, and so do texts whose score is below ``least``:
    hardly any of their n-grams is frequent in the closest language.  When no
    language was learned there is nothing to compare with and all rows stay.
    """
    def run(batches):
        release_held()
        known = Profiles(profiles)
        for rows in batches:
            for part in text_slices(rows, "text"):
                found = [known.classify(t) for t in part.column("text").to_pylist()]
                yield part.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema) if profiles else docs


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from the labelled four fifths."""
    docs = read_table(spark, base_dir, "documents")
    return identify_languages(docs, learn_profiles(docs))
