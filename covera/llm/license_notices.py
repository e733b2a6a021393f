"""Licence notices in documents, by ordered signature rules.

An Aho-Corasick pass finds which keywords a text holds; only the rules of
those keywords run.  Detections are taken in priority order, and one that lies
within a stronger one is dropped, so "GNU Lesser General Public License"
is not reported as the GPL as well.  Three base phrases are always counted.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.license_rules import build_rules
from covera.llm.tables import batch, per_worker, text_slices
from covera.sources.tables import read_table

#: Phrases that are reported wherever their words stand side by side.
BASE = {" cc by ": "cc-by", " general public license ": "gpl", " all rights reserved ": "reserved"}
_BASE_STRENGTH = 0.5

# Words are runs of 0-9, a-z and non-ASCII characters, after lower-casing A-Z.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                    for b in range(256))
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                    ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                    ("labels", pa.string()), ("score", pa.float64())])


class Scanner:
    """The rules by keyword, and the automaton that finds keywords and base phrases."""

    def __init__(self):
        self.by_keyword: dict[str, list] = {}
        for rule in build_rules():
            self.by_keyword.setdefault(rule.keyword, []).append(rule)
        self.automaton = ahocorasick.Automaton()
        for phrase in BASE:
            self.automaton.add_word(phrase, phrase)
        for keyword in self.by_keyword:
            self.automaton.add_word(f" {keyword}", keyword)  # versions may be joined on: "agplv3"
        self.automaton.make_automaton()

    def scan(self, text: str) -> dict:
        words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
        line = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace")
        places, keywords = [], set()
        for end, found in self.automaton.iter(line):
            if found in BASE:
                places.append((end - len(found) + 1, found))
            else:
                keywords.add(found)
        kept = self.detect(line, keywords) if keywords else []
        base = {BASE[phrase] for _, phrase in places}
        at = [place for place, _ in places]
        first, last = (line.count(" ", 0, min(at)), line.count(" ", 0, max(at))) if at else (None, None)
        return {"n_words": len(words), "n_base": len(places), "first_word": first, "last_word": last,
                "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {rule.label for rule, _, _ in kept})),
                "score": max([rule.strength for rule, _, _ in kept] + [_BASE_STRENGTH] * bool(places), default=0.0)}

    def detect(self, line: str, keywords: set[str]) -> list[tuple]:
        """(rule, start, end) of the detections that no stronger one contains."""
        kept: list[tuple] = []
        starts, ends = [], []  # intervals that no other contains; both ascend
        for rule in sorted((r for k in keywords for r in self.by_keyword[k]), key=lambda r: r.priority):
            for m in rule.pattern.finditer(line):
                at = bisect_right(starts, m.start())
                if at and ends[at - 1] >= m.end():
                    continue
                kept.append((rule, m.start(), m.end()))
                first, last = bisect_left(starts, m.start()), bisect_right(ends, m.end())
                starts[first:last], ends[first:last] = [m.start()], [m.end()]
        return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence labels, base phrase counts and positions per row of ``docs`` (doc_id, text).

    A null text counts as empty: no words, empty labels, null positions and
    score 0.  The score is the strength of the most telling notice.  Other
    columns are ignored.
    """
    def run(batches):
        scanner = per_worker(Scanner)
        for rows in batches:
            for part in text_slices(rows, "text"):
                found = [scanner.scan(t or "") for t in part.column("text").to_pylist()]
                yield batch({"doc_id": part.column("doc_id")} |
                            {f.name: [x[f.name] for x in found] for f in _FOUND if f.name != "doc_id"}, _FOUND)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                             "base_labels string, labels string, score double"))


def license_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
