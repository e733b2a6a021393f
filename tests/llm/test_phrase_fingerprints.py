"""Phrase fingerprints against plain phrase sets; all texts are made up for the test."""

from __future__ import annotations

import random

from covera.llm.phrase_fingerprints import fingerprints, likeness, phrase_ends, with_fingerprints


def phrases(text: str) -> set[str]:
    ends = phrase_ends(text)
    return {text[a:b] for a, b in zip([0, *ends[:-1]], ends)}


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("etaoinshrd") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def test_phrases_are_shortest_new_stretches():
    assert [phrase_ends(t) for t in ("a", "aaaaaa", "abababa")] == [[1], [1, 3, 6], [1, 2, 4, 7]]


def test_likeness_estimates_shared_phrases(spark):
    rng = random.Random(4)
    pairs = []
    for share in [0.0, 0.2, 0.5, 0.8, 1.0] * 4:
        text, other = made_up_text(rng, 400), made_up_text(rng, 400)
        kept = int(len(text) * share)
        pairs.append((text, text[:kept] + other[kept:]))
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    rows = with_fingerprints(docs, ["a", "b"]).select("doc_id", likeness("a", "b").alias("near")).collect()
    errors = []
    for r in rows:
        a, b = map(phrases, pairs[r.doc_id])
        errors.append(r.near - len(a & b) / len(a | b))
        assert abs(errors[-1]) < 0.2
    assert abs(sum(errors) / len(errors)) < 0.04


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "same", "x"), (3, "same", "x"), (3, "é🙂", "x"), (4, "b" * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, last string")
    found = with_fingerprints(docs).collect()
    assert [(r.doc_id, r.text, r["last"]) for r in found] == [
        (i, fingerprints([t or ""])[0], x) for i, t, x in rows]
    assert found[0].text == found[1].text == "" and found[2].text == found[3].text
    near = with_fingerprints(docs).withColumn("none", likeness("text", "''")).collect()
    assert [r.none for r in near] == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    assert with_fingerprints(docs.limit(0)).count() == 0
