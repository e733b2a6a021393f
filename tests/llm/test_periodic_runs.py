"""Runs of repeated words against a search over every period; all texts are made up for the test."""

from __future__ import annotations

import random

from covera.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words: list[str], least: int) -> list[tuple]:
    """(start, length, smallest period) by comparing the words with themselves at every distance."""
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j + period - i >= least:
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts(n: int) -> list[list[str]]:
    rng, texts = random.Random(5), []
    for _ in range(n):
        words = [chr(97 + rng.randrange(rng.choice([2, 3, 50]))) for _ in range(rng.choice([5, 30, 120, 400]))]
        for _ in range(rng.randrange(4)):
            a = rng.randrange(len(words))
            b = min(len(words), a + rng.randrange(1, 80))
            words[a:b] = words[a:b] * rng.randrange(2, 5) + words[a:b][:rng.randrange(b - a)]
        texts.append(words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    parity = ["ab"[i.bit_count() & 1] for i in range(600)]
    return texts + [list(fibonacci[-1]), parity, list("ab" * 100 + "a" + "ab" * 100 + "b" + "ba" * 90), ["x"] * 900]


def test_runs_equal_a_search_over_every_period(spark):
    texts = repetitive_texts(300)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in periodic_runs(docs, least=4).collect():
        words = texts[r.doc_id]
        runs = plain_runs(words, 4)
        assert [tuple(x) for x in r.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_periods_in_a_long_text(spark):
    rng = random.Random(3)
    block = [str(rng.randrange(10**6)) for _ in range(9_000)]
    words = ["start"] + block + block + block[:100] + ["end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert [tuple(x) for x in periodic_runs(docs).first().runs] == [(1, 18_100, 9_000)]


def test_odd_rows(spark):
    rows = [(1, None, "clash"), (2, "", "clash"), (3, " \t\x0b ", "clash"), (None, "a " * 12, "clash"),
            (4, "a " * 11, "clash"), (4, "A a " * 6, "clash"), (5, "é\xa0é " * 12, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect()}
    assert found == {(1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                     (None, 1, 0, 12, 1, 12000), (4, 0, None, None, None, None), (4, 1, 0, 12, 2, 6000),
                     (5, 1, 0, 12, 1, 12000)}
    assert run_report(docs.limit(0)).count() == 0
