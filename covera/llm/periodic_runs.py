"""Stretches of text that repeat themselves word by word.

A run is a longest stretch of words that agrees with itself shifted by a
period and holds the period at least twice.  Periods up to SHORT are found by
comparing the words with themselves at that distance.  Longer ones are found
at dyadic scales with string synchronising sets: at scale t, hashes of t words
select positions so that equal surroundings are selected alike, and two equal
surroundings 3t to 6t words apart propose their distance as a period.  Where
the words already repeat with a period of at most t/3 nothing is selected;
neighbouring regions of that kind supply the periods that the selected
positions cannot.  Every proposal is then extended word by word.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.llm.shingles import mix
from covera.llm.tables import batch, text_slices

SHORT = 8
#: Words compared at a time while proposals are extended.
_CELLS = 1 << 21
_NEVER = np.uint64(2**64 - 1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)),
                    ("collapsed", pa.string())])


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring stretches from the hashes of their halves."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row (start, end, period) per stretch: multiples of its period name the same stretch."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[first]


def _short_runs(words: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= 2 * period
        found.append(np.column_stack((start[long], end[long], np.full(long.sum(), period))))
    return _smallest_periods(np.concatenate(found))


def _selected_pairs(words: np.ndarray, hashes: np.ndarray, context: np.ndarray, repeats: np.ndarray,
                    scale: int) -> np.ndarray:
    """(low, high, period): words low to high equal those one period later, by equal surroundings."""
    dense = repeats[(3 * repeats[:, 2] <= scale) & (repeats[:, 1] - repeats[:, 0] >= scale)]
    if len(dense):
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, dense[:, 0], 1)
        np.add.at(inside, dense[:, 1] - scale + 1, -1)
        hashes = np.where(np.cumsum(inside)[:len(hashes)] > 0, _NEVER, hashes)
    lowest = _window_minimum(hashes, scale + 1)
    chosen = np.flatnonzero(((lowest == hashes[:len(lowest)]) | (lowest == hashes[scale:])) & (lowest != _NEVER))
    chosen = chosen[np.argsort(context[chosen], kind="stable")]
    around = context[chosen]
    at, step, pairs = np.arange(len(chosen)), 0, [np.zeros((0, 3), np.int64)]
    while len(at):  # positions with equal surroundings are over scale/3 apart, so this takes 18 steps at most
        step += 1
        at = at[at + step < len(chosen)]
        at = at[around[at] == around[at + step]]
        gap = chosen[at + step] - chosen[at]
        at, gap = at[gap < 6 * scale], gap[gap < 6 * scale]
        low, gap = chosen[at][gap >= 3 * scale], gap[gap >= 3 * scale]
        pairs.append(np.column_stack((low, low + 2 * scale, gap)))
    return np.concatenate(pairs)


def _region_pairs(words: np.ndarray, repeats: np.ndarray, scale: int) -> np.ndarray:
    """The same from neighbouring regions that repeat one short period out of step."""
    dense = repeats[(3 * repeats[:, 2] <= scale) & (repeats[:, 1] - repeats[:, 0] >= 3 * scale)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    a, b = dense[:-1], dense[1:]
    near = (a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 1]) & (b[:, 0] > a[:, 1] - a[:, 2])
    pairs = [np.zeros((0, 3), np.int64)]
    for (start, end, short), (next_start, next_end, _) in zip(a[near].tolist(), b[near].tolist()):
        last = words[end - short:end]
        turned = np.lib.stride_tricks.sliding_window_view(words[next_start:next_start + 2 * short - 1], short)
        turn = np.flatnonzero((turned[:, 0] == last[0]))
        turn = [t for t in turn.tolist() if np.array_equal(turned[t], last)]
        if turn:
            first = next_start + turn[0] - end + short
            period = np.arange(first + -(-(3 * scale - first) // short) * short,
                               min(6 * scale, end - start + short, next_end - next_start + short), short)
            low, high = np.maximum(start, next_start - period), np.minimum(end, next_end - period)
            pairs.append(np.column_stack((low, high, period))[low < high])
    return np.concatenate(pairs)


def _merged(pairs: np.ndarray) -> np.ndarray:
    """Overlapping or touching stretches of one period as one, ordered by period and place."""
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 2]))]
    if len(pairs) < 2:
        return pairs
    ends = pairs[:, 1] + pairs[:, 2] * (pairs[:, 1].max() + 1)  # rising from one period to the next
    reach = np.maximum.accumulate(ends)
    begins = pairs[:, 0] + pairs[:, 2] * (pairs[:, 1].max() + 1)
    first = np.flatnonzero(np.concatenate(([True], begins[1:] > reach[:-1])))
    return np.column_stack((pairs[first, 0], np.maximum.reduceat(pairs[:, 1], first), pairs[first, 2]))


def _agreement(words: np.ndarray, place: np.ndarray, period: np.ndarray, width: int, way: int) -> np.ndarray:
    """How many of the next ``width`` words, going up or down from ``place``, equal those one period later."""
    out = np.empty(len(place), np.int64)
    rows = max(1, _CELLS // width)
    steps = np.arange(width) * way
    for i in range(0, len(place), rows):
        at = place[i:i + rows, None] + steps
        same = words.take(at, mode="clip") == words.take(at + period[i:i + rows, None], mode="clip")
        out[i:i + rows] = np.where(same.all(1), width, same.argmin(1))
    return out


def _extended(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) from proposed stretches, extended as far as the words agree.

    The first and last word occur nowhere else, so no comparison passes them.
    """
    pairs = _merged(pairs)
    for column, way in ((1, 1), (0, -1)):
        width, open_ = 8, np.ones(len(pairs), bool)
        while open_.any():
            at = np.flatnonzero(open_)
            more = _agreement(words, pairs[at, column] - (way < 0), pairs[at, 2], width, way)
            pairs[at, column] += way * more
            full = np.zeros(len(pairs), bool)
            full[at[more == width]] = True
            if way > 0 and full.any():  # a stretch that reaches the next one goes on as part of it
                going = pairs[full]
                pairs = _merged(pairs)
                key = {(e, p) for e, p in going[:, 1:].tolist()}
                full = np.fromiter(((e, p) in key for e, p in pairs[:, 1:].tolist()), bool, len(pairs))
            open_, width = full, min(2 * width, 1 << 16)
    pairs = pairs[pairs[:, 1] - pairs[:, 0] >= pairs[:, 2]]
    return np.column_stack((pairs[:, 0], pairs[:, 1] + pairs[:, 2], pairs[:, 2]))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, smallest period) of a sequence of word numbers.

    The first and the last number must occur once.  Several texts can be
    searched together, each followed by a number that occurs once; ``longest``
    is the number of words of the longest text.
    """
    runs = _short_runs(words)
    code = mix(words.astype(np.uint64) + np.uint64(1))
    scale = (SHORT + 1) // 3
    hashes = _joined(_joined(code[:-2], code[1:-1]), code[2:]) if longest >= 6 * scale else code
    while longest >= 6 * scale:
        context = _joined(hashes[:-scale], hashes[scale:])
        pairs = np.concatenate((_selected_pairs(words, hashes, context, runs, scale),
                                _region_pairs(words, runs, scale)))
        if len(pairs):
            runs = _smallest_periods(np.concatenate((runs, _extended(words, pairs))))
        hashes, scale = context, 2 * scale
    return runs


def _runs_of_texts(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """Runs of at least ``least`` words of every text, by start and then period."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    classes = defaultdict(list)  # texts of similar length need the same scales
    for i, text in enumerate(texts):
        if len(text) >= least:
            classes[len(text).bit_length()].append(i)
    for members in classes.values():
        number = defaultdict(count(len(members) + 1).__next__)
        sizes = np.array([len(texts[i]) for i in members])
        begins = np.concatenate(([0], np.cumsum(sizes + 1))) + 1
        words = np.empty(begins[-1], np.int64)
        words[begins - 1] = np.arange(len(begins))
        for i, begin, size in zip(members, begins.tolist(), sizes.tolist()):
            words[begin:begin + size] = np.fromiter(map(number.__getitem__, texts[i]), np.int64, size)
        runs = find_runs(words, int(sizes.max()))
        runs = runs[runs[:, 1] - runs[:, 0] >= least]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        cuts = np.searchsorted(runs[:, 0], begins)
        for i, begin, a, b in zip(members, begins.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            if a < b:
                out[i] = runs[a:b] - [begin, begin, 0]
    return out


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words with every run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs and collapsed text of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, runs (start, length and period in words, by start
    and then period; runs under ``least`` words are left out) and collapsed
    (the text with each run cut down to its first period and one blank between
    words).  Words are separated by blanks and the control characters 0x09 to
    0x0D; case counts.  A null text has no words.  Rows that repeat a doc_id or
    have none are treated like any other; further columns are ignored.
    """
    def run(batches):
        for rows in batches:
            for part in text_slices(rows, "text"):
                texts = [t.as_py().split() if t.is_valid else [] for t in part.column("text")]
                found = _runs_of_texts(texts, least)
                yield batch({"doc_id": part.column("doc_id"), "n_words": [len(t) for t in texts],
                             "runs": [[{"start": s, "length": e - s, "period": p} for s, e, p in r.tolist()]
                                      for r in found],
                             "collapsed": pa.array(map(_collapse, texts, found), pa.binary()).cast(pa.string())}, _FOUND)

    return (docs.select(F.col("doc_id").cast("long"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                             "collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text per document.

    Among equally long runs the first counts, then the one of smaller period;
    without runs its columns are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (periodic_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
