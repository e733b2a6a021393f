"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its character n-grams, followed by
a linear softmax over clean and toxic, so an unseen misspelling shares most of
its vector with the word it distorts.  A text is as toxic as its most toxic
word, which keeps a single insult visible in a very long text.  Embeddings and
softmax are trained together, in NumPy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.samples import held_out, labelled_sample
from covera.llm.tables import Recent, batch, per_worker, text_slices
from covera.sources.tables import read_table

_WORD = re.compile(r"[^\W_]+")
DIMENSIONS = 8
_SCORED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()),
                     ("predicted", pa.int32())])


def subwords(word: str) -> list[str]:
    """The marked word itself and its distinct n-grams of three to five characters."""
    marked = f"<{word}>"
    return list({marked, *[marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]})


class SubwordModel:
    """Scores words with the trained n-grams; n-grams never seen count as neutral."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.words = Recent(self.logit, 200_000)

    def logit(self, word: str) -> float:
        grams = subwords(word)
        get = self.weights.get
        return sum([get(g, 0.0) for g in grams]) / len(grams)

    def score(self, text: str | None) -> float:
        words = set(_WORD.findall(text.lower())) if text else ()
        worst = max(map(self.words.__getitem__, words), default=0.0)
        return float(1 / (1 + np.exp(-(worst + self.bias))))


def train(texts: list[str], toxic: list[int], rounds: int = 200, rate: float = 0.05, least: int = 5,
          doubt: float = 0.02, dropped: float = 0.5, seed: int = 7) -> tuple[dict[str, float], float]:
    """Fit embeddings and softmax together; returns each n-gram's toxic margin and the bias.

    N-grams of fewer than ``least`` texts are left out.  Each round takes the
    most toxic word of every text, and moves the embeddings of its n-grams and
    the softmax along the gradient of the label's log-likelihood.
    """
    y = np.array(toxic, float)
    if not len(y) or y.min() == y.max():  # nothing to tell apart
        return {}, (4.0 if len(y) and y.max() == 1 else -4.0)
    index: dict[str, int] = {}
    rows = [sorted({index.setdefault(w, len(index)) for w in _WORD.findall(t.lower())} or
                   {index.setdefault("", len(index))}) for t in texts]
    doc_start = np.concatenate(([0], np.cumsum([len(r) for r in rows])[:-1]))
    doc_words = np.concatenate(rows)
    grams: dict[str, int] = {}
    flat, size = array("i"), np.zeros(len(index))
    for w, word in enumerate(index):
        held = subwords(word)
        flat.extend([grams.setdefault(g, len(grams)) for g in held])
        size[w] = len(held)
    word_grams = np.frombuffer(flat, np.int32)
    ends = np.cumsum(size).astype(int)

    seen = np.zeros((2, len(grams)))  # texts that hold each n-gram, by label
    for r, label in zip(rows, toxic):
        held = np.concatenate([word_grams[ends[w] - int(size[w]):ends[w]] for w in r])
        seen[int(label), np.unique(held)] += 1
    used = seen.sum(0) >= least
    kept = used[word_grams]
    word_of = np.repeat(np.arange(len(index), dtype=np.int32), size.astype(int))[kept]
    word_grams = word_grams[kept]
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (len(grams), DIMENSIONS))
    total = np.array([(y == 0).sum(), (y == 1).sum()])
    odds = np.log((seen[1] + least) / (total[1] + least)) - np.log((seen[0] + least) / (total[0] + least))
    vectors[:, 0] += odds  # start from the n-grams' log-odds
    vectors[~used] = 0
    softmax = np.zeros((2, DIMENSIONS))
    softmax[:, 0] = -0.5, 0.5
    bias = np.zeros(2)
    past_v, past_s, past_b = np.full(len(grams), 1e-7), 1e-7, 1e-7
    doc_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    for _ in range(rounds):
        margin = vectors @ (softmax[1] - softmax[0])
        margin[rng.random(len(grams)) < dropped] = 0  # no word may lean on a single n-gram
        word = np.bincount(word_of, margin[word_grams], len(index)) / size
        of_words = word[doc_words]
        of_words[rng.random(len(doc_words)) < dropped] = -30  # nor a text on a single word
        most = np.maximum.reduceat(of_words, doc_start)
        share = np.exp(of_words - most[doc_of])  # words close to the most toxic one learn with it
        share /= np.add.reduceat(share, doc_start)[doc_of]
        chance = 1 / (1 + np.exp(-(most + bias[1] - bias[0])))
        error = np.where((y == 1) & (chance < doubt), 0, chance - y) / len(y)
        of_word = np.bincount(doc_words, error[doc_of] * share, len(index)) / size
        push = np.bincount(word_grams, of_word[word_of], len(grams))
        step = push @ vectors
        past_v += (push ** 2 - past_v) * 0.05
        past_s += ((step ** 2).sum() - past_s) * 0.05
        past_b += (error.sum() ** 2 - past_b) * 0.05
        vectors -= rate * (push / np.sqrt(past_v))[:, None] * (softmax[1] - softmax[0])
        softmax += rate * 0.1 * np.outer([1, -1], step) / np.sqrt(past_s)
        bias += rate * np.array([1, -1]) * error.sum() / np.sqrt(past_b)
    margin = vectors @ (softmax[1] - softmax[0])
    word = np.bincount(word_of, margin[word_grams], len(index)) / size
    slope, offset = calibrate(np.maximum.reduceat(word[doc_words], doc_start), y)
    return {g: float(slope * margin[i]) for g, i in grams.items() if used[i]}, offset


def calibrate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve of label y over score x, by Newton steps."""
    center, spread = x.mean(), x.std() + 1e-9
    z = np.column_stack(((x - center) / spread, np.ones(len(x))))
    b = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-(z @ b)))
        curve = (z * (p * (1 - p))[:, None]).T @ z / len(x) + penalty * np.eye(2)
        b -= np.linalg.solve(curve, z.T @ (p - y) / len(x) + penalty * b)
    return float(b[0] / spread), float(b[1] - b[0] * center / spread)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000,
                   longest: int = 5_000) -> tuple[dict[str, float], float]:
    """Train on about ``sample`` labelled texts of at most ``longest`` characters each.

    Both bounds keep the sample that reaches the driver under 20 MB.  Labels
    stay in their natural proportion, so scores are calibrated; a document
    with several labels counts as toxic if one says so.  The rows are drawn by
    id, and only the texts of those drawn leave their partition.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    short = docs.select("doc_id", "text").where(F.length("text") <= longest)
    known = (short.join(marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
             .withColumn("all", F.lit(1)))
    drawn = labelled_sample(known, "all", sample).select("doc_id", "toxic").distinct()
    rows = short.join(F.broadcast(drawn), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).collect()
    rows.sort(key=lambda r: r["text"])
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def _model(weights: tuple[tuple[str, float], ...], bias: float) -> SubwordModel:
    return SubwordModel(dict(weights), bias)


def score_toxicity(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score >= 0.5) for every row of ``docs``.

    Null texts and texts without words get the score of the bias alone.  Only
    doc_id and text are read, and doc_id only to mark held-out rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(weights.items()))

    def run(batches):
        model = per_worker(_model, shipped.value, bias)
        for rows in batches:
            for part in text_slices(rows, "text"):
                scores = [model.score(t) for t in part.column("text").to_pylist()]
                yield batch({"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "score": scores,
                             "predicted": [int(s >= 0.5) for s in scores]}, _SCORED)

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int"))


def without_toxic(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(weights.items()))

    def run(batches):
        model = per_worker(_model, shipped.value, bias)
        for rows in batches:
            for part in text_slices(rows, "text"):
                yield part.filter(pa.array([model.score(t) < 0.5 for t in part.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled four fifths."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, *learn_toxicity(docs, read_table(spark, base_dir, "labels")))
