"""Token counts under a unigram piece model, for budgeting a corpus.

A text splits into pre-tokens (a word with the blanks before it) that no piece
crosses.  Distinct pre-tokens go into a trie whose nodes hold the best score of
their prefix, so the forward pass of the unigram model runs once per shared
prefix; the end of a pre-token holds its number of tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covera.llm.tables import Recent, batch, per_worker, text_slices
from covera.sources.tables import read_table

BLANK = "▁"
_CUT = re.compile("(?<=[^ ]) ")
#: A character without a piece costs this much more than the rarest piece.
_UNKNOWN_PENALTY = 10.0
#: Trie nodes a worker keeps before it starts a new trie, and counts it keeps per generation.
_MOST_NODES = 1_000_000
_MOST_WORDS = 400_000
#: Longer pre-tokens are counted without the trie.
_LONGEST_KEPT = 200
_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece file.

    The file orders its pieces by rank only; Zipf's law turns a rank r into
    the probability 1 / (1 + r), normalised over all pieces.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = np.array([-model.get_score(i) for i in ids])
    scores = -np.log1p(ranks) - np.log((1 / (1 + ranks)).sum())
    return dict(zip(map(model.id_to_piece, ids), scores.tolist()))


class PrefixTrie:
    """Forward scores of the unigram model for every prefix met."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.lengths = {tail: sorted(found) for tail, found in lengths.items()}  # by last three characters
        self.reach = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Marks that no piece joins to a letter before them are always tokens of their own.
        joined = {p[-1] for p in scores if len(p) > 1 and p[-2].isalpha()}
        self.apart = {mark for mark in ".,;:!?" if mark in scores and mark not in joined}
        self.counts = Recent(self.count, _MOST_WORDS)
        self.start()

    def start(self) -> None:
        self.child: dict[int, int] = {}  # node and next character -> node
        self.best, self.tokens = array("d", [0.0]), array("q", [0])  # best segmentation of each node's prefix

    def count(self, word: str) -> int:
        """Tokens of a word after a blank; adds the prefixes that the trie does not hold yet."""
        if len(word) > _LONGEST_KEPT:
            return self.count_alone(BLANK + word.replace(" ", BLANK))
        if word[-1:] in self.apart and word[-2:-1].isalpha():
            return self.counts[word[:-1]] + 1
        word = BLANK + word.replace(" ", BLANK)
        if len(self.best) > _MOST_NODES:
            self.start()
        child, nodes = self.child, [0]
        for char in word:
            node = child.get(nodes[-1] << 21 | ord(char))
            if node is None:
                break
            nodes.append(node)
        else:
            return self.tokens[nodes[-1]]
        node, known = nodes[-1], len(nodes)
        scores, tokens = [self.best[n] for n in nodes], [self.tokens[n] for n in nodes]
        for end in range(known, len(word) + 1):
            self.step(word, end, scores, tokens)
            child[node << 21 | ord(word[end - 1])] = node = len(self.best)
            self.best.append(scores[-1])
            self.tokens.append(tokens[-1])
        return tokens[-1]

    def count_alone(self, word: str) -> int:
        """Tokens of a very long pre-token, which would only fill the trie."""
        scores, tokens = [0.0], [0]  # of the last characters only
        for end in range(1, len(word) + 1):
            seen = word[max(0, end - self.reach):end]
            scores, tokens = scores[-len(seen):], tokens[-len(seen):]
            self.step(seen, len(seen), scores, tokens)
        return tokens[-1]

    def step(self, word: str, end: int, scores: list[float], tokens: list[int]) -> None:
        """Append the best score and its tokens for the first ``end`` characters; ties take fewer tokens."""
        get, best, fewest = self.scores.get, -inf, 0
        for size in self.lengths.get(word[max(0, end - 3):end], (1, 2)):
            if size <= end and (score := get(word[end - size:end])) is not None:
                score += scores[end - size]
                if score > best or score == best and tokens[end - size] + 1 < fewest:
                    best, fewest = score, tokens[end - size] + 1
        if word[end - 1] not in self.scores:  # falls back to its bytes
            score = scores[end - 1] + self.unknown
            if score > best:
                best, fewest = score, tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
        scores.append(best)
        tokens.append(fewest)


def _trie(scores: tuple[tuple[str, float], ...]) -> PrefixTrie:
    return PrefixTrie(dict(scores))


def count_tokens(text: str | None, trie: PrefixTrie) -> int:
    if not text:
        return 0
    return sum(map(trie.counts.__getitem__, _CUT.split(text)))


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs`` (doc_id, text).

    Null and empty texts have 0 tokens, repeated rows are counted each, other
    columns are ignored.  ``scores`` is a vocabulary and so of bounded size.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def run(batches):
        trie = per_worker(_trie, shipped.value)
        for rows in batches:
            for part in text_slices(rows, "text"):
                yield batch({"doc_id": part.column("doc_id"),
                             "n_tokens": [count_tokens(t, trie) for t in part.column("text").to_pylist()]}, _COUNTS)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_tokens long"))


def token_counts_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token counts of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, base_dir, "documents"),
                        piece_scores(os.path.join(folder, "piece_bpe_32k.model")))
