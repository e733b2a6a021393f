"""Token alignment against the tokenizers' own output; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from covera.llm.tables import read_text
from covera.llm.token_alignment import alignment_report, byte_tokens, merge_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [None, "", " ", "The unbelievably long word antidisestablishmentarianism.", "don't  stop\n\n", "É漢🙂 ½ 1234 \x00",
         "a<|endoftext|>b <s> </s>", "a ▁ b", "Same words again. " * 40, "Same words again. " * 40, "x" * 5000]


def test_merge_path_equals_interval_overlaps():
    rng = np.random.default_rng(1)
    for _ in range(200):
        end = int(rng.integers(1, 200))
        a, b = (np.unique(np.append(rng.integers(1, end + 1, rng.integers(0, 80)), end)) for _ in range(2))
        spans = [list(zip([0, *x[:-1].tolist()], x.tolist())) for x in (a, b)]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        common = sorted(set(a.tolist()) & set(b.tolist()))
        i, j, cut_a, cut_b = merge_path(a, b, piece=int(rng.integers(1, 40)))
        assert list(zip(i.tolist(), j.tolist())) == links
        assert cut_a.tolist() == [int((a <= c).sum()) for c in common]
        assert cut_b.tolist() == [int((b <= c).sum()) for c in common]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_report_equals_a_plain_alignment(spark):
    definition = read_text(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, pieces = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    library.encode_special_tokens = True
    token = {i: t for t, i in byte_tokens(definition).items()}

    def piece(i: int) -> bytes:
        name = pieces.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    aligned, counts = {}, Counter()
    for doc, text in enumerate(TEXTS):
        whole = b" " + (text or "").encode()
        ids = library.encode(" " + text, add_special_tokens=False).ids if text else []
        other = pieces.encode(text) if text else []
        if not text or b"".join(map(piece, other)) != whole:
            aligned[doc] = ([], [], [], [])
            continue
        owner_a = [k for k, i in enumerate(ids) for _ in token[i]]
        owner_b = [k for k, i in enumerate(other) for _ in piece(i)]
        links = [(ids[i], other[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, a, b = [], 0, 0
        for i, j, next_i, next_j in zip(owner_a, owner_b, [*owner_a[1:], None], [*owner_b[1:], None]):
            if i != next_i and j != next_j:
                groups.append(",".join(map(str, ids[a:i + 1])) + "|" + ",".join(map(str, other[b:j + 1])))
                a, b = i + 1, j + 1
        aligned[doc] = (ids, other, links, groups)
        counts.update(links)
    top = {b: max(n for (_, c), n in counts.items() if c == b) for b in {b for _, b in counts}}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    for frequent in (0, 20, 1 << 20):
        rows = alignment_report(docs, definition, model, frequent).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            ids, other, links, groups = aligned[r.doc_id]
            assert tuple(r) == (
                r.doc_id, len(ids), len(other), len(groups), len(links), sum(counts[x] == top[x[1]] for x in links),
                sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert alignment_report(docs.limit(0), definition, model).count() == 0
