"""Corpus operators against brute force, the tokenizers library and exact round trips.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from covera.llm import (byte_pairs, components, decontamination, languages, license_notices, near_duplicates,
                        token_counts, token_files, toxicity, vector_search, web_archives)
from covera.llm.tables import read_text

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD_TEXTS = [None, "", " ", "   a  b   ", "x" * 3000, "a\n b\r\n\tc", "don't we'll", "É漢🙂 ½ 1234", "a<|endoftext|>b", "\x1c\x85 .",
             "...!!", "The end.", "The end."]


def documents(spark, texts):
    """Rows with a column whose name clashes with operators' own columns."""
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@needs_tokenizers
def test_byte_pairs_equal_the_library(spark):
    definition = read_text(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    library = Tokenizer.from_str(definition)
    rows = byte_pairs.encode_decode(documents(spark, ODD_TEXTS), definition).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ids = library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encode_decode(empty(spark), definition).count() == 0


@needs_tokenizers
def test_byte_pairs_keep_each_word_once():
    codec = byte_pairs.ByteCodec(read_text(os.path.join(TOKENIZERS, "byte_bpe_50k.json")))
    codec.encode("some plain words, and " + " ".join(f"w{i}" for i in range(50)))
    assert not {p for p in codec.parts if p[1:] in codec.words}


def test_copies_within_one_template_are_linked(spark):
    """Texts that the centre of a bucket is just too different from may still be copies of each other."""
    rng = random.Random(9)
    template, texts = [f"w{rng.randrange(10**6)}" for _ in range(404)], []
    for _ in range(40):
        text = list(template)
        for i in rng.sample(range(404), 4):
            text[i] = f"v{rng.randrange(10**6)}"
        copy = list(text)
        copy[rng.randrange(404)] = "x"
        texts += [text, copy]
    sets = [{tuple(t[i:i + 5]) for i in range(400)} for t in texts]
    group = list(range(80))
    for i in range(80):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, [" ".join(t) for t in texts])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, threshold=85).collect()}
    assert [found[i] for i in range(80)] == group


def test_copies_in_different_blocks_of_a_template_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    test_copies_within_one_template_are_linked(spark)


@needs_tokenizers
def test_token_counts_equal_a_whole_text_unigram_model(spark):
    scores = token_counts.piece_scores(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e6) for b in range(256)], *scores.items()]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    rows = token_counts.token_counts(documents(spark, ODD_TEXTS), scores).collect()
    for r in rows:
        text = ODD_TEXTS[r.doc_id]
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert r.n_tokens == len(library.encode(marked, add_special_tokens=False).ids), text


@needs_tokenizers
def test_token_files_give_back_every_document_in_order(spark):
    definition = read_text(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    library, start = Tokenizer.from_str(definition), 0
    manifest = token_files.write_token_files(documents(spark, ODD_TEXTS), definition, end_id=2, length=16)
    rows = {r.doc_id: r for r in token_files.read_token_files(manifest).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    last = manifest.orderBy("shard").collect()[-1]
    ids, mask = token_files.SequenceReader(last.tokens).sequence((last.n_tokens - 1) // 16)
    assert len(ids) == 16 and mask.sum() == (last.n_tokens - 1) % 16 + 1
    assert token_files.read_token_files(token_files.write_token_files(empty(spark), definition, 2)).count() == 0


def edited(words, share, rng):
    return " ".join(w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in words)


@pytest.mark.parametrize("threshold", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, threshold):
    rng = random.Random(4)
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 8, 40, 200]))]
        texts += [" ".join(base)] * 2 + [edited(base, s, rng) for s in (0.002, 0.005, 0.01, 0.02, 0.05)]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), threshold=threshold).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_pipeline_drops_copies_from_80_percent_similarity_on(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(104)]  # 100 shingles
    similar = [" ".join(words), " ".join(words[:-18]), " ".join(words[:-22])]  # 82 and 78 of 100 shingles
    kept = lambda texts: [r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, documents(spark, texts), "").collect()]
    assert kept(similar[:2]) == [0] and sorted(kept(similar[::2])) == [0, 1]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(found[i] == 0 for i in range(1, 41)) and all(found[i] == 100 for i in range(101, 160))


def test_languages_on_held_out_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = languages.identify_languages(docs, languages.learn_profiles(docs))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)
    blank = languages.identify_languages(documents(spark, [None, "", "12 %"]), {"xx": [97]}).collect()
    assert {(r.lang_pred, r.score) for r in blank} == {("und", 0.0)}


def test_ngrams_of_a_long_text_do_not_depend_on_the_cut(monkeypatch):
    text = "Some words, and MORE words; über 12 x" * 9
    whole = languages.gram_counts(text)
    monkeypatch.setattr(languages, "_CHUNK", 7)
    cut = languages.gram_counts(text)
    assert dict(zip(*whole)) == dict(zip(*cut))


def test_toxicity_learns_words_and_their_misspellings():
    rng = random.Random(1)
    plain = ["river", "table", "window", "garden", "morning", "paper", "silver", "stone", "music", "letter"]
    texts, toxic = [], []
    for i in range(400):
        words = rng.choices(plain, k=60)
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["horribleperson", "nastyfool"])
        texts.append(" ".join(words) + f" {i}")
        toxic.append(int(i % 4 == 0))
    model = toxicity.SubwordModel(*toxicity.train(texts, toxic))
    assert all((model.score(t) >= 0.5) == bool(y) for t, y in zip(texts, toxic))
    assert model.score("river horriblepersn table") > 10 * model.score("river paper table")
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert toxicity.train([], [])[0] == {}


def test_license_notices(spark):
    texts = [None, "Licensed under CC BY-NC 4.0. All rights reserved.", "GNU Lesser General Public License, version 2.1",
             "cc by cc by", "The submit license was fine", "Released under the MIT License."]
    rows = {r.doc_id: r for r in license_notices.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (0, 0, None, "", 0.0)
    assert (rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 7, "cc-by,cc-by-nc,reserved")
    assert rows[2].labels == "gpl,lgpl-2.1" and rows[2].base_labels == "gpl"  # the base phrase stays
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word) == (2, 0, 2)
    assert rows[4].labels == "" and rows[5].labels == "mit"


@pytest.mark.parametrize("text, label", [("Licensed under AGPLv3.", "agpl-3.0"), ("It uses LGPLv2.1 code", "lgpl-2.1"),
                                         ("GPL3 applies", "gpl-3.0"), ("Released under MPLv2", "mpl-2.0")])
def test_license_names_joined_with_a_version(text, label):
    assert license_notices.Scanner().scan(text)["labels"] == label


@pytest.mark.parametrize("text, labels", [
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without", "bsd-3-clause"),
    ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
     'documentation files (the "Software"), to deal in the Software', "mit"),
    ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
     'documentation files (the "Software"), to deal with the Software', "ncsa"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that", "isc"),
    ('Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
     'on an "AS IS" BASIS', "apache-2.0"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; either version 3", "gpl,lgpl-3.0"),
    ("If a copy of the MPL was not distributed with this file, You can obtain one", "mpl-2.0"),
    ("The origin of this software must not be misrepresented; you must not claim", "zlib")])
def test_license_texts_without_their_title(text, labels):
    assert license_notices.Scanner().scan(text)["labels"] == labels


def test_archives_round_trip_and_revisits(spark):
    pages = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "a b", ""), (5, "u", "ünique"), (5, "u", "ünique")]
    files = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = web_archives.read_archives(files).collect()
    assert len(rows) == len(pages) and all(r.error is None for r in rows)
    kinds = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    assert kinds == {("urn:page:1", "revisit", "urn:page:2", 4), ("urn:page:2", "response", None, 4),
                     ("urn:page:3", "revisit", "urn:page:4", 0), ("urn:page:4", "response", None, 0),
                     ("urn:page:5", "response", None, 7)}


@pytest.mark.parametrize("packed", [True, False])
def test_reader_salvages_records_after_damage(packed):
    """The damage below is made on purpose."""
    records = [web_archives.record("response", f"urn:page:{i}", "u", f"payload {i} ".encode() * 50) for i in range(6)]
    parts = []
    for r in records:
        squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
        parts.append(squeeze.compress(r) + squeeze.flush() if packed else r)
    damaged = bytearray(parts[2])
    damaged[len(damaged) // 2] ^= 0xFF
    data = parts[0] + b"junk" + parts[1] + bytes(damaged) + parts[3] + parts[4] + parts[5][:-20]
    found = list(web_archives.salvage(pa.BufferReader(data)))
    assert [f["record_id"] for _, _, f, _ in found if f] == [f"urn:page:{i}" for i in (0, 1, 3, 4)]
    assert sum(n for _, n, _, _ in found) == len(data)
    gaps = [(at, n) for at, n, f, _ in found if not f]
    assert gaps[0] == (len(parts[0]), 4) and gaps[1][1] == len(parts[2]) and gaps[2][1] == len(parts[5]) - 20


def test_reader_finds_every_record_of_a_member():
    """The unreadable bytes below are made up."""
    records = [web_archives.record("response", f"urn:page:{i}", "u", f"payload {i}".encode()) for i in range(4)]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = squeeze.compress(records[0] + records[1] + b"junk" + records[2] + b"rest") + squeeze.flush()
    found = list(web_archives.salvage(pa.BufferReader(data + records[3])))
    assert [f and f["record_id"] for _, _, f, _ in found] == ["urn:page:0", "urn:page:1", None, "urn:page:2", None, "urn:page:3"]
    assert [bool(error) for *_, error in found] == [False, False, True, False, True, False]
    assert sum(n for _, n, _, _ in found) == len(data) + len(records[3])


def test_decontamination_finds_copies_and_new_parameters(spark):
    question = "If Anna buys 12 apples for 3 dollars and sells 5 apples to Peter, how many apples does Anna keep at home today?"
    other = "If Maria buys 40 apples for 9 dollars and sells 7 apples to Carlos, how many apples does Maria keep at home today?"
    mixed = other.replace("Maria keep", "Olga keep").replace("7 apples", "8 apples")
    filler = "Nothing here is close to it, and the weather stays fine for the rest of the week. "
    docs = documents(spark, [None, "", filler * 20, filler + question + " " + filler, filler + other, filler + mixed])
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert {3, 4} <= set(rows) <= {3, 4, 5} and all(r.item_id == 7 for r in rows.values())
    assert rows[3].exact and not rows[4].exact and rows[4].agreement == 1.0
    assert 5 not in rows or rows[5].agreement < 1.0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_decontamination_judges_each_occurrence_by_itself(spark):
    question = "If Anna buys 12 apples for 3 dollars and sells 5 apples to Peter, how many apples does Anna keep at home today?"
    changed = "If Maria buys 40 apples for 9 dollars and sells 7 apples to Carlos, how many apples does Maria keep at home today?"
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = documents(spark, [f"{changed} {question}", f"{question} {changed} {changed.replace('40', '41')}"])
    rows = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert set(rows) == {0, 1} and all(r.exact and r.coverage == r.agreement == 1.0 for r in rows.values())


def test_decontamination_finds_new_names_that_open_sentences(spark):
    question = ("Tom has 12 apples. Tom gives 5 apples to Ann. Tom buys 7 apples at the shop. "
                "How many apples does Tom have?")
    docs = documents(spark, [question, question.replace("Tom", "Sam"), "So " + question.replace("Tom", "Sam")])
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert set(rows) == {0, 1, 2} and all(r.coverage == r.agreement == 1.0 for r in rows.values())
    assert [rows[i].exact for i in range(3)] == [True, False, False]


def test_decontamination_finds_short_items_and_arithmetic(spark):
    filler = "Nothing here is close to it, and the weather stays fine for the rest of the week."
    short, sums = "What is 12 plus 30?", "12 + 30 + 45 + 7 + 19 + 21 + 8 + 64 + 5 + 33 = 244"
    items = spark.createDataFrame([(1, short), (2, sums), (3, "12 + 30 =")], "item_id long, text string")
    texts = [filler, f"{filler} {short} {filler}", f"{filler} {sums} {filler}", short,
             "1 + 3 + 4 + 70 + 9 + 2 + 80 + 6 + 50 + 3 = 228", f"{filler} What is 4 plus 9? {filler}"]
    rows = decontamination.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in rows} == {(1, 1, True), (2, 2, True), (2, 3, True), (3, 1, True),
                                                              (5, 1, False)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 6)), 1)
    x[100:220] = x[100]  # one vector repeated many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_matches(table, every=50, k=5, pivots=8).collect()
    z = np.floor(x * 256).astype(int)
    expected = set()
    for q in range(0, 400, 50):
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-int(z[i] @ z[q]), i))[:5]
        expected |= {(q, k + 1, i, int(z[i] @ z[q])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_matches(table.limit(0), every=50).count() == 0


@needs_tokenizers
def test_pipeline_stages_keep_the_columns_of_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    coded = corpus_pipeline.encode(spark, docs, small).limit(5).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in coded)
