"""Tokenizers, packing, licenses, personal data and toxicity against plain Python (all texts are made up for the tests)."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from motionmetrics.llm import packing
from motionmetrics.llm.boosting import BoostedTrees, precise_threshold
from motionmetrics.llm.byte_pairs import BytePairEncoder
from motionmetrics.llm.licenses import PHRASES, license_scan
from motionmetrics.llm.packing import pack_documents, packing_plan
from motionmetrics.llm.personal_data import KINDS, fit_judge, personal_data_report, redacted
from motionmetrics.llm.sentence_pieces import decode_pieces, encode_pieces
from motionmetrics.llm.settings import tokenizer_file
from motionmetrics.llm.token_counts import UnigramCounter, token_counts, zipf_scores
from motionmetrics.llm.toxicity import Rows, fit_linear, judge_toxicity
from motionmetrics.session import BATCH_ROWS
from motionmetrics.sources.tables import stage_table

from .test_personal_spans import expected_spans

TEXTS = [None, "", " ", "  two  gaps ", "▁mark▁", "a\n\n b\tc", "\x00 nul", "日本語 と emoji 🙂‍🔥", "<s> <0x41> <|endoftext|> x",
         "MIT License, mit license.\nThe General\nPublic License v3", "Licensed under the Apache License, Version 2.0.",
         "call +1 (337) 555-7349 or me@mail.example.com, 10.0.0.300, 10.0.0.3, 4111 1111 1111 1111", "long" * 20_000,
         "the same words", "the same words"]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with names that the operators use inside must do no harm.
    rows = [(i if i != 4 else None, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, length long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_pieces_equal_the_library(docs):
    file = tokenizer_file("piece_bpe_32k.model")
    model = spm.SentencePieceProcessor(model_file=file)
    found = docs.select("text", encode_pieces(F.col("text"), file).alias("ids")).select("*", decode_pieces(F.col("ids"), file).alias("back"))
    for text, ids, back in found.collect():
        assert ids == model.encode(text or "") and back == model.decode(ids)


def test_unigram_counts_equal_the_library():
    scores = zipf_scores(["▁", "a", "b", "▁a", "ab", "▁ab", "ba", "bab", "▁abba", "c", "abc"])
    counter, model = UnigramCounter(scores), Tokenizer(models.Unigram([("?", 0.0), *scores.items()], 0, False))
    words = ["▁" + "".join("abc"[(n // 3**i) % 3] for i in range(7)) for n in range(0, 2187, 5)]
    counter.add(words)
    assert [counter.counts[w] for w in words] == [len(model.encode(w).ids) for w in words]


def test_unknown_characters_count_their_bytes(docs, none):
    counts = {r.doc_id: r.n_tokens for r in token_counts(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert counts[0] == counts[1] == 0 and counts[7] > 5 and counts[13] == counts[14]
    assert token_counts(none, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_packing_places_every_id_once(docs, none):
    file = tokenizer_file("byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    rows = pack_documents(docs, file).collect()
    for i, text in enumerate(TEXTS):
        if i == 4:
            continue
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        assert sum(n for _, n, _, _ in own) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc and total == len(ids) for s, n, crc, total in own)
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert pack_documents(none, file).count() == 0


def test_packing_hands_few_texts_at_a_time_to_python(spark, docs, monkeypatch):
    name, sizes = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    usual = spark.conf.get(name)
    monkeypatch.setattr(packing, "stage_table", lambda df, label: (sizes.append(int(spark.conf.get(name))), stage_table(df, label))[1])
    pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    assert sizes == [BATCH_ROWS] and spark.conf.get(name) == usual


def test_latin_texts_do_not_load_the_whole_tokenizer():
    encoder = BytePairEncoder(file := tokenizer_file("byte_bpe_50k.json"))
    model = Tokenizer.from_file(file)
    for text, loaded in (("Grüße, it's 12 o'clock", False), ("日本 and more", True)):
        assert encoder.encode(text).tolist() == model.encode(text, add_special_tokens=False).ids
        assert ("tokenizer" in vars(encoder)) == loaded


def test_a_plan_uses_the_histogram_with_little_padding():
    rng = np.random.default_rng(5)
    histogram = np.bincount(rng.integers(1, 1025, 20_000), minlength=1025)
    plan = packing_plan(histogram)
    used = np.zeros(1025, int)
    for parts, n in plan:
        assert sum(parts) <= 1024
        for p in parts:
            used[p] += n
    assert (used == histogram).all()
    # No plan can do with fewer sequences than full ones, or than pieces longer than half of one.
    fewest = max((histogram * np.arange(1025)).sum() / 1024, histogram[513:].sum())
    assert sum(n for _, n in plan) <= 1.02 * fewest


def test_licenses(docs, none):
    found = {r.doc_id: r for r in license_scan(docs).collect()}
    for i, text in enumerate(TEXTS):
        if i == 4:
            continue
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        places = [k for phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
    assert (found[9].base_labels, found[9].labels) == ("gpl,mit", "gpl,mit")
    assert (found[10].labels, found[10].score) == ("apache", 1.0) and found[13].score == 0
    assert license_scan(none).count() == 0


def test_personal_data(docs, none):
    found = {r.doc_id: r for r in personal_data_report(docs).collect()}
    strict = [f"{k}:{start}:{end}" for k, start, end in expected_spans(TEXTS[11])]
    assert set(strict) <= set(found[11].spans.split(","))
    assert [found[11][f"n_{k}"] for k in KINDS] == [1, 1, 1, 1] and found[0].spans == found[12].spans == ""
    clean = docs.where("doc_id = 11").select(redacted(F.col("text"), *fit_judge(docs))).first()[0]
    assert clean.startswith("call [phone] or [email], ") and clean.endswith("[ip], [card]")
    assert personal_data_report(none).count() == 0


def test_personal_data_in_loose_forms(spark):
    # Made-up people and numbers; the first texts hold strict forms, as most documents with personal data do.
    usual = [f"call +1 (202) 555-01{i:02} or write to p{i}@mail.example.com about 192.0.2.{i} and 4111 1111 1111 1111" for i in range(60)]
    loose = {"call 337-555-7349 now": "call [phone] now", "jane (at) host (dot) org. Then we left": "[email]. Then we left",
             "paid with 4012.8888.8888.1881 today": "paid with [card] today",
             "so +1 (578) 555-6437 4111111111111111 it is": "so [phone] [card] it is",
             "on 2024-03-15 10:30, 12 apples @ 3.50": "on 2024-03-15 10:30, 12 apples @ 3.50", "4012.8888.8888.1882": "4012.8888.8888.1882"}
    for texts in ([*usual, *loose], list(loose)):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        clean = {r.text: r.clean for r in docs.select("text", redacted(F.col("text"), *fit_judge(docs)).alias("clean")).collect()}
        assert {t: clean[t] for t in loose} == loose


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    p = BoostedTrees().fit(x[:3000], y[:3000]).predict(x[3000:])
    assert ((p > 0.5) == y[3000:]).mean() > 0.95
    cut = precise_threshold(p, y[3000:], 0.99)
    assert y[3000:][p >= cut].mean() >= 0.99
    assert precise_threshold(np.zeros(0), np.zeros(0), 0.9) > 1


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        own = list(rng.choice(words, 60))
        if i % 4 == 0:
            own[:: 12] = rng.choice(["grumblefoo", "grumblebar", "snarkle"], 5)
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.toxic for r in judge_toxicity(docs, labels).collect()}
    assert np.mean([found[i] == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert not found[1000] and not found[1001]
    assert not any(r.toxic for r in judge_toxicity(docs, labels.limit(0)).collect())


def test_rare_toxic_words_are_learned_from_many_documents(spark):
    rng = np.random.default_rng(3)
    plain = rng.integers(0, 300, (10_200, 12))
    # Each of 200 made-up insults is in six labelled documents and a new one.
    insult = lambda i: f" {i % 200:03}snarkle" if i < 1200 or i >= 10_000 else ""
    rows = [(i, " ".join(f"w{k}" for k in words) + insult(i)) for i, words in enumerate(plain.tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i < 1200)) for i in range(10_000)], "doc_id long, quality int, toxic int")
    assert judge_toxicity(docs, labels).where("doc_id >= 10000 and toxic").count() >= 190


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("a") == os.path.join(os.environ["TOKENIZER_DIR"], "a") and tokenizer_file("a", "/b") == "/b/a"


def test_fitting_takes_little_more_memory_than_its_rows():
    rng = np.random.default_rng(1)
    features = [np.unique((rng.random(500) ** 4 * 20_000).astype(np.int32)) for _ in range(4000)]
    rows = Rows.of([(numbers, rng.random(len(numbers)).astype(np.float32)) for numbers in features])
    labels = (rng.random(4000) < 0.4).astype(float)
    tracemalloc.start()
    try:
        fit_linear(rows, np.zeros((4000, 0)), labels, np.ones(4000, bool))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 2.5 * (rows.numbers.nbytes + rows.values.nbytes)
