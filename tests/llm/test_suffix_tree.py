"""Text scores against plain Python, and the suffix tree as a model of text (all texts are made up for the tests)."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motionmetrics.llm.suffix_tree import BYTE, DEPTH, SYMBOL, candidates, corpus_counts, score_texts, suffix_tree
from motionmetrics.llm.text_stream import END, streams, words

SEPARATORS = "[^\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    parts = ["thon", "er", "in", "ti", "and", "ble", "sh", "ou"]
    word = lambda: "".join(rng.choice(parts, rng.integers(1, 4)))
    usual = [" ".join(word() for _ in range(rng.integers(5, 80))) + "." for _ in range(400)]
    return usual + [None, "", " \t\r\n\x0b", "ÄÖ Ünique word\x1f\x00 日本語", "Shouted WORDS here", usual[0], "x" * 9000, "again " * 3000]


@pytest.fixture(scope="module")
def found(spark, texts):
    rows = [(i, t, -1.0) for i, t in enumerate(texts)] + [(None, "no number", 0.0), (0, texts[0], -1.0)]
    return score_texts(spark.createDataFrame(rows, "doc_id long, text string, score double")).collect()


def test_counts_and_baseline_equal_plain_python(texts, found):
    rows = [*enumerate(texts), (None, "no number"), (0, texts[0])]
    tokens = lambda text: [*re.findall(SEPARATORS, lower(text)), None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in rows if not out(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = [(str(i), out(i), len(own := tokens(text)), sum(counts[t] > 0 for t in own), n,
                 sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)) for i, text in rows]
    got = [(str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found]
    for a, b in zip(sorted(expected), sorted(got), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], rel=1e-9)


def test_held_out_texts_are_likelier_than_shuffled_ones(spark, texts):
    rng = np.random.default_rng(1)
    mixed = ["".join(rng.permutation(list(t))) for t in texts[:400]]
    rows = [(i, t) for i, t in enumerate(texts[:400])]
    asked = next(i for i in range(10_000, 20_000) if zlib.crc32(str(i).encode()) % 5 == 1)
    ids = [i for i in range(asked, 40_000) if zlib.crc32(str(i).encode()) % 5 == 1][:800]
    fresh = [" ".join(t.split()[::-1]) for t in texts[:400]]  # the words in another order
    rows += list(zip(ids, fresh + mixed))
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    better = [score[a] > score[b] for a, b, t in zip(ids[:400], ids[400:], fresh) if len(t) > 30]
    assert len(better) > 300 and np.mean(better) > 0.99
    # Less than 2 bits a character: the words consist of eight parts.
    assert -sum(score[i] for i in ids[:400]) / sum(len(t) + 1 for t in fresh) < 2 * math.log10(2)


def test_each_state_is_a_distribution(spark, texts):
    counts = corpus_counts(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    bytes_seen = np.zeros(256, np.int64)
    for r in counts.where(F.col("kind") == BYTE).collect():
        bytes_seen[r.key] = r.n
    assert bytes_seen.sum() == sum(len((t or "").encode()) + 1 for t in texts)
    tree = suffix_tree(candidates(counts, 20), bytes_seen)
    assert len(tree.log10) > 20 and (10.0 ** tree.log10).sum(1) == pytest.approx(1, abs=1e-5)
    assert np.bincount(SYMBOL, 10.0 ** tree.byte_log10)[:60] == pytest.approx(1, abs=1e-5)
    # The walk finds the longest context that is there, and none reaches back beyond a text's beginning.
    data = np.frombuffer(bytes([END] * DEPTH) + b"thonthon" + bytes([END]) + b"thon", np.uint8)
    states = tree.states(SYMBOL[data])
    assert states[0] == states[9] and (states[:4] == states[9:]).all()


def test_no_texts_to_learn_from(spark):
    one = [next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)]
    table = spark.createDataFrame([(i, "all new") for i in one], "doc_id long, text string")
    row = score_texts(table).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert score_texts(table.limit(0)).count() == 0


def test_streams_hold_every_byte_once(texts):
    for size in (50, 1000, 1 << 20):
        together = {}
        for data, starts, rows in streams(pa.array(texts), DEPTH, size):
            assert len(starts) == len(rows)
            for row, part in zip(rows, np.split(data[DEPTH:], starts[1:])):
                together[row] = together.get(row, b"") + part.tobytes()
        assert together == {i: lower(t).encode() + bytes([END]) for i, t in enumerate(texts)}


def test_words_have_the_same_hash_wherever_they_stand():
    data = np.frombuffer(b"one two\tone \xffone", np.uint8)
    starts, hashes = words(data)
    assert starts.tolist() == [0, 4, 8, 13] and len(set(hashes.tolist())) == 2 and hashes[0] == hashes[2] == hashes[3]
    assert SYMBOL.max() < 60 and (SYMBOL == 0).sum() == 1
