"""Strict spans of personal data against an independent reading of the formats (all data is made up for the tests)."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionmetrics.llm.boosting import BoostedTrees, precise_threshold
from motionmetrics.llm.personal_data import counted_examples, examples, judged_spans, strict_spans


def expected_spans(text):
    """Every format tried from each place in turn; written from the formats, not from the operator's patterns."""
    def card(digits):
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(c) for c in reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0

    formats = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
               ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
               ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: card(re.sub("[^0-9]", "", m))),
               ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    out = []
    for kind, pattern, valid in formats:
        place, pattern = 0, re.compile(pattern)
        while place < len(text):
            if m := pattern.match(text, place):
                out += [(kind, m.start(), m.end())] if valid(m[0]) else []
            place = m.end() if m else place + 1
    return out


def test_strict_spans_of_random_texts():
    rng = np.random.default_rng(4)
    pieces = ["a", "b.c", "@", ".", "_", "-", "1", "25", "300", " ", "+", "4111111111111111", "é", "x@y.de", "(", "1.2.3.4", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 14)))
        assert strict_spans(text) == expected_spans(text), text


@pytest.mark.parametrize("text", [
    "me@mail.example.com " + "x" * 1_000_000, "me@mail.example.com " + "7" * 1_000_000, "a@b.cd " * 60_000, "@" * 300_000, "1.2." * 200_000])
def test_long_texts_take_seconds(text):
    class Yes:
        def predict(self, x):
            return np.ones(len(x))

    began = time.time()
    judged_spans(text, Yes(), {k: 0.5 for k in ("email", "ip", "card", "phone")})
    assert time.time() - began < 20


def test_every_document_teaches(spark):
    # Made-up addresses: each document holds one of its own length, so each adds examples that no other has.
    docs = spark.createDataFrame([(i, f"{'a' * (i % 50 + 1)}@{'b' * (i // 50 % 50 + 1)}.example") for i in range(5000)], "doc_id long, text string")
    found = counted_examples(docs)
    expected = sum(len(examples(r.text)) for r in docs.collect())
    assert expected > 20_000 and found.agg(F.sum("times")).first()[0] == expected
    assert found.count() < expected


def test_examples_count_as_often_as_they_occur():
    rng = np.random.default_rng(5)
    x, times = rng.integers(0, 4, (60, 3)).astype(float), rng.integers(1, 5, 60)
    y = (x[:, 0] > x[:, 1]).astype(float)
    cut = precise_threshold(x[:, 2], y, 0.5, times)
    assert cut == precise_threshold(np.repeat(x[:, 2], times), np.repeat(y, times), 0.5)
    x = np.vstack([np.indices((4, 4, 4)).reshape(3, -1).T, x])
    y, times = np.append(np.zeros(64), y), np.append(np.ones(64, int), times)
    few, many = BoostedTrees().fit(x, y, times), BoostedTrees().fit(np.repeat(x, times, 0), np.repeat(y, times))
    np.testing.assert_allclose(few.predict(x), many.predict(x), atol=1e-6)
