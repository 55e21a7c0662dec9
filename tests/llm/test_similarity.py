"""Near duplicates, repeated lines and vector searches against brute force (all rows are made up for the tests)."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionmetrics.llm.components import connected_components
from motionmetrics.llm.exact_search import exact_top_k
from motionmetrics.llm.learned_partitions import nearest_neighbours
from motionmetrics.llm.line_dedup import drop_repeated_lines, keyed_lines
from motionmetrics.llm.near_duplicates import choose_bands, near_duplicate_classes, word_ngrams


def altered(words, rng, changes):
    out = list(words)
    for i in rng.choice(len(out), changes, replace=False):
        out[i] = f"new{rng.integers(1000)}"
    return out


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    originals = [[f"w{i}" for i in rng.integers(0, 500, 120)] for _ in range(12)]
    copies = [altered(originals[i % 4], rng, i % 5) for i in range(70)]
    return [None, "", "one", "one", *[" ".join(w) for w in originals + copies]]


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = choose_bands(threshold, 0.99)
        assert 1 - (1 - threshold**rows) ** bands >= 0.99


def test_classes_and_links_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, variant string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()}
    sets = [set(word_ngrams(t or "", 5).tolist()) for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(root))]
    assert found == {i: (root[i], len(links[i])) for i in range(len(texts))}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("least", [1, 5])
def test_repeated_lines_go_and_first_ones_stay(spark, least):
    rng = np.random.default_rng(4)
    lines = [[f"w{i}" for i in rng.integers(0, 200, rng.integers(3, 45))] for _ in range(60)]
    rows = []
    for i in range(40):
        own = [altered(lines[k], rng, int(rng.integers(0, 2))) for k in rng.integers(0, 60, 6)]
        rows.append((i, "\n".join(map(" ".join, own))))
    rows += [(90, None), (91, ""), (None, "only here with no number at all")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_removed int")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_words=least).collect()}
    seen: list[set] = []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            own = set(re.findall("[a-z0-9]+", line))
            if len(own) < least or not any(len(own & s) >= 0.9 * len(own | s) for s in seen):
                kept.append(line)
            if len(own) >= least:
                seen.append(own)
        assert found[i] == (None if text is None else "\n".join(kept))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_other_columns_stay_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "a b\na b", 7, 8, 9, "x")], "doc_id long, text string, gone int, row int, text_hash int, n_removed string")
    assert tuple(drop_repeated_lines(docs).first()) == (1, "a b", 7, 8, 9, 1)


def test_copies_go_whole_but_not_texts_that_repeat_themselves(spark):
    rows = [(1, "one two\nthree four"), (2, "three four\none two\nnew"), (3, "\n".join(["over and over"] * 30)), (4, None), (5, "")]
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_left=0.2)
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 3: "over and over", 4: None, 5: ""}


def test_short_lines_that_repeat_go(spark):
    rows = [(1, "All rights reserved.\n\n---\nNext"), (2, "\nall rights reserved\n---\n一行没有空格的文字"), (3, "All rights\n一行没有空格的文字\nnext")]
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\n---\n一行没有空格的文字", 1), 3: ("All rights", 2)}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    points = np.round(rng.normal(size=(900, 12)), 2)
    points[200:420] = points[7]  # a vector that many rows share
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 12), (2030, [float("inf")] * 12)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_brute_force(vectors):
    points, table = vectors
    found = {(r.query_id, r["rank"]): r.vec_id for r in exact_top_k(table, F.col("vec_id") % 10 == 0, k=7, cells=8).collect()}
    expected = {}
    for q in range(0, len(points), 10):
        products = [float(points[q] @ p) for p in points]
        best = sorted((i for i in range(len(points)) if i != q), key=lambda i: (-round(products[i], 9), i))[:7]
        expected |= {(q, n): i for n, i in enumerate(best, 1)}
    assert found == expected
    assert exact_top_k(table.limit(0), F.col("vec_id") >= 0).count() == 0


def test_neighbours_reach_the_recall(vectors):
    points, table = vectors
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 9 == 0).collect():
        assert r.score == pytest.approx(np.linalg.norm(points[r.query_id] - points[r.vec_id]))
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, near in found.items():
        distance = np.linalg.norm(points - points[q], axis=1)
        hits += len(near & set([i for i in np.argsort(distance, kind="stable") if i != q][:10]))
    assert len(found) == 100 and hits / 1000 >= 0.9
    assert nearest_neighbours(table.limit(0), F.col("vec_id") >= 0).count() == 0


def test_near_copies_match_a_line_that_is_not_the_earliest(spark):
    original = [f"w{i}" for i in range(40)]
    copy = lambda k: [f"a{k}", *original[1:39], f"b{k}"]  # shares 38 of 42 words with the original
    apart = lambda k: [*original[: 3 + 2 * k], f"a{k}", f"b{k}", *original[5 + 2 * k :]]  # 36 of 44 with each other
    assert len(set(copy(1)) & set(original)) == 38 and len(set(apart(1)) & set(apart(2))) == 36
    rows = [apart(k) for k in range(5)] + [original] + [apart(k) for k in range(5, 17)] + [copy(k) for k in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    left = [r.doc_id for r in drop_repeated_lines(docs).where("text != ''").collect()]
    assert sorted(left) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("threshold", [0.7, 0.9])
def test_similar_lines_share_a_key(spark, threshold):
    rng = np.random.default_rng(5)
    sets = []
    for size in [*range(1, 60), 150, 400]:
        words = [f"w{i}" for i in rng.choice(100_000, size, replace=False)]
        sets += [words, words[1:], words[: int(np.ceil(threshold * size))], [*words[1:], "new"], [*words[2:], "new", "newer"]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(sets)], "doc_id long, text string")
    keys = {i: set() for i in range(len(sets))}
    for r in keyed_lines(docs, threshold, 1).where("key is not null").collect():
        keys[r.doc_id].add(r.key)
    sets, chance = [set(words) for words in sets], 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a != b and len(a & b) >= threshold * len(a | b) - 1e-9:
                assert keys[i] & keys[j], (i, j)
            chance += bool(keys[i] & keys[j]) and i // 5 != j // 5
    if threshold == 0.9:  # with more differences allowed, the groups of short lines are nearly empty
        assert chance < 0.01 * len(sets) ** 2 / 2
