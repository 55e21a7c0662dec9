"""The pipeline's decisions on built documents (all texts are made up for the tests)."""

import numpy as np
import pytest

import corpus_pipeline
from motionmetrics.llm.membership import without
from motionmetrics.session import BATCH_ROWS
from motionmetrics.sources.tables import stage_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    text = lambda n: "\n".join(" ".join(f"w{i}" for i in rng.integers(0, 900, 14)) for _ in range(n))
    original, other, single = text(9), text(9), text(1)
    changed = "\n".join([*original.split("\n")[:8], text(1)])  # a near copy with one line of its own
    words = single.split()
    docs = [(1, original), (2, changed), (3, original), (4, other), (4, other), (5, single), (6, " ".join(words[:-1] + ["new"])),  # shares 9 of 11 word 5-grams with the one before
            (7, None), (8, ""), (9, f"{text(3)}\nmail me@mail.example.com\n{other.split(chr(10))[0]}"), (None, text(2))]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root), dict(docs)


def stages(spark, folder, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage_table(stage(spark, docs, folder), name)
    return docs


def test_one_of_each_group_stays_whole(spark, folder):
    root, texts = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = [(r.doc_id, r.text) for r in stages(spark, root, docs).collect()]
    assert sorted(i or 0 for i, _ in left) == [0, 1, 4, 5, 7, 8, 9]
    kept = dict(left)
    assert {i: kept[i] for i in (None, 1, 4, 5, 7, 8)} == {i: texts[i] for i in (None, 1, 4, 5, 7, 8)}
    # The line that another document has is gone, and so is the address.
    assert kept[9] == "\n".join(texts[9].split("\n")[:3]) + "\nmail [email]"


def test_packing_takes_what_is_left_and_no_documents_give_no_sequences(spark, folder):
    root, _ = folder
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {None, 1, 4, 5, 7, 8, 9}
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    empty = stages(spark, root, docs)
    assert empty.columns == docs.columns and empty.count() == 0


def test_judging_and_redacting_hand_few_texts_at_a_time_to_python(spark, folder, monkeypatch):
    root, _ = folder
    docs, name, sizes = spark.read.parquet(f"{root}/documents.parquet"), "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    usual = spark.conf.get(name)
    monkeypatch.setattr(corpus_pipeline, "stage_table", lambda df, label: (sizes.update({label: int(spark.conf.get(name))}), stage_table(df, label))[1])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.redact_personal_data):
        stage(spark, docs, root)
    assert sizes == {"toxic": BATCH_ROWS, "redacted": BATCH_ROWS} and spark.conf.get(name) == usual


def test_rows_without_the_given_keys(spark):
    rows = spark.createDataFrame([(i,) for i in [None, *range(2000)]], "k long")
    keys = spark.range(0, 2000, 3).withColumnRenamed("id", "k")
    for words in (4, 1 << 17):  # a map of 256 bits marks nearly every row
        assert sorted(r.k or 0 for r in without(rows, "k", keys, words).collect()) == [0, *(i for i in range(2000) if i % 3)]
