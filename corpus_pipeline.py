"""From raw documents to packed training sequences, one stored step at a time.

Each stage takes the documents that the one before it left and returns a table
with the same columns, apart from the last, which returns the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmetrics.llm.line_dedup import drop_repeated_lines
from motionmetrics.llm.membership import without
from motionmetrics.llm.near_duplicates import near_duplicate_classes
from motionmetrics.llm.packing import pack_documents
from motionmetrics.llm.personal_data import fit_judge, redacted
from motionmetrics.llm.toxicity import judge_toxicity
from motionmetrics.session import small_batches
from motionmetrics.sources.tables import read_table, stage_table


# A document of which repeated lines leave less than this share is a copy itself: what is left of it would no longer
# resemble the document it repeats.
LEAST_LEFT = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity chain rejects."""
    verdicts = judge_toxicity(docs, read_table(spark, data_dir, "labels")).where("toxic").select("doc_id")
    with small_batches(spark):
        verdicts = stage_table(verdicts, "toxic")
    return without(docs, "doc_id", verdicts)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out lines that an earlier line says already, and documents that hold hardly anything else."""
    return drop_repeated_lines(docs, least_left=LEAST_LEFT).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that nearly repeat one with a smaller id, and all but one of equal rows.

    Rows without an id can't be told apart from one another, so they stay.
    """
    classes = stage_table(near_duplicate_classes(docs), "classes")
    rest = without(docs, "doc_id", classes.where("class_id < doc_id").select("doc_id"))
    repeated = stage_table(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return rest
    return without(rest, "doc_id", repeated).union(rest.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    with small_batches(spark):
        return stage_table(docs.withColumn("text", redacted(F.col("text"), *fit_judge(docs))), "redacted")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the remaining text out in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each stored before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name)
    return docs
