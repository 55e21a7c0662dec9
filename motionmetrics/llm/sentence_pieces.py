"""SentencePiece encoding and decoding of whole texts with a distinct-chunk table.

No piece of a suitable model holds a white-space marker after another
character, so merges never cross the start of a marked word.  Each task
segments every distinct marked word once with the sentencepiece library and
joins the ids back by position, which gives the ids of the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chunks import ChunkTable, id_lists
from .settings import tokenizer_file

MARK = "▁"
# Markers with the word after them; the last word also takes the markers that end the text.
MARKED_WORD = re.compile(r"[ ▁]+[^ ▁]+(?:[ ▁]+\Z)?|[ ▁]+")


class PieceCodec:
    """Ids of texts and texts of ids, equal to the library's ``encode`` and ``decode``."""

    def __init__(self, model_file: str):
        self.model = spm.SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces of this model cross white-space markers; its words can't be segmented apart")
        if self.model.encode(" a  b ", out_type=str) != self.model.encode(f"{MARK}a{MARK}{MARK}b{MARK}", out_type=str) \
                or self.model.decode(self.model.encode(" a  b ")) != " a  b ":
            raise ValueError("this model's normalizer changes white space; its words can't be segmented apart")
        self.table = ChunkTable(self._words, lambda words: self.model.encode(words, num_threads=1))
        # Text of each id; None where it depends on the neighbours (bytes) or is nothing (control ids).
        plain = [None if self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)
                 else p.replace(MARK, " ") for i, p in enumerate(pieces)]
        # A byte below 128 is a character of its own.
        for i, p in enumerate(pieces):
            if self.model.is_byte(i) and int(p[3:5], 16) < 128:
                plain[i] = chr(int(p[3:5], 16))
        self.pieces = np.array(plain, object)
        self.simple = np.array([p is not None for p in plain])

    @staticmethod
    def _words(text: str) -> list[str]:
        # The library itself puts one marker before what it is given, so each word goes in without its first one.
        return [w[1:] for w in MARKED_WORD.findall(" " + text)] if text else []

    def encode(self, texts: pa.Array) -> pa.Array:
        return id_lists(self.table, texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        out = []
        flat, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        for start, end in zip(offsets[:-1], offsets[1:]):
            own = flat[start:end]
            if self.simple[own].all():
                text = "".join(self.pieces[own])
                out.append(text[1:] if text.startswith(" ") else text)
            else:
                out.append(self.model.decode(own.tolist()))
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Ids of a text column as ``array<int>``, without begin and end ids; null and empty texts give an empty array.

    ``model_file`` must lie where every executor can read it.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _codec(model_file).encode(texts)

    return ids(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Text of an ``array<int>`` column of ids; null ids count as an empty array."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _codec(model_file).decode(lists)

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, model_file: str) -> Column:
    """Ids of a text column and the text that they decode to, in one pass: ``struct<ids: array<int>, decoded: string>``."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(model_file), []
        for start in range(0, len(texts), 500):  # so that few Python strings exist at a time
            ids = codec.encode(texts[start : start + 500])
            parts.append(pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return both(text)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document its number of ids, and SHA-256 digests of its ids and of the text they decode to.

    Needs the columns doc_id and text; others are ignored. Repeated rows are digested each by itself.
    """
    return docs.select("doc_id", round_trip(F.col("text"), model_file).alias("t")).select("doc_id", "t.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_digests_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, to compare a corpus with its tokenized copy by digests."""
    return piece_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
