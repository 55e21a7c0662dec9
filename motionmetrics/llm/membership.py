"""Thinning out a large table before a join, by a bitmap of fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the map, in words of 64. With many more keys than bits nearly all rows pass, which costs time only.
WORDS = 1 << 17


def probably_in(rows: DataFrame, key: str, keys: DataFrame, words: int = WORDS) -> DataFrame:
    """The rows whose ``key`` is among ``keys`` (a column of the same name), with a few others.

    Joining whole texts with a list of ids would shuffle every text. The
    bitmap of hashed keys has at most ``words`` rows, so it can be broadcast
    whatever the input, and only the rows that pass go on to the exact join.
    """
    return rows.join(*_marks(key, keys, words), "left_semi")


def without(rows: DataFrame, key: str, keys: DataFrame, words: int = WORDS) -> DataFrame:
    """The rows whose ``key`` is null or not among ``keys`` (a column of the same name).

    Only rows that the bitmap marks go through the exact join, so the others are never shuffled.
    """
    likely = probably_in(rows, key, keys, words).join(keys.select(key), key, "left_anti").select(rows.columns)
    return rows.join(*_marks(key, keys, words), "left_anti").union(likely)


def _marks(key: str, keys: DataFrame, words: int) -> tuple[DataFrame, Column]:
    """The bitmap of ``keys`` to broadcast, and whether it has the bit of a row's key."""
    place = F.pmod(F.xxhash64(key), F.lit(64 * words))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    bitmap = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return F.broadcast(bitmap), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
