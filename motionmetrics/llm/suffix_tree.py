"""Scoring texts with a probabilistic suffix tree over their characters.

The tree's states are contexts of different lengths: a longer one is kept only
where it predicts the next symbol clearly better than its own ending does.
What stands before a symbol picks the longest context in the tree, and that
state's smoothed distribution gives the symbol's probability.

Bytes are grouped into 60 symbols, so that a state has a small table; a byte's
share of its symbol completes its probability.  Word counts over the same texts
give a plain baseline to compare scores with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, stage_table
from .text_stream import END, streams, words

# Symbols in the longest context.
DEPTH = 5
BITS = 6
SYMBOLS = 1 << BITS
# Contexts that stand before a smaller share of all symbols are no candidates, so there are at most 1 / MIN_SHARE of a length.
MIN_SHARE = 5e-6
# Words with this share of all tokens are looked up in each task, at most 1 / COMMON of them; the rest are joined.
COMMON = 2e-7
# Numbers that a counting task gathers before it passes their counts on.
GATHERED = 4 << 20

WORD, BYTE, GRAM = 0, 1, 2
END_WORD = 0  # hash of the empty word, which stands for a text's end


def _symbols() -> np.ndarray:
    """Letters and frequent punctuation by themselves; digits, other ASCII, and bytes of other characters in groups."""
    symbol = np.full(256, 35, np.uint8)
    for start, characters in ((1, b"abcdefghijklmnopqrstuvwxyz .,'-"), (34, b'"')):
        symbol[np.frombuffer(characters, np.uint8)] = start + np.arange(len(characters))
    symbol[0x09:0x0E] = 32
    symbol[ord("0") : ord("9") + 1] = 33
    symbol[0x80:0xC0] = 36 + np.arange(64) // 4
    symbol[0xC0:] = 52 + np.arange(64) // 8
    symbol[END] = 0
    return symbol


SYMBOL = _symbols()


def held_out(doc_id: Column) -> Column:
    """Whether a text is kept from training: a fifth of them by their id; texts without one are trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def grams(symbols: np.ndarray) -> np.ndarray:
    """For each symbol after the first DEPTH, it and its context in one number, the oldest in the highest bits."""
    n = len(symbols) - DEPTH
    code = symbols[:n].astype(np.int64)
    for k in range(1, DEPTH + 1):
        code <<= BITS
        code |= symbols[k : k + n]
    return code


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word's hash, each byte and each symbol with its context occurs in the only column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {WORD: [], GRAM: []}
        single = np.zeros(256, np.int64)

        def counts(kind: int) -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held[kind]), return_counts=True)
            held[kind].clear()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for data, _, _ in streams(batch.column(0), DEPTH):
                own = data[DEPTH:]
                seen = np.bincount(own, minlength=256)
                single += seen
                held[WORD] += [words(own)[1], np.full(seen[END], END_WORD, np.int64)]
                held[GRAM].append(grams(SYMBOL[data]))
                for kind in held:
                    if sum(map(len, held[kind])) >= GATHERED:
                        yield counts(kind)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(256, BYTE, np.int8)), pa.array(np.arange(256)), pa.array(single)], ["kind", "key", "n"])
        for kind in held:
            if held[kind]:
                yield counts(kind)

    return texts.mapInArrow(count, "kind byte, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0")


@dataclass
class SuffixTree:
    """States numbered from 0, the empty context.

    ``following[state, s]`` is the state whose context has one more symbol s in
    front. Where there is none, the walk ends: it goes to a second number of
    the same state (its own plus the number of states), which leads to itself.
    """

    following: np.ndarray
    log10: np.ndarray  # of each symbol in each state
    byte_log10: np.ndarray  # of each byte, given its symbol

    def states(self, symbols: np.ndarray) -> np.ndarray:
        """The state before each symbol after the first DEPTH."""
        n = len(symbols) - DEPTH
        flat = self.following.ravel()
        state = flat.take(symbols[DEPTH - 1 : DEPTH - 1 + n])
        for k in range(2, DEPTH + 1):
            state <<= BITS
            state += symbols[DEPTH - k : DEPTH - k + n]
            state = flat.take(state)
        return np.where(state >= len(self.log10), state - len(self.log10), state)

    def scores(self, data: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after the first DEPTH."""
        symbols = SYMBOL[data]
        place = (self.states(symbols) << BITS) + symbols[DEPTH:]
        return self.log10.ravel().take(place) + self.byte_log10[data[DEPTH:]]


def candidates(counts: DataFrame, least: float) -> pa.Table:
    """(length, context, symbol, n) for every context that stands before at least ``least`` symbols.

    Counts for shorter contexts are sums of those for the next longer ones.
    """
    pairs = counts.where(F.col("kind") == GRAM).select(F.lit(DEPTH).alias("length"), F.col("key").alias("gram"), "n")
    levels = pairs
    for k in reversed(range(DEPTH)):
        pairs = stage_table(pairs.groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * (k + 1)) - 1)).alias("gram")).agg(
            F.sum("n").alias("n")).select(F.lit(k).alias("length"), "gram", "n"), "contexts")
        levels = levels.union(pairs)
    levels = levels.withColumn("context", F.shiftright("gram", BITS))
    # At most 1 / MIN_SHARE contexts of each length.
    frequent = levels.groupBy("length", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= least).select("length", "context")
    return levels.join(F.broadcast(frequent), ["length", "context"]).select(
        "length", "context", F.col("gram").bitwiseAND(F.lit(SYMBOLS - 1)).alias("symbol"), "n").toArrow()


def suffix_tree(found: pa.Table, bytes_seen: np.ndarray) -> SuffixTree:
    """Keep the contexts that pay for themselves, and smooth each state's distribution with that of its ending.

    A context's gain is how much better it explains the symbols after it than
    its ending does, in nats. It must exceed half the logarithm of all symbols
    for each different symbol that follows it, the usual price of a parameter.
    """
    length, context, symbol, n = (found[c].to_numpy() for c in ("length", "context", "symbol", "n"))
    total = bytes_seen.sum()
    levels = []  # contexts, rows of counts
    for k in range(DEPTH + 1):
        own = length == k
        contexts, row = np.unique(context[own], return_inverse=True)
        table = np.zeros((len(contexts), SYMBOLS))
        table[row, symbol[own]] = n[own]
        newer = contexts[:, None] >> BITS * np.arange(max(k - 1, 0)) & (SYMBOLS - 1)
        whole = (newer > 0).all(1)  # nothing before a text's beginning counts
        levels.append((contexts[whole], table[whole]))

    chances, useful, endings = [], [], []
    for k, (contexts, table) in enumerate(levels):
        if not k:
            chances.append((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * SYMBOLS) if len(table) else np.full((1, SYMBOLS), 1 / SYMBOLS))
            useful.append(np.ones(1, bool))
            endings.append(np.zeros(1, int))
            continue
        ending = np.searchsorted(levels[k - 1][0], contexts & ((1 << BITS * (k - 1)) - 1))
        before = chances[k - 1][ending]
        kinds, size = (table > 0).sum(1, keepdims=True), table.sum(1, keepdims=True)
        gain = (table * np.log(np.where(table > 0, table / size / before, 1))).sum(1)
        pays = gain > 0.5 * np.log(max(total, 1)) * kinds[:, 0]
        chances.append(np.where(pays[:, None], (table + kinds * before) / (size + kinds), before))
        useful.append(pays)
        endings.append(ending)
    for k in range(DEPTH, 1, -1):  # what leads to a useful context stays
        np.logical_or.at(useful[k - 1], endings[k][useful[k]], True)

    number, first = [], 0
    for keep in useful:
        number.append(np.where(keep, first + np.cumsum(keep) - 1, -1))
        first += int(keep.sum())
    own = np.arange(2 * first) % first + first
    following = np.repeat(own[:, None], SYMBOLS, axis=1)
    for k in range(1, DEPTH + 1):
        keep = useful[k]
        following[number[k - 1][endings[k][keep]], levels[k][0][keep] >> BITS * (k - 1)] = number[k][keep]
    by_symbol = np.bincount(SYMBOL, bytes_seen + 0.5, SYMBOLS)
    return SuffixTree(following.astype(np.int32), np.log10(np.concatenate([c[keep] for c, keep in zip(chances, useful)])).astype(np.float32),
                      np.log10((bytes_seen + 0.5) / by_symbol[SYMBOL]).astype(np.float32))


@dataclass
class CommonWords:
    """Hashes of frequent words, rising, and each one's log10 probability."""

    hashes: np.ndarray
    log10: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are among them, and the log10 probability of those."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(0)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[place] == hashes
        return known, self.log10[place[known]]


def _rare_words(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> pa.Array:
    """Per text a list of its words' hashes, each with how often it occurs."""
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)])
    ends = np.searchsorted(rows[first], np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(hashes[first]), pa.array(np.diff(np.append(first, len(rows))))], ["key", "times"]))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the texts that aren't held out, and score all.

    ``docs`` has the columns doc_id and text; others are ignored. A null text
    counts as empty. Repeated rows are learned from and scored each by itself;
    no rows give no scores, and without any text to learn from all symbols are
    as likely. Words are runs without white space, with A-Z in lower case; a
    text's end counts as one more. Returns doc_id, held_out, n_tokens, n_known
    (tokens that the training texts have), train_tokens, base_score (log10
    probability by smoothed word counts) and score (the same by the tree).
    """
    spark = docs.sparkSession
    counts = stage_table(corpus_counts(docs.where(~held_out(F.col("doc_id"))).select("text")), "counts")
    single = np.zeros(256, np.int64)
    for key, n in counts.where(F.col("kind") == BYTE).select("key", "n").collect():
        single[key] = n
    tree = suffix_tree(candidates(counts, max(MIN_SHARE * float(single.sum()), 1)), single)

    vocabulary = counts.where(F.col("kind") == WORD)
    distinct, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    log10 = lambda n: F.log10((n + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    common = vocabulary.where(F.col("n") >= max(COMMON * tokens, 1)).select("key", log10(F.col("n")).alias("log10")).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((tree, CommonWords(common["key"].to_numpy(), common["log10"].to_numpy())))

    @F.arrow_udf("struct<tokens: long, known: long, base: double, score: double, rare: array<struct<key: long, times: long>>>")
    def scored(texts: pa.Array) -> pa.Array:
        tree, common = shared.value
        n = len(texts)
        tokens, known, base, score = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
        rare_rows, rare = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        end_known, end_log10 = common.find(np.array([END_WORD]))
        for data, starts, rows in streams(texts, DEPTH):
            score[rows] += np.add.reduceat(tree.scores(data), starts, dtype=np.float64)
            own = data[DEPTH:]
            places, hashes = words(own)
            row = rows[np.searchsorted(starts, places, "right") - 1]
            found, log10 = common.find(hashes)
            tokens += np.bincount(row, minlength=n)
            known += np.bincount(row[found], minlength=n)
            base += np.bincount(row[found], log10, n)
            rare_rows.append(row[~found])
            rare.append(hashes[~found])
        tokens += 1
        if end_known[0]:
            known += 1
            base += end_log10[0]
        else:
            rare_rows.append(np.arange(n))
            rare.append(np.full(n, END_WORD))
        return pa.StructArray.from_arrays(
            [pa.array(tokens), pa.array(known), pa.array(base), pa.array(score), _rare_words(np.concatenate(rare_rows), np.concatenate(rare), n)],
            ["tokens", "known", "base", "score", "rare"])

    texts = stage_table(docs.select("doc_id", scored("text").alias("s")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"), "scores")
    rare = texts.select("row", F.inline("rare")).join(vocabulary.select("key", "n"), "key", "left")
    rest = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * log10(F.coalesce("n", F.lit(0)))).alias("rest"))
    return texts.join(rest, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is as text, to find garbled and machine-made ones."""
    return score_texts(read_table(spark, data_dir, "documents"))
