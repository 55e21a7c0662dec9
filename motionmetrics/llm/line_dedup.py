"""Removing lines that repeat an earlier line, by an exact set-similarity join in Spark's own functions.

A line is the set of its words.  Two lines whose Jaccard similarity reaches
the threshold differ in few words.  When the words are dealt into more groups
than that by their hashes, the lines have all words of one group in common.
So each line gets a key for every group, and only lines that share a key are
compared, on the whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, stage_table
from .membership import probably_in

THRESHOLD = 0.9
# Lines with fewer distinct words (blank ones, rules of dashes) are never removed.
MIN_WORDS = 1
# Early lines under each key with which all others under it are compared first.
LEADS = 4
# A line with this share of all lines is looked up by a broadcast, as its copies would all meet in one task. There are at most 1 / COMMON of them.
COMMON = 1e-4
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_set(line: Column) -> Column:
    """The hashes of a line's distinct words in lower case, in ascending order."""
    hashes = F.transform(F.split(F.lower(line), NOT_WORDS), lambda w: F.xxhash64(w))
    return F.sort_array(F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit(""))))


def split_lines(docs: DataFrame) -> DataFrame:
    """Every line with its document's id, a hash of the document's text, and its number."""
    # The text is hashed before it is split, so once and not for every line.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def can_differ(n: Column, threshold: float) -> Column:
    """Whether a set of n words can reach the threshold with a set other than itself; one with a word more comes closest."""
    return n >= F.lit(threshold) * (n + 1) - F.lit(1e-9)


def levels(n: Column, threshold: float) -> Column:
    """The levels at which a set of n words meets every similar set of another size or of its own.

    At level k the words are dealt into about 2 ** (k / 2) groups. Two sets
    meet at the first level with more groups than words in which they may
    differ. That depends on both sizes, so a set can need more than one level.
    """
    def level(other: Column) -> Column:
        may_differ = F.floor(F.lit((1 - threshold) / (1 + threshold)) * (n + other) + F.lit(1e-9))
        return F.ceil(2 * F.log2(may_differ + 0.5)).cast("int")

    smallest, largest = F.ceil(F.lit(threshold) * n - F.lit(1e-9)), F.floor(n / F.lit(threshold) + F.lit(1e-9))
    return F.sequence(F.greatest(F.lit(2), level(smallest)), level(largest))


def keyed_lines(docs: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Every line of enough words with a row for each of its keys: where it is, its number of distinct words and a hash of its set.

    One row of each line is marked as ``whole``. Lines that can only match equal sets have no key and one row.
    """
    built = split_lines(docs).select("doc_id", "text_hash", "line_no", word_set(F.col("line")).alias("words"))
    n = F.size("words")
    at = F.when(n < min_words, F.array().cast("array<int>")).when(can_differ(n, threshold), levels(n, threshold)).otherwise(F.array(F.lit(0)))
    dealt = built.select("*", n.alias("n"), F.xxhash64("words").alias("set_hash"), F.posexplode(at).alias("turn", "level"))
    dealt = dealt.withColumn("groups", F.floor(F.pow(F.lit(2.0), F.col("level") / 2) + 0.5))
    # Marks at even distances among the sorted hashes: a group is what stands between two of them.
    mark = "(2 * {} - groups) * (9223372036854775807 div groups)"
    dealt = dealt.withColumn("words", F.expr(f"sort_array(concat(words, transform(sequence(0L, groups), g -> {mark.format('g')})))"))
    dealt = dealt.select("*", F.explode(F.expr("sequence(0L, groups - 1)")).alias("group"))
    start, end = (F.expr(f"cast(array_position(words, {mark.format(g)}) as int)") for g in ("group", "(group + 1)"))
    dealt = dealt.withColumns({"start": start, "end": end})
    return dealt.select("doc_id", "text_hash", "line_no", "n", "set_hash", ((F.col("turn") == 0) & (F.col("group") == 0)).alias("whole"),
                        F.when(F.col("level") > 0, F.xxhash64(F.slice("words", F.col("start"), F.col("end") - F.col("start")))).alias("key"))


def with_company(keyed: DataFrame, firsts: DataFrame) -> DataFrame:
    """(set_hash, n, key, first) of the sets under each key that different sets share; most keys have one set only."""
    keys = keyed.where("key is not null").select("set_hash", "n", "key")
    shared = keys.groupBy("key").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high")).where("low != high").select("key")
    return probably_in(keys, "key", stage_table(shared, "shared_keys")).distinct().join(firsts.select("set_hash", "first"), "set_hash")


def may_match(threshold: float) -> Column:
    """Whether b can be a later match of a, with which it shares a key, by order, sizes and parity.

    The parity of the words in 64 hash groups differs in at most as many places
    as the sets have words apart, which turns away most pairs that share a key only.
    """
    apart = F.lit((1 - threshold) / (1 + threshold)) * (F.col("a.n") + F.col("b.n")) + F.lit(1e-6)
    return ((F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= apart)
            & (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n") - F.lit(1e-9))
            & (F.col("a.first") < F.col("b.first")))


def pairs(earlier: DataFrame, later: DataFrame, threshold: float) -> DataFrame:
    """Candidate pairs (a, b) of each set b of ``later`` with the earlier ones of ``earlier`` under the same keys."""
    return earlier.alias("a").join(later.alias("b"), (F.col("a.key") == F.col("b.key")) & may_match(threshold)).select(
        F.col("a.set_hash").alias("a"), F.col("b.set_hash").alias("b")).distinct()


def leads(sets: DataFrame) -> DataFrame:
    """A few early sets under each key.

    The sets that share a key are dealt into LEADS parts by their hash, and
    the earliest of each part leads. However many near copies a line has, each
    of them meets at most that many leads per key.
    """
    # One plain column at a time, all by the same order, as Spark would sort the rows to aggregate structs.
    doc = F.col("first.doc_id")
    early = sets.withColumn("line_no", F.col("first.line_no")).groupBy("key", F.pmod("set_hash", F.lit(LEADS)).alias("part")).agg(
        F.min(doc).alias("doc_id"), *[F.min_by(c, doc).alias(c) for c in ("line_no", "set_hash", "n", "parity")])
    return early.withColumn("first", F.struct("doc_id", "line_no"))


def whole_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """(set_hash, words, parity) of ``sets``, from their first places in the text."""
    wanted = sets.select("set_hash", F.col("first").alias("at")).distinct()
    found = probably_in(split_lines(docs).select(F.struct("doc_id", "line_no").alias("at"), "line"), "at", wanted.select("at"))
    built = found.select(word_set(F.col("line")).alias("words")).select(F.xxhash64("words").alias("set_hash"), "words")
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))))
    return built.join(wanted.select("set_hash"), "set_hash").dropDuplicates(["set_hash"]).withColumn("parity", parity)


def matched(candidates: DataFrame, whole: DataFrame, threshold: float) -> DataFrame:
    """set_hash of every b in ``candidates`` whose whole set reaches the threshold with that of an a."""
    side = lambda x: whole.select(F.col("set_hash").alias(x), F.col("words").alias(f"words_{x}"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    alike = shared >= F.lit(threshold) * (F.size("words_a") + F.size("words_b") - shared) - F.lit(1e-9)
    return candidates.join(side("a"), "a").join(side("b"), "b").where(alike).select(F.col("b").alias("set_hash")).distinct()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, line_no) of every line with an earlier one at the threshold, by doc_id and line number.

    Short lines match equal sets only, so they need no join. For the others one
    earlier match settles a line. Most near copies of a common line match
    the earliest of them, so each is compared with that one first, and only
    lines still open are joined with all earlier ones.
    """
    keyed = stage_table(keyed_lines(docs, threshold, min_words), "lines")
    all_lines = keyed.where("whole").select("set_hash", "doc_id", "text_hash", "line_no")
    at = F.struct("doc_id", "line_no")
    firsts = stage_table(all_lines.groupBy("set_hash").agg(F.min(at).alias("first"), F.count("*").alias("copies")), "firsts")

    sets = stage_table(with_company(keyed, firsts), "sets")
    whole = stage_table(whole_sets(sets, docs), "whole_sets")
    sets = sets.join(whole.select("set_hash", "parity"), "set_hash")
    settled = stage_table(matched(pairs(leads(sets), sets, threshold), whole, threshold), "settled")
    still_open = sets.join(settled, "set_hash", "left_anti")
    later = settled.union(matched(pairs(sets, still_open, threshold), whole, threshold))

    judged = firsts.join(later.withColumn("repeats", F.lit(True)), "set_hash", "left").where(F.col("repeats") | (F.col("copies") > 1))
    judged = stage_table(judged, "judged")
    common = F.col("copies") >= COMMON * all_lines.count()
    found = all_lines.join(F.broadcast(judged.where(common)), "set_hash").union(all_lines.join(judged.where(~common), "set_hash"))
    return found.where(F.col("repeats") | (F.struct("doc_id", "line_no") != F.col("first"))).select("doc_id", "text_hash", "line_no")


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS,
                        least_left: float = 0.0) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document, and the number removed as n_removed.

    Lines are compared as sets of words in lower case. The order is by doc_id
    (nulls first), then by line. Null texts stay null, a text may become empty,
    and rows that repeat a whole row are treated alike. Other columns are kept;
    one named n_removed is replaced. A document that lost lines and keeps a
    smaller share of its characters than ``least_left`` is left out; lines that
    it repeats itself count once, as they are no sign of a copy.
    """
    removed = repeated_lines(docs, threshold, min_words).groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone"))
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_removed")]
    # The table's own columns stay in a struct, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    removed = removed.select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("of_text"), "gone")
    joined = rows.join(removed, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("hash") == F.col("of_text")), "left")
    rest = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n")).alias("text")
    left = F.length(F.array_join(rest, "\n")) >= F.lit(least_left) * F.length(
        F.array_join(F.array_distinct(F.split("row.text", "\n")), "\n"))
    if least_left:
        joined = joined.where(F.col("gone").isNull() | left)
    return joined.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c in ("text", *kept)],
                         F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate that returns from document to document, keeping its first appearance."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
