"""Near-duplicate documents: a Jaccard join of word n-gram sets with MinHash banding.

Two texts are linked if their sets of word n-grams have a Jaccard similarity
of at least the threshold.  The steps, none of which holds a whole group of
copies in one task or emits its pairs one by one:

1. Texts with the same n-gram set are one *variant*; only variants are compared.
2. Each variant gets one MinHash value per band (the rows of a band are hashed
   together).  The numbers of bands and rows follow from the recall wanted at
   the threshold.  Variants that share a band's value are candidates.
3. A large bucket of candidates is cut into blocks, and each pair of blocks is
   compared on the full n-gram sets; small buckets are compared many at a time.
   A pair is judged only in the first band it shares, so none is counted twice.
4. A comparison returns the number of links of each variant and a spanning
   forest of the links.  The forests join to the classes of the whole corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import small_batches
from ..sources.tables import read_table, stage_table
from .components import connected_components
from .hashing import mix, word_hashes
from .membership import probably_in

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9995
MAX_VALUES = 64
# n-grams that one side of a comparison holds, about; a single text may have more.
BLOCK_GRAMS = 1 << 18


def choose_bands(threshold: float, recall: float, max_values: int = MAX_VALUES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair at the threshold with probability ``recall``.

    A pair of similarity s shares a band of r rows with probability s ** r.
    """
    found = None
    for rows in range(1, max_values + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold**rows)) if threshold < 1 else 1
        if bands * rows > max_values:
            break
        found = (bands, rows)
    if found is None:
        raise ValueError(f"{max_values} values can't find {recall:.2%} of the pairs at {threshold}")
    return found


def word_ngrams(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text's lower-cased words.

    A text with fewer words than that has one n-gram of all of them, a text without words none.
    """
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    grams = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mix(grams + hashes[i : i + len(grams)])
    return np.unique(grams)


def set_fingerprint(grams: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([mix(grams).sum(dtype=np.uint64), mix(~grams).sum(dtype=np.uint64)], np.uint64).tobytes()


def band_values(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One value per band of a non-empty n-gram set: a hash of the band's MinHash values."""
    # The n-grams are random numbers already; an odd multiplier permutes them.
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.array([(grams * f).min() for f in factors])
    values = np.zeros(bands, np.uint64)
    for column in lowest.reshape(bands, rows).T:
        values = mix(values + column)
    return values.astype(np.int64)


def signatures(text: Column, words: int, bands: int, rows: int) -> Column:
    """Per text the fingerprint, size and band values of its n-gram set; null for a text without words."""

    @F.arrow_udf("struct<variant: binary, size: long, bands: array<long>>")
    def signed(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            grams = word_ngrams(value.as_py() or "", words)
            out.append((set_fingerprint(grams), len(grams), band_values(grams, bands, rows)) if len(grams) else (None, 0, None))
        variant, size, values = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(variant, pa.binary()), pa.array(size, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
            ["variant", "size", "bands"])

    return signed(text)


def ngram_sets(text: Column, words: int) -> Column:
    """Per text the fingerprint of its n-gram set and the set, as the bytes of its sorted 64-bit hashes."""

    @F.arrow_udf("struct<variant: binary, grams: binary>")
    def sets(texts: pa.Array) -> pa.Array:
        grams = [word_ngrams(value.as_py() or "", words) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([set_fingerprint(g) for g in grams], pa.binary()), pa.array([g.tobytes() for g in grams], pa.binary())],
            ["variant", "grams"])

    return sets(text)


def similar_sets(sets: list[np.ndarray], queries: list[np.ndarray], threshold: float):
    """For each query the indices of the sets at the threshold, by counting shared members in an inverted list."""
    if len(sets) <= 8:
        for own in queries:
            shared = np.array([len(np.intersect1d(own, s, assume_unique=True)) for s in sets])
            yield shared >= threshold * (len(own) + np.array([len(s) for s in sets]) - shared)
        return
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    for own in queries:
        first, last = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        counts = last - first
        hits = owner[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        shared = np.bincount(hits, minlength=len(sets))
        yield shared >= threshold * (len(own) + sizes - shared)


class Forest:
    """Union of linked nodes; the smallest node of a tree is its root."""

    def __init__(self):
        self.parent: dict = {}

    def find(self, node):
        self.parent.setdefault(node, node)
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def link(self, a, b) -> None:
        low, high = sorted((self.find(a), self.find(b)))
        self.parent[high] = low


def compare_buckets(threshold: float):
    """A function for ``applyInPandas`` over whole buckets or one pair of a bucket's blocks.

    Returns for every variant with links their number, copies included, and
    the root of its tree in this comparison's forest.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        forest, links = Forest(), {}
        for (band, _), bucket in rows.groupby(["band", "value"], sort=False):
            left = bucket[bucket["block"] == bucket["block_a"]]
            right = bucket[bucket["block"] == bucket["block_b"]]
            if not len(left) or not len(right):
                continue
            same = left["block"].iat[0] == right["block"].iat[0]
            earlier_l, earlier_r = (np.array([b[:band] for b in side["bands"]], np.int64).reshape(len(side), band)
                                    for side in (left, right))
            ids_l, ids_r = left["variant"].tolist(), right["variant"].tolist()
            copies_l, copies_r = left["copies"].to_numpy(), right["copies"].to_numpy()
            sets_l, sets_r = ([np.frombuffer(g, np.uint64) for g in side["grams"]] for side in (left, right))
            for i, close in enumerate(similar_sets(sets_r, sets_l, threshold)):
                close &= ~(earlier_r == earlier_l[i]).any(axis=1)
                if same:
                    close[: i + 1] = False
                for j in np.flatnonzero(close):
                    links[ids_l[i]] = links.get(ids_l[i], 0) + int(copies_r[j])
                    links[ids_r[j]] = links.get(ids_r[j], 0) + int(copies_l[i])
                    forest.link(ids_l[i], ids_r[j])
        return pd.DataFrame({"a": list(links), "b": [forest.find(v) for v in links], "links": list(links.values())},
                            columns=["a", "b", "links"])

    return compare


def variant_links(docs: DataFrame, variants: DataFrame, threshold: float, words: int, bands: int) -> DataFrame:
    """Links between variants: (a, b, links) with a's number of links in one comparison and a root b it is linked to."""
    banded = variants.select("variant", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").count().where("count > 1").drop("count")
    candidates = stage_table(
        variants.join(banded.join(shared, ["band", "value"]).select("variant").distinct(), "variant"), "candidates")

    # A bucket whose members also share an earlier band has nothing new to compare.
    members = candidates.select("variant", "size", "bands", F.posexplode("bands").alias("band", "value"))
    first_common = F.coalesce(*[F.when(F.min(F.get("bands", F.lit(i))) == F.max(F.get("bands", F.lit(i))), i) for i in range(bands)])
    buckets = stage_table(
        members.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("size").alias("grams"), first_common.alias("first"))
        .where("n > 1 and first = band").select("band", "value", "n", "grams"), "buckets")
    bundles = max(1, math.ceil((buckets.where(F.col("grams") <= BLOCK_GRAMS).agg(F.sum("grams")).first()[0] or 0) / BLOCK_GRAMS))

    # Small buckets are dealt to bundles. A member of a large one goes to each pair of blocks that its own is part of.
    bucket = F.xxhash64("band", "value")
    blocks = F.greatest(F.ceil(F.col("grams") / BLOCK_GRAMS), F.lit(1)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (
        members.join(buckets.select("band", "value", blocks.alias("blocks")), ["band", "value"])
        .withColumn("block", F.pmod(F.xxhash64("variant"), F.col("blocks")).cast("int"))
        .select("variant", "band", "value", "block", other.alias("other"),
                F.when(F.col("blocks") == 1, F.pmod(bucket, F.lit(bundles))).otherwise(bucket).alias("bundle"))
        .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other"))
    )
    firsts = probably_in(docs, "doc_id", candidates.select(F.col("first_id").alias("doc_id")))
    sets = firsts.select(ngram_sets(F.col("text"), words).alias("s")).select("s.*").dropDuplicates(["variant"])
    full = candidates.select("variant", "copies", "bands").join(sets, "variant")
    return tasks.drop("other").join(full, "variant").groupBy("bundle", "block_a", "block_b").applyInPandas(
        compare_buckets(threshold), "a binary, b binary, links long")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS,
                           recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id and text; others are ignored) with its class and number of links.

    class_id is the smallest doc_id of the class, which is a connected
    component of links. n_links counts the other documents at the threshold,
    copies included. Texts without words, null ones too, are alone in their
    class. Rows without a doc_id take part only as copies of others.
    """
    docs = docs.select("doc_id", "text")
    bands, rows = choose_bands(threshold, recall)
    with small_batches(docs.sparkSession):
        signed = stage_table(docs.select("doc_id", signatures(F.col("text"), words, bands, rows).alias("s")).select("doc_id", "s.*"),
                             "signatures")
    variants = stage_table(
        signed.where("variant is not null").groupBy("variant").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
            F.first("bands").alias("bands")), "variants")
    with small_batches(docs.sparkSession):
        links = stage_table(variant_links(docs, variants, threshold, words, bands), "links")
    roots = connected_components(links.select("a", "b"))
    degrees = links.groupBy(F.col("a").alias("variant")).agg(F.sum("links").alias("links"))

    classed = variants.join(roots.withColumnRenamed("node", "variant"), "variant", "left").join(degrees, "variant", "left").select(
        "variant", "first_id", F.coalesce("root", "variant").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    answer = classed.join(smallest, "root").select("variant", "class_id", "n_links")
    return signed.select("doc_id", "variant").join(answer, "variant", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that say nearly the same, to keep one of each class."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
