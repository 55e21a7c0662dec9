"""Unigram token counts of whole texts by dynamic programming over a trie of the distinct pre-tokens.

A unigram tokenizer cuts a pre-token into the pieces with the highest total
log-probability.  The best score of a prefix doesn't depend on what follows,
so pre-tokens that begin alike share it: in sorted order they are a trie in
depth-first order, and only the characters below the branching point are
scored.  A task stores the count at each pre-token's end and sums by document.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .chunks import TABLE_CHUNKS, blocks
from .settings import tokenizer_file

MARK = "▁"
# A marked word, or one line break: no piece holds a line break, so it always stands alone.
PRE_TOKEN = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")
# What a character outside the vocabulary costs beyond the rarest piece, in log-probability.
UNKNOWN_PENALTY = 10.0


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from frequent to rare, by Zipf's law (rank r: proportional to 1 / r)."""
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


class UnigramCounter:
    """Number of tokens of the best segmentation of each pre-token."""

    def __init__(self, scores: dict[str, float], max_pre_tokens: int = TABLE_CHUNKS):
        self.scores, self.max_pre_tokens = scores, max_pre_tokens
        # Ends of pieces: a stretch of text that ends no piece can't be made longer to the left and become one.
        self.ends = {p[i:] for p in scores for i in range(len(p))}
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.counts: dict[str, int] = {}

    def add(self, pre_tokens: list[str]) -> None:
        """Walk the trie of ``pre_tokens`` depth first and store the count at the end of each.

        Equal totals are decided for the longer last piece. A character in no
        piece counts as its UTF-8 bytes.
        """
        scores, ends, unknown = self.scores, self.ends, self.unknown
        best, count = [0.0], [0]  # by length of the prefix
        last = ""
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, start = -math.inf, end - 1
                while start >= 0 and (part := word[start:end]) in ends:
                    if part in scores and (score := best[start] + scores[part]) >= top:
                        top, n = score, count[start] + 1
                    start -= 1
                if top == -math.inf:
                    top, n = best[end - 1] + unknown, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                best.append(top)
                count.append(n)
            self.counts[word] = count[-1]
            last = word

    def totals(self, texts: pa.Array) -> pa.Array:
        """Number of tokens of each text."""
        out = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            pre_tokens: list[str] = []
            ends = np.zeros(len(block), np.int64)
            for i, text in enumerate(block):
                if text:
                    pre_tokens += PRE_TOKEN.findall(MARK + text.replace(" ", MARK))
                ends[i] = len(pre_tokens)
            if len(self.counts) > self.max_pre_tokens:
                self.counts.clear()
            self.add([p for p in set(pre_tokens) if p not in self.counts])
            each = np.fromiter(map(self.counts.__getitem__, pre_tokens), np.int64, len(pre_tokens))
            out.append(np.diff(np.concatenate(([0], np.cumsum(each)))[ends], prepend=0))
        return pa.array(np.concatenate(out))


@lru_cache(maxsize=2)
def _counter(model_file: str) -> UnigramCounter:
    model = spm.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size())
           if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    # Models list pieces by falling score; ties keep the order of the ids.
    return UnigramCounter(zipf_scores([model.id_to_piece(i) for i in sorted(ids, key=lambda i: -model.get_score(i))]))


def unigram_token_count(text: Column, model_file: str) -> Column:
    """Tokens of a text column under a unigram model over the pieces of ``model_file``; null and empty texts have 0."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return _counter(model_file).totals(texts)

    return count(text)


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document (columns doc_id and text; others are ignored) its number of tokens, each repeated row by itself."""
    return docs.select("doc_id", unigram_token_count(F.col("text"), model_file).alias("n_tokens"))


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size every document in tokens, to budget a training run before its corpus is tokenized."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
