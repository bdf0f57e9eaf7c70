"""Token count statistics from an exact histogram of encoded lengths.

The corpus is encoded once and aggregated by length. Suffix sums over the histogram then give totals,
quantiles and the tokens left after truncation for any context limit, without rescanning the texts.
A corpus of ``T`` tokens has at most about ``sqrt(2T)`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm.arrays import sizes_to_offsets, split_batches
from closebell.llm.documents import select_texts
from closebell.llm.tokenizer import split_for_encoding, encode_word
from closebell.storage.scratch import keeps_only_result, materialise

# Capacity and maximum word length of the per-task LRU cache of token counts.
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_LENGTHS_PER_BAND = 64


def compute_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, without a shuffle.

    Null and empty texts have zero tokens, and nothing is truncated. Every row is counted regardless of
    its id, including duplicates. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = select_texts(docs).select("document.doc_id", "text")
    return texts.mapInArrow(
        partial(_count_tokens, broadcast_tokenizer), "doc_id BIGINT, n_tokens BIGINT"
    )


@keeps_only_result
def length_histogram(counts: DataFrame) -> DataFrame:
    """Return ``n_docs`` and cumulative statistics per distinct ``n_tokens``. Empty input produces no rows.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of at least this length, and ``total_docs``
    and ``total_tokens`` cover all documents. ``truncated_tokens`` is the token total with this length as
    the context limit, and ``share_at_most`` is the fraction of documents within that limit. Null token
    counts are treated as 0.
    """
    by_length = counts.groupBy(
        F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens")
    )
    histogram = materialise(
        by_length.agg(F.count("*").alias("n_docs")), "lengths"
    ).selectExpr(
        "*",
        "n_docs AS docs",
        "n_tokens * n_docs AS tokens",
        f"n_tokens DIV {_LENGTHS_PER_BAND} AS band",
    )
    measures = ("docs", "tokens")
    # Compute running sums within length bands, so the single-partition window only processes one row per band.
    global_window = Window.partitionBy(F.lit(0))
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    bands = histogram.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bands = bands.select(
        "band",
        *(
            (
                F.sum(name).over(global_window.orderBy(F.desc("band"))) - F.col(name)
            ).alias(f"{name}_beyond")
            for name in measures
        ),
        *(F.sum(name).over(global_window).alias(f"total_{name}") for name in measures),
    )
    suffix_sums = {
        f"{name}_at_least": F.sum(name).over(band_window) + F.col(f"{name}_beyond")
        for name in measures
    }
    return (
        histogram.join(bands, "band")
        .withColumns(suffix_sums)
        .selectExpr(
            "n_tokens",
            "n_docs",
            *suffix_sums,
            "total_docs",
            "total_tokens",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` whose cumulative fraction of documents reaches each probability (``share``)."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares must be from 0 to 1")
    exploded = histogram.withColumn(
        "share",
        F.explode(F.lit([float(p) for p in probabilities]).cast("array<double>")),
    )
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= CAST(share AS DECIMAL(16, 15)) * total_docs"
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("Limits must not be negative")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    over_limit_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr("max(IF(n_tokens > context_limit, docs_at_least, 0)) AS docs_truncated"),
        F.expr(
            "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS tokens_longer"
        ),
    )
    tokens_lost = F.expr("tokens_longer - context_limit * docs_truncated")
    return over_limit_totals.select(
        "context_limit",
        "docs_truncated",
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def _count_tokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_word_tokens(word: str) -> int:
        return len(encode_word(tokenizer.value, word))

    cached_count = lru_cache(_WORD_CACHE_SIZE)(count_word_tokens)
    for batch in split_batches(batches, "text"):
        words = split_for_encoding(batch["text"])
        terms = words.terms.to_numpy(zero_copy_only=False)
        tokens_per_term = np.fromiter(
            (
                (
                    cached_count(term)
                    if len(term) <= _MAX_CACHED_WORD_LENGTH
                    else count_word_tokens(term)
                )
                for term in terms
            ),
            int,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(
                    sizes_to_offsets(tokens_per_term[words.codes])[words.bounds]
                ),
            }
        )
