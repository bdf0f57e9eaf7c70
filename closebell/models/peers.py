"""Find highly correlated funds using locality-sensitive hashing (LSH).

A listing's signature records which side of each random hyperplane its return vector lies on. Sorting by
signature makes each prefix bucket contiguous, and the remaining bits subdivide dense buckets. Exact
similarities are computed between each listing and its neighbours in several sort orders (Charikar, 2002).

Funds share market and sector factors, which would put most of them on the same side of any hyperplane.
Most sort orders therefore whiten these common factors before hashing.

This takes linear time, but in a large cluster of similar listings the neighbours cover few of the candidates.
Listings in dense neighbourhoods therefore fall back to a tiled brute-force comparison with all other listings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.models.vectors import YEAR_DAYS, to_unit_matrix
from closebell.operators.array_sums import sum_over_batches
from closebell.operators.lookup import lookup
from closebell.operators.selection import top_n_per_key
from closebell.operators.sequences import split_into_blocks
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

# Increasing either improves recall of the weakest peers, at a proportional cost.
NUM_SORT_ORDERS = 24
NUM_NEIGHBOURS = 32
# Approximate number of listings per tile. A task holds two tiles at a time.
TILE_ROWS = 4_096

# Every Nth sort order skips whitening, to find peers that are correlated only through common factors.
_UNWHITENED_ORDER_INTERVAL = 4
# A principal component is a common factor if its variance exceeds this multiple of the average.
_COMMON_FACTOR_THRESHOLD = 3
_SIGNATURE_BITS = 62
_SEED = 20_250_411
# Number of dense tiles compared per shuffle, which bounds the replication of vectors on disk.
_TILES_PER_BATCH = 4
_ROWS_PER_BATCH = 256
_MATCH_SCHEMA = "ticker_full STRING, peer STRING, similarity DOUBLE, candidates BIGINT"

# Round similarities to this many decimals so that a pair gets the same value in every block.
_DECIMALS = 13


@keeps_only_result
def correlated_peers(
    vectors: DataFrame,
    min_similarity: float = 0.9,
    peers: int = 3,
    orders: int = NUM_SORT_ORDERS,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return each listing's most similar peers at or above ``min_similarity``, breaking ties by lowest ticker.

    Among listings with identical vectors, only the first few can win a tie, so only those are searched.
    They become the peers of the remaining duplicates. A listing is dense if its candidate count in any block
    is at least half of ``neighbours``. Dense listings are compared with all others, so their peers are exact.
    """

    def match_within_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        return _find_top_matches(block_pdf, block_pdf, min_similarity, peers)

    hash_cols = ["high", "low"]
    hashed = vectors.selectExpr(
        "ticker_full", "xxhash64(slots, rets) AS high", "xxhash64(rets, slots) AS low"
    )
    representatives = materialise(
        top_n_per_key(hashed, hash_cols, ["ticker_full"], peers + 1), "leaders"
    )
    search_vectors = vectors.drop("fund_type").join(
        representatives, "ticker_full", "left_semi"
    )
    lsh_matches = (
        build_candidate_blocks(search_vectors, orders, neighbours)
        .join(vectors.drop("fund_type"), "ticker_full")
        .groupBy("order", "block")
        .applyInPandas(match_within_block, _MATCH_SCHEMA)
    )
    lsh_matches = materialise(lsh_matches, "nearby")
    dense_listings = (
        lsh_matches.where(2 * F.col("candidates") >= neighbours)
        .select("ticker_full")
        .distinct()
    )
    matches = (
        union_all(
            lsh_matches,
            *_find_matches_by_tile(
                search_vectors, dense_listings, min_similarity, peers
            ),
        )
        .groupBy("ticker_full", "peer")
        .agg(F.max("similarity").alias("similarity"))
    )
    identical_peers = representatives.selectExpr(
        *hash_cols, "ticker_full AS peer", "1D AS similarity"
    )
    duplicate_matches = lookup(
        hashed.join(representatives, "ticker_full", "left_anti"),
        identical_peers,
        hash_cols,
    ).drop(*hash_cols)
    return top_n_per_key(
        union_all(matches, duplicate_matches),
        ["ticker_full"],
        [F.desc("similarity"), "peer"],
        peers,
    ).drop("place")


def build_candidate_blocks(
    vectors: DataFrame, orders: int = NUM_SORT_ORDERS, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the listings in each ``order`` and ``block``. A listing shares a block with each of its ``neighbours``."""
    planes = np.random.default_rng(_SEED).standard_normal(
        (orders, YEAR_DAYS, _SIGNATURE_BITS + 1)
    )
    is_whitened = (
        np.arange(orders) % _UNWHITENED_ORDER_INTERVAL != _UNWHITENED_ORDER_INTERVAL - 1
    )
    planes[is_whitened] = _compute_whitening_matrix(vectors) @ planes[is_whitened]

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit_vectors, _ = to_unit_matrix(batch)
            for order, projections in enumerate(
                unit_vectors @ order_planes for order_planes in planes
            ):
                # The projection for one extra hyperplane breaks ties between identical signatures.
                signatures = (projections[:, 1:] > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
                yield batch[["ticker_full"]].assign(
                    order=order, signature=signatures, height=projections[:, 0]
                )

    signatures_df = vectors.mapInPandas(
        compute_signatures,
        "ticker_full STRING, order INT, signature BIGINT, height DOUBLE",
    )
    sort_cols = ["signature", "height", "ticker_full"]
    blocks = split_into_blocks(
        materialise(signatures_df, "signatures"),
        "order",
        sort_cols,
        neighbours,
        2 * neighbours,
    )
    return blocks.select("ticker_full", "order", "block")


def _compute_whitening_matrix(vectors: DataFrame) -> np.ndarray:
    """Return a partial whitening matrix that caps each principal component's variance at the common-factor threshold."""

    def compute_gram(batch: pd.DataFrame) -> np.ndarray:
        unit_vectors, _ = to_unit_matrix(batch)
        return (unit_vectors.T @ unit_vectors).ravel()

    gram = sum_over_batches(vectors, compute_gram)
    if gram is None:
        return np.eye(YEAR_DAYS)
    gram = gram.reshape(YEAR_DAYS, YEAR_DAYS)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    max_variance = (
        _COMMON_FACTOR_THRESHOLD * np.trace(gram) / np.count_nonzero(gram.diagonal())
    )
    return (
        eigenvectors
        * np.sqrt(max_variance / np.maximum(eigenvalues, max_variance))
        @ eigenvectors.T
    )


def _find_matches_by_tile(
    vectors: DataFrame, dense_listings: DataFrame, min_similarity: float, peers: int
) -> Iterator[DataFrame]:
    """Yield the top matches, in both directions, between each tile of ``dense_listings`` and every tile of listings."""

    def match_tile_pair(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        tiles = [tile for _, tile in pair_pdf.groupby("tile")]
        ordered_pairs = zip(tiles, reversed(tiles), strict=True)
        return pd.concat(
            [
                _find_top_matches(queries, candidates, min_similarity, peers)
                for queries, candidates in ordered_pairs
            ]
        )

    if not (dense_count := dense_listings.count()):
        return
    flagged = vectors.join(
        dense_listings.withColumn("crowded", F.lit(True)), "ticker_full", "left"
    )
    num_dense_tiles = math.ceil(dense_count / TILE_ROWS)
    num_sparse_tiles = math.ceil((vectors.count() - dense_count) / TILE_ROWS)
    tile_expr = f"IF(crowded, pmod(hash(ticker_full), {num_dense_tiles}), {num_dense_tiles} + pmod(hash(ticker_full), {max(num_sparse_tiles, 1)}))"
    tiled = materialise(
        flagged.withColumn("tile", F.expr(tile_expr)).drop("crowded"), "tiles"
    )
    for first_tile in range(0, num_dense_tiles, _TILES_PER_BATCH):
        last_tile = min(first_tile + _TILES_PER_BATCH, num_dense_tiles) - 1
        other_tiles = F.expr(
            f"explode(sequence({first_tile}, IF(tile <= {last_tile}, {num_dense_tiles + num_sparse_tiles - 1}, {last_tile})))"
        )
        paired = tiled.where(F.col("tile") >= first_tile).withColumn(
            "other", other_tiles
        )
        paired = paired.withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        yield materialise(
            paired.groupBy("low", "high").applyInPandas(match_tile_pair, _MATCH_SCHEMA),
            "matches",
        )


def _find_top_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, min_similarity: float, peers: int
) -> pd.DataFrame:
    """Return each query listing's top matches among ``candidates``, and the number that meet ``min_similarity``."""
    is_self_join = queries is candidates
    candidates = candidates.sort_values("ticker_full")
    candidate_tickers, (candidate_vectors, _) = candidates[
        "ticker_full"
    ].to_numpy(), to_unit_matrix(candidates)
    query_tickers, query_vectors = (
        (candidate_tickers, candidate_vectors)
        if is_self_join
        else (queries["ticker_full"].to_numpy(), to_unit_matrix(queries)[0])
    )
    chunks = []
    for offset in range(0, len(query_vectors), _ROWS_PER_BATCH):
        similarities = np.minimum(
            (
                query_vectors[offset : offset + _ROWS_PER_BATCH] @ candidate_vectors.T
            ).round(_DECIMALS),
            1,
        )
        if is_self_join:
            np.fill_diagonal(similarities[:, offset:], -np.inf)
        match_counts = (similarities >= min_similarity).sum(axis=1)
        for rank in range(peers):
            row_idx = np.flatnonzero(match_counts > rank)
            best_idx = similarities.argmax(axis=1)[row_idx]
            chunks.append(
                (
                    query_tickers[offset + row_idx],
                    candidate_tickers[best_idx],
                    similarities[row_idx, best_idx],
                    match_counts[row_idx],
                )
            )
            similarities[row_idx, best_idx] = -np.inf
    columns = map(np.concatenate, zip(*chunks, strict=True))
    return pd.DataFrame(
        dict(
            zip(
                ["ticker_full", "peer", "similarity", "candidates"],
                columns,
                strict=False,
            )
        )
    )
