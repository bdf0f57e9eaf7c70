"""Exact near-duplicate detection for embeddings by cosine similarity, using PCA-ordered tiles.

Vectors are rotated onto their principal axes, which preserves cosine similarity but concentrates most
of the variance in the leading dimensions. They are sorted along those axes and split into equal-sized
tiles, and two tiles are compared only if their bounding boxes are close enough. Within a tile pair,
dot products are accumulated starting from the leading dimensions. The remaining dimensions contribute
at most the product of the two suffix norms, so a vector is pruned as soon as none of its candidates can
reach the threshold. The few remaining candidates are verified in double precision. There are no false negatives.

Exact duplicates are collapsed before comparison, and each tile pair emits link counts and a spanning forest
instead of every matching pair. Computation is still quadratic in the number of vectors that no axis separates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.array_sums import sum_over_batches
from closebell.operators.components import connected_components, merge_labels
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

SIMILARITY_THRESHOLD = 0.95
TILE_BYTES = 2 << 20

# Tile pairs are compared in multiple passes to cap each shuffle at roughly this many copies of the vectors.
_PAIRS_PER_TILE = 8
_BOUNDING_BOX_AXES = 8
_FIRST_STEP_AXES = 16
_STRIP_ROWS = 256
# Bounds are computed in single precision, whose rounding error is far below this tolerance.
_PRUNING_TOLERANCE = 1e-3
_LINKS_SCHEMA = "node BIGINT, n_links BIGINT, partner BIGINT"


@keeps_only_result
def embedding_groups(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Group rows by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``component_id`` is the
    minimum id in the row's connected component, and rows with that id are marked as ``kept``.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no links, and
    vectors of different dimensions are never linked. Each row counts separately, so duplicate rows link to
    each other. A row with a null id is kept only if its group has no non-null id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_valid = F.expr(
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("high", "low"))
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))
    distinct = rows.where("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    )
    distinct = materialise(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    dims = [dim for (dim,) in distinct.select(F.size("vector")).distinct().collect()]
    links_by_dim = [
        _find_similar_vectors(
            distinct.where(F.size("vector") == dim), dim, threshold, tile_bytes
        )
        for dim in dims
    ]
    links = union_all(
        vectors.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0),
        *chain.from_iterable(links_by_dim),
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    roots = connected_components(links.select("node", "partner"))
    nodes = (
        distinct.drop("vector")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    nodes = nodes.withColumns(
        {
            "root": F.coalesce("root", "node"),
            "n_links": F.expr("nvl(others, 0) + copies - 1"),
        }
    )
    nodes = lookup(
        nodes, nodes.groupBy("root").agg(F.min("least").alias("component_id")), "root"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(rows.drop("vector"), nodes, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the orthonormal PCA basis of the normalised ``vector`` values as columns, by descending variance."""

    def compute_moments(batch: pd.DataFrame) -> np.ndarray:
        augmented = np.pad(
            _normalise_vectors(np.stack(batch["vector"])),
            [(0, 0), (0, 1)],
            constant_values=1,
        )
        return (augmented.T @ augmented).ravel()

    moments = sum_over_batches(vectors.select("vector"), compute_moments).reshape(
        dim + 1, dim + 1
    )
    scatter_matrix = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1].copy()


class Tile:
    """A block of vectors rotated onto the principal axes, with suffix norms precomputed for each pruning step."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self._vectors = _rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        rotated = (self._vectors / self._norms[:, None] @ axes).astype(np.float32)
        prefix_lengths = (_FIRST_STEP_AXES << step for step in range(32))
        step_ends = [*(end for end in prefix_lengths if end < len(axes)), len(axes)]
        self._steps = [
            np.ascontiguousarray(rotated[:, start:end])
            for start, end in pairwise([0, *step_ends])
        ]
        self._suffix_norms = [
            np.linalg.norm(rotated[:, end:], axis=1) for end in step_ends
        ]

    def survivors(
        self, rows: np.ndarray, other: Tile, columns: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Prune this tile's ``rows`` and the other tile's ``columns`` to those that could reach ``threshold``."""
        dot_products = np.float32(0)
        for step, (left_block, right_block) in enumerate(
            zip(self._steps, other._steps, strict=True)
        ):
            dot_products = dot_products + left_block[rows] @ right_block[columns].T
            upper_bound = np.outer(
                self._suffix_norms[step][rows], other._suffix_norms[step][columns]
            )
            upper_bound += dot_products
            is_candidate = upper_bound >= threshold - _PRUNING_TOLERANCE
            if other is self:
                is_candidate &= rows[:, None] < columns
            keep_masks = is_candidate.any(axis=1), is_candidate.any(axis=0)
            rows = rows[keep_masks[0]]
            columns = columns[keep_masks[1]]
            dot_products = dot_products[np.ix_(*keep_masks)]
            if not len(rows):
                break
        return [rows, columns]

    def links(
        self, other: Tile, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of linked pairs, one chunk of rows at a time. A self-comparison yields each pair once."""
        for start in range(0, len(self._norms), _STRIP_ROWS):
            rows = np.arange(start, min(start + _STRIP_ROWS, len(self._norms)))
            columns = np.arange(start if other is self else 0, len(other._norms))
            rows, columns = self.survivors(rows, other, columns, threshold)
            dot_products = self._vectors[rows] @ other._vectors[columns].T
            similarities = dot_products / np.outer(
                self._norms[rows], other._norms[columns]
            )
            row_idx, col_idx = np.nonzero(
                (similarities >= threshold)
                & ((rows[:, None] < columns) | (other is not self))
            )
            yield rows[row_idx], columns[col_idx]


def _find_similar_vectors(
    vectors: DataFrame, dim: int, threshold: float, tile_bytes: int
) -> list[DataFrame]:
    """Compare nearby tiles of distinct vectors of size ``dim``, returning one ``_LINKS_SCHEMA`` DataFrame per pass."""
    axes = vectors.sparkSession.sparkContext.broadcast(
        compute_principal_axes(vectors, dim)
    )
    radius = math.sqrt(2 - 2 * threshold) + _PRUNING_TOLERANCE
    tiles = materialise(
        _build_tiles(vectors, axes, radius, max(tile_bytes // (8 * dim), 1)), "tiles"
    )

    # Tiles are numbered along the first axis, so a later tile can match only if it starts in a grid cell
    # within this tile's search radius.
    boxes = tiles.select(
        "tile", "low", "high", F.floor(F.col("low")[0] / radius).alias("cell")
    )
    search_cells = boxes.withColumn(
        "cell", F.explode(F.sequence("cell", F.floor(F.col("high")[0] / radius) + 1))
    )
    gaps_sql = "transform(low, (own, n) -> greatest(own - other_high[n], other_low[n] - high[n], 0D))"
    distance = F.sqrt(
        F.expr(f"aggregate({gaps_sql}, 0D, (total, gap) -> total + gap * gap)")
    )
    candidates = search_cells.join(
        boxes.toDF("other", "other_low", "other_high", "cell"), "cell"
    )
    candidates = candidates.where(
        (F.col("tile") <= F.col("other")) & (distance <= radius)
    )
    pairs = materialise(candidates.select("tile", "other"), "pairs")
    members = tiles.select("tile", "members").hint("merge")
    n_passes = math.ceil(pairs.count() / (_PAIRS_PER_TILE * tiles.count()))

    def compute_links(pass_idx: int) -> DataFrame:
        joined = pairs.where(f"(other - tile) % {n_passes} = {pass_idx}").join(
            members, "tile"
        )
        joined = joined.join(members.toDF("other", "others"), "other")
        return materialise(
            joined.mapInArrow(partial(_compare_tiles, axes, threshold), _LINKS_SCHEMA),
            "links",
        )

    return list(map(compute_links, range(n_passes)))


def _build_tiles(
    vectors: DataFrame, axes: Broadcast, radius: float, rows_per_tile: int
) -> DataFrame:
    """Return one row per ``tile``, with its ``members`` and its bounding box (``low``, ``high``) on the leading axes."""
    n_box_axes = min(_BOUNDING_BOX_AXES, len(axes.value))

    def project(values: pa.Array) -> pa.Array:
        coords = (
            _normalise_vectors(values.flatten().to_numpy().reshape(-1, len(axes.value)))
            @ axes.value[:, :n_box_axes]
        )
        return pa.ListArray.from_arrays(
            n_box_axes * np.arange(len(values) + 1, dtype=np.int32), coords.ravel()
        )

    projected = vectors.select(
        "node",
        "copies",
        "vector",
        F.arrow_udf(project, "array<double>")("vector").alias("at"),
    )
    sort_keys = [
        *(F.floor(F.col("at")[axis] / radius) for axis in range(n_box_axes)),
        F.col("node"),
    ]
    sorted_vectors = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    indexed = sorted_vectors.withColumns(
        {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    indexed = materialise(indexed, "ordered")
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy("part")
    ) - F.col("size")
    ranked = lookup(
        indexed,
        partition_stats.select(
            "part", (partition_offset - F.col("first")).alias("shift")
        ),
        "part",
    )
    return ranked.groupBy(F.expr(f"(serial + shift) DIV {rows_per_tile} AS tile")).agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("members"),
        F.array(*(F.min(F.col("at")[axis]) for axis in range(n_box_axes))).alias("low"),
        F.array(*(F.max(F.col("at")[axis]) for axis in range(n_box_axes))).alias(
            "high"
        ),
    )


def _compare_tiles(
    axes: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield every linked node with its count of matching rows and a ``partner`` in its component."""
    for batch in batches:
        for tile_id, other_id, *sides in zip(
            *(batch[name] for name in ("tile", "other", "members", "others")),
            strict=True,
        ):
            sides = [side.values for side in sides[: 1 if tile_id == other_id else 2]]
            tiles = [
                Tile(
                    side.field("vector").flatten().to_numpy().reshape(len(side), -1),
                    axes.value,
                )
                for side in sides
            ]
            nodes, copies = (
                np.concatenate([side.field(name) for side in sides])
                for name in ("node", "copies")
            )
            link_counts = np.zeros(len(nodes), np.int64)
            labels = np.arange(len(nodes))
            for left, right in tiles[0].links(tiles[-1], threshold):
                right = right + len(nodes) - len(sides[-1])
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                labels = merge_labels(labels, left, right)
            yield pa.record_batch(
                {"node": nodes, "n_links": link_counts, "partner": nodes[labels]}
            ).filter(link_counts > 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
