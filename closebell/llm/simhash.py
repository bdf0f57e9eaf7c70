"""SimHash near-deduplication, using meet-in-the-middle Hamming ball hashing to find similar pairs.

Two fingerprints within Hamming distance ``d`` share a variant within ``ceil(d / 2)`` of both. Each
distinct fingerprint therefore emits its variants within that radius, and shuffling by variant
co-locates all near-duplicate pairs. Fingerprints are deduplicated first, which bounds the number per
variant by the size of the Hamming ball: 65 for a distance of 2.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.documents import select_texts, unpack_rows, join_on_document
from closebell.operators.components import connected_components
from closebell.operators.lookup import lookup
from closebell.operators.selection import first_per_key
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """The shingle size (``shingle_words``) and maximum Hamming distance (``max_distance``) for near-duplicates.

    Each fingerprint has 65 variants for a distance of up to 2, 2,081 up to 4 and 43,745 up to 6.
    """

    shingle_words: int = 3
    max_distance: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 6:
            raise ValueError(
                "A shingle needs at least one word, and max_distance must be from 0 to 6"
            )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct, verified edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint``. If two fingerprints are within the distance via a
    shared variant, both are also within it of the fingerprint nearest to that variant, so only pairs
    with the nearest fingerprint are generated.
    """
    flip_counts = range((max_distance + 1) // 2 + 1)
    masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in flip_counts
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    hamming_ball = F.from_json(
        F.lit(str(masks.view(np.int64).tolist())), "array<bigint>"
    )
    variants = fingerprints.select(
        "fingerprint", F.explode(hamming_ball).alias("mask")
    ).selectExpr("fingerprint ^ mask AS variant", "mask")
    variant_window = Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    nearest_mask = F.first("mask").over(
        variant_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    collisions = variants.withColumn("nearest", nearest_mask).filter("mask != nearest")
    endpoints_sql = "variant ^ mask, variant ^ nearest"
    candidate_pairs = collisions.selectExpr(
        f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
    ).distinct()
    return candidate_pairs.filter(F.expr("bit_count(low ^ high)") <= max_distance)


def find_simhash_groups(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are hashed in
    full. Rows with null ids and duplicate rows are preserved; ``component_id`` is null only if every id
    in the group is null. Other columns are ignored.
    """
    return _groups(docs, rules).select(
        "document.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_groups`` group, with all its columns: one with the lowest ``doc_id``."""
    doc_counts = (
        _groups(docs, rules)
        .groupBy("document", F.expr("document = keeper AS is_keeper"))
        .count()
    )
    unique_rows = join_on_document(
        docs,
        materialise(doc_counts.filter("count > 1 OR NOT is_keeper"), "dropped"),
        "left_anti",
    )
    duplicated_representatives = doc_counts.filter("count > 1 AND is_keeper")
    if duplicated_representatives.isEmpty():
        return unpack_rows(unique_rows)
    deduplicated_rows = first_per_key(
        join_on_document(docs, duplicated_representatives, "left_semi"),
        ["document"],
        [F.col("row").cast("string")],
    )
    return unpack_rows(union_all(unique_rows, deduplicated_rows))


@keeps_only_result
def _groups(docs: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Return each row's ``document`` and ``fingerprint``, with its group's representative document as ``keeper``."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), rules.shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint_col = F.arrow_udf(hash_texts, "bigint")(F.col("text").cast("binary"))
    fingerprints = materialise(
        select_texts(docs).select("document", fingerprint_col.alias("fingerprint")),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint").distinct(), rules.max_distance
        )
    )
    doc_components = lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    doc_components = doc_components.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representative = F.min(F.struct(F.isnull("document.doc_id"), "document"))[
        "document"
    ]
    return lookup(
        doc_components,
        doc_components.groupBy("root").agg(representative.alias("keeper")),
        "root",
    ).drop("root")
