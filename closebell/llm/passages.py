"""Substring deduplication: find and remove exact and near-duplicate passages of earlier documents.

1. For each of several hash functions, ``find_compact_windows`` groups a text's passages by MinHash.
2. A single shuffle on that signature pairs every window with its first occurrence in the corpus.
   A passage shared by a million documents therefore produces a million pairs, not a quadratic number.
3. An interval join across the hash functions keeps the passages that collide under enough of them.
4. Each candidate is verified, shingle by shingle, against the passages it was paired with.
5. A passage that collides under every function but fails verification is made up of common fragments.
   These passages are compared by a hash of their full content, so exact duplicates are never missed.
6. A candidate that is still not fully removed may match any other passage with its signatures. Similar
   passages share one of their few rarest shingles (prefix filtering), so it is joined to sources on those:
   first the earliest source, then increasingly large batches, until it has no removable words left or has
   been compared with every source that could remove one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    chunk_by_size,
    from_bytes,
    to_bytes_and_offsets,
    split_batches,
)
from closebell.llm.compact_windows import (
    find_compact_windows,
    hash_shingles,
    seeded_hash,
    hash_words,
)
from closebell.llm.documents import DOCUMENT_FIELD, pack_rows, select_texts, unpack_rows
from closebell.llm.words import find_word_spans
from closebell.operators.lookup import lookup
from closebell.operators.selection import first_per_key
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

# Passages are identified by their starting word offset and processed in blocks, one bit per passage in a bitmask.
_BLOCK_SIZE = 64
# Whether a window is the only, first or a later occurrence of its signature within its batch of documents.
_ALONE, _FIRST, _LATER = range(3)
_EXCERPT_BYTES_PER_BATCH = 1 << 18
_PASSAGE_PAIRS_PER_BATCH = 1 << 13
# Approximate sources per shingle in the first batch after the earliest source, and the growth factor per batch.
_FIRST_LOT, _LOT_GROWTH = 8, 32
# One row per shingle is several times the size of the text, so the shuffle is split into rounds.
_MATCH_ROUNDS = 2

_WINDOWS_SCHEMA = "signature BIGINT, doc_id BIGINT, centre INT, first INT, last INT, function BYTE, fused BOOLEAN, role BYTE"
_RESULTS_SCHEMA = (
    f"{DOCUMENT_FIELD}, start BIGINT, stop BIGINT, source_id BIGINT, content BIGINT"
)
_SHINGLES_SCHEMA = "shingle BIGINT, block BIGINT, doc_id BIGINT, place INT"
_SOURCE_SHINGLES_SCHEMA = "shingle BIGINT, block BIGINT, doc_id BIGINT, held BIGINT, earliest BOOLEAN, turn BIGINT"
_PROBE_SHINGLES_SCHEMA = "shingle BIGINT, block BIGINT, doc_id BIGINT, open BIGINT"
_MATCHES_SCHEMA = f"{_RESULTS_SCHEMA}, block BIGINT, settled BIGINT"
_IS_LATER_OCCURRENCE = "doc_id != source_id OR centre != origin OR fused"


@dataclass(frozen=True)
class PassageConfig:
    """Similarity thresholds and MinHash settings for passage deduplication.

    Two passages of ``min_words`` are similar if the multiset Jaccard similarity of their shingles is at
    least ``similarity``. They are candidates if ``min_collisions`` of their ``hash_functions`` MinHash
    values match. With the defaults, recall is 99.3 percent for pairs right at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 5
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A passage must hold at least one shingle")
        if not 1 <= self.min_collisions <= self.hash_functions <= 127:
            raise ValueError(
                "min_collisions must be from 1 to hash_functions, which is at most 127"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """Number of shingles in one passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum number of shingles two passages must share to meet the similarity threshold."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )


@keeps_only_result
def repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return the maximal spans of each ``document`` that duplicate documents with a smaller ``doc_id``.

    A span runs from word ``start`` to word ``stop`` (exclusive), begins and ends on shared words, and has
    at least ``rules.min_words``. ``source_id`` is the earliest document it was verified against.

    Null, empty and short texts have no passages, and long texts are never truncated. Rows with a null id
    are ignored. Matches within one id do not count, whether in the same text or in a duplicate row.
    """
    texts = (
        select_texts(docs)
        .withColumn("doc_id", F.col("document.doc_id"))
        .filter("doc_id IS NOT NULL")
    )
    first_pass = _first_pass(texts, rules)
    initial_spans = first_pass.filter("block IS NULL").select(
        "document", "start", "stop", "source_id"
    )
    candidate_blocks = _with_shared_shingles(
        first_pass.filter("block IS NOT NULL").drop("stop", "source_id"), rules
    )
    additional_spans = _find_additional_spans(candidate_blocks, rules)
    merged_spans = _merge_spans(union_all(initial_spans, *additional_spans))
    return merged_spans.filter(F.col("stop") - F.col("start") >= rules.min_words)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return every row with its ``repeated_passages`` removed from ``text`` and listed in ``passages``.

    ``n_copies`` counts the passages removed from later documents with this one as their source. Trailing
    punctuation and whitespace are removed with each passage. Rows without passages keep their text, even
    if null. Other columns pass through unless their names collide with these output columns.
    """
    spans = repeated_passages(docs, rules)
    spans_by_document = spans.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop", "source_id"))).alias(
            "all"
        )
    )
    by_text = F.map_from_entries(F.collect_list(F.struct("document.text_hash", "all")))
    copy_counts = spans.groupBy(F.col("source_id").alias("doc_id")).count()
    doc_results = (
        spans_by_document.groupBy("document.doc_id")
        .agg(by_text.alias("by_text"))
        .join(copy_counts, "doc_id", "full")
    )
    rows = lookup(
        pack_rows(docs).select("document.*", "row"),
        materialise(doc_results, "passages"),
        "doc_id",
        "left",
    )
    rows = rows.withColumn("passages", F.try_element_at("by_text", "text_hash"))
    deduplicated_text = F.arrow_udf(_remove_spans, "string")(
        F.when(F.col("passages").isNotNull(), F.col("row.text")), "passages"
    )
    return unpack_rows(
        rows.withColumn("cut", deduplicated_text),
        text=F.coalesce("cut", "row.text"),
        passages=F.coalesce("passages", F.array()),
        n_copies=F.coalesce("count", F.lit(0)),
    )


@keeps_only_result
def _first_pass(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return spans matched by first occurrence or content hash, plus each candidate ``block`` left to check."""
    windows = _find_signature_collisions(texts, rules)
    blocks = materialise(
        _find_candidate_blocks(windows.filter(_IS_LATER_OCCURRENCE), rules),
        "candidates",
    )
    excerpts = _with_words(
        union_all(blocks, _get_source_positions(blocks), fill_missing=True),
        texts,
        rules,
    )
    excerpts = materialise(excerpts, "excerpts")
    results = materialise(
        _with_source_words(excerpts).mapInArrow(
            partial(_verify_candidates, rules), _RESULTS_SCHEMA
        ),
        "outcomes",
    )
    unresolved = results.filter("content IS NOT NULL").drop("source_id")
    first_occurrences = unresolved.groupBy("content").agg(
        F.min("document.doc_id").alias("source_id")
    )
    exact_duplicates = lookup(unresolved, first_occurrences, "content").filter(
        "source_id < document.doc_id"
    )
    spans = materialise(
        _merge_spans(union_all(results.filter("content IS NULL"), exact_duplicates)),
        "stretches",
    )
    return union_all(
        spans,
        _find_candidate_source_blocks(windows, excerpts, spans, texts, rules),
        fill_missing=True,
    )


def _find_signature_collisions(texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return windows with colliding signatures, with the ``source_id`` and ``shift`` of the first occurrence.

    To limit skew, each batch sends only one window per signature to that signature's partition. The rest
    are salted and get their result from a join that Spark can split. Fused windows cannot be aligned reliably,
    so if a signature has one, its first window collides with itself and stays eligible for content comparison.
    """
    windows = texts.select("doc_id", "text").mapInArrow(
        partial(_generate_windows, rules), _WINDOWS_SCHEMA
    )
    salted = windows.withColumn(
        "salt", F.when(F.col("role") == _LATER, F.hash("doc_id", "centre"))
    )
    signature_window = Window.partitionBy("signature", "salt").orderBy(
        "doc_id", "centre"
    )
    full_frame = signature_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = salted.withColumns(
        {
            "source_id": F.first("doc_id").over(full_frame),
            "origin": F.first("centre").over(full_frame),
            "fused": F.bool_or("fused").over(full_frame),
            "shared": (F.count("*").over(full_frame) > 1) | (F.col("role") != _ALONE),
        }
    )
    collisions = materialise(
        annotated.filter("shared").drop("salt", "shared"), "windows"
    )
    first_occurrences = (
        collisions.filter(F.col("role") == _FIRST)
        .select("signature", "source_id", "origin")
        .distinct()
    )
    later_occurrences = lookup(
        collisions.filter(F.col("role") == _LATER).drop("source_id", "origin"),
        first_occurrences,
        "signature",
    )
    paired = union_all(collisions.filter(F.col("role") != _LATER), later_occurrences)
    return paired.withColumn("shift", F.col("origin") - F.col("centre"))


def _generate_windows(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compact windows with the ``first`` and ``last`` start offsets of their minimum-length passages."""
    for batch in split_batches(batches, "text"):
        words, bounds = hash_words(batch["text"])
        if len(words) < rules.min_words:
            continue
        shingles = hash_shingles(words, rules.shingle_words)
        stops = bounds[1:] - rules.shingle_words + 1
        for seed in range(rules.hash_functions):
            hashes = seeded_hash(shingles, seed)
            doc_idx, left, centre, right = find_compact_windows(
                hashes, bounds[:-1], stops, rules.width
            )
            # In repetitive text, adjacent windows have the same signature. Merge them into one fused window.
            is_run_start = (np.diff(doc_idx, prepend=-1) != 0) | (
                hashes[centre] != np.roll(hashes[centre], 1)
            )
            is_run_end = np.roll(is_run_start, -1)
            first = np.maximum(left, centre - rules.width + 1)
            last = np.minimum(centre, right - rules.width + 1)
            doc_idx = doc_idx[is_run_start]
            centre = centre[is_run_start]
            windows = pa.record_batch(
                {
                    "signature": hashes[centre].view(np.int64),
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "centre": (centre - bounds[doc_idx]).astype(np.int32),
                    "first": (first[is_run_start] - bounds[doc_idx]).astype(np.int32),
                    "last": (last[is_run_end] - bounds[doc_idx]).astype(np.int32),
                    "function": np.full(len(doc_idx), seed, np.int8),
                    "fused": ~is_run_end[is_run_start],
                }
            )
            yield _with_roles(windows)


def _with_roles(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Add each window's ``role`` in its signature group, and mark the whole group ``fused`` if any member is."""
    windows = windows.sort_by(
        [(name, "ascending") for name in ("signature", "doc_id", "centre")]
    )
    is_duplicate = np.diff(windows["signature"].to_numpy()) == 0
    role = np.full(len(windows), _ALONE, np.int8)
    role[:-1][is_duplicate] = _FIRST
    role[1:][is_duplicate] = _LATER
    group = np.cumsum(role != _LATER)
    fused = np.bincount(group, np.asarray(windows["fused"]))[group] > 0
    return (
        windows.drop_columns("fused")
        .append_column("fused", pa.array(fused))
        .append_column("role", pa.array(role))
    )


def _find_candidate_blocks(collisions: DataFrame, rules: PassageConfig) -> DataFrame:
    """Run the interval join, returning one row per block of passages and source position to compare.

    Within a block, a window's range of start offsets is a bitmask, so ``&`` intersects intervals.
    ``candidates`` marks passages that collide under enough hash functions, and ``unanimous`` those that collide
    under all. Each unanimous passage is marked once, at the source position given by the first function.
    """
    mask_cols = [f"under_{seed}" for seed in range(rules.hash_functions)]
    alignments = (
        _explode_to_blocks(collisions)
        .groupBy("doc_id", "start", "source_id", "shift")
        .agg(F.bit_or("interval").alias("aligned"), *_masks_by_hash_function(mask_cols))
    )
    block_window = Window.partitionBy("doc_id", "start")
    merged_masks = alignments.withColumn("sent", F.col(mask_cols[0])).withColumns(
        {name: F.bit_or(name).over(block_window) for name in mask_cols}
    )
    candidate_mask = F.col("aligned").bitwiseAND(
        _bits_set_in_at_least(rules.min_collisions, mask_cols)
    )
    return merged_masks.select(
        "doc_id",
        "start",
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start"),
        F.when(F.col("source_id") < F.col("doc_id"), candidate_mask)
        .otherwise(0)
        .alias("candidates"),
        F.expr(" & ".join(["sent", *mask_cols])).alias("unanimous"),
    ).filter("candidates != 0 OR unanimous != 0")


def _explode_to_blocks(windows: DataFrame) -> DataFrame:
    """Explode windows to one row per overlapping block, with the block's ``start`` and an ``interval`` bitmask."""
    starts = F.expr(f"sequence(first - first % {_BLOCK_SIZE}, last, {_BLOCK_SIZE})")
    return windows.withColumn("start", F.explode(starts)).withColumn(
        "interval", _range_bitmask("first - start", "last - start")
    )


def _range_bitmask(first: str, last: str) -> Column:
    """Return a mask with bits ``first`` through ``last`` set. Either bound may lie outside the block."""
    return F.expr(
        f"IF({first} >= {_BLOCK_SIZE} OR {last} < 0, 0L, shiftleft(-1L, int(greatest({first}, 0)))"
        f" & shiftrightunsigned(-1L, int(greatest({_BLOCK_SIZE - 1} - ({last}), 0))))"
    )


def _masks_by_hash_function(names: list[str]) -> list[Column]:
    return [
        F.expr(f"bit_or(IF(function = {n}, `interval`, 0)) AS {name}")
        for n, name in enumerate(names)
    ]


def _bits_set_in_at_least(count: int, mask_cols: list[str]) -> Column:
    """Return the bits set in at least ``count`` masks. ``seen[n]`` accumulates the bits set in at least ``n``."""
    initial = f"array_prepend(array_repeat(0L, {count}), -1L)"
    step = "transform(seen, (bits, n) -> IF(n = 0, bits, bits | seen[n - 1] & mask))"
    return F.expr(
        f"aggregate(array({', '.join(mask_cols)}), {initial}, (seen, mask) -> {step})[{count}]"
    )


def _get_source_positions(blocks: DataFrame) -> DataFrame:
    """Return the distinct source positions that the candidate blocks align with.

    Each position is requested once, so the requests per source are bounded by its length, however
    many documents duplicate it.
    """
    return (
        blocks.filter("candidates != 0")
        .selectExpr("source_id AS doc_id", "source_start AS start")
        .distinct()
    )


def _with_words(blocks: DataFrame, texts: DataFrame, rules: PassageConfig) -> DataFrame:
    """Add each block's hashed ``words`` and replace its ``doc_id`` with ``document``."""
    request = blocks.drop("doc_id")
    requests = blocks.groupBy("doc_id").agg(
        F.collect_list(F.struct(*request.columns)).alias("asked")
    )
    fields = ", ".join(map(" ".join, request.dtypes))
    return lookup(texts, requests, "doc_id").mapInArrow(
        partial(_extract_excerpts, rules), f"{DOCUMENT_FIELD}, {fields}, words BINARY"
    )


def _with_source_words(excerpts: DataFrame) -> DataFrame:
    """Join each block to the ``source_words`` at its aligned source position."""
    sources = excerpts.filter("source_id IS NULL").selectExpr(
        "document.doc_id AS source_id", "start AS source_start", "words AS source_words"
    )
    return lookup(
        excerpts.filter("source_id IS NOT NULL"),
        sources.distinct(),
        ["source_id", "source_start"],
        "left",
    )


def _extract_excerpts(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed words covered by each requested block, zero-padded beyond the ends of the text."""
    length = _BLOCK_SIZE + rules.min_words - 1
    for batch in split_batches(batches, "text"):
        words, bounds = hash_words(batch["text"])
        words = np.append(words, np.uint32(0))
        requests = pa.RecordBatch.from_struct_array(batch["asked"].flatten())
        request_doc_idx = np.repeat(
            np.arange(len(batch)), batch["asked"].value_lengths()
        )
        for chunk in chunk_by_size(
            np.full(len(request_doc_idx), 4 * length), 4 * _EXCERPT_BYTES_PER_BATCH
        ):
            doc_idx = request_doc_idx[chunk]
            positions = requests["start"][chunk].to_numpy()[:, None] + np.arange(length)
            in_bounds = (positions >= 0) & (positions < np.diff(bounds)[doc_idx, None])
            excerpt = words[np.where(in_bounds, positions + bounds[doc_idx, None], -1)]
            result = requests[chunk].add_column(
                0, "document", batch["document"].take(doc_idx)
            )
            yield result.append_column(
                "words",
                from_bytes(excerpt.ravel(), 4 * length * np.arange(len(doc_idx) + 1)),
            )


def _verify_candidates(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of passages similar to their source, and the ``content`` hash of unresolved unanimous ones."""
    for batch in split_batches(batches, "words", _EXCERPT_BYTES_PER_BATCH):
        words = _to_word_matrix(batch["words"], rules)
        shingles = hash_shingles(words, rules.shingle_words)
        source_shingles = hash_shingles(
            _to_word_matrix(batch["source_words"], rules), rules.shingle_words
        )
        is_aligned = shingles == source_shingles
        in_source = (shingles[:, :, None] == source_shingles[:, None, :]).any(axis=2)

        # Same-position matches are a lower bound on the shared shingle count; matches anywhere are an upper bound.
        is_similar = _unpack_bitmasks(batch["candidates"]) & (
            _sliding_sums(in_source, rules.width) >= rules.min_shared
        )
        needs_exact_count = is_similar & (
            _sliding_sums(is_aligned, rules.width) < rules.min_shared
        )
        passages = (
            sliding_window_view(side, rules.width, axis=1)[needs_exact_count]
            for side in (shingles, source_shingles)
        )
        is_similar[needs_exact_count] = (
            _count_shared_hashes(*passages) >= rules.min_shared
        )

        row, first, last = _trim_matching_runs(is_similar, in_source, rules.width)
        yield _build_result_batch(
            batch,
            row,
            first,
            last + rules.shingle_words,
            pa.nulls(len(row), pa.int64()),
        )
        # A passage trimmed at either end may still have an exact duplicate in another document.
        is_resolved = (
            is_similar & is_aligned[:, :_BLOCK_SIZE] & is_aligned[:, -_BLOCK_SIZE:]
        )
        row, first = np.nonzero(_unpack_bitmasks(batch["unanimous"]) & ~is_resolved)
        content_hashes = hash_shingles(
            sliding_window_view(words, rules.min_words, axis=1)[row, first],
            rules.min_words,
        )
        yield _build_result_batch(
            batch,
            row,
            first,
            first + rules.min_words,
            pa.array(content_hashes.ravel().view(np.int64)),
        )


def _find_candidate_source_blocks(
    windows: DataFrame,
    excerpts: DataFrame,
    spans: DataFrame,
    texts: DataFrame,
    rules: PassageConfig,
) -> DataFrame:
    """Return blocks whose passages (marked in ``held``) share enough signatures with candidates not fully removed."""
    join_keys = ["document", "start"]
    removal_masks = materialise(_build_removal_masks(spans, rules), "cuts")
    unresolved = (
        excerpts.filter("candidates != 0")
        .join(removal_masks, join_keys, "left")
        .selectExpr(
            "document.doc_id", "start", "candidates & ~coalesce(cut_whole, 0) AS open"
        )
        .filter("open != 0")
        .groupBy("doc_id", "start")
        .agg(F.bit_or("open").alias("open"))
    )
    probe_windows = _explode_to_blocks(windows.filter("source_id < doc_id")).join(
        unresolved, ["doc_id", "start"]
    )
    probe_signatures = materialise(
        probe_windows.filter("(`interval` & open) != 0").select("signature").distinct(),
        "signatures",
    )
    mask_cols = [f"under_{seed}" for seed in range(rules.hash_functions)]
    source_masks = (
        _explode_to_blocks(lookup(windows, probe_signatures, "signature", "left_semi"))
        .groupBy("doc_id", "start")
        .agg(*_masks_by_hash_function(mask_cols))
        .select(
            "doc_id",
            "start",
            _bits_set_in_at_least(rules.min_collisions, mask_cols).alias("held"),
        )
        .filter("held != 0")
    )
    blocks = (
        _with_words(materialise(source_masks, "held"), texts, rules)
        .distinct()
        .withColumn("block", F.xxhash64(*join_keys))
    )
    return blocks.join(removal_masks.drop("cut_whole"), join_keys, "left").fillna(
        0, ["cut", "cut_next"]
    )


@keeps_only_result
def _with_shared_shingles(blocks: DataFrame, rules: PassageConfig) -> DataFrame:
    """Keep the blocks that share enough shingles with blocks from other documents.

    ``shared`` lists each shingle's position (``place``), total frequency (``uses``) and whether an ``earlier``
    document has it. A common line in otherwise unique text has too few and is filtered out before pairing.
    """

    def extract_shingles(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_extract_candidate_shingles, rules), _SHINGLES_SCHEMA
        )

    def aggregate_shared_shingles(df: DataFrame) -> DataFrame:
        shared_agg = F.expr(
            "collect_list(struct(place, uses, first_id < doc_id AS earlier)) AS shared"
        )
        shared = (
            lookup(extract_shingles(df), frequencies, "shingle")
            .groupBy("block")
            .agg(shared_agg)
        )
        return materialise(
            shared.filter(F.size("shared") >= rules.min_shared), "shared"
        )

    frequencies = (
        extract_shingles(blocks)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )
    frequencies = materialise(
        frequencies.filter("first_id < last_id").drop("last_id"), "uses"
    )
    round_results = [
        aggregate_shared_shingles(blocks.filter(F.pmod("block", _MATCH_ROUNDS) == i))
        for i in range(_MATCH_ROUNDS)
    ]
    return blocks.join(union_all(*round_results), "block")


def _build_removal_masks(spans: DataFrame, rules: PassageConfig) -> DataFrame:
    """Build masks of removed words in each block (``cut``) and the next, and of fully removed passages (``cut_whole``)."""
    starts = f"explode(sequence(greatest(first - first % {_BLOCK_SIZE} - {_BLOCK_SIZE}, 0), last, {_BLOCK_SIZE})) AS start"
    return (
        spans.selectExpr("document", "int(start) AS first", "int(stop - 1) AS last")
        .selectExpr("*", starts)
        .groupBy("document", "start")
        .agg(
            F.bit_or(_range_bitmask("first - start", "last - start")).alias("cut"),
            F.bit_or(
                _range_bitmask(
                    f"first - start - {_BLOCK_SIZE}", f"last - start - {_BLOCK_SIZE}"
                )
            ).alias("cut_next"),
            F.bit_or(
                _range_bitmask("first - start", f"last - start - {rules.min_words - 1}")
            ).alias("cut_whole"),
        )
    )


def _extract_candidate_shingles(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "words", 4 * _EXCERPT_BYTES_PER_BATCH):
        shingles = hash_shingles(
            _to_word_matrix(batch["words"], rules), rules.shingle_words
        )
        is_candidate = np.pad(
            _unpack_bitmasks(batch["held"]),
            [(0, 0), (rules.width - 1, rules.width - 1)],
        )
        row, position = np.nonzero(_sliding_sums(is_candidate, rules.width))
        yield _build_shingle_batch(
            batch, row, shingles[row, position], place=position.astype(np.int32)
        )


def _build_shingle_batch(
    blocks: pa.RecordBatch,
    row: np.ndarray,
    shingles: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    id_columns = {
        "block": blocks["block"].take(row),
        "doc_id": blocks["document"].field("doc_id").take(row),
    }
    return pa.record_batch(
        {"shingle": shingles.view(np.int64)} | id_columns | extra_columns
    )


def _find_additional_spans(
    candidate_blocks: DataFrame, rules: PassageConfig
) -> Iterator[DataFrame]:
    """Yield the spans where unresolved passages match earlier documents, one DataFrame per source batch."""
    sources = candidate_blocks.selectExpr(
        "block AS source_block", "words AS source_words"
    )
    unresolved = candidate_blocks
    for source_batch in _iter_source_batches(candidate_blocks, rules):
        unresolved = materialise(
            unresolved.mapInArrow(
                partial(_filter_unresolved_blocks, rules), unresolved.schema
            ),
            "open",
        )
        if unresolved.isEmpty():
            return
        pairs = (
            lookup(
                unresolved.mapInArrow(
                    partial(_emit_probe_shingles, rules), _PROBE_SHINGLES_SCHEMA
                ),
                source_batch,
                "shingle",
            )
            .filter("source_id < doc_id")
            .groupBy("block", "source_block", "source_id")
            .agg(F.bit_or("open").alias("open"), F.bit_or("held").alias("held"))
        )
        pairs = lookup(materialise(pairs, "pairs"), sources, "source_block")
        blocks = unresolved.withColumn(
            "seen", F.expr("filter(shared, shingle -> shingle.earlier).place")
        )
        # A sort-merge join keeps a block's pairs adjacent, so their spans can be merged as they are found.
        pairs = lookup(pairs, blocks.drop("shared", "held").hint("merge"), "block")
        matches = materialise(
            pairs.mapInArrow(partial(_match_passages, rules), _MATCHES_SCHEMA),
            "matches",
        )
        yield matches.select("document", "start", "stop", "source_id")
        unresolved = _apply_matches(unresolved, matches, rules)


def _iter_source_batches(
    candidate_blocks: DataFrame, rules: PassageConfig
) -> Iterator[DataFrame]:
    """Yield each rare shingle's source blocks in batches of increasing size.

    The first batch has only the earliest block, as it is a possible source for all the others.
    Identical blocks are deduplicated to the first, which matches everything the later ones would.
    """
    distinct_blocks = first_per_key(
        candidate_blocks, ["held", "words"], ["document.doc_id", "block"]
    )
    source_shingles = materialise(
        distinct_blocks.mapInArrow(
            partial(_emit_source_shingles, rules), _SOURCE_SHINGLES_SCHEMA
        ),
        "offered",
    )
    source_shingles = source_shingles.withColumnsRenamed(
        {"block": "source_block", "doc_id": "source_id"}
    )
    yield first_per_key(
        source_shingles.filter("earliest"), ["shingle"], ["source_block"]
    )
    low = 0
    high = _FIRST_LOT
    max_bucket = source_shingles.agg(F.max("turn")).first()[0] or 0
    while low <= max_bucket:
        yield source_shingles.filter(F.col("turn").between(low, high - 1))
        low, high = high, high * _LOT_GROWTH


def _apply_matches(
    blocks: DataFrame, matches: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Mark the words removed by matches in each block or its neighbours, and clear resolved passages from ``held``."""
    removal_masks = _build_removal_masks(matches, rules).selectExpr(
        "xxhash64(document, start) AS block", "cut", "cut_next"
    )
    updates = union_all(
        removal_masks, matches.select("block", "settled"), fill_missing=True
    ).groupBy("block")
    updates = updates.agg(
        *(
            F.bit_or(name).alias(f"new_{name}")
            for name in ("cut", "cut_next", "settled")
        )
    )
    masks = {
        name: F.expr(f"{name} | coalesce(new_{name}, 0)")
        for name in ("cut", "cut_next")
    }
    masks["held"] = F.expr("held & ~coalesce(new_settled, 0)")
    return (
        blocks.join(updates, "block", "left").withColumns(masks).select(blocks.columns)
    )


def _filter_unresolved_blocks(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the blocks in which a ``held`` passage still has removable words."""
    for batch in split_batches(batches, "words", 4 * _EXCERPT_BYTES_PER_BATCH):
        _, seen_earlier = _get_shingle_frequencies(batch, rules)
        yield batch.filter(
            (
                _unpack_bitmasks(batch["held"])
                & _has_removable_words(
                    seen_earlier, _get_removed_word_flags(batch), rules
                )
            ).any(axis=1)
        )


def _emit_source_shingles(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shared shingle with a mask of the ``held`` passages that have it among their rarest.

    ``turn`` is a hash bucket that spreads a shingle's source blocks evenly over a range sized by its frequency.
    """
    for batch in split_batches(batches, "words", _EXCERPT_BYTES_PER_BATCH):
        frequencies, seen_earlier = _get_shingle_frequencies(batch, rules)
        shingles, ranks, max_ranks = _rank_shingles_by_rarity(batch, frequencies, rules)
        is_eligible = _unpack_bitmasks(batch["held"]) & (
            _sliding_sums(frequencies > 0, rules.width) >= rules.min_shared
        )
        source_masks = _build_prefix_filter_masks(
            ranks, np.where(is_eligible, max_ranks, -1), rules
        )
        indices, source_masks, counts = _deduplicate_block_shingles(
            shingles, np.where(frequencies > 0, source_masks, 0)
        )
        bucket = (
            (batch["block"].to_numpy()[indices[0]] & 0xFFFFFFFF)
            / 2**32
            * frequencies[indices]
            / counts
        ).astype(np.int64)
        yield _build_shingle_batch(
            batch,
            indices[0],
            shingles[indices],
            held=source_masks,
            earliest=~seen_earlier[indices],
            turn=bucket,
        )


def _emit_probe_shingles(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe shingle with the ``open`` passages for which it may find a source that removes more words.

    Such a source shares a shingle that covers or follows the passage's first remaining word, and symmetrically
    for the last. Similar passages join on their rarest shared shingle, so shingles more frequent than all of
    those are skipped. This avoids comparing leftover words next to heavily duplicated text with every copy.
    """
    positions = np.arange(rules.width)
    for batch in split_batches(batches, "words", _EXCERPT_BYTES_PER_BATCH):
        (frequencies, seen_earlier), is_removed = _get_shingle_frequencies(
            batch, rules
        ), _get_removed_word_flags(batch)
        shingles, ranks, max_ranks = _rank_shingles_by_rarity(batch, frequencies, rules)
        remaining = sliding_window_view(~is_removed, rules.min_words, axis=1)
        seen_ranks = sliding_window_view(
            np.where(seen_earlier, ranks, -1), rules.width, axis=1
        )
        for direction in (1, -1):
            reaches_remaining = (
                positions
                > remaining[:, :, ::direction].argmax(axis=2)[:, :, None]
                - rules.shingle_words
            )
            max_ranks = np.minimum(
                max_ranks,
                seen_ranks[:, :, ::direction].max(
                    axis=2, where=reaches_remaining, initial=-1
                ),
            )
        is_unresolved = _unpack_bitmasks(batch["held"]) & _has_removable_words(
            seen_earlier, is_removed, rules
        )
        probe_masks = _build_prefix_filter_masks(
            ranks, np.where(is_unresolved, max_ranks, -1), rules
        )
        indices, probe_masks, _ = _deduplicate_block_shingles(
            shingles, np.where(seen_earlier, probe_masks, 0)
        )
        yield _build_shingle_batch(
            batch, indices[0], shingles[indices], open=probe_masks
        )


def _deduplicate_block_shingles(
    shingles: np.ndarray, masks: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Deduplicate each block's shingles with nonzero masks, returning their first indices, OR-ed masks and counts.

    Repetitive text has the same shingle at many positions, which would cause a many-to-many join with a source.
    """
    row, position = np.nonzero(masks)
    position = position[np.lexsort((shingles[row, position], row))]
    sorted_shingles = shingles[row, position]
    group_starts = np.flatnonzero(
        (np.diff(row, prepend=-1) != 0)
        | (sorted_shingles != np.roll(sorted_shingles, 1))
    )
    merged_masks = np.bitwise_or.reduceat(masks[row, position], group_starts)
    return (
        (row[group_starts], position[group_starts]),
        merged_masks,
        np.diff(group_starts, append=len(row)),
    )


def _get_shingle_frequencies(
    blocks: pa.RecordBatch, rules: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's frequency (0 if unique to its document) and whether an earlier document has it."""
    shared = blocks["shared"].flatten()
    shape = (len(blocks), _BLOCK_SIZE + rules.width - 1)
    indices = (
        np.repeat(np.arange(len(blocks)), blocks["shared"].value_lengths()),
        shared.field("place").to_numpy(),
    )
    frequencies = np.zeros(shape, np.int64)
    seen_earlier = np.zeros(shape, np.bool_)
    frequencies[indices], seen_earlier[indices] = np.asarray(
        shared.field("uses")
    ), np.asarray(shared.field("earlier"))
    return frequencies, seen_earlier


def _rank_shingles_by_rarity(
    blocks: pa.RecordBatch, uses: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return each block's shingles, their ranks (rarest first) and the maximum rank in each passage's prefix.

    The prefix is one shingle longer than the mismatches allowed, so the prefixes of similar passages always overlap.
    """
    max_mismatches = rules.width - rules.min_shared
    shingles = hash_shingles(
        _to_word_matrix(blocks["words"], rules), rules.shingle_words
    )
    ranks = np.lexsort((shingles, uses)).argsort(axis=1).astype(np.int32)
    return (
        shingles,
        ranks,
        np.partition(
            sliding_window_view(ranks, rules.width, axis=1), max_mismatches, axis=2
        )[:, :, max_mismatches],
    )


def _build_prefix_filter_masks(
    ranks: np.ndarray, max_ranks: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """For each shingle, build a bitmask of the passages whose prefix contains it."""
    offsets = np.arange(ranks.shape[1])[:, None] - np.arange(_BLOCK_SIZE)
    return _pack_bitmasks(ranks[:, :, None] <= max_ranks[:, None, :]) & _pack_bitmasks(
        (offsets >= 0) & (offsets < rules.width)
    )


def _has_removable_words(
    seen_earlier: np.ndarray, cut: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Flag passages with enough ``seen_earlier`` shingles and a word not yet removed in the range they span."""
    passages = sliding_window_view(seen_earlier, rules.width, axis=1)
    first = np.arange(_BLOCK_SIZE) + passages.argmax(axis=2)
    stop = (
        np.arange(_BLOCK_SIZE) + rules.min_words - passages[:, :, ::-1].argmax(axis=2)
    )
    remaining_totals = np.pad(np.cumsum(~cut, axis=1), [(0, 0), (1, 0)])
    meets_threshold = _sliding_sums(seen_earlier, rules.width) >= rules.min_shared
    return meets_threshold & (
        np.take_along_axis(remaining_totals, stop, 1)
        > np.take_along_axis(remaining_totals, first, 1)
    )


def _get_removed_word_flags(blocks: pa.RecordBatch) -> np.ndarray:
    """Flag the ``words`` in each block that are already marked for removal."""
    length = len(blocks["words"][0].as_py()) // 4
    return np.pad(
        np.hstack(
            [_unpack_bitmasks(blocks["cut"]), _unpack_bitmasks(blocks["cut_next"])]
        ),
        [(0, 0), (0, length)],
    )[:, :length]


def _match_passages(
    rules: PassageConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare a block's ``open`` passages with a source's ``held`` ones, yielding spans and a ``settled`` mask."""
    for batch in split_batches(batches, "words", _EXCERPT_BYTES_PER_BATCH // 4):
        shingles = hash_shingles(
            _to_word_matrix(batch["words"], rules), rules.shingle_words
        )
        source_shingles = hash_shingles(
            _to_word_matrix(batch["source_words"], rules), rules.shingle_words
        )
        is_matched = _find_matching_words(
            shingles,
            source_shingles,
            _unpack_bitmasks(batch["open"]),
            batch["held"].to_numpy(),
            rules,
        )
        group_starts = np.flatnonzero(
            np.append(True, np.diff(batch["block"].to_numpy()) != 0)
        )
        word_source_ids = np.where(
            is_matched, batch["source_id"].to_numpy()[:, None], np.iinfo(np.int64).max
        )
        is_matched = np.logical_or.reduceat(is_matched, group_starts)
        word_source_ids = np.minimum.reduceat(word_source_ids, group_starts)
        batch = batch.take(group_starts)

        seen_earlier = np.zeros((len(batch), shingles.shape[1]), np.bool_)
        seen_earlier[
            np.repeat(np.arange(len(batch)), batch["seen"].value_lengths()),
            batch["seen"].flatten().to_numpy(),
        ] = True
        resolved_masks = ~_pack_bitmasks(
            _has_removable_words(
                seen_earlier, _get_removed_word_flags(batch) | is_matched, rules
            )
        )
        rows, edges = np.nonzero(
            np.diff(is_matched, axis=1, prepend=False, append=False)
        )
        row, first = rows[::2], edges[::2]
        source_ids = np.minimum.reduceat(
            word_source_ids.ravel(), row * is_matched.shape[1] + first
        )
        spans = _build_result_batch(
            batch, row, first, edges[1::2], pa.nulls(len(row), pa.int64())
        )
        spans = spans.set_column(
            spans.schema.get_field_index("source_id"), "source_id", pa.array(source_ids)
        )
        yield spans.append_column("block", batch["block"].take(row)).append_column(
            "settled", pa.array(resolved_masks[row])
        )


def _find_matching_words(
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    is_probe: np.ndarray,
    held: np.ndarray,
    rules: PassageConfig,
) -> np.ndarray:
    """Flag the words from the first to the last shingle that a probe passage shares with a similar ``held`` one."""
    offsets = np.arange(shingles.shape[1])[:, None] - np.arange(_BLOCK_SIZE)
    coverage_masks = _pack_bitmasks((offsets >= 0) & (offsets < rules.width))
    is_equal = shingles[:, :, None] == source_shingles[:, None, :]
    row, position, source_position = np.unravel_index(
        np.flatnonzero(is_equal), is_equal.shape
    )
    source_masks = np.zeros(shingles.shape, "<i8")
    np.bitwise_or.at(
        source_masks, (row, position), coverage_masks[source_position] & held[row]
    )
    in_passage = np.unpackbits(
        source_masks[:, :, None].view(np.uint8), axis=2, bitorder="little"
    )
    totals = np.pad(
        np.cumsum(in_passage, axis=1, dtype=np.min_scalar_type(shingles.shape[1])),
        [(0, 0), (1, 0), (0, 0)],
    )
    meets_threshold = (
        totals[:, rules.width :] - totals[:, : -rules.width] >= rules.min_shared
    ) & is_probe[:, :, None]

    # These counts are too high only when one source shingle matches several shingles in the block.
    overcounted = (
        np.bincount(
            row * shingles.shape[1] + source_position, minlength=shingles.size
        ).reshape(shingles.shape)
        > 1
    ).any(axis=1)
    passages, source_passages, flags = (
        sliding_window_view(side, rules.width, axis=1)
        for side in (shingles, source_shingles, in_passage)
    )
    max_stops = np.zeros((len(shingles), _BLOCK_SIZE + rules.min_words - 1), np.int64)
    pairs = np.flatnonzero(meets_threshold)
    for chunk in np.array_split(pairs, len(pairs) // _PASSAGE_PAIRS_PER_BATCH + 1):
        row, start, source_start = np.unravel_index(chunk, meets_threshold.shape)
        is_similar = np.ones(len(row), np.bool_)
        needs_exact_count = overcounted[row]
        sides = (
            passages[row[needs_exact_count], start[needs_exact_count]],
            source_passages[row[needs_exact_count], source_start[needs_exact_count]],
        )
        is_similar[needs_exact_count] = _count_shared_hashes(*sides) >= rules.min_shared
        row, start, shared = (
            row[is_similar],
            start[is_similar],
            flags[row[is_similar], start[is_similar], source_start[is_similar]],
        )
        stop = start + rules.min_words - shared[:, ::-1].argmax(axis=1)
        np.maximum.at(max_stops, (row, start + shared.argmax(axis=1)), stop)
    return np.maximum.accumulate(max_stops, axis=1) > np.arange(max_stops.shape[1])


def _build_result_batch(
    blocks: pa.RecordBatch,
    row: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
    content: pa.Array,
) -> pa.RecordBatch:
    start = blocks["start"].to_numpy()[row]
    columns = [
        blocks["document"].take(row),
        start + first,
        start + stop,
        blocks["source_id"].take(row),
        content,
    ]
    return pa.record_batch(
        columns, ["document", "start", "stop", "source_id", "content"]
    )


def _to_word_matrix(excerpts: pa.Array, rules: PassageConfig) -> np.ndarray:
    length = _BLOCK_SIZE + rules.min_words - 1
    return np.frombuffer(
        to_bytes_and_offsets(excerpts.fill_null(bytes(4 * length)))[0], np.uint32
    ).reshape(-1, length)


def _unpack_bitmasks(masks: pa.Array) -> np.ndarray:
    return (masks.to_numpy()[:, None] >> np.arange(_BLOCK_SIZE) & 1).astype(np.bool_)


def _pack_bitmasks(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<i8"
    )[..., 0]


def _sliding_sums(flags: np.ndarray, width: int) -> np.ndarray:
    totals = np.pad(np.cumsum(flags, axis=1, dtype=np.int32), [(0, 0), (1, 0)])
    return totals[:, width:] - totals[:, :-width]


def _count_shared_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise multiset intersection size of the hashes in ``left`` and ``right``."""
    n_rows, width = left.shape
    tagged = np.sort(np.hstack([left << 1, right << 1 | 1]), axis=1)
    is_group_start = np.ones(tagged.shape, np.bool_)
    is_group_start[:, 1:] = tagged[:, 1:] >> 1 != tagged[:, :-1] >> 1
    group_starts = np.flatnonzero(is_group_start)
    count_diffs = np.add.reduceat(
        2 * (tagged & 1).astype(np.int32).ravel() - 1, group_starts
    )
    return (
        width
        - np.bincount(group_starts // (2 * width), np.abs(count_diffs), n_rows) / 2
    )


def _trim_matching_runs(
    is_similar: np.ndarray, in_source: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and the first and last shared shingle positions for each run of similar passages."""
    rows, edges = np.nonzero(np.diff(is_similar, axis=1, prepend=False, append=False))
    row = rows[::2]
    first = edges[::2]
    last = edges[1::2] + width - 2
    positions = np.arange(in_source.shape[1])
    shared = (
        in_source[row] & (positions >= first[:, None]) & (positions <= last[:, None])
    )
    return row, shared.argmax(axis=1), positions[-1] - shared[:, ::-1].argmax(axis=1)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    document_window = Window.partitionBy("document").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
        )
        .withColumn("stretch", F.count_if("opens").over(document_window))
        .groupBy("document", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("source_id").alias("source_id"),
        )
        .drop("stretch")
    )


def _remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    def remove_from_text(text: str, spans: list[dict[str, int]]) -> str:
        char_offsets = [*find_word_spans(text)[0].tolist(), len(text)]
        edges = [
            0,
            *(char_offsets[span[key]] for span in spans for key in ("start", "stop")),
            len(text),
        ]
        return "".join(
            text[start:stop]
            for start, stop in zip(edges[::2], edges[1::2], strict=True)
        )

    pairs = zip(texts, passages.to_pylist(), strict=True)
    return pa.array(
        (
            remove_from_text(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ),
        pa.string(),
    )
