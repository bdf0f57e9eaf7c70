"""A distributed positional inverted index for exact phrase and proximity search.

The corpus is partitioned into segments of whole documents, and each segment stores its own posting
lists: the positions of each term. Building the index needs no shuffle, and even the most frequent
term is spread across all segments. A phrase is routed only to the segments that contain its rarest
term. Within a segment, that term's positions, minus its offset in the phrase, are intersected with
those of the remaining terms in ascending order of frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    chunk_by_size,
    sizes_to_offsets,
    encode_varints,
    concat_ranges,
    split_batches,
    decode_varints,
)
from closebell.llm.documents import DOCUMENT_FIELD, select_texts
from closebell.llm.words import split_words
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.storage.scratch import materialise, write_and_reload

SEGMENT_BYTES = 8 << 20

# Each row is either a term with its delta-encoded positions, or a document with its start position.
# Documents without words start at -1, so that a position lookup never resolves to them.
_ENTRIES_SCHEMA = (
    f"segment BIGINT, term STRING, words INT, gaps BINARY, {DOCUMENT_FIELD}, start INT"
)
_TERM, _DOCUMENT, _PHRASE = range(3)
_POSITION_SENTINEL = (1 << 32) - 1
_CANDIDATES_PER_BATCH = 500_000


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted phrase index that can be reused across searches."""

    entries: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index all words in ``docs`` and write the index to a new folder.

        Null and empty texts are recorded with zero words, texts longer than ``segment_bytes`` are
        indexed without splitting, and duplicate rows are indexed separately.
        """
        return cls(
            write_and_reload(
                select_texts(docs).mapInArrow(
                    partial(_build_segments, segment_bytes), _ENTRIES_SCHEMA
                ),
                folder,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_ENTRIES_SCHEMA).parquet(folder))

    def lengths(self) -> DataFrame:
        """Return ``document`` and ``n_words`` for each indexed row."""
        return self.entries.filter("start IS NOT NULL").selectExpr(
            "document", "bigint(words) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return the ``document``, ``label`` and word range [``start``, ``stop``) of each phrase match.

        A phrase's ``terms`` must occur in order, with at most ``slop`` other words among them. Only the
        shortest match per start position is returned. Empty phrases match nothing, and duplicate
        phrases count once. The phrases do not need to fit in memory.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = materialise(
            phrases.selectExpr("string(label) AS label", "terms").distinct(), "phrases"
        )
        phrase_terms = phrases.select(
            "label", "terms", F.posexplode("terms").alias("place", "term")
        )
        postings = apply_bloom_filter(
            self.entries.filter("term IS NOT NULL"), phrase_terms, "term"
        ).select("segment", "term", "words", "gaps")
        frequencies = postings.groupBy("term").agg(F.sum("words").alias("frequency"))
        phrase_plans = (
            lookup(phrase_terms, frequencies, "term")
            .groupBy("label", "terms")
            .agg(
                F.sort_array(F.collect_list(F.struct("frequency", "place")))[
                    "place"
                ].alias("rarest_first")
            )
            .filter("size(rarest_first) = size(terms)")
            .withColumn("term", F.expr("terms[rarest_first[0]]"))
        )
        search_input = union_all(
            postings.drop("words").withColumn("kind", F.lit(_TERM)),
            self.entries.filter("start IS NOT NULL").select(
                "segment", "document", "start", F.lit(_DOCUMENT).alias("kind")
            ),
            phrase_plans.join(postings.select("term", "segment"), "term").withColumn(
                "kind", F.lit(_PHRASE)
            ),
            fill_missing=True,
        )
        partitioned = search_input.repartition("segment").sortWithinPartitions(
            "segment", "kind", "start"
        )
        return partitioned.mapInArrow(
            partial(_search_segments, slop),
            f"{DOCUMENT_FIELD}, label STRING, start BIGINT, stop BIGINT",
        )


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in enumerate(
        split_batches(batches, "text", segment_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = split_words(batch["text"])
        term_counts = np.bincount(words.codes, minlength=len(words.terms))
        posting_offsets = sizes_to_offsets(term_counts)
        positions = (
            np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
            & _POSITION_SENTINEL
        )
        gaps = np.diff(positions, prepend=0)
        gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
        doc_lengths = np.diff(words.bounds)
        yield pa.record_batch(
            {
                "segment": np.full(len(term_counts), segment_id),
                "term": words.terms,
                "words": term_counts.astype(np.int32),
                "gaps": encode_varints(gaps, posting_offsets),
                "document": pa.nulls(len(term_counts), batch["document"].type),
                "start": pa.nulls(len(term_counts), pa.int32()),
            }
        )
        yield pa.record_batch(
            {
                "segment": np.full(len(batch), segment_id),
                "term": pa.nulls(len(batch), pa.string()),
                "words": doc_lengths.astype(np.int32),
                "gaps": pa.nulls(len(batch), pa.binary()),
                "document": batch["document"],
                "start": np.where(doc_lengths > 0, words.bounds[:-1], -1).astype(
                    np.int32
                ),
            }
        )


def _search_segments(
    slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one segment at a time and match its phrases batch by batch."""
    for _, segment_slices in groupby(
        _split_by_segment_and_kind(batches), itemgetter(0)
    ):
        entries_by_kind: dict[int, pa.RecordBatch] = {}
        for kind, kind_slices in groupby(segment_slices, itemgetter(1)):
            kind_batches = map(itemgetter(2), kind_slices)
            if kind == _PHRASE:
                segment = _Segment(entries_by_kind[_TERM], entries_by_kind[_DOCUMENT])
                for phrases in kind_batches:
                    yield from segment.matches(phrases, slop)
            else:
                entries_by_kind[kind] = pa.concat_batches(list(kind_batches))


def _split_by_segment_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        segments = batch["segment"].to_numpy()
        kinds = batch["kind"].to_numpy()
        boundaries = np.flatnonzero(
            np.diff(segments, prepend=-1) | np.diff(kinds, prepend=-1)
        )
        for start, stop in pairwise([*boundaries.tolist(), len(batch)]):
            yield segments[start], kinds[start], batch[start:stop]


class _Segment:
    """One segment's postings, stored as a sorted array of packed (term id, position) values."""

    def __init__(self, terms: pa.RecordBatch, documents: pa.RecordBatch) -> None:
        self._terms = terms["term"]
        self._documents = documents
        gaps, self._lists = decode_varints(terms["gaps"])
        prefix_sums = sizes_to_offsets(gaps)
        term_bases = (np.arange(len(terms)) << 32) - prefix_sums[self._lists[:-1]]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(term_bases, np.diff(self._lists)), 1 << 62
        )

    def matches(self, phrases: pa.RecordBatch, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield phrase matches, processing candidates in chunks of bounded size."""
        phrase_lengths = phrases["terms"].value_lengths().to_numpy()
        phrase_offsets = sizes_to_offsets(phrase_lengths)[:-1]
        term_ids = (
            pc.index_in(phrases["terms"].flatten(), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        term_order = phrases["rarest_first"].flatten().to_numpy()
        eligible_phrases = np.flatnonzero(
            np.minimum.reduceat(term_ids, phrase_offsets) >= 0
        )
        rarest_terms = term_ids[phrase_offsets + term_order[phrase_offsets]][
            eligible_phrases
        ]
        posting_counts = np.diff(self._lists)[rarest_terms]
        document_starts = self._documents["start"].to_numpy()

        for chunk in chunk_by_size(posting_counts * (slop + 1), _CANDIDATES_PER_BATCH):
            phrase_idx = np.repeat(eligible_phrases[chunk], posting_counts[chunk])
            anchors = (
                self._postings[
                    concat_ranges(
                        self._lists[rarest_terms[chunk]], posting_counts[chunk]
                    )
                ]
                & _POSITION_SENTINEL
            )
            starts = (anchors - term_order[phrase_offsets[phrase_idx]])[
                :, None
            ] - np.arange(slop + 1)
            candidates = np.unique(((phrase_idx[:, None] << 32) + starts)[starts >= 0])
            phrase_idx = candidates >> 32
            start = candidates & _POSITION_SENTINEL

            for step in range(phrase_lengths.max()):
                term_pos = term_order[
                    phrase_offsets[phrase_idx]
                    + np.minimum(step, phrase_lengths[phrase_idx] - 1)
                ]
                distance = self._next(
                    term_ids[phrase_offsets[phrase_idx] + term_pos], start + term_pos
                ) - (start + term_pos)
                within_slop = distance <= np.where(term_pos > 0, slop, 0)
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            stop = start + 1
            for term_pos in range(1, phrase_lengths.max()):
                active = np.flatnonzero(phrase_lengths[phrase_idx] > term_pos)
                stop[active] = (
                    self._next(
                        term_ids[phrase_offsets[phrase_idx[active]] + term_pos],
                        stop[active],
                    )
                    + 1
                )

            doc_idx, end_doc_idx = (
                np.searchsorted(document_starts, [start, stop - 1], "right") - 1
            )
            is_match = (stop - start <= phrase_lengths[phrase_idx] + slop) & (
                doc_idx == end_doc_idx
            )
            yield pa.record_batch(
                {
                    "document": self._documents["document"].take(doc_idx[is_match]),
                    "label": phrases["label"].take(phrase_idx[is_match]),
                    "start": (start - document_starts[doc_idx])[is_match],
                    "stop": (stop - document_starts[doc_idx])[is_match],
                }
            )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or ``_POSITION_SENTINEL`` if none."""
        next_postings = self._postings[
            np.searchsorted(self._postings, (term_ids << 32) + positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), _POSITION_SENTINEL)
