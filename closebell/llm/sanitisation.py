"""Information-theoretic sanitisation: redact protected entities and the terms that disclose them.

An entity ``c`` has information content ``IC(c) = -log p(c)``. A term ``t`` discloses
``PMI(c; t) = log p(c, t) / (p(c) p(t))`` of it, or all of it if ``t`` never occurs without ``c``. The
probabilities are relative document frequencies over the corpus. An unsafe term is generalised to its
stem if the stem is safe by the same measure, and is removed otherwise.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from closebell.llm.arrays import chunk_by_bytes, split_batches
from closebell.llm.documents import pack_rows, unpack_rows
from closebell.llm.personal_data import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    compile_listed_pattern,
    find_mentions,
)
from closebell.llm.words import (
    WordForms,
    find_distinct_forms,
    split_words,
    find_word_spans,
)
from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.storage.scratch import keeps_only_result, materialise

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_OUTCOME_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
_PAIR_COLUMNS = ["entity", "term"]


@dataclass(frozen=True)
class SanitisationConfig:
    """Settings for protected entities and disclosure thresholds.

    Attributes:
        max_disclosure: a term is unsafe if it discloses at least this fraction of an entity's information.
        min_texts: minimum number of distinct texts in which an entity and a term must co-occur. In a
            single text, or its duplicates, every rare word would appear to identify the entity.
        stem_letters: number of letters kept when a term is generalised.
        listed: names to protect in addition to the built-in entity kinds.
    """

    max_disclosure: float = 0.8
    min_texts: int = 3
    stem_letters: int = 3
    listed: tuple[str, ...] = ()


def sanitise(
    docs: DataFrame, rules: SanitisationConfig = SanitisationConfig()
) -> DataFrame:
    """Sanitise each row's ``text`` and add the ``spans`` of the original text that were replaced.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]``, ``[PHONE]`` or ``[LISTED]``. A term that discloses
    an entity is replaced throughout every document that mentions the entity; its spans have the kind
    ``term`` and come last. Documents without entity mentions are neither modified nor shuffled.

    Null and empty texts are returned unchanged with no spans, and long texts are searched in full. Ids
    are ignored. Duplicate rows all count towards the probabilities and get the same result. Other
    columns pass through, and an existing ``spans`` column is overwritten.
    """
    annotated = _with_mentions(docs, rules)
    unchanged = unpack_rows(
        annotated.where("size(mentions) = 0"),
        text=F.col("row.text").cast("string"),
        spans=F.col("mentions"),
    )
    redacted = unpack_rows(
        _sanitised(docs, rules),
        text=F.col("outcome.text"),
        spans=F.col("outcome.spans"),
    )
    return union_all(unchanged, redacted)


@keeps_only_result
def disclosures(
    docs: DataFrame, rules: SanitisationConfig = SanitisationConfig()
) -> DataFrame:
    """Compute ``disclosure`` for each ``term`` and hashed ``entity`` that share at least ``rules.min_texts`` texts."""
    contexts = _contexts(_with_mentions(docs, rules).where("size(mentions) > 0"), rules)
    return _compute_disclosure_scores(docs, contexts, rules)


def _with_mentions(docs: DataFrame, rules: SanitisationConfig) -> DataFrame:
    listed_pattern = compile_listed_pattern(rules.listed)

    def detect_mentions(texts: pa.Array) -> pa.Array:
        prefilter_hits = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return pa.array(
            [
                (
                    find_mentions(text.as_py(), listed_pattern)
                    if hit or listed_pattern
                    else []
                )
                for text, hit in zip(texts, prefilter_hits, strict=True)
            ],
            _SPANS_TYPE,
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the column.
    return pack_rows(docs).withColumn(
        "mentions",
        F.arrow_udf(detect_mentions, from_arrow_type(_SPANS_TYPE)).asNondeterministic()(
            "text"
        ),
    )


@keeps_only_result
def _sanitised(docs: DataFrame, rules: SanitisationConfig) -> DataFrame:
    """Return ``row`` and ``outcome`` for each document with a mention. No copy of the original text is retained."""
    flagged = materialise(
        _with_mentions(docs, rules).where("size(mentions) > 0").drop("text"), "mentions"
    )
    flagged = flagged.withColumn("text", F.col("row.text").cast("string"))
    contexts = _contexts(flagged, rules)
    unsafe_pairs = _compute_disclosure_scores(docs, contexts, rules).where(
        F.col("disclosure") >= rules.max_disclosure
    )
    unsafe_pairs = materialise(unsafe_pairs.select(_PAIR_COLUMNS), "unsafe")
    unsafe_terms_by_text = (
        lookup(
            apply_bloom_filter(
                _explode_entity_term_pairs(contexts), unsafe_pairs, _PAIR_COLUMNS
            ),
            unsafe_pairs,
            _PAIR_COLUMNS,
            "left_semi",
        )
        .groupBy("text_hash")
        .agg(F.collect_set("term").alias("unsafe"))
    )

    def redact_texts(
        texts: pa.Array, mentions: pa.Array, unsafe_terms: pa.Array
    ) -> pa.Array:
        docs_with_terms = zip(
            _analyse_texts(texts, mentions, rules),
            unsafe_terms.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                document.sanitised(set(terms or ()))
                for document, terms in docs_with_terms
            ],
            _OUTCOME_TYPE,
        )

    outcome = F.arrow_udf(redact_texts, from_arrow_type(_OUTCOME_TYPE))(
        "text", "mentions", "unsafe"
    )
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    joined = lookup(
        flagged.select("*", "document.text_hash"),
        materialise(unsafe_terms_by_text, "terms"),
        "text_hash",
        "left",
    )
    return joined.select(row_without_text.alias("row"), outcome.alias("outcome"))


@keeps_only_result
def _contexts(flagged: DataFrame, rules: SanitisationConfig) -> DataFrame:
    """Return the number of ``copies``, hashed ``entities`` and distinct ``terms`` for each distinct text.

    Entities in fewer than ``rules.min_texts`` texts cannot meet the co-occurrence threshold and are dropped.
    """
    extracted = flagged.select("document.text_hash", "text", "mentions").mapInArrow(
        partial(_extract_entities_and_terms, rules),
        "text_hash BIGINT, entities ARRAY<STRING>, terms STRING",
    )
    texts = extracted.groupBy("text_hash").agg(
        F.count("*").alias("copies"),
        F.first("entities").alias("entities"),
        F.first("terms").alias("terms"),
    )
    texts = materialise(texts, "texts")
    mentions = texts.select(
        "text_hash",
        F.explode(F.transform("entities", lambda e: F.xxhash64(e))).alias("entity"),
    )
    frequent_entities = (
        mentions.groupBy("entity").count().where(F.col("count") >= rules.min_texts)
    )
    entities_by_text = (
        lookup(mentions, frequent_entities, "entity", "left_semi")
        .groupBy("text_hash")
        .agg(F.collect_list("entity").alias("entities"))
    )
    return texts.drop("entities").join(
        materialise(entities_by_text, "entities"), "text_hash"
    )


def _explode_entity_term_pairs(contexts: DataFrame) -> DataFrame:
    """Explode each text into (``entity``, ``term``) pairs. These far outnumber its words, so are never materialised."""
    terms = contexts.select(
        "text_hash",
        "copies",
        "entities",
        F.explode(F.split("terms", " ")).alias("term"),
    )
    return terms.select(
        "text_hash", "copies", F.explode("entities").alias("entity"), "term"
    )


def _compute_disclosure_scores(
    docs: DataFrame, contexts: DataFrame, rules: SanitisationConfig
) -> DataFrame:
    total_docs = F.lit(float(docs.count()))
    mentions = contexts.select("copies", F.explode("entities").alias("entity"))
    entity_counts = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    pair_counts = (
        _explode_entity_term_pairs(contexts)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(F.col("texts") >= rules.min_texts)
    )
    pair_counts = materialise(pair_counts, "pairs")
    # The pairs cover more of the vocabulary as the corpus grows, so count all terms, pre-aggregating in each task.
    partial_counts = (
        pack_rows(docs)
        .select("text")
        .mapInArrow(partial(_count_terms, rules), "term STRING, n BIGINT")
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))
    information_content = F.log(total_docs / F.col("with_entity"))
    mutual_information = information_content + F.log(
        F.col("with_both") / F.col("with_term")
    )
    pair_stats = lookup(
        lookup(pair_counts, entity_counts, "entity"), term_counts, "term"
    ).drop("texts")
    return pair_stats.withColumn(
        "disclosure", F.try_divide(mutual_information, information_content)
    )


def _count_terms(
    rules: SanitisationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        forms = WordForms.of(words, [rules.stem_letters])
        yield pa.record_batch(
            {
                "term": forms.names,
                "n": np.bincount(find_distinct_forms(words, forms.places)[1]),
            }
        )


def _extract_entities_and_terms(
    rules: SanitisationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        documents = _analyse_texts(batch["text"], batch["mentions"], rules)
        entities, terms = zip(
            *((document.entities(), document.terms()) for document in documents),
            strict=True,
        )
        columns = [
            batch["text_hash"],
            pa.array(entities, pa.list_(pa.string())),
            pa.array(terms, pa.string()),
        ]
        yield pa.record_batch(columns, ["text_hash", "entities", "terms"])


def _analyse_texts(
    texts: pa.Array, mentions: pa.Array, rules: SanitisationConfig
) -> Iterator[_Document]:
    for chunk in chunk_by_bytes(texts):
        words = split_words(texts[chunk])
        forms = WordForms.of(words, [rules.stem_letters])
        vocabulary = forms.names.to_numpy(zero_copy_only=False)
        codes_by_text = np.split(words.codes, words.bounds[1:-1])
        for text, spans, codes in zip(
            texts[chunk].to_pylist(),
            mentions[chunk].to_pylist(),
            codes_by_text,
            strict=True,
        ):
            yield _Document(
                text,
                [Span(**span) for span in spans],
                *vocabulary[forms.places[:, codes]],
            )


class _Document:
    """A text with its entity mentions and the words that do not overlap them."""

    def __init__(
        self, text: str, spans: list[Span], terms: np.ndarray, stems: np.ndarray
    ) -> None:
        starts, ends = find_word_spans(text)
        keep_mask = terms != ""
        for span in spans:
            keep_mask[
                np.searchsorted(ends, span.start, "right") : np.searchsorted(
                    starts, span.end
                )
            ] = False
        self._text, self._mentions = text, spans
        self._starts, self._ends, self._terms, self._stems = (
            values[keep_mask] for values in (starts, ends, terms, stems)
        )

    def entities(self) -> list[str]:
        """Return the distinct normalised entities mentioned in the text."""
        return sorted({normalise_entity(self._text, span) for span in self._mentions})

    def terms(self) -> str | None:
        """Return the distinct terms and stems as a space-separated string, or ``None`` if there are none."""
        return " ".join(sorted({*self._terms, *self._stems})) or None

    def sanitised(self, unsafe_terms: set[str]) -> dict[str, object]:
        """Redact mentions and unsafe terms, returning the text and spans. Overlapping spans share one replacement."""
        replacements = {span: f"[{span.kind.upper()}]" for span in self._mentions}
        if unsafe_terms:
            for start, end, term, stem in zip(
                self._starts, self._ends, self._terms, self._stems, strict=True
            ):
                if term in unsafe_terms or stem in unsafe_terms:
                    can_generalise = stem not in unsafe_terms and len(term) >= len(stem)
                    replacements[Span(TERM_KIND, int(start), int(end))] = (
                        stem if can_generalise else REDACTION_PLACEHOLDER
                    )
        parts, cursor = [], 0
        for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [self._text[cursor : span.start], replacements[span]]
            cursor = max(cursor, span.end)
        return {
            "text": "".join([*parts, self._text[cursor:]]),
            "spans": list(replacements),
        }
