"""Ordinal toxicity scoring, trained on labelled documents with cumulative-link regression.

Features indicate whether a word or stem occurs in a text at least once, twice or three times, which
distinguishes isolated from repeated use. Spark counts the features over the training examples and selects
those that are significantly more common in toxic ones. The regression is fitted on the resulting bounded,
sparse matrix, and then scores full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import chunk_by_bytes, sizes_to_offsets, split_batches
from closebell.llm.documents import pack_rows, select_texts, unpack_rows
from closebell.llm.ordinal import OrdinalModel, fit_ordinal
from closebell.llm.words import STEM_MARK, WordForms, count_forms, split_words
from closebell.storage.scratch import materialise, temporary_scratch

# Minimum G-test statistic for a feature to be selected (p = 0.001).
_CHI_SQUARED_THRESHOLD = 10.83
# A word is a toxicity marker if at least this fraction of the examples containing it are toxic.
_MARKER_SHARE = 0.95
# Minimum distinct marker counts for a toxic example to be graded moderate and severe, respectively.
_MARKER_STEPS = (2, 4)
# Each word form has one binary feature per minimum occurrence count.
_TERM_COUNT_THRESHOLDS = np.array([1, 2, 3], np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation settings for training.

    Attributes:
        max_examples: maximum number of labelled documents to train on. Larger inputs are sampled by id hash.
        max_features: maximum number of features to keep, ranked by significance.
        max_entries: maximum number of (example, feature) pairs held in memory during training.
        stem_lengths: prefix lengths used as stems, so that inflected and unseen forms are recognised.
        l1: L1 penalty, which leaves most weights at zero.
        l2: L2 penalty, which keeps weights finite when features separate the grades perfectly.
    """

    max_examples: int = 50_000
    max_features: int = 10_000
    max_entries: int = 3_000_000
    stem_lengths: tuple[int, ...] = (4, 5, 6)
    l1: float = 0.1
    l2: float = 0.01


@dataclass(frozen=True)
class Features:
    """Feature vocabulary. Feature ``i`` is set if the word or stem ``forms[i]`` occurs at least ``uses[i]`` times."""

    forms: pa.Array
    uses: np.ndarray
    stem_lengths: tuple[int, ...]

    def take(self, indices: np.ndarray) -> Features:
        """Return the features at the given indices."""
        return Features(self.forms.take(indices), self.uses[indices], self.stem_lengths)

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of text and feature indices for every feature present, ordered by text."""
        encoded_forms = self.forms.dictionary_encode()
        feature_lookup = np.full(
            (len(encoded_forms.dictionary), len(_TERM_COUNT_THRESHOLDS)), -1
        )
        feature_lookup[
            encoded_forms.indices.to_numpy(),
            np.searchsorted(_TERM_COUNT_THRESHOLDS, self.uses),
        ] = np.arange(len(self.uses))
        words = split_words(texts)
        forms = WordForms.of(words, self.stem_lengths)
        vocab_indices = (
            pc.index_in(forms.names, encoded_forms.dictionary)
            .fill_null(-1)
            .to_numpy()[forms.places]
        )
        text_indices, form_indices, counts = count_forms(words, vocab_indices)
        pair_indices, threshold_indices = np.nonzero(
            (feature_lookup[form_indices] >= 0)
            & (counts[:, None] >= _TERM_COUNT_THRESHOLDS)
        )
        return (
            text_indices[pair_indices],
            feature_lookup[form_indices[pair_indices], threshold_indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model, whose ``regression`` has one weight for each of the ``features``."""

    features: Features
    regression: OrdinalModel

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's expected ``severity``, median ``grade`` and ``p_toxic`` (probability of grade > 0)."""
        scores = np.zeros(len(texts))
        for chunk in chunk_by_bytes(texts):
            scores[chunk] = self.regression.scores(
                *self.features.found_in(texts[chunk]), chunk.stop - chunk.start
            )
        grades = self.regression.grades
        exceedance_probs = self.regression.exceedance(scores)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        columns = [
            grade_probs @ grades,
            grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32),
            grade_probs @ (grades > 0),
        ]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels``, which map ``doc_id`` to ``grade`` (0 is clean, higher is more toxic).

    Binary labels are first expanded into severity grades. A toxic example is mild (1) by default,
    moderate (2) with at least two distinct marker words, and severe (3) with at least four. A marker is
    a word that rarely occurs outside toxic examples. This never changes whether an example is toxic.

    Labels with a null or no matching document are ignored. Labels are deduplicated by id and by text,
    keeping the highest grade. Unless both clean and toxic examples exist, the model always predicts clean.
    """
    with temporary_scratch():
        examples = materialise(
            _sample_training_examples(docs, labels, config.max_examples), "examples"
        )
        feature_stats = _select_significant_features(examples, config)
        features = Features(
            feature_stats["form"].combine_chunks(),
            feature_stats["uses"].to_numpy(),
            config.stem_lengths,
        )
        encoder = partial(_encode_examples, features)
        matrix = (
            examples.mapInArrow(encoder, "key BIGINT, grade INT, features ARRAY<INT>")
            .toArrow()
            .sort_by("key")
        )
    feature_lists = matrix["features"].combine_chunks()
    grades = matrix["grade"].to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy().astype(np.int64)
    if grades.all():
        grades = np.zeros_like(grades)
    elif grades.max() == 1:
        toxic_fraction = (
            feature_stats["toxic"].to_numpy() / feature_stats["n"].to_numpy()
        )
        is_marker = (
            (toxic_fraction >= _MARKER_SHARE)
            & (features.uses == 1)
            & ~np.asarray(pc.ends_with(features.forms, STEM_MARK))
        )
        grades = grades * (
            1
            + np.digitize(
                np.bincount(row_indices, is_marker[feature_indices], len(grades)),
                _MARKER_STEPS,
            )
        )
    regression = fit_ordinal(
        row_indices, feature_indices, grades, len(feature_stats), config.l1, config.l2
    )
    nonzero_indices = np.flatnonzero(regression.weights)
    return ToxicityModel(
        features.take(nonzero_indices),
        OrdinalModel(
            regression.weights[nonzero_indices],
            regression.thresholds,
            regression.grades,
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_toxic: float = 0.5
) -> DataFrame:
    """Add ``severity``, ``grade``, ``p_toxic`` and a ``toxic`` flag (``p_toxic >= max_p_toxic``) to every row.

    Null and empty texts have no features and get the lowest severity. Long texts are not truncated. Ids are
    ignored, and duplicate rows get the same score. Other columns pass through unless they have one of these names.
    """
    scored = pack_rows(docs).withColumn("found", _predict_toxicity(model))
    columns = {name: F.col("found")[name] for name in ("severity", "grade", "p_toxic")}
    return unpack_rows(scored, **columns, toxic=columns["p_toxic"] >= max_p_toxic)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, max_p_toxic: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, leaving all columns unchanged."""
    return unpack_rows(
        pack_rows(docs).filter(_predict_toxicity(model)["p_toxic"] < max_p_toxic)
    )


def _predict_toxicity(model: ToxicityModel) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        return model.assess(texts)

    return F.arrow_udf(assess, "severity DOUBLE, grade INT, p_toxic DOUBLE")("text")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct labelled texts, returning ``key``, ``text`` and ``grade``."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(grade) AS grade"
    ).dropna()
    # Downsample first so the sort sees about twice the limit, regardless of the number of labels.
    downsampled = valid_labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(valid_labels.count(), 1)) < 2 * limit
    )
    max_grades = downsampled.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = max_grades.orderBy(F.hash("doc_id"), "doc_id").limit(limit)
    texts = (
        select_texts(docs)
        .select("document.*", "text")
        .join(F.broadcast(materialise(sample, "labels")), "doc_id")
    )
    return texts.groupBy(F.col("text_hash").alias("key")).agg(
        F.first("text").alias("text"), F.max("grade").alias("grade")
    )


def _select_significant_features(
    examples: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Select (``form``, ``uses``) features by G-test, with their total (``n``) and ``toxic`` example counts."""
    total_count, toxic_count = examples.select(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    counter = partial(_count_features, config.stem_lengths)
    counts = examples.mapInArrow(
        counter, "form STRING, uses INT, n BIGINT, toxic BIGINT"
    )
    counts = counts.groupBy("form", "uses").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    g_statistic = 2 * (
        _log_likelihood(F.col("toxic"), F.col("n"))
        + _log_likelihood(toxic_count - F.col("toxic"), total_count - F.col("n"))
        - _log_likelihood(F.lit(toxic_count), F.lit(total_count))
    )
    significant = counts.withColumn("evidence", g_statistic).filter(
        f"toxic * {total_count} > n * {toxic_count} AND evidence >= {_CHI_SQUARED_THRESHOLD}"
    )
    ranked = (
        significant.orderBy(F.desc("evidence"), "form", "uses")
        .limit(config.max_features)
        .toArrow()
    )
    return ranked.slice(
        0,
        np.searchsorted(np.cumsum(ranked["n"].to_numpy()), config.max_entries, "right"),
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Compute the binomial log-likelihood at the observed success rate."""
    return sum(
        F.coalesce(n * F.log(F.try_divide(n, trials)), F.lit(0.0))
        for n in (successes, trials - successes)
    )


def _count_features(
    stem_lengths: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        forms = WordForms.of(words, stem_lengths)
        text_indices, form_indices, counts = count_forms(words, forms.places)
        is_toxic = batch["grade"].to_numpy()[text_indices] > 0
        for threshold in _TERM_COUNT_THRESHOLDS:
            meets_threshold = counts >= threshold
            doc_counts, toxic_counts = (
                np.bincount(form_indices[mask], minlength=len(forms.names))
                for mask in (meets_threshold, meets_threshold & is_toxic)
            )
            columns = {
                "form": forms.names,
                "uses": np.full(len(doc_counts), threshold),
                "n": doc_counts,
                "toxic": toxic_counts,
            }
            yield pa.record_batch(columns).filter(doc_counts > 0)


def _encode_examples(
    known: Features, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        text_indices, feature_indices = known.found_in(batch["text"])
        offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(batch))
        ).astype(np.int32)
        feature_lists = pa.ListArray.from_arrays(
            offsets, feature_indices.astype(np.int32)
        )
        yield batch.select(["key", "grade"]).append_column("features", feature_lists)
