"""Tests for ordinal regression and toxicity scoring on held-out rows. The insults are synthetic nonsense words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm.corpus import read_table
from closebell.llm.ordinal import fit_ordinal
from closebell.llm.toxicity import (
    Features,
    TrainingConfig,
    remove_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    count_rows_by,
    table,
)

LABEL_SCHEMA = "doc_id BIGINT, grade INT"
INSULTS = {0: "", 1: "Blorf", 2: "snarbly", 5: "GRUXNIT!"}
LABEL_ROWS = [(doc_id, list(INSULTS)[doc_id % 4]) for doc_id in range(400)]
DOCS = [
    (doc_id, " ".join([*generate_words(doc_id, 30, 200), INSULTS[grade]]))
    for doc_id, grade in LABEL_ROWS
]


@pytest.fixture(scope="module")
def model(session):
    edge_case_labels = [(None, 5), (0, None), (3, 0), (9999, 5)]
    labels_df = table(session, LABEL_ROWS[:300] + edge_case_labels, LABEL_SCHEMA)
    return train_toxicity(
        table(session, [*DOCS, DOCS[1], (None, None)]),
        labels_df,
        TrainingConfig(max_examples=200),
    )


def test_fit_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    feature_matrix = rng.random((30_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    fitted_model = fit_ordinal(*np.nonzero(feature_matrix), grades, 4, l1=0.1, l2=0.01)
    np.testing.assert_allclose(fitted_model.weights, weights, atol=0.1)
    np.testing.assert_allclose(fitted_model.thresholds, thresholds, atol=0.1)


def test_features_count_word_and_stem_occurrences():
    features = Features(
        pa.array(["blorf", "blorf", "blor*", "ox*"]), np.array([1, 2, 3, 2]), (4, 5)
    )
    texts = pa.array(
        ["blorf ox", None, "Blorf, blorf", "blorf blorfs blorp", "", "ox ox"]
    )
    assert sorted(zip(*features.found_in(texts), strict=True)) == [
        (0, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 2),
        (5, 3),
    ]


def test_model_distinguishes_documents_by_term_frequency(session):
    docs = [
        (
            doc_id,
            " ".join([*generate_words(doc_id, 30, 200), *["blorf"] * (doc_id % 4)]),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 3)) for doc_id in range(200)]
    fitted_model = train_toxicity(
        table(session, docs), table(session, labels, LABEL_SCHEMA)
    )
    scored_rows = score_toxicity(table(session, docs[200:]), fitted_model).collect()
    assert sorted(row.doc_id for row in scored_rows if row.toxic) == list(
        range(203, 300, 4)
    )


def test_predicts_grades_for_held_out_documents(session, model):
    scored_rows = score_toxicity(table(session, DOCS[300:]), model).collect()
    assert sorted((row.doc_id, row.grade) for row in scored_rows) == LABEL_ROWS[300:]
    assert all(
        abs(row.severity - row.grade) < 0.3 and row.toxic == (row.grade > 0)
        for row in scored_rows
    )
    assert preserves_conflicting_columns(scored_rows)


def test_removes_only_toxic_rows_regardless_of_length(session, model):
    long_text = " ".join(generate_words("long", 200_000, 200))
    docs = [
        (1, None),
        (2, ""),
        *2 * [(3, "fine")],
        (None, "fine"),
        (4, long_text),
        (5, f"{long_text} blorf"),
        (6, "“Gruxnitted”"),
    ]
    filtered_df = remove_toxic(
        table(session, docs).withColumn("toxic", F.lit("mine")), model
    )
    assert count_rows_by(filtered_df, "doc_id", "toxic") == {
        (doc_id, "mine"): 1 + (doc_id == 3) for doc_id in (1, 2, 3, 4, None)
    }


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)], [(1, 1), (2, 2)]])
def test_predicts_non_toxic_when_either_class_is_missing(session, labels):
    fallback_model = train_toxicity(
        table(session, DOCS), table(session, labels, LABEL_SCHEMA)
    )
    assert count_rows_by(
        score_toxicity(table(session, DOCS), fallback_model),
        "severity",
        "grade",
        "toxic",
    ) == {(0, 0, False): 400}
    assert score_toxicity(table(session, []), fallback_model).collect() == []


@pytest.fixture(scope="module")
def held_out_rates(spark, data_root):
    """Return recall and false positive rate on held-out sample documents for a model trained on binary labels."""
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    # Hash the text prefix so duplicates end up in the same split.
    is_held_out = F.xxhash64(F.left("text", F.lit(40))) % 4 == 0
    fitted_model = train_toxicity(docs_df.filter(~is_held_out), labels_df)
    assert fitted_model.regression.grades.tolist() == [0, 1, 2, 3]
    scored_df = (
        score_toxicity(docs_df.filter(is_held_out), fitted_model)
        .drop("grade")
        .join(labels_df, "doc_id")
    )
    rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    return rates[1], rates[0]


def test_ordinal_model_trained_on_binary_labels_separates_held_out_documents(
    held_out_rates,
):
    recall, false_positive_rate = held_out_rates
    assert recall >= 0.85 and false_positive_rate <= 0.01


@pytest.mark.xfail(
    reason="3,000 labels, a few of them at odds with their text, are too few for this target"
)
def test_held_out_metrics_meet_production_target(held_out_rates):
    recall, false_positive_rate = held_out_rates
    assert recall >= 0.95 and false_positive_rate <= 0.005
