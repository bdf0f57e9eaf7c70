"""End-to-end tests for the corpus pipeline. All texts, insults and addresses are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from closebell.llm.tokenizer import encode_word
from closebell.storage.scratch import materialise
from tests.llm.corpora import (
    preserves_conflicting_columns,
    generate_words,
    count_rows_by,
    table,
)

SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, spans STRING"
QUESTION = " ".join(generate_words("question", 20))
CLEAN_DOCS = [
    (doc_id, " ".join(generate_words(doc_id, 30, 200))) for doc_id in range(40)
]
TOXIC_DOCS = [
    (doc_id, " ".join(generate_words(doc_id, 30, 200)) + " blorf")
    for doc_id in range(40, 60)
]
RETAINED_DOCS = [
    *CLEAN_DOCS,
    (60, None),
    (None, "No id"),
    (61, " ".join(generate_words("long", 100_000, 200))),
]
DUPLICATE_DOCS = [CLEAN_DOCS[1], (70, CLEAN_DOCS[2][1].upper()), (71, "")]
CONTAMINATED_DOCS = [(80, f"See: {QUESTION}.")]
PII_DOCS = [(90, "Ask ann@example.org today")]


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, -1, "mine")
        for doc_id, text in RETAINED_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + PII_DOCS
    ]
    labels = [(doc_id, int(doc_id >= 40)) for doc_id in range(5, 55)]
    table(session, docs, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    table(session, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(folder / "labels.parquet")
    )
    table(session, [(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_removes_expected_rows_and_preserves_schema(session, folder):
    docs_df = session.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    counts_before = count_rows_by(docs_df, "doc_id", "text")
    for (_, stage), removed_docs in zip(
        corpus_pipeline.STAGES[:-1],
        [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, PII_DOCS],
        strict=True,
    ):
        docs_df = materialise(stage(session, docs_df, folder), "stage")
        counts_after = count_rows_by(docs_df, "doc_id", "text")
        assert (docs_df.dtypes, counts_before - counts_after) == (
            input_dtypes,
            Counter(removed_docs),
        )
        counts_before = counts_after
    assert preserves_conflicting_columns(docs_df.collect())
    assert count_rows_by(docs_df, "n_chars", "spans") == {
        (-1, "mine"): len(RETAINED_DOCS),
        (17, "mine"): 1,
    }


def test_run_encodes_retained_documents(session, folder, tokenizer):
    retained = [*RETAINED_DOCS, (90, "Ask [EMAIL] today")]
    expected = Counter(
        (doc_id, text or "", len(encode_word(tokenizer, text or "")))
        for doc_id, text in retained
    )
    assert (
        count_rows_by(
            corpus_pipeline.run(session, folder), "doc_id", "text", "n_tokens"
        )
        == expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(session, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            session, table(session, [], SCHEMA), folder
        ).collect()
        == []
    )
