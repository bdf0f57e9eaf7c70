"""Tests for the named corpus queries on the sample tables, against SQL or Python reference implementations."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebell.llm import queries
from closebell.llm.personal_data import ENTITY_KINDS
from tests.comparison import assert_same_rows, get_expected_rows
from tests.llm.corpora import reference_tokenize, count_rows_by
from tests.llm.test_sanitisation import reference_pii_matches
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Copy the small sample and add duplicate pages and embeddings under new IDs, since it contains none."""
    folder = tmp_path_factory.mktemp("sample")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        if name in ("pages", "embeddings"):
            table = pa.concat_tables(
                [table, table[:9].set_column(0, table.field(0), pa.array(range(-9, 0)))]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.embedding_near_duplicates,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), get_expected_rows(query.__name__, folder))


def test_removes_all_exact_duplicate_passages_and_only_similar_spans(
    spark, folder, texts
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_passages(spark, folder).collect()
    }
    seen = set()
    n_docs_with_duplicates = 0
    for doc_id, text in sorted(texts.items()):
        words = reference_tokenize(text)
        windows = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        repeated = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        assert (
            len(repeated)
            <= rows_by_id[doc_id].n_removed_words
            == len(words) - len(reference_tokenize(rows_by_id[doc_id].text))
        )
        seen.update(windows)
        n_docs_with_duplicates += bool(repeated)
    assert n_docs_with_duplicates > 10

    def get_shingles(doc_id, word_slice=slice(None)):
        words = reference_tokenize(texts[doc_id])[word_slice]
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    for row in rows_by_id.values():
        for start, stop, source_id in (
            map(int, span.split(":")) for span in row.passages.split(",") if span
        ):
            in_source = list(
                map(
                    set(get_shingles(source_id)).__contains__,
                    get_shingles(row.doc_id, slice(start, stop)),
                )
            )
            assert (
                source_id < row.doc_id
                and np.convolve(in_source, np.ones(46)).max() >= 41
            )


def test_pii_counts_and_spans_match_reference(spark, folder, texts):
    expected = Counter()
    for doc_id, text in texts.items():
        spans = reference_pii_matches(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        expected[
            doc_id,
            *map(kinds.count, ENTITY_KINDS),
            sha256(serialised_spans.encode()),
            serialised_spans,
        ] += 1
    result_df = queries.personal_data_spans(spark, folder)
    assert (
        count_rows_by(
            result_df,
            "doc_id",
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
            "spans",
        )
        == expected
    )


def test_shard_metadata_matches_documents(spark, folder, texts):
    result_df = queries.stratified_shards(spark, folder)
    expected = (
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    )
    assert count_rows_by(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)
    assert sorted(count_rows_by(result_df, "shard")) == list(zip(range(24)))


def test_fingerprints_are_formatted_as_hex(spark, folder, texts):
    expected = Counter(
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in texts.items()
    )
    assert (
        count_rows_by(
            queries.simhash_near_duplicates(spark, folder), "doc_id", "fingerprint"
        )
        == expected
    )


def test_digests_and_token_counts_match_tokenizer(spark, folder, texts, tokenizer):
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4").tobytes()),
            sha256(texts[doc_id].encode()),
        )
        for doc_id, token_ids in sorted(ids_by_doc.items())
    ]
    histogram_df = queries.token_length_histogram(spark, folder).select(
        "n_tokens", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(map(len, ids_by_doc.values()))


def test_scores_severity_for_every_document(spark, folder, texts):
    rows = queries.toxicity_severity(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        0 <= row.p_toxic <= row.severity + 1e-12 <= 3 and row.toxic == (row.grade > 0)
        for row in rows
    )
