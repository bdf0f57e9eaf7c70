"""Tests for stratified sharding against a reference that ranks each source in a single window partition."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import preserves_conflicting_columns, count_rows_by, table

SCHEMA = "doc_id BIGINT, source STRING"
SOURCE_SIZES = {"web": 1500, "books": 400, "": 90, None: 31, "code": 5}
DOCS = list(
    enumerate(source for source, size in SOURCE_SIZES.items() for _ in range(size))
)


@pytest.fixture(scope="module")
def assigned(session):
    return assign_shards(table(session, DOCS, SCHEMA), 7).collect()


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_shards_are_balanced_and_preserve_source_distribution(assigned):
    assert_shards_balanced_and_contiguous(assigned, 7)
    assert preserves_conflicting_columns(assigned)
    counts = Counter((row.shard, row.source) for row in assigned)
    assert all(
        abs(counts[shard, source] - size / 7) < 2.5
        for shard in range(7)
        for source, size in SOURCE_SIZES.items()
    )


def test_order_matches_global_sort(session, assigned):
    phase = "shiftrightunsigned(xxhash64(0, to_json(struct(source))), 11) / pow(2, 53)"
    rank = "row_number() OVER (PARTITION BY source ORDER BY xxhash64(0, doc_id)) - 1"
    fraction = F.expr(f"({rank} + {phase}) / count(*) OVER (PARTITION BY source)")
    expected = (
        table(session, DOCS, SCHEMA)
        .withColumn("fraction", fraction)
        .orderBy("fraction")
        .collect()
    )
    sorted_rows = sorted(assigned, key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in sorted_rows] == [row.doc_id for row in expected]


def test_assignment_depends_on_seed_but_not_input_order_or_band_bits(session, assigned):
    expected = Counter((row.doc_id, row.shard, row.slot) for row in assigned)
    reversed_df = table(session, DOCS[::-1], SCHEMA)
    assert (
        count_rows_by(
            assign_shards(reversed_df, 7, band_bits=2), "doc_id", "shard", "slot"
        )
        == expected
    )
    assert (
        count_rows_by(assign_shards(reversed_df, 7, seed=1), "doc_id", "shard", "slot")
        != expected
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "a"), (2, "b")], 9 * [(1, "a"), (None, None), (None, "a")]]
)
def test_assigns_slots_for_small_inputs_nulls_and_duplicates(session, docs):
    rows = assign_shards(
        table(session, docs, SCHEMA).withColumn("shard", F.lit("old")), 4
    ).collect()
    assert Counter((row.doc_id, row.source) for row in rows) == Counter(docs)
    assert_shards_balanced_and_contiguous(rows, 4)


def test_writes_shards_in_slot_order_without_python_udfs(session, tmp_path):
    assigned_df = assign_shards(
        session.range(100).selectExpr("id AS doc_id", "id % 3 AS source"), 2
    )
    assert not any(
        node in assigned_df._jdf.queryExecution().toString()
        for node in ("Python", "Arrow", "Pandas")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(50))
