"""Tests for atomic table writes, the shared scratch directory and the database export."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from closebell.session import run_concurrently
from closebell.sources.schemas import LONG, STRING, columns
from closebell.storage.scratch import materialise, get_checkpoint_dir, temporary_scratch
from closebell.storage.table import Table
from tests.builders import build_dataframe

SCHEMA = columns(key=STRING, value=LONG)


@pytest.fixture(params=[[], ["key"]], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "a table"),
        SCHEMA,
        key=["key"],
        partition_by=request.param,
    )


def rows(table, *pairs):
    return build_dataframe(table.spark, pairs, SCHEMA)


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_changes_apply_in_order(table):
    assert (table.version(), read_sorted_rows(table)) == (0, [])
    table.append(rows(table, ("gone", 0)))
    table.replace(rows(table, ("a", 1), ("a", 1), ("ab", 2), ("c", 3)))
    snapshot_df = table.read()
    table.merge(
        rows(table, ("a", 4), ("ab", 5)), retire=rows(table, ("a", 0), ("a", 0))
    )
    table.delete(rows(table, ("c", 0)))
    table.append(rows(table, ("c", 6)))
    assert read_sorted_rows(table) == [("a", 4), ("ab", 2), ("ab", 5), ("c", 6)]
    assert snapshot_df.count() == 4

    table.compact()
    assert read_sorted_rows(table) == [("a", 4), ("ab", 2), ("ab", 5), ("c", 6)]
    assert all(f"{table.version():010d}" in path for path in table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(table):
    table.replace(rows(table, ("a", 1)))
    failing_df = table.spark.range(0, 8, 1, 8).selectExpr(
        "'a' AS key", "IF(id = 7, raise_error('disk full'), id) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "attempt")
    assert (table.version(), table.has("attempt"), read_sorted_rows(table)) == (
        1,
        False,
        [("a", 1)],
    )
    table.append(rows(table, ("b", 2)), "attempt")
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_labelled_write_is_idempotent(table):
    table.append(rows(table, ("a", 1)), "batch_1")
    assert [
        tuple(row) for row in table.append(rows(table, ("a", 2)), "batch_1").collect()
    ] == [("a", 1)]
    assert read_sorted_rows(table) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(table), "../elsewhere")


def test_clone_does_not_modify_source_files(table, tmp_path):
    source_dir = tmp_path / "source"
    rows(table, ("a", 1), ("b", 2)).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.clone(str(source_dir))
    table.delete(rows(table, ("a", 0)))
    assert read_sorted_rows(table) == [("b", 2)]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_group_by_returns_one_row_per_key_when_deleted_keys_are_not_broadcast(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Table(session, str(tmp_path / "table"), SCHEMA, key=["key"])
    rows(table, ("a", 1), ("b", 2)).write.parquet(str(tmp_path / "source"))
    table.clone(str(tmp_path / "source"))
    table.merge(rows(table, ("a", 3)), retire=rows(table, ("b", 0)))
    totals_df = table.read().groupBy("key").agg(F.sum("value").alias("total"))
    assert [tuple(row) for row in totals_df.collect()] == [("a", 4)]
    assert [
        tuple(row) for row in totals_df.join(rows(table, ("a", 0)), "key").collect()
    ] == [("a", 4, 0)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialise(spark.range(3), "test").inputFiles()
    )


def test_temporary_scratch_removes_only_tables_created_in_its_scope(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialise(spark.range(3), "test")
    with temporary_scratch():
        (inner_df,) = run_concurrently(spark, lambda: materialise(outer_df, "test"))
        assert exists_on_disk(inner_df)
    assert (exists_on_disk(outer_df), exists_on_disk(inner_df)) == (True, False)


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
