"""A versioned Parquet table with atomic commits.

Plain Parquet does not support row deletes, and a failed overwrite loses the old table. Here each commit
is a Spark write to a new numbered directory, which becomes visible once its ``_SUCCESS`` marker exists.
Files are never rewritten or deleted, so a failed job leaves the table unchanged, and a DataFrame
remains a snapshot of the table at read time. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closebell.operators.key_filters import apply_bloom_filter
from closebell.operators.union import union_all
from closebell.storage.folders import Folder

_CHANGE_FOLDER = re.compile(r"change_id=(\d+)-(clone|replace|append|merge)-(\w*)")

# Tombstones (deleted keys) are broadcast as long as their files total no more than this size.
BROADCAST_KEY_BYTES = 16 << 20

# Sorted tables use small Parquet pages so that selective key filters can skip most of the data.
_SORTED_PAGE_ROWS = 2_000


def rebalance(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance partitions for well-sized output files, co-locating rows by ``partition_cols`` where they fit.

    Without this, a selective filter over a large table writes one tiny file per input split.
    """
    return rows.hint("rebalance", *partition_cols)


class _Commit(NamedTuple):
    folder: str
    number: int
    kind: str
    label: str


class Table:
    """A versioned Parquet table stored in a directory.

    Writes take an optional ``label`` of letters, digits and underscores as an idempotency key. A write
    whose label is already committed is skipped, so it is safe to retry after a restart.

    Args:
        schema: The declared schema. Writes are projected and cast to it.
        key: The columns on which ``merge`` matches rows to delete; they need not be unique.
        partition_by: Partition columns, so that filters on them prune files.
        sort_by: Sort columns within each file, so that filters on them skip row groups.
        cluster_by: Columns by which ``compact`` range-partitions rows across files. Defaults to
            ``partition_by`` followed by ``sort_by``.

    Attributes:
        on_change: Callback invoked after each commit made through this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.on_change: Callable[[], object] = lambda: None
        self._partition_by = list(partition_by)
        self._file_order = [*partition_by, *sort_by]
        self._cluster_by = list(cluster_by) or self._file_order
        self._retired_path = f"{path}/retired_keys"
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist."""
        return next(
            (
                commit.number
                for commit in reversed(self._attempts())
                if self._finished(commit)
            ),
            0,
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def last_label(self) -> str:
        """Return the most recently committed label, or an empty string if there is none."""
        labelled_commits = (
            commit for commit in reversed(self._attempts()) if commit.label
        )
        return next(
            (commit.label for commit in labelled_commits if self._finished(commit)), ""
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot or an earlier ``version``. The result is empty if the table does not exist.

        Small tombstone sets are applied with a broadcast anti join, avoiding a shuffle. For larger ones, a Bloom
        filter limits the shuffle to possibly deleted rows, at the cost of a second scan until the next ``compact``.
        """
        commits = self._in_force(version)
        rows = self._rows(commits)
        merges = [commit for commit in commits if commit.kind == "merge"]
        if not merges:
            return rows.drop("change_id")
        keys = self._retired_keys(merges)
        tombstones = keys.toDF(*(f"_{name}" for name in self.key), "_retired_by")
        is_deleted = F.expr(
            " AND ".join(
                [*(f"{name} = _{name}" for name in self.key), "change_id < _retired_by"]
            )
        )
        if (
            sum(
                self._folder.size_of(f"retired_keys/{commit.folder}")
                for commit in merges
            )
            <= BROADCAST_KEY_BYTES
        ):
            return rows.join(F.broadcast(tombstones), is_deleted, "left_anti").drop(
                "change_id"
            )
        live_matches = apply_bloom_filter(rows, keys, self.key).join(
            tombstones, is_deleted, "left_anti"
        )
        return union_all(
            apply_bloom_filter(rows, keys, self.key, rejects=True), live_matches
        ).drop("change_id")

    def keys_changed_since(self, version: int) -> DataFrame | None:
        """Return the keys of rows inserted or deleted after ``version``, without deduplicating them.

        Return ``None`` if the table has been fully rewritten since that version.
        """
        commits = [commit for commit in self._in_force() if commit.number > version]
        if commits and commits[0].kind in ("clone", "replace"):
            return None
        merges = [commit for commit in commits if commit.kind == "merge"]
        change_dfs = [
            self._rows(commits),
            *([self._retired_keys(merges)] if merges else []),
        ]
        return union_all(*(df.select(self.key) for df in change_dfs))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self.clear()

    def clone(self, source_path: str) -> None:
        """Shallow-clone an existing Parquet table. The source is neither copied nor modified."""
        folder = self._next_change("clone", "").folder
        self._folder.write_note(
            f"{folder}/_SOURCE", Folder(self.spark, source_path).uri()
        )
        self._folder.write_note(f"{folder}/_SUCCESS", "")
        self.on_change()

    def replace(
        self, rows: DataFrame, label: str = "", carry: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        ``carry`` lists passthrough columns that are written and returned but are not part of the table schema.
        """
        return self._put("replace", rows, label, carry)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._rows([]))

    def append(
        self, rows: DataFrame, label: str = "", carry: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` and return the written rows. See ``replace`` for ``carry``."""
        return self._put("append", rows, label, carry)

    def merge(self, rows: DataFrame, retire: DataFrame, label: str = "") -> DataFrame:
        """Atomically delete existing rows whose key is in ``retire`` and insert ``rows``. Return the written rows.

        This is merge-on-read: only tombstones and new rows are written, and ``read`` filters out deleted rows.
        """
        return (
            self._put("merge", rows, label, (), retire)
            if self.version()
            else self.append(rows, label)
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows whose key is in ``keys``."""
        self.merge(self._rows([]), keys)

    def compact(self) -> None:
        """Rewrite the table as a single clustered commit, so later reads skip all older commits."""
        rows = self.read()
        self.replace(
            rows.repartitionByRange(*self._cluster_by)
            if self._cluster_by
            else rebalance(rows)
        )

    def _attempts(self) -> list[_Commit]:
        matches = filter(None, map(_CHANGE_FOLDER.fullmatch, self._folder.names()))
        return [
            _Commit(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _finished(self, commit: _Commit) -> bool:
        return self._folder.holds(f"{commit.folder}/_SUCCESS")

    def _labelled(self, label: str) -> _Commit | None:
        return next(
            (
                commit
                for commit in self._attempts()
                if commit.label == label and self._finished(commit)
            ),
            None,
        )

    def _in_force(self, version: int | None = None) -> list[_Commit]:
        """Return the successful commits up to ``version``, starting from the latest clone or replace."""
        commits = []
        attempts = [
            commit
            for commit in self._attempts()
            if version is None or commit.number <= version
        ]
        for commit in filter(self._finished, reversed(attempts)):
            commits.insert(0, commit)
            if commit.kind in ("clone", "replace"):
                break
        return commits

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the rows added by these commits, with the commit number as ``change_id``."""
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        first, *rest = commits
        if first.kind != "clone":
            return self._scan(self.path, self.schema.fields, commits)
        source_path = self._folder.read_note(f"{first.folder}/_SOURCE")
        rows = (
            self.spark.read.schema(self.schema)
            .parquet(source_path)
            .withColumn("change_id", F.lit(first.number))
        )
        return union_all(rows, self._rows(rest)) if rest else rows

    def _retired_keys(self, merges: Sequence[_Commit]) -> DataFrame:
        return self._scan(
            self._retired_path, [self.schema[name] for name in self.key], merges
        )

    def _scan(
        self, base_path: str, fields: Sequence[StructField], commits: Sequence[_Commit]
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*fields, StructField("change_id", StringType())])
        )
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{commit.folder}" for commit in commits)
        )
        version_expr = "int(substring_index(change_id, '-', 1)) AS change_id"
        return df.selectExpr(*(f"`{field.name}`" for field in fields), version_expr)

    def _next_change(self, kind: str, label: str) -> _Commit:
        next_version = (
            max((commit.number for commit in self._attempts()), default=0) + 1
        )
        folder = f"change_id={next_version:010d}-{kind}-{label}"
        if not _CHANGE_FOLDER.fullmatch(folder):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        return _Commit(folder, next_version, kind, label)

    def _put(
        self,
        kind: str,
        rows: DataFrame,
        label: str,
        carry: Sequence[str],
        retire: DataFrame | None = None,
    ) -> DataFrame:
        commit = self._write(
            kind, self._conformed(rows, self.schema.names, *carry), label, retire
        )
        return self._scan(
            self.path, [*self.schema, *(rows.schema[name] for name in carry)], [commit]
        ).drop("change_id")

    def _write(
        self, kind: str, rows: DataFrame, label: str, retire: DataFrame | None = None
    ) -> _Commit:
        if label and (existing_commit := self._labelled(label)):
            return existing_commit
        commit = self._next_change(kind, label)
        # Reserve the version first so that a retry or a second writer cannot write to this commit's directories.
        self._folder.write_note(f"{commit.folder}/_STARTED", "")
        if retire is not None:
            self._conformed(retire, self.key).write.parquet(
                f"{self._retired_path}/{commit.folder}"
            )
        writer = rows.write
        if self._file_order:
            writer = rows.sortWithinPartitions(*self._file_order).write
            writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
        writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{commit.folder}", partitionBy=self._partition_by or None
        )
        self.on_change()
        return commit

    def _conformed(
        self, rows: DataFrame, names: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        casts = (
            f"CAST(`{name}` AS {self.schema[name].dataType.simpleString()})"
            for name in names
        )
        return rows.selectExpr(*casts, *extra_cols)
