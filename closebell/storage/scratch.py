"""Scratch space that every executor can reach, and that outlives any one of them."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from closebell.storage.folders import Folder

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folders that ``scratch_folder`` has handed out within the innermost ``temporary_scratch`` block.
_SCOPED_SCRATCH_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_block", default=None
)

_Arguments = ParamSpec("_Arguments")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a folder that goes when Python exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    made = tempfile.TemporaryDirectory(prefix="closebell-", ignore_cleanup_errors=True)
    atexit.register(made.cleanup)
    context.setCheckpointDir(made.name)
    return context.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A ``fresh_folder`` that the enclosing ``temporary_scratch`` block, if there is one, will remove."""
    path = new_checkpoint_path(spark, purpose)
    if (made := _SCOPED_SCRATCH_FOLDERS.get()) is not None:
        made.append(Folder(spark, path))
    return path


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once into the shared folder, and read them from there.

    This cuts the lineage in a way that survives lost executors. It also tells Spark the true
    size of the rows, so later joins broadcast them exactly when they are small.
    """
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet folder, and read them from there.

    Nothing can use the write's shuffle files again. Spark is told to release them at once, where it
    would otherwise keep them until the next garbage collection.
    """
    spark = rows.sparkSession
    was_off = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY) == "false"
    if was_off:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if was_off:
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "false")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On leaving the block, remove the scratch folders that were made within it, and nothing else."""
    made: list[Folder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(made)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in made:
            folder.remove()


def keeps_only_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Have a job materialise its result, and then remove the scratch tables that led to it."""

    @wraps(job)
    def run(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        enclosing = _SCOPED_SCRATCH_FOLDERS.get()
        with temporary_scratch():
            rows = job(*args, **kwargs)
            path = new_checkpoint_path(rows.sparkSession, job.__name__.strip("_"))
            if enclosing is not None:
                enclosing.append(Folder(rows.sparkSession, path))
            return write_and_reload(rows, path)

    return run
