"""Read-only access to a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebell.llm.toxicity import ToxicityModel, train_toxicity

_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 4 MB instead of 64 MB, for jobs that run two Python workers per task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_from_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's ``documents`` table and the ``toxic`` column of its ``labels`` table."""
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "toxic AS grade")
    return train_toxicity(read_table(spark, folder, "documents"), labels)
