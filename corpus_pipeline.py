"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII redaction and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns, including extra columns of any name.
Null text is treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import bpe
from closebell.llm.contamination import remove_contaminated
from closebell.llm.corpus import (
    read_table,
    train_toxicity_from_folder,
    use_small_batches,
)
from closebell.llm.documents import unpack_rows
from closebell.llm.sanitisation import sanitise
from closebell.llm.simhash import remove_near_duplicates
from closebell.llm.tokenizer import load_tokenizer
from closebell.llm.toxicity import remove_toxic
from closebell.storage.scratch import keeps_only_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Keep all rows if there are no labels."""
    return remove_toxic(docs, train_toxicity_from_folder(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Duplicate rows form a group, as do texts without words."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it. Keep every row, and recompute ``n_chars`` where the text changed."""
    sanitised = sanitise(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            F.size("spans") > 0, F.length("text")
        ).otherwise(F.col("row.n_chars"))
    return unpack_rows(sanitised, **updated_columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens``, packed ``ids`` and decoded ``text``."""
    use_small_batches(spark)
    tokenizer = load_tokenizer()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("bpe", encode_texts),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Checkpoints are written to ``spark.checkpoint.dir``, so losing an executor never recomputes more than
    the current stage. Only the final checkpoint is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)
