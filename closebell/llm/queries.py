"""Named queries that run each operator on a full corpus table with production settings.

The input folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import bpe
from closebell.llm.capture_index import CaptureIndex
from closebell.llm.contamination import contamination
from closebell.llm.corpus import (
    read_table,
    train_toxicity_from_folder,
    use_small_batches,
)
from closebell.llm.embedding_duplicates import embedding_groups
from closebell.llm.passages import remove_repeated_passages
from closebell.llm.personal_data import ENTITY_KINDS
from closebell.llm.sanitisation import sanitise
from closebell.llm.sharding import assign_shards
from closebell.llm.simhash import find_simhash_groups
from closebell.llm.token_lengths import length_histogram, compute_token_counts
from closebell.llm.tokenizer import load_tokenizer
from closebell.llm.toxicity import score_toxicity
from closebell.llm.warc import read_records, write_archives
from closebell.storage.scratch import new_scratch_path

NUM_SHARDS = 24
# Per-document framing overhead in a shard: a 64-bit length field.
_FRAME_BYTES = 8
# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
_CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words repeated from earlier documents, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "size(passages) > 0 AS has_repeats",
        "size(passages) + n_copies > 0 AS shares_passage",
        "bigint(size(passages)) AS n_passages",
        "n_copies",
        "aggregate(passages, 0L, (words, passage) -> words + passage.stop - passage.start) AS n_removed_words",
        "array_min(passages.source_id) AS source_doc_id",
        "array_join(transform(passages, p -> concat_ws(':', p.start, p.stop, p.source_id)), ',') AS passages",
        "text",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag contaminated documents."""
    return contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, index them, and read each record back by URL."""
    archive_path = new_scratch_path(spark, "web-archive")
    captures = write_archives(
        read_table(spark, folder, "pages"), archive_path, _CAPTURED_AT
    )
    matched_captures = CaptureIndex.build(captures, f"{archive_path}/index").find(
        captures.select("url")
    )
    return read_records(matched_captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of personal data, and of terms that disclose it, in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count and stratified by source."""
    doc_stats = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "source",
        f"bigint(octet_length(coalesce(text, ''))) + {_FRAME_BYTES} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return assign_shards(doc_stats, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with the totals, quantile and truncated token total at each length."""
    return length_histogram(
        compute_token_counts(read_table(spark, folder, "documents"), load_tokenizer())
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its group, and whether it is the representative."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = find_simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    use_small_batches(spark)
    tokenizer = load_tokenizer()
    decoded = bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), tokenizer), tokenizer
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the labels and return each document's expected severity (0 to 3) and toxicity flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_from_folder(spark, folder)).drop("text")
