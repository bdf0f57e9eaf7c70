"""Document keys for the text operators, and helpers for joining results back to the input rows.

A documents table has ``doc_id``, ``text`` and any other columns. Intermediate tables identify a
row by ``document``, a composite key of the id and a hash of the text. Null ids, or one id shared by
different texts, therefore never mix up results, and duplicate rows get identical results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.lookup import lookup

DOCUMENT_FIELD = "document STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``document`` key, its ``text`` (empty if null), and all input columns as a ``row`` struct.

    Nesting the input columns in a struct prevents name collisions with intermediate columns.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    document_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )
    return docs.select(
        document_key.alias("document"), text.alias("text"), F.struct("*").alias("row")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return only the ``document`` key and ``text`` of each row."""
    return pack_rows(docs).drop("row")


def join_on_document(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each ``document`` and ``row`` to ``results``, which must have at most one row per ``document``."""
    return lookup(pack_rows(docs).drop("text"), results, "document", how)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each of ``columns`` replaces the field of the same name, or is appended."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
