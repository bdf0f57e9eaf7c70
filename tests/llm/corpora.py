"""Small corpora for the tests. All their text is made up."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for working columns, and two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "_hash",
    "start",
    "term",
    "count",
    "n",
    "root",
    "mentions",
    "found",
    "a.b",
    "two words",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    session: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """The rows in a few partitions, followed by the ``CLASHING`` columns."""
    frame = session.createDataFrame(list(rows), schema).coalesce(3)
    return frame.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def count_rows_by(frame: DataFrame, *columns: str) -> Counter:
    """How often each combination of values occurs."""
    return Counter(map(tuple, frame.select(*columns).collect()))


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(seed: object, length: int, vocabulary: int = 100_000) -> list[str]:
    chance = random.Random(str(seed))
    return [f"w{chance.randrange(vocabulary):x}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
