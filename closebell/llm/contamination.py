"""Benchmark decontamination: look up every n-gram window of the test items in a positional index of the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.documents import unpack_rows, join_on_document
from closebell.llm.phrase_index import PhraseIndex
from closebell.llm.words import words_column
from closebell.operators.lookup import lookup
from closebell.storage.scratch import keeps_only_result, new_scratch_path


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for flagging a document: test windows must cover at least ``1 / one_word_in`` of its words.

    A window is ``window_words`` consecutive words of a test item. A match may have up to ``slop``
    other words inserted; 0 requires an exact phrase match.
    """

    window_words: int = 13
    slop: int = 0
    one_word_in: int = 20


def build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Build sliding windows over each ``text``, labelled by ``item_id``, as phrases for ``PhraseIndex.search``.

    Items shorter than a window yield one window, and items without words yield none. Null ids become empty strings.
    """
    label = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    words = items.select(
        label.alias("label"), words_column(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.slice("words", "start", window_words)
    return words.withColumn("start", F.explode(starts)).select(
        "label", window.alias("terms")
    )


def compute_overlap(
    index: PhraseIndex,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``document``, ``n_words``, ``n_hit``, ``item_ids`` and a ``contaminated`` flag for each indexed row.

    ``n_hit`` counts the distinct word positions covered by any match. ``item_ids`` lists the matching
    items, sorted lexicographically. There are no matches if there are no items or no words.
    """
    matches = index.search(build_item_windows(items, rules.window_words), rules.slop)
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_rows)),
        F.lit(0),
    )
    hits = (
        matches.withColumn("fresh", newly_covered_words)
        .groupBy("document")
        .agg(
            F.sum("fresh").alias("n_hit"),
            F.sort_array(F.collect_set("label")).alias("item_ids"),
        )
    )
    return lookup(index.lengths(), hits, "document", "left").select(
        "document",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce(
            F.col("n_hit") * rules.one_word_in >= F.col("n_words"), F.lit(False)
        ).alias("contaminated"),
    )


@keeps_only_result
def contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Run ``compute_overlap`` on a temporary index. To test more benchmarks later, persist an index instead.

    Returns one row per row of ``docs``, including null ids and duplicates. Other columns are ignored.
    """
    return compute_overlap(
        PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "postings")),
        items,
        rules,
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns. Rows with null or empty text are kept."""
    contaminated = (
        contamination(docs, items, rules).filter("contaminated").select("document")
    )
    return unpack_rows(join_on_document(docs, contaminated, "left_anti"))
