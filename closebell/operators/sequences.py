"""Ordered window operations for skewed keys that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.storage.scratch import materialise

# Row count above which a key is considered hot and worth splitting into blocks.
HOT_KEY_ROWS = 100_000

# With a lookback of a few hundred rows, blocks of this size duplicate about 1% of the rows.
BLOCK_ROWS = 20_000


def with_previous_row(
    df: DataFrame,
    key: str,
    period_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the previous row's values per key, or null for the first row.

    ``period_col``, such as the day, must be non-decreasing when sorted by ``order_by``. The lag is
    first computed within each period. Only each period's first and last rows are then windowed across
    the whole key, so a window partition holds at most one period, or two rows per period.
    """
    value_struct = F.struct(*value_cols)
    period_window = Window.partitionBy(key, period_col).orderBy(*order_by)
    is_interior = F.col(output_col).isNotNull() & F.col("_has_next")
    boundary_window = Window.partitionBy(key, "_lane").orderBy(*order_by)
    return (
        df.withColumns(
            {
                output_col: F.lag(value_struct).over(period_window),
                "_has_next": F.lead(F.lit(True)).over(period_window),
            }
        )
        .withColumn("_lane", F.when(is_interior, F.col(period_col)))
        .withColumn(
            output_col,
            F.coalesce(output_col, F.lag(value_struct).over(boundary_window)),
        )
        .drop("_has_next", "_lane")
    )


def find_hot_keys(df: DataFrame, key: str, above: int = HOT_KEY_ROWS) -> DataFrame:
    """Return the keys with more than ``above`` rows, reading only the key column."""
    return df.groupBy(key).count().filter(F.col("count") > above).select(key)


def split_into_blocks(
    hot_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lookback_rows: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Split the series of any number of keys into evenly sized, overlapping blocks for trailing windows.

    Each block starts with copies of the preceding ``lookback_rows`` rows. Partition the windows by the
    key and the added ``block`` column, then filter on the added ``is_own`` column. The result matches
    a window over the whole series. ``order_by`` must have no ties within a key.
    """
    block_size = max(block_rows, lookback_rows)
    return (
        _with_row_index(hot_df, key, order_by)
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(_position DIV {block_size}, (_position + {lookback_rows}) DIV {block_size}))"
            ),
        )
        .withColumn("is_own", F.expr(f"block = _position DIV {block_size}"))
        .drop("_position")
    )


def _with_row_index(hot_df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``_position``, ordered by key and ``order_by``, without forcing a key into one task.

    Rows are range-partitioned and numbered within each partition. The result is materialised because
    range boundaries are sampled and would differ between evaluations. The row counts of preceding
    partitions then convert local indices to global ones.
    """
    partitioned_df = materialise(
        hot_df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    )
    # This global window sees only one row per partition, regardless of the number of rows and keys.
    preceding_row_count = F.sum("_rows").over(
        Window.partitionBy(F.lit(0)).orderBy("_range")
    ) - F.col("_rows")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_range", (preceding_row_count - F.col("_first")).alias("_shift"))
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *hot_df.columns, F.expr("_serial + _shift AS _position")
    )
