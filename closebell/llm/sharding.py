"""Proportional stratified interleaving: equal-sized shards that preserve the corpus's source distribution.

Each source is shuffled by a seeded hash, and the row with rank ``r`` out of ``n`` gets the fractional
rank ``(r + phase) / n``. Sorting by fractional rank spreads every source evenly across the global order,
so any contiguous range has the overall source distribution. Shards are equal-sized ranges of that order.

Per-source and global ranks are both exact, but no task sorts a whole source or the corpus: rows are
ranked within narrow buckets of the sort key, then offset by a running total of the bucket sizes. Only
built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.llm.documents import unpack_rows
from closebell.storage.scratch import materialise

BAND_BITS = 12


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
    band_bits: int = BAND_BITS,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on row
    order or partitioning. A task sorts about ``1 / 2 ** band_bits`` of the rows at a time, provided that
    ``key_cols``, which are hashed to determine the shuffle order, are mostly unique.

    Null sources and keys are treated like any other value. Rows with equal keys get consecutive ranks
    within their source, ordered by content, so each duplicate row gets its own slot. With fewer rows
    than shards, some shards are empty. Other columns pass through, and existing ``shard`` and ``slot``
    columns are overwritten.
    """
    if num_shards < 1 or not 1 <= band_bits <= 20:
        raise ValueError(
            "There must be at least one shard, and band_bits must be from 1 to 20"
        )
    shuffle_hash = F.xxhash64(F.lit(seed), *key_cols)
    hashed = df.select(
        F.struct("*").alias("row"),
        F.to_json(F.struct(F.col(source_col).alias("source"))).alias("stratum"),
        shuffle_hash.alias("draw"),
        F.shiftright(shuffle_hash, 64 - band_bits).alias("lot"),
    )
    source_window = Window.partitionBy("stratum")
    buckets = hashed.groupBy("stratum", "lot").count()
    buckets = buckets.select(
        "stratum",
        "lot",
        _count_preceding_rows(source_window.orderBy("lot")),
        F.sum("count").over(source_window).alias("n"),
    )
    buckets = materialise(buckets, "lots")

    def add_fractional_rank(hashed_rows: DataFrame, *tie_breakers: Column) -> DataFrame:
        bucket_window = Window.partitionBy("stratum", "lot").orderBy(
            "draw", *tie_breakers
        )
        # Use a per-source phase; otherwise all single-row sources would be assigned to the same shard.
        phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / 2.0**53
        fraction = (
            F.col("before") + F.row_number().over(bucket_window) - 1 + phase
        ) / F.col("n")
        ranked = (
            hashed_rows.join(buckets, ["stratum", "lot"])
            .withColumn("fraction", fraction)
            .drop("before", "n")
        )
        return ranked.withColumn("band", F.floor(F.col("fraction") * (1 << band_bits)))

    # There are at most 2 ** band_bits + 1 bands, so a single-partition window and a broadcast are safe.
    global_window = Window.partitionBy(F.lit(0))
    bands = add_fractional_rank(hashed.drop("row")).groupBy("band").count()
    bands = bands.select(
        "band",
        _count_preceding_rows(global_window.orderBy("band")),
        F.sum("count").over(global_window).alias("n"),
    )

    band_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    sharded = (
        add_fractional_rank(hashed, F.xxhash64(F.col("row").cast("string")))
        .join(F.broadcast(materialise(bands, "bands")), "band")
        .withColumn("place", F.col("before") + F.row_number().over(band_window) - 1)
        .withColumn("shard", F.expr(f"place * {num_shards} DIV n"))
    )
    slot = F.expr(f"place - (shard * n + {num_shards - 1}) DIV {num_shards}")
    return unpack_rows(sharded, shard=F.col("shard").cast("int"), slot=slot)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order.

    A large shard is written by several tasks.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(folder)


def _count_preceding_rows(ordered_window: WindowSpec) -> Column:
    return (F.sum("count").over(ordered_window) - F.col("count")).alias("before")
