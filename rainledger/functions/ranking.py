"""Distributed ranking and running totals that never put a whole key or table in one task.

``global_rank`` numbers rows in sort order the way ``zipWithIndex`` does: range-partition
and sort, materialise, count rows per partition, and add each partition's offset. Only one
number per partition is combined centrally.

``running_total_before`` sums a value over strictly earlier rows of the same key. A plain
window partitioned by the key would sort a hot key (say a third of all rows) in a single
task; here the rank is cut into fixed-size blocks, block totals are summed per key (a map-
side combine, one row per key and block), prefixed over blocks (few rows per key), and only
rows of one key and one block are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.session import cut_lineage

# Rows per block of rank. A window sorts at most this many ranks of one key together.
DEFAULT_BLOCK = 262_144

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def global_rank(df: DataFrame, order_col: str, rank_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row by ascending ``order_col``.

    ``order_col`` must be unique and not null. Strings compare by code point.
    """
    # Without a number, Spark merges neighbouring ranges of a small table.
    ranges = df.repartitionByRange(*([partitions] if partitions else []), F.col(order_col))
    ordered = ranges.sortWithinPartitions(order_col).withColumn("_mid", F.monotonically_increasing_id())
    tagged = cut_lineage(ordered).withColumns({
        "_part": F.shiftright("_mid", _PARTITION_SHIFT), "_row": F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))})
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over this small table is cheap.
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_row") + 1)
            .drop("_mid", "_part", "_row", "_offset"))


def running_total_before(df: DataFrame, keys: list[str], rank_col: str, value_col: str,
                         out_col: str, block: int = DEFAULT_BLOCK, max_rank: int | None = None) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` over rows of the same ``keys`` with a smaller
    ``rank_col`` (0 if none). ``rank_col`` is a positive integer unique within a key.

    When the caller knows every rank is at most ``max_rank <= block``, a key never has more
    than ``block`` rows, so one window per key already meets the bound and the block
    decomposition is skipped.
    """
    if max_rank is not None and max_rank <= block:
        before = Window.partitionBy(*keys).orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.coalesce(F.sum(value_col).over(before), F.lit(0)).cast("bigint"))
    with_block = df.withColumn("_block", F.floor((F.col(rank_col) - 1) / F.lit(block)))
    block_totals = with_block.groupBy(*keys, "_block").agg(F.sum(value_col).alias("_block_total"))
    per_key = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_before = block_totals.select(*keys, "_block",
                                       F.coalesce(F.sum("_block_total").over(per_key), F.lit(0)).alias("_block_before"))
    in_block = Window.partitionBy(*keys, "_block").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local_before", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    joined = local.join(block_before, [*keys, "_block"], "inner")
    return (joined.withColumn(out_col, (F.col("_block_before") + F.col("_local_before")).cast("bigint"))
            .drop("_block", "_block_before", "_local_before"))
