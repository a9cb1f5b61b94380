"""Join and running sum helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.llm.arrays import single_bit
from firmline.operators.skew import (
    flag_by_bloom_filter,
    build_hot_key_predicate,
    salted_join,
)
from firmline.sources.scratch import materialise

# Broadcast threshold in bytes. The session setting overrides the default.
BROADCAST_SETTING = "spark.firmline.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame, variable_bytes: Column | int = 0) -> bool:
    """Check whether a materialised DataFrame's estimated size is within the broadcast threshold.

    `variable_bytes` is the per-row size of its strings and arrays.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + variable_bytes
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_bound(df)


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`. Otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, variable_bytes) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    variable_bytes: Column | int = 0,
) -> DataFrame:
    """Join to a materialised lookup table with few rows per key. Broadcast it if it fits; otherwise salt hot keys."""
    if fits_broadcast(lookup_df, variable_bytes):
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, [key], build_hot_key_predicate(df, [key]), how)


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a `flag` column marking all rows whose key is in `lookup_df`, plus a few false positives.

    `df` is not shuffled. The Bloom filter has as many 64-bit words as the broadcast threshold allows, regardless of the
    lookup table's size. At the default threshold, the false positive rate is about 5% for ten million keys.
    """
    return flag_by_bloom_filter(
        df,
        lookup_df,
        [key],
        flag,
        max(_broadcast_bound(lookup_df) // (_ROW_OVERHEAD_BYTES + 16), 1),
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, using a null-safe anti join.

    Text is shuffled only if the ids are too many to broadcast, so they are packed into bitmaps of 64 consecutive ids.
    """

    def get_block_and_mask(df: DataFrame) -> tuple[Column, Column]:
        doc_id = df["doc_id"].cast("long")
        return F.shiftright(doc_id, 6), single_bit(F.zeroifnull(doc_id).bitwiseAND(63))

    block, mask = get_block_and_mask(excluded_df)
    bitmaps = materialise(
        excluded_df.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits")),
        "unwanted",
    )
    block, mask = get_block_and_mask(documents)
    is_excluded = block.eqNullSafe(bitmaps["block"]) & (
        bitmaps["bits"].bitwiseAND(mask) != 0
    )
    return documents.join(broadcast_if_small(bitmaps), is_excluded, "left_anti")


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    block: Column,
    order: Sequence[Column | str],
    key: Sequence[str] = (),
) -> DataFrame:
    """Add each value's exclusive running sum per key as `<name>_before`, and its total per key as `<name>_total`.

    Rows are ordered by `block`, nulls last, then by `order`. No window covers all rows of a key: each block is summed
    independently, and only the block totals are combined. Null keys are treated as equal.
    """
    df = df.withColumn("_cell", F.struct(*key, block.alias("block")))
    key_window = Window.partitionBy(*(f"_cell.{name}" for name in key))
    preceding_blocks = key_window.orderBy(F.asc_nulls_last("_cell.block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sums = df.groupBy("_cell").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    block_sums = block_sums.select(
        "_cell",
        *(
            F.zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"{name}_before")
            for name in values
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in values),
    )
    local_sums = {
        f"{name}_before": F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in values.items()
    }
    result = df.join(block_sums, "_cell").withColumns(
        {name: F.col(name) + expr for name, expr in local_sums.items()}
    )
    return result.drop("_cell")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def _broadcast_bound(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
