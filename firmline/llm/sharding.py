"""Byte-balanced sharding using multiway Karmarkar-Karp differencing over groups of rows that must be co-located.

The algorithm is sequential, so it is applied hierarchically. Groups are hashed into blocks, and each block is
partitioned into one bundle per shard. The bundles become the next level's items until they all fit in one task. This
lets bundles from other blocks offset a group that dominates its own block. A few blocks pass to the next level
unbundled, providing small items to correct the remaining imbalance.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.frames import join_lookup, with_running_sums
from firmline.sources.scratch import materialise

ROW_OVERHEAD_BYTES = 16
BLOCK_SIZE = 4096
_LOOSE_BLOCKS = 2
# Number of hash buckets per shard, used to number its rows in parallel.
_STRETCHES = 1024


def document_bytes(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus `ROW_OVERHEAD_BYTES`."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    group: Column | str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based row number within the shard.

    Rows with the same `group`, including null, share a shard. `size` defaults to `document_bytes` of the text, and a
    null size counts as 0. A group larger than the average shard size gets its own shard, and some shards stay empty if
    there are fewer groups than shards. Slots are ordered pseudo-randomly by a hash of `doc_id`; duplicate rows each
    get their own. Ties are broken by a hash of the group, so the result is independent of input order. Existing
    `shard` and `slot` columns are replaced.

    The input is read three times, so it should be a plain table scan.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = F.zeroifnull(document_bytes(F.col("text")) if size is None else size).cast(
        "long"
    )
    items = df.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(group).alias("item"),
        weight.alias("weight"),
    )
    weights = items.groupBy("item").agg(F.sum("weight").alias("weight"))
    assigned = join_lookup(
        items,
        _assign_items_to_shards(weights, num_shards, max(block_size, 4 * num_shards)),
        "item",
    )
    id_hash = F.xxhash64("doc_id")
    numbered = with_running_sums(
        assigned,
        {"rows": F.lit(1)},
        key=["shard"],
        block=F.pmod(id_hash, _STRETCHES),
        order=[id_hash, "doc_id", "item"],
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("rows_before"))
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new `shard=N` directory, sorted by slot. Large shards are split across multiple tasks."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _assign_items_to_shards(
    items: DataFrame, num_shards: int, block_size: int, level: int = 0
) -> DataFrame:
    """Return a materialised table that maps each distinct `item` to a `shard`, balanced by `weight`."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return block.append_column(
            "shard",
            pa.array(
                karmarkar_karp(block["weight"].to_numpy(), num_shards), pa.int32()
            ),
        )

    items = materialise(items, "shards")
    num_blocks = math.ceil(items.count() / block_size)
    schema = "item long, weight long, block long, shard int"
    if num_blocks <= 2 * _LOOSE_BLOCKS:
        assigned = (
            items.withColumn("block", F.lit(0).cast("long"))
            .groupBy("block")
            .applyInArrow(partition_block, schema)
        )
        return materialise(assigned.select("item", "shard"), "shards")

    items = items.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(level), "item"), num_blocks)
    )
    is_passthrough = F.col("block") < _LOOSE_BLOCKS
    bundled = (
        items.filter(~is_passthrough)
        .groupBy("block")
        .applyInArrow(partition_block, schema)
    )
    bundled = bundled.select(
        "item", "weight", F.xxhash64(F.lit(level), "block", "shard").alias("bundle")
    )
    bundled = materialise(
        bundled.union(items.filter(is_passthrough).select("item", "weight", "item")),
        "shards",
    )
    bundles = bundled.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("weight").alias("weight")
    )
    bundle_shards = _assign_items_to_shards(
        bundles, num_shards, block_size, level + 1
    ).withColumnRenamed("item", "bundle")
    return materialise(
        join_lookup(bundled, bundle_shards, "bundle").select("item", "shard"), "shards"
    )


def karmarkar_karp(weights: np.ndarray, num_parts: int) -> np.ndarray:
    """Partition weights into `num_parts` balanced parts and return each weight's part. Part 0 has the largest sum.

    Each weight starts as a partial partition with all other parts empty. The two partitions with the largest spread
    are merged, pairing the largest part of one with the smallest of the other, until one remains. Ties are broken by
    creation order. The merges are then backtracked to recover each weight's final part.
    """
    num_items = len(weights)
    initial_sums = np.zeros((num_items, num_parts), np.int64)
    initial_sums[:, 0] = weights
    heap = [
        (int(sums[-1] - sums[0]), node, sums) for node, sums in enumerate(initial_sums)
    ]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, first, first_sums), (_, second, second_sums) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        sums = first_sums + second_sums[::-1]
        descending_order = np.argsort(-sums, kind="stable")
        sums = sums[descending_order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), num_items + len(merges), sums))
        merges.append((first, second, descending_order))

    final_parts = np.empty((num_items + len(merges), num_parts), np.int32)
    final_parts[-1:] = np.arange(num_parts)
    for node, (first, second, descending_order) in reversed(
        list(enumerate(merges, num_items))
    ):
        final_parts[first, descending_order] = final_parts[node]
        final_parts[second] = final_parts[first, ::-1]
    return final_parts[:num_items, 0]
