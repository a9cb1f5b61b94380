import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmline.llm import queries
from firmline.llm.sharding import assign_shards, karmarkar_karp, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    with_extra_columns,
)


def compute_partition_loads(weights, n_partitions):
    return np.bincount(
        karmarkar_karp(np.array(weights, np.int64), n_partitions), weights, n_partitions
    ).tolist()


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_karmarkar_karp_matches_known_examples():
    # Greedily assigning each weight to the least loaded partition, largest first, would give 17 and 13.
    assert compute_partition_loads([8, 7, 6, 5, 4], 2) == [16, 14]
    assert compute_partition_loads([8, 7, 6, 5, 4], 3) == [11, 11, 8]
    assert compute_partition_loads([3], 3) == [3, 0, 0] and compute_partition_loads(
        [], 2
    ) == [0, 0]


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=60), st.integers(1, 7))
def test_partition_loads_differ_by_at_most_the_largest_weight(weights, n_partitions):
    loads = compute_partition_loads(weights, n_partitions)
    assert loads == sorted(loads, reverse=True) and loads[0] - loads[-1] <= max(weights)


def test_karmarkar_karp_balances_better_than_greedy_assignment():
    rng = random.Random(1)
    weights = [rng.randint(10_000, 1_000_000) for _ in range(400)]
    greedy_loads = [0] * 8
    for weight in sorted(weights, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += weight
    assert np.ptp(compute_partition_loads(weights, 8)) < np.ptp(greedy_loads) / 4


def test_shard_manifest_balances_bytes_and_colocates_duplicates(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    manifest = queries.shard_manifest(spark, sample).collect()
    shard_sizes = Counter()
    shard_by_text = {}
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    for row in manifest:
        encoded = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
            "bytes",
        )
        assert shard_by_text.setdefault(encoded, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.005 * min(shard_sizes.values())
    assert_contiguous_positions((row.shard, row.slot) for row in manifest)


def test_hierarchical_sharding_balances_large_groups_and_isolates_hot_key(
    spark, without_broadcasts
):
    group_key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 20 == 1, -2)
        .otherwise(F.col("id"))
    )
    skewed_df = spark.range(30_000).withColumns(
        {"doc_id": F.col("id"), "key": group_key, "n": F.pmod(F.hash("id"), 900)}
    )
    sharded_pdf = assign_shards(
        skewed_df, 8, size=F.col("n"), group="key", block_size=128
    ).toPandas()
    hot_load, *other_loads = sorted(sharded_pdf.groupby("shard").n.sum(), reverse=True)
    assert hot_load == sharded_pdf[sharded_pdf.key == -1].n.sum() and max(
        other_loads
    ) < 1.002 * min(other_loads)
    assert sharded_pdf.groupby("key").shard.nunique().max() == 1
    assert_contiguous_positions(zip(sharded_pdf.shard, sharded_pdf.slot))


def test_edge_case_rows_are_sharded_independently_of_input_order_and_written_in_slot_order(
    corpus, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, generate_prose(1, 100_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    sharded_df, resharded_df = (
        assign_shards(with_extra_columns(corpus(input_rows), "shard item row"), 3)
        for input_rows in (rows, rows[::-1])
    )
    assert sharded_df.columns == ["doc_id", "text", "shard", "item", "row", "slot"]
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(resharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == len(rows) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_empty_input_returns_no_assignments(corpus):
    assert assign_shards(corpus([]), 4).isEmpty()
