"""Near-duplicate detection using SimHash fingerprints and pivot-based pruning.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. Each fingerprint's distances to several pivots are precomputed, pairs are pruned using the
largest of these lower bounds, and only the remaining candidates are compared exactly.

Pivot distances cluster around 32, so they are unsuitable as partition keys. Work is instead partitioned into hash
buckets (cells): if the bits are split into `max_distance + 1` disjoint masks, two fingerprints within `max_distance`
match exactly on at least one mask, so no pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmline.llm.arrays import single_bit
from firmline.llm.frames import broadcast_if_small, join_lookup, exclude_documents
from firmline.operators.graph import find_connected_components
from firmline.operators.graph_tasks import link_to_smallest
from firmline.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PIVOTS = 16
# Matches the seed of Spark's `xxhash64`, so fingerprints can be reproduced in SQL.
HASH_SEED = 42
# Cells with more fingerprints than this are split further, so no task searches an unbounded group.
CELL_SIZE = 1024

_HASHES_PER_STEP = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance `max_distance`. Null texts and texts with
    no words have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and other columns are
    ignored. Texts are read once and never shuffled.
    """
    return link_fingerprints(
        materialise(fingerprints(documents, shingle_words), "fingerprints"),
        max_distance,
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    pivots: int = PIVOTS,
    cell_size: int = CELL_SIZE
) -> DataFrame:
    """Add `component_id` to the materialised output of `fingerprints`. `pivots` and `cell_size` only affect speed.

    Fingerprints are deduplicated before the search. A row with a null id joins the component of rows with the same
    fingerprint but adds no edges.
    """
    nodes = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("rows")
    )
    nodes = materialise(nodes.dropna(), "fingerprints")

    cells = partition_into_cells(
        nodes.drop("rows"), max_distance, max(cell_size, 2**max_distance)
    )
    pivot_fingerprints = np.random.default_rng(0).integers(
        2**64, size=pivots, dtype=np.uint64
    )
    find_edges = partial(
        _link_cells, pivots=pivot_fingerprints, max_distance=max_distance
    )
    edges = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "node long, parent long")
    )

    components = nodes.join(find_connected_components(edges), "node", "left").filter(
        "rows > 1 OR root IS NOT NULL"
    )
    components = materialise(
        components.select("fingerprint", F.coalesce("root", "node").alias("root")),
        "components",
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return join_lookup(fingerprints_df, components, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per group from `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = groups.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    ids = materialise(ids.filter("NOT leads OR rows > 1"), "duplicates")
    unique_docs = exclude_documents(documents, ids)
    repeated_ids = ids.filter("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = documents.join(
        broadcast_if_small(repeated_ids),
        documents["doc_id"].eqNullSafe(ids["doc_id"]),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each document's `doc_id` and SimHash `fingerprint`.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. ASCII letters are
    lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhashes = (
                _majority_bits(_hash_shingles(text.as_py() or b"", shingle_words))
                for text in batch["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.fromiter(simhashes, np.int64),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(compute_fingerprints, "doc_id long, fingerprint long")


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each word shingle. The ASCII-only behaviour of `bytes.lower` and `bytes.split` is intentional."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(len(words), shingle_words)))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def _majority_bits(hashes: np.ndarray) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def partition_into_cells(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint to several cells of at most `cell_size` rows, so pairs within `max_distance` share one.

    Oversized cells are split on the bits that vary within them. Fewer bits vary after each split, so the loop
    terminates.
    """

    def split_cells(members: DataFrame) -> DataFrame:
        masked = members.withColumn("mask", F.explode("masks"))
        cell = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        return masked.select(cell.alias("cell"), "fingerprint", "node")

    num_masks = max_distance + 1
    initial_masks = np.array(
        [sum(1 << bit for bit in range(i, 64, num_masks)) for i in range(num_masks)],
        np.uint64,
    )
    members = split_cells(
        fingerprints_df.withColumns(
            {"cell": F.lit(0), "masks": F.lit(initial_masks.view(np.int64))}
        )
    )
    completed_cells = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        sizes = members.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = sizes.filter(F.col("size") > cell_size).select(
            "cell", _split_bits_into_masks(F.col("varying"), num_masks)
        )
        oversized = materialise(oversized, "cells")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed_cells, members)
        oversized = broadcast_if_small(oversized, 16 + 8 * num_masks)
        completed_cells.append(members.join(oversized, "cell", "left_anti"))
        members = split_cells(materialise(members.join(oversized, "cell"), "cells"))


def _split_bits_into_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across `num_masks` bitmasks, returned as the `masks` array."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda position: F.getbit(bits, position) == 1
    )

    def build_mask(mask_idx: Column) -> Column:
        mask_positions = F.filter(positions, lambda _, i: i % num_masks == mask_idx)
        return F.aggregate(
            mask_positions,
            F.lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseOR(single_bit(bit)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask).alias(
        "masks"
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find near duplicates in batches sorted by cell, emitting one edge per member instead of every matching pair."""
    for batch in _align_batches_to_cells(batches):
        cells, simhashes, nodes = (
            batch[name].to_numpy() for name in ("cell", "fingerprint", "node")
        )
        pairs = find_close_pairs(cells, simhashes.view(np.uint64), pivots, max_distance)
        yield from link_to_smallest(
            pa.record_batch({"node": nodes[a], "parent": nodes[b]}) for a, b in pairs
        )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        yield combined.slice(0, last_cell_start)
        pending = [combined.slice(last_cell_start)]
    yield from pending


def find_close_pairs(
    cells: np.ndarray, simhashes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs that share a cell and are within Hamming distance `max_distance`.

    Each cell is sorted by distance to the first pivot, so a member is compared only with subsequent members whose
    distance is within `max_distance` of its own.
    """
    distances = np.bitwise_count(simhashes[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    simhashes = simhashes[order]
    distances = distances[order]
    left, offset = np.arange(len(order)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(order)]
        left = left[
            (cells[left] == cells[left + offset])
            & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(simhashes[candidates] ^ simhashes[candidates + offset])
            <= max_distance
        ]
        if len(matches):
            yield order[matches], order[matches + offset]
