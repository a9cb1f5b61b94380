import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from firmline.llm import queries, simhash
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_prose,
    read_rows,
    with_extra_columns,
    split_words,
)


def fingerprint_by_hand(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance=3):
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and components[left] != components[right]:
            min_root, max_root = sorted((components[left], components[right]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return components


def generate_clustered_fingerprints(count):
    """Generate fingerprints by flipping a few bits of earlier ones, forming chains and dense clusters."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints[:60])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_near_duplicates_match_brute_force(spark, sample):
    fingerprints = {
        doc_id: fingerprint_by_hand(text)
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    }
    components = compute_reference_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected
    assert len(set(components.values())) < len(fingerprints)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(corpus):
    texts = [*EDGE_CASE_TEXTS, "two WORDS", "a b c d", generate_prose(1, 70_000)]
    documents_df = with_extra_columns(
        corpus([*enumerate(texts), (4, texts[4])]), "fingerprint node cell root hashes"
    )
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    components = compute_reference_components(fingerprints)
    actual = [
        (doc_id, value % 2**64, root)
        for doc_id, value, root in collect_sorted_rows(
            simhash.find_near_duplicate_groups(documents_df)
        )
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in sorted([*fingerprints, 4])
    ]
    assert [root for _, _, root in actual[:3]] == [0, 0, 0]


@pytest.mark.parametrize(("pivots", "max_distance"), [(1, 3), (16, 3), (16, 0), (5, 7)])
def test_pivot_pruning_keeps_all_pairs_within_max_distance(pivots, max_distance):
    fingerprints = generate_clustered_fingerprints(300)
    cells = np.arange(300) % 2
    pivot_fingerprints = np.random.default_rng(2).integers(
        2**64, size=pivots, dtype=np.uint64
    )
    batches = simhash.find_close_pairs(
        cells, np.array(fingerprints, np.uint64), pivot_fingerprints, max_distance
    )
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (left, right)
        for left, right in combinations(range(300), 2)
        if cells[left] == cells[right]
        and (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]


def test_splitting_oversized_cells_preserves_connected_components(
    spark, configured, without_broadcasts
):
    fingerprints = generate_clustered_fingerprints(600)
    fingerprints = dict(enumerate(fingerprints + [fingerprints[0]] * 300))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        groups_df = simhash.link_fingerprints(fingerprints_df, cell_size=40)
    assert dict(
        collect_sorted_rows(groups_df.select("doc_id", "component_id"))
    ) == compute_reference_components(fingerprints)
    cells_df = simhash.partition_into_cells(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), 3, 40
    )
    assert cells_df.groupBy("cell").count().agg(F.max("count")).first()[0] <= 40


def test_deduplication_keeps_one_row_per_group(corpus, either_join):
    text = generate_prose(1, 3000)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (9, text.upper()),
        (7, generate_prose(2, 50)),
        (8, None),
        (6, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        with_extra_columns(corpus(rows), "rows leads")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, "extra", "extra")
        for row in [(3, text + " end"), (6, ""), (7, generate_prose(2, 50))]
    ]


def test_empty_input_returns_no_groups(corpus):
    assert simhash.find_near_duplicate_groups(corpus([])).isEmpty()


def test_single_shingle_fingerprint_equals_spark_xxhash64(corpus):
    documents_df = corpus(enumerate(["one", "two words", "a whole shingle", "é 😀 ß"]))
    assert collect_sorted_rows(
        simhash.fingerprints(documents_df)
    ) == collect_sorted_rows(documents_df.select("doc_id", F.xxhash64("text")))
