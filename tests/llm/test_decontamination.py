import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from firmline.llm import decontamination, queries
from firmline.llm.decontamination import drop_contaminated, find_contamination, winnow
from firmline.llm.frames import BROADCAST_SETTING
from firmline.sources.scratch import materialise
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_prose,
    read_rows,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def compute_expected_hits(documents, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 12, 1) if words else 0):
            items_by_ngram[words[i : i + 13]].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in documents):
        spans = [
            (i, i + size) for size in ngram_sizes for i in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in items_by_ngram
        ]
        positions = sorted({position for span in spans for position in range(*span)})
        yield doc_id, len(words), positions, sorted(
            {item for start, end in spans for item in items_by_ngram[words[start:end]]}
        )


def assert_equals_brute_force(result_df, documents, items):
    rows = sorted(
        (
            row.doc_id,
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in result_df.collect()
    )
    assert rows == sorted(compute_expected_hits(set(documents), items))


def test_benchmark_overlap_matches_brute_force(spark, sample):
    documents = read_rows(sample, "documents", "doc_id", "text")
    items = read_rows(sample, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, positions, item_ids in compute_expected_hits(documents, items):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                len(item_ids),
                digest,
                20 * len(positions) >= max(n_words, 1),
            )
        )
    assert collect_sorted_rows(queries.benchmark_overlap(spark, sample)) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(
    "item_sizes",
    [[13, 14, 30], range(1, 16)],
    ids=["long items", "items of all lengths"],
)
def test_finds_all_matches_with_tied_and_repeated_hashes(
    spark, corpus, either_join, item_sizes
):
    rng = random.Random(1)

    def generate_text(size):
        return " ".join(rng.choices(["a", "B,", "é"], [12, 4, 1], k=size))

    items = [
        (item_id, generate_text(size)) for item_id, size in enumerate([*item_sizes] * 2)
    ]
    documents = [
        (i, f"{generate_text(i % 9)} {rng.choice(items)[1]} {generate_text(i % 40)}")
        for i in range(150)
    ]
    result_df = find_contamination(
        corpus(documents), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert_equals_brute_force(result_df, documents, items)


def test_large_benchmark_prefilters_fingerprints_and_salts_skewed_joins(
    spark, corpus, configured, large_scale, monkeypatch
):
    items = [(item_id, generate_prose(1000 + item_id, 100)) for item_id in range(40)]
    frequent_passage = " ".join(items[0][1].split()[:13])
    documents = [
        (
            doc_id,
            f"{generate_prose(doc_id, 200)} {'' if doc_id % 3 else frequent_passage}",
        )
        for doc_id in range(300)
    ]
    plans, materialised = {}, {}

    def materialise_spy(df, purpose):
        plans[purpose], materialised[purpose] = get_physical_plan(df), materialise(
            df, purpose
        )
        return materialised[purpose]

    monkeypatch.setattr(decontamination, "materialise", materialise_spy)
    with configured(large_scale | {BROADCAST_SETTING: "20000"}):
        result_df = find_contamination(
            corpus(documents), spark.createDataFrame(items, ITEMS_SCHEMA)
        )
        assert "_salt" in plans["hits"] and "_salt" in get_physical_plan(result_df)
        assert_equals_brute_force(result_df, documents, items)
    # The documents have about 15,000 fingerprints before filtering.
    assert materialised["fingerprints"].count() < 1000


def test_handles_edge_cases_in_documents_and_benchmark(spark, corpus):
    items = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 40)]),
        (4, "Two Words"),
        (20, "two-words"),
    ]
    documents = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_prose(2, 100_000)} {generate_prose(1, 20)}",
                "école i̇ k ß",
            ]
        ),
        (4, "Two Words"),
    ]
    extra_cols = "words passage fingerprint start size item_ids"
    benchmark_df = with_extra_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), f"doc_id {extra_cols}"
    )
    assert_equals_brute_force(
        find_contamination(
            with_extra_columns(corpus(documents), extra_cols), benchmark_df
        ),
        documents,
        items,
    )


def test_winnowing_keeps_about_a_quarter_of_the_positions(spark):
    words_df = spark.createDataFrame(
        [(generate_prose(1, 4000).split(),)], "words array<string>"
    )
    assert 900 < words_df.select(F.size(winnow(F.col("words"), 13))).first()[0] < 1100


def test_drops_documents_with_at_least_five_percent_overlap(spark, corpus, either_join):
    passage = generate_prose(1, 13)
    rows = [
        (1, f"{passage} {generate_prose(2, 247)}"),
        (2, f"{passage} {generate_prose(2, 248)}"),
        (3, None),
        (3, None),
        (None, passage),
    ]
    clean_df = drop_contaminated(
        with_extra_columns(corpus(rows), "contaminated"),
        spark.createDataFrame([(1, passage)], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(clean_df) == [(*row, "extra") for row in rows[1:4]]


def test_handles_empty_tables(spark, corpus):
    no_items_df, one_item_df = (
        spark.createDataFrame(items, ITEMS_SCHEMA) for items in ([], [(1, "word")])
    )
    assert collect_sorted_rows(
        find_contamination(corpus([(1, generate_prose(1, 20))]), no_items_df)
    ) == [(1, 20, 0, [], [], False)]
    assert find_contamination(corpus([]), one_item_df).isEmpty()
