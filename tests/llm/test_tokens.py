import math
import sys
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmline.llm import queries
from firmline.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    totals,
    compute_truncation_totals,
)
from firmline.llm.tokenizer import DEFAULT_FILE
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    encoder,
    get_reference_token_ids,
    generate_prose,
    read_rows,
    with_extra_columns,
)


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([" ", "  ", "\n", "'s", "'LL", "the", "12", "\x1c", "\x85"])
        | st.text(max_size=3)
    )
)
def test_encoder_matches_reference_for_arbitrary_text(fragments):
    text = "".join(fragments)
    assert encoder(DEFAULT_FILE).encode(text).tolist() == get_reference_token_ids(text)


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_for_edge_case_and_long_texts(name):
    long_texts = [
        generate_prose(1, 30_000).replace(". ", ".  \n\n "),
        "a" + " " * 1_100_000 + "b",
    ]
    for text in [*EDGE_CASE_TEXTS, "before <|endoftext|> after", *long_texts]:
        assert encoder(name).encode(text).tolist() == get_reference_token_ids(
            text, name
        )


def test_encoder_matches_reference_for_all_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        text = "a_b__c _ d!_?_'s 1_\n_e_ ".replace("_", space)
        assert encoder(DEFAULT_FILE).encode(text).tolist() == get_reference_token_ids(
            text
        )


def test_encoder_handles_added_tokens_across_chunk_boundaries():
    text = (
        generate_prose(1, 12_000)
        + " <|endoftext|> " * 6_000
        + generate_prose(2, 24_000)
    )
    assert encoder(DEFAULT_FILE).encode(text).tolist() == get_reference_token_ids(text)


def test_token_lengths_match_reference_counts(spark, sample):
    lengths = [
        len(get_reference_token_ids(text))
        for (text,) in read_rows(sample, "documents", "text")
    ]
    assert collect_sorted_rows(queries.token_lengths(spark, sample)) == [
        (
            limit,
            count,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit, count in sorted(Counter(lengths).items())
    ]


def test_histogram_gives_exact_totals_truncation_counts_and_quantiles(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed % 40) for seed in range(89)),
        *[generate_prose(1, 5_000)] * 3,
    ]
    histogram_df = compute_length_histogram(
        with_extra_columns(corpus((1, text) for text in texts), "length n_documents")
    )
    lengths = sorted(len(get_reference_token_ids(text)) for text in texts)
    limits = [0, 1, 17, 2048, 10**12]
    assert collect_sorted_rows(totals(histogram_df)) == [(100, sum(lengths))]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert collect_sorted_rows(compute_truncation_totals(histogram_df, limits)) == [
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]
    probabilities = ["0", "0.07", "0.5", "0.97", "0.975", "1"]
    assert collect_sorted_rows(
        compute_length_quantiles(histogram_df, list(map(float, probabilities)))
    ) == [
        (float(p), lengths[max(math.ceil(100 * Fraction(p)), 1) - 1])
        for p in probabilities
    ]


def test_empty_input_returns_empty_histogram_and_zero_totals(corpus):
    histogram_df = compute_length_histogram(corpus([]))
    assert histogram_df.isEmpty() and collect_sorted_rows(totals(histogram_df)) == [
        (0, 0)
    ]
    assert collect_sorted_rows(compute_length_quantiles(histogram_df, [0.5])) == [
        (0.5, None)
    ]
    assert collect_sorted_rows(compute_truncation_totals(histogram_df, [8])) == [
        (8, 0, 0, 0)
    ]
