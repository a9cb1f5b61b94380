import math
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from firmline.llm import queries
from firmline.llm.quality_rules import (
    RiskTolerance,
    apply_quality_rules,
    binomial_quantile,
    calibrate_cutoffs,
    compute_quality_signals,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    read_rows,
    with_extra_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_stutters": sum(first == second for first, second in pairwise(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_capitals": sum(
            unicodedata.category(character) == "Lu" for character in text or ""
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_signals_match_reference_counts(corpus, sample):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "x\nx\n \n \nx \nx\r\nx",
        f"{generate_prose(1, 8)} | {generate_prose(1, 8)} <b>",
        generate_prose(2, 30_000) * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *(text for (text,) in read_rows(sample, "documents", "text")),
    ]
    signals_df = compute_quality_signals(corpus(enumerate(texts)), F.lit(None))
    for row in signals_df.collect():
        assert row.asDict() == {
            "doc_id": row.doc_id,
            "stratum": None,
            **compute_reference_counts(texts[row.doc_id]),
        }


def test_binomial_quantile_is_exact(spark):
    def compute_exact_quantile(trials):
        terms = (math.comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        return next(
            k
            for k, tail in enumerate(accumulate(terms))
            if Fraction(tail, 20**trials) > Fraction(1, 100)
        )

    sizes = [0, 1, 89, 90, 500, 20_000]
    trials_df = spark.createDataFrame([(size,) for size in sizes], "n long")
    quantiles_df = trials_df.select("n", binomial_quantile(F.col("n"), 0.05, 0.01))
    assert collect_sorted_rows(quantiles_df) == [
        (n, compute_exact_quantile(n)) for n in sizes
    ]


def test_cutoffs_bound_false_rejection_rate_per_stratum_when_most_documents_are_bad(
    spark,
):
    # Signal counts are uniform from 0 to 999 for good documents. Bad documents are far more common and
    # all fall in the upper half, which favours stricter cutoffs.
    quality = (F.col("id") % 4 == 0).cast("int")

    def generate_signal(salt):
        uniform_value = F.pmod(F.xxhash64("id", F.lit(salt)), 1000)
        return F.when(quality == 1, uniform_value).otherwise(500 + uniform_value % 500)

    signals_df = spark.range(160_000).withColumns(
        {
            "doc_id": F.col("id"),
            "stratum": F.expr("string(id div 8000)"),
            "quality": quality,
            "n_repeat_words": F.lit(0),
            **dict.fromkeys(["n_words", "word_chars", "n_lines"], F.lit(1000)),
            **{
                name: generate_signal(name)
                for name in ("n_symbols", "n_capitals", "n_dup_lines", "n_stutters")
            },
        }
    )
    calibration = calibrate_cutoffs(
        signals_df.drop("quality"), signals_df, RiskTolerance(0.05, 0.95)
    ).collect()
    false_rejection_rates = [
        1 - math.prod((cutoff + 1) / 1000 for cutoff in row.cutoffs.values())
        for row in calibration
    ]
    assert (
        len(false_rejection_rates) == 20
        and 0.015 < min(false_rejection_rates)
        and max(false_rejection_rates) <= 0.05
    )


def test_cutoffs_are_calibrated_per_stratum_and_skipped_with_too_few_labels(
    spark, either_join
):
    def generate_text(seed, stratum, quality):
        return (
            generate_prose(seed, 30).replace(" ", " # ")
            if stratum == "code" or not quality
            else generate_prose(seed, 30)
        )

    cases = (
        [(None, 1)] * 400
        + [(None, 0)] * 20
        + [("code", 1)] * 400
        + [("code", 0)] * 20
        + [("rare", 1), ("rare", 0)]
    )
    rows = [
        (doc_id, generate_text(doc_id, *case), *case)
        for doc_id, case in enumerate(cases)
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, quality int"
    )
    rejected_df = (
        apply_quality_rules(documents_df, documents_df)
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert collect_sorted_rows(rejected_df) == [
        (doc_id, ["symbols"]) for doc_id in range(400, 420)
    ]


def test_duplicate_rows_are_all_evaluated_without_inflating_calibration_sample(
    spark, corpus
):
    rows = (
        [(1, generate_prose(1, 30))] * 500
        + [(2, generate_prose(2, 30).upper())] * 2
        + [(3, None), (4, generate_prose(4, 19))]
    )
    documents_df = with_extra_columns(
        corpus(rows), "lang stratum kept n_words words quality"
    )
    labels_df = spark.createDataFrame(
        [(1, 1)] * 3 + [(2, 0), (2, 1), (3, None), (None, 1), (9, 0)], LABELS_SCHEMA
    )
    verdicts_df = (
        apply_quality_rules(documents_df, labels_df)
        .groupBy("doc_id", "base_failed", "kept")
        .count()
    )
    assert collect_sorted_rows(verdicts_df) == [
        (1, False, True, 500),
        (2, False, True, 2),
        (3, True, False, 1),
        (4, True, False, 1),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert apply_quality_rules(
        corpus([]), spark.createDataFrame([], LABELS_SCHEMA), F.lit("all")
    ).isEmpty()


def test_rejects_out_of_range_risk_tolerance():
    with pytest.raises(ValueError, match="between"):
        RiskTolerance(false_rejection=0)


def test_quality_verdicts_reject_bad_documents_and_keep_good_ones(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    plan = get_physical_plan(
        compute_quality_signals(queries.read_table(spark, data_dir, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        collect_sorted_rows(
            labelled_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1
