"""Rule-based quality filtering, with cutoffs calibrated to bound the false rejection rate.

Two base rules use fixed thresholds. The others reject a document whose ratio of symbols, uppercase letters, duplicate
lines or consecutively repeated words exceeds a cutoff. Typical ratios vary by language or source, so cutoffs are
calibrated per stratum on a labelled holdout set. All logic uses native column expressions, with no Python UDFs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.llm.arrays import (
    WHITE_SPACE,
    array_sum,
    hash_windows,
    let,
    map_windows,
    split_words,
)
from firmline.llm.frames import broadcast_if_small, floor_div
from firmline.sources.scratch import materialise

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maps each calibrated rule to the (numerator, denominator) columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "stutter": ("n_stutters", "n_words"),
}
# Ratios and cutoffs are in thousandths, so any holdout set aggregates to at most 1,001 rows per stratum and rule.
RATIO_SCALE = 1000


@dataclass(frozen=True)
class RiskTolerance:
    """The maximum `false_rejection` rate for good documents, and the `confidence` that all strata meet it jointly."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: Column | str = "lang",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Compute signals, calibrate cutoffs on documents with a `quality` label of 0 or 1, and apply them to all rows.

    Returns the columns of `compute_quality_signals` and `apply_cutoffs`, one row per input row, including duplicates.
    Other input columns are ignored. If there are too few labels, only the base rules apply. Texts are read once and
    never shuffled.
    """
    signals = materialise(compute_quality_signals(documents, stratum), "signals")
    return apply_cutoffs(signals, calibrate_cutoffs(signals, labels, risk))


def compute_quality_signals(
    documents: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """Return each document's `doc_id`, `stratum` and signal counts. All counts are 0 for a null or empty text.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_lines` (non-blank
    lines), `n_dup_lines` (duplicates of an earlier line), `n_stutters` (words equal to the previous word) and
    `n_repeat_words` (words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once).
    """
    text = F.coalesce("text", F.lit(""))

    def compute_word_counts(words: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        return _counts_to_struct(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_repeat_words=_count_repeated_words(words),
            n_stutters=F.size(consecutive_repeats),
        )

    def compute_char_and_line_counts(lines: Column) -> Column:
        return _counts_to_struct(
            n_symbols=F.regexp_count(text, F.lit(SYMBOLS)),
            n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    signals = documents.select(
        "doc_id",
        stratum,
        let(split_words(text), compute_word_counts),
        let(lines, compute_char_and_line_counts),
    )
    signals = signals.toDF("doc_id", "stratum", "words", "others")
    return signals.select(
        "doc_id", F.col("stratum").cast("string"), "words.*", "others.*"
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> DataFrame:
    """Return a `cutoffs` map from rule to maximum passing ratio for each `stratum`, with supporting statistics.

    The holdout set is all labelled documents that pass the base rules, deduplicated. Conflicting labels resolve to
    bad. Null labels are ignored, and a null stratum is treated as a separate stratum.

    Cutoffs that each reject at most `allowed` of the `n_good` good holdouts exclude at most `rules * (allowed + 1)` of
    the intervals between their scores. For any score distribution, the probability that these intervals cover more
    than `false_rejection` of it is a binomial tail (Tukey, 1947). `allowed` is the largest value for which that exact
    tail is at most `1 - confidence` divided by the number of strata (Bonferroni correction), or -1 if there are too
    few holdouts.

    The bound also holds for all looser cutoffs, so each rule selects the one that misclassifies the fewest holdouts,
    breaking ties in favour of the loosest. A rule that would not reduce misclassifications gets no cutoff.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    ratios = signals.filter(~_fails_base_rules()).select(
        "doc_id", "stratum", *(_scaled_ratio(rule) for rule in RULES)
    )
    holdouts = ratios.distinct().join(doc_labels, "doc_id")
    histogram = holdouts.unpivot(["stratum", "quality"], list(RULES), "rule", "share")
    histogram = histogram.groupBy("stratum", "rule", "share").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("quality") == 0).alias("bad"),
    )
    histogram = materialise(histogram, "holdouts")
    alpha = (1 - risk.confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )

    rule_window = Window.partitionBy("stratum", "rule")
    ratio_desc_window = rule_window.orderBy(F.desc("share"))
    candidate = F.struct(
        F.sum(F.col("bad") - F.col("good")).over(ratio_desc_window).alias("gain"),
        floor_div(F.col("share") + F.lead("share").over(ratio_desc_window), 2).alias(
            "cutoff"
        ),
        F.sum("good").over(ratio_desc_window).alias("good_rejected"),
    )
    candidates = histogram.select(
        "stratum",
        "rule",
        F.sum("good").over(rule_window).alias("n_good"),
        candidate.alias("option"),
    )
    rules = candidates.groupBy("stratum", "rule", "n_good").agg(
        F.collect_list("option").alias("options")
    )
    max_intervals = binomial_quantile(F.col("n_good"), risk.false_rejection, alpha)
    rules = rules.withColumn(
        "allowed", let(max_intervals, lambda count: floor_div(count, len(RULES)) - 1)
    )
    best = F.array_max(
        F.filter(
            "options", lambda x: (x.gain > 0) & (x.good_rejected <= F.col("allowed"))
        )
    )
    entries = F.collect_list(F.when(best.isNotNull(), F.struct("rule", best.cutoff)))
    return rules.groupBy("stratum", "n_good", "allowed").agg(
        F.map_from_entries(entries).alias("cutoffs")
    )


def apply_cutoffs(signals: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `base_failed`, `failed_rules` (calibrated rules only) and `kept` (true if no rule fails) to the signals."""
    cutoffs = materialise(
        calibration.select(F.col("stratum").alias("calibrated"), "cutoffs"), "cutoffs"
    )
    cutoffs = broadcast_if_small(
        cutoffs, F.zeroifnull(F.octet_length("calibrated")) + 48 * len(RULES)
    )
    failed_rules = [
        F.when(_scaled_ratio(rule) > F.try_element_at("cutoffs", F.lit(rule)), rule)
        for rule in RULES
    ]
    evaluated = signals.join(
        cutoffs, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
    ).select(
        *signals.columns,
        _fails_base_rules().alias("base_failed"),
        F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_quantile(trials: Column, probability: float, alpha: float) -> Column:
    """Return the smallest `k` such that `P(Binomial(trials, probability) <= k) > alpha`, for `alpha` below 0.5.

    The CDF is summed term by term in log space, which avoids both approximation and underflow.
    """

    def make_state(log_pmf: Column, log_cdf: Column, quantile: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"),
            log_cdf.alias("log_tail"),
            quantile.alias("within"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.log_term + F.log(
            (trials - k) / (k + 1) * (probability / (1 - probability))
        )
        log_cdf = log_pmf + F.log1p(F.exp(acc.log_tail - log_pmf))
        return make_state(
            log_pmf,
            log_cdf,
            acc.within + (acc.log_tail <= math.log(alpha)).cast("long"),
        )

    log_pmf_zero = trials * math.log1p(-probability)
    k_values = F.sequence(F.lit(0), F.floor(trials * probability))
    return F.aggregate(
        k_values,
        make_state(log_pmf_zero, log_pmf_zero, F.lit(0).cast("long")),
        add_term,
    ).within


def _counts_to_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(lengths)

    def build_ngram(window: Column, start: Column) -> Column:
        return F.struct(F.concat_ws(" ", window).alias("words"), start.alias("start"))

    # Most texts have no repeated n-grams, so check the hashes first to avoid building and sorting strings.
    hashes = hash_windows(words, REPEAT_WINDOW)
    may_repeat = F.size(F.array_distinct(hashes)) < F.size(words) - REPEAT_WINDOW + 1
    sorted_ngrams = F.sort_array(map_windows(words, REPEAT_WINDOW, build_ngram))
    return F.when(
        may_repeat, let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _scaled_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return floor_div(
        RATIO_SCALE * F.col(numerator), F.greatest(F.col(denominator), F.lit(1))
    ).alias(rule)
