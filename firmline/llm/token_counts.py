"""Corpus token counts and truncation statistics for any context limit, derived from one exact length histogram.

Texts are tokenized once. Each task pre-aggregates its documents by length, so the shuffle moves one row per
length and task. All subsequent queries are lookups in the histogram's suffix sums.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.frames import floor_div, with_running_sums
from firmline.llm.tokenizer import Encoder, broadcast_tokenizer
from firmline.sources.scratch import materialise

_LENGTHS_PER_BLOCK = 4096


def compute_length_histogram(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per distinct `length` in tokens, with its `n_documents` and cumulative statistics.

    `documents_at_least` and `tokens_at_least` cover documents of at least this length; `total_documents` and
    `total_tokens` cover the whole corpus. `quantile` is the fraction of documents of at most this length.
    `truncated_tokens` is the token count after truncating every document to this length.

    Null or empty text has length 0, duplicate rows are counted, and only `text` is read. Empty input yields no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            counts = [len(encoder.encode(text.as_py())) for text in batch[0]]
            yield pa.record_batch({"length": pa.array(counts, pa.int64())})

    lengths = documents.select("text").mapInArrow(count_tokens, "length long")
    histogram = materialise(
        lengths.groupBy("length").agg(F.count("*").alias("n_documents")), "lengths"
    )
    length = F.col("length")
    count = F.col("n_documents")
    measures = {"documents": count, "tokens": length * count}
    cumulative = with_running_sums(
        histogram, measures, block=floor_div(length, _LENGTHS_PER_BLOCK), order=[length]
    )
    suffix_sums = {
        name: F.col(f"{name}_total") - F.col(f"{name}_before") for name in measures
    }
    return cumulative.select(
        length,
        count,
        *(
            suffix_sum.alias(f"{name}_at_least")
            for name, suffix_sum in suffix_sums.items()
        ),
        *(F.col(f"{name}_total").alias(f"total_{name}") for name in measures),
        ((F.col("documents_before") + count) / F.col("documents_total")).alias(
            "quantile"
        ),
        (F.col("tokens_before") + length * suffix_sums["documents"]).alias(
            "truncated_tokens"
        ),
    )


def totals(histogram: DataFrame) -> DataFrame:
    """Return one row with `n_documents` and `n_tokens`, both 0 for an empty corpus."""
    return histogram.agg(
        _at_least("documents", 0).alias("n_documents"),
        _at_least("tokens", 0).alias("n_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """Return the smallest `length` whose cumulative document fraction reaches each `share`; null on empty input."""
    cumulative_count = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )

    def build_quantile_expr(share: float) -> Column:
        reached = cumulative_count >= F.col("total_documents") * F.lit(
            Decimal(str(share))
        )
        return F.struct(
            F.lit(float(share)).alias("share"),
            F.min(F.when(reached, F.col("length"))).alias("length"),
        )

    return histogram.agg(
        F.array(*map(build_quantile_expr, shares)).alias("answers")
    ).select(F.inline("answers"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `tokens_kept`, `tokens_lost` and `documents_cut` when truncating documents to each `context_limit`."""

    def build_truncation_expr(limit: int) -> Column:
        n_truncated = _at_least("documents", limit + 1)
        tokens_lost = _at_least("tokens", limit + 1) - limit * n_truncated
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            (_at_least("tokens", 0) - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
            n_truncated.alias("documents_cut"),
        )

    return histogram.agg(
        F.array(*map(build_truncation_expr, limits)).alias("answers")
    ).select(F.inline("answers"))


def _at_least(measure: str, length: int) -> Column:
    """Return the suffix sum at `length`. If absent, use the next length present, which has the max remaining sum."""
    return F.zeroifnull(
        F.max(F.when(F.col("length") >= length, F.col(f"{measure}_at_least")))
    )
