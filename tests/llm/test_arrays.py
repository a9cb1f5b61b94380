import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from firmline.llm.arrays import reduce_windows, hash_windows, prefix_sums


def sliding_windows(values, width):
    return [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]


def test_prefix_sums_match_reference_for_small_arrays(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(1, size + 1)),) for size in range(35)], "values array<int>"
    )
    for values, sums in arrays_df.select(
        "values", prefix_sums(F.col("values"))
    ).collect():
        assert sums == list(accumulate(values))


@pytest.mark.parametrize("width", [1, 2, 3, 5, 7, 8])
def test_window_reductions_and_hashes_match_naive_sliding_windows(spark, width):
    rng, words = random.Random(width), F.col("words")
    rows = [(rng.choices("abc", [1, 2, 9], k=size),) for size in (*range(12), 400)]
    result_df = spark.createDataFrame(rows, "words array<string>").select(
        words, reduce_windows(words, width, F.least), hash_windows(words, width)
    )
    window_hashes = set()
    for values, minima, hashes in result_df.collect():
        assert minima == list(map(min, sliding_windows(values, width)))
        window_hashes.update(zip(sliding_windows(values, width), hashes, strict=True))
    assert (
        len(window_hashes)
        == len({window for window, _ in window_hashes})
        == len({value for _, value in window_hashes})
    )
