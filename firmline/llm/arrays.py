"""Column expressions for tokenized text and other arrays. All operate within a row, so none cause a shuffle."""

import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text into non-empty words on the regex character class `separators`. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{separators}]+"), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # `lower` is several times faster than `translate`, and is equivalent for ASCII-only text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def map_windows(
    values: Column, width: Column | int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, position)` to each sliding window of `width` elements. Bind `values` with `let` first."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, position: func(F.slice(values, position + 1, width), position)
    )


def reduce_windows(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` elements with `combine`.

    Each pass merges two partial results into one covering up to twice the width, so no per-window array is built.
    The merged ranges may overlap, so `combine` must not be an operation that double-counts, such as a sum.
    """

    def merge_windows(windows: Column, step: int) -> Column:
        count = F.greatest(F.size(windows) - step, F.lit(0))
        return F.zip_with(
            F.slice(windows, 1, count),
            F.slice(windows, step + 1, count),
            lambda x, y: combine(x, y),
        )

    current_width = 1
    while step := min(current_width, width - current_width):
        values = let(values, partial(merge_windows, step=step))
        current_width = current_width + step
    return values


def hash_windows(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of `width` words."""
    return (
        reduce_windows(words, width, F.xxhash64)
        if width > 1
        else F.transform(words, lambda word: F.xxhash64(word))
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums. The stride doubles on each pass, since appending would take quadratic time."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
