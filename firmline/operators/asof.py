"""Point-in-time (as-of) joins that avoid a per-key Cartesian product.

A key join with a range condition compares every probe with every version, which is quadratic for a key
that is hot on both sides. These operators instead sort both sides into one timeline, aggregated to one row per day.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.dates import end_day_number
from firmline.operators.keyed import semi_join
from firmline.operators.skew import lookup_join
from firmline.sources.scratch import materialise

Aggregator = Callable[[str], Column]


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    date_col: str,
    aggs: Mapping[str, Aggregator],
    forward: bool = False,
) -> DataFrame:
    """For each distinct key and date in `probes`, aggregate `events` on or before it (on or after if `forward`).

    `aggs` maps columns of `events` to `F.min` or `F.max`. Probes with no matching events get nulls. Both sides are
    pre-aggregated to one row per key and date, so window partition size is bounded by the number of calendar days.
    """
    requests = probes.select(*key, date_col, F.lit(True).alias("_asked"))
    timeline = (
        events.select(*key, date_col, *aggs)
        .unionByName(requests, allowMissingColumns=True)
        .dropna(subset=[*key, date_col])
    )
    daily = timeline.groupBy(*key, date_col).agg(
        F.max("_asked").alias("_asked"),
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    window = Window.partitionBy(*key).orderBy(
        F.desc(date_col) if forward else F.asc(date_col)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggregated = daily.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
    )
    return aggregated.filter("_asked").drop("_asked")


def point_in_time_join(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    date_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Left-join each probe to the `value_cols` of the interval that has the same key and contains its `date_col`.

    Intervals are half-open, [`valid_from`, `valid_to`), and open-ended if `valid_to` is null. They may overlap
    arbitrarily; the match with the greatest `value_cols` is selected, with nulls sorting lowest.

    At level L, time is split into blocks of 2**L days. Every interval has one level at which its first day falls in
    an even block and its last day in the following odd block. It covers a suffix of the first block and a
    prefix of the second. A running maximum, forwards through even blocks and backwards through odd ones,
    therefore finds the best match per level, and each probe takes the maximum across the levels used by its key.
    """
    first = _day_index(F.unix_date("valid_from"))
    last = _day_index(end_day_number("valid_to")) - 1
    level = F.length(F.bin(first.bitwiseXOR(last))) - 1
    non_empty = intervals.select(
        *dict.fromkeys([key, "valid_from", "valid_to", *value_cols])
    ).filter(first <= last)
    spans = semi_join(non_empty, probes, [key]).select(
        key,
        level.alias("_level"),
        F.array(first, last).alias("_ends"),
        F.struct(*value_cols).alias("_answer"),
    )
    spans = materialise(spans, "spans")
    endpoints = spans.withColumn("_index", F.explode("_ends"))
    # A key has at most 32 levels, and probes are deduplicated so that each key and date is looked up only once.
    levels = spans.groupBy(key).agg(
        F.bit_or(F.expr("shiftleft(1L, _level)")).alias("_levels")
    )
    used_levels = F.filter(
        F.sequence(F.lit(0), F.lit(31)), lambda bit: F.getbit("_levels", bit) == 1
    )
    indexed = probes.withColumn("_index", _day_index(F.unix_date(date_col)))
    requests = (
        indexed.select(key, "_index")
        .distinct()
        .join(levels, key)
        .withColumn("_level", F.explode(used_levels))
    )

    block = F.expr("shiftright(_index, _level)")
    sweep = {
        "_block": block,
        "_step": F.when(block % 2 == 0, F.col("_index")).otherwise(-F.col("_index")),
    }
    per_level = aggregate_as_of(
        requests.withColumns(sweep),
        endpoints.withColumns(sweep),
        [key, "_level", "_block"],
        "_step",
        {"_answer": F.max},
    )
    matches = per_level.filter(F.col("_answer").isNotNull()).groupBy(
        key, F.abs("_step").alias("_index")
    )
    joined = lookup_join(
        indexed, matches.agg(F.max("_answer").alias("_answer")), [key, "_index"], "left"
    )
    return joined.select(*probes.columns, "_answer.*")


def _day_index(day_number: Column) -> Column:
    """Offset day numbers into 0..2**32 so that their binary representations sort chronologically."""
    return day_number.cast("long") + 2**31
