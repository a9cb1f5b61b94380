"""Skew-safe `lag` and `row_number` for keys that may have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.operators.skew import route_hot_keys, get_shuffle_partitions

# Exact duplicates are numbered in chunks of at most this size, so each chunk can go to a different task.
COPIES_PER_RUN = 10_000


def with_previous(
    rows: DataFrame, key: str, day: str, values: Sequence[str]
) -> DataFrame:
    """Select distinct `key`, `day` and `values`, and add the preceding row for the key as the struct `previous`.

    Rows are ordered by day and then by values, nulls first. Days must not be null. A key's first row has a null
    `previous`.

    No window spans all rows of a hot key. Its duplicates are dropped before the shuffle, and each day is sorted
    separately. Only each day's first row enters the cross-day window, which is thus bounded by the number of days.
    """
    current = F.struct(day, *values)

    def lag_by_key(rows: DataFrame) -> DataFrame:
        previous = F.lag(current).over(Window.partitionBy(key).orderBy(day, *values))
        return rows.withColumn("previous", previous).filter(
            ~current.eqNullSafe(F.col("previous"))
        )

    def lag_by_key_and_day(rows: DataFrame) -> DataFrame:
        day_window = Window.partitionBy(key, day).orderBy(*values)
        last = F.last(current).over(
            day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        lagged = rows.distinct().withColumns(
            {"previous": F.lag(current).over(day_window), "_last": last}
        )
        cross_day = Window.partitionBy(
            key, F.when(F.col("previous").isNotNull(), F.col(day))
        ).orderBy(day)
        return lagged.withColumn(
            "previous", F.coalesce("previous", F.lag("_last").over(cross_day))
        ).drop("_last")

    return route_hot_keys(
        rows.select(key, day, *values),
        [key],
        ordinary=lag_by_key,
        hot=lag_by_key_and_day,
    )


def number_rows(
    rows: DataFrame, key: str, day: str, values: Sequence[str], name: str
) -> DataFrame:
    """Select `key`, `day` and `values`, and add a 1-based row number per key as the column `name`.

    Rows are ordered by day and then by values, nulls first, and duplicates get consecutive numbers. Keys and days
    must not be null.

    This is `row_number` for keys that are too large for one window partition. It counts the duplicates of each row,
    computes their offset from running totals, and then explodes them back into individual rows.
    """

    def row_offset(partition_columns: Sequence[str], order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_copies").over(window) - F.col("_copies")

    counts = rows.groupBy(key, day, *values).agg(F.count("*").alias("_copies"))
    days = counts.groupBy(key, day).agg(F.sum("_copies").alias("_copies"))
    days = days.select(key, day, row_offset([key], [day]).alias("_before_day"))
    offsets = counts.join(days, [key, day]).withColumn(
        "_before", F.col("_before_day") + row_offset([key, day], values)
    )
    last_number = F.col("_before") + F.col("_copies")
    chunks = offsets.withColumn(
        "_run",
        F.explode(F.sequence(F.col("_before") + 1, last_number, F.lit(COPIES_PER_RUN))),
    )
    row_numbers = F.sequence(
        "_run", F.least(F.col("_run") + COPIES_PER_RUN - 1, last_number)
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), key, "_run")
    return repartitioned.select(key, day, *values, F.explode(row_numbers).alias(name))
