"""SCD Type 2 history: convert dated periods into versions with validity intervals.

These operators expect one period per key and start date, as produced by `get_max_row_per_key`. This makes the
ordering deterministic. It also bounds each window by the number of calendar days, however often a key was declared.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CloseOn(StrEnum):
    """Strategy for setting a version's end date."""

    # End at the start of the next version. Versions are contiguous and the last one is current.
    NEXT_VERSION = "next_version"
    # End at the start of the next period, even an unchanged one. This legacy behaviour leaves gaps, and
    # leaves a key without a current version if its last period is unchanged.
    NEXT_PERIOD = "next_period"


def flag_changes(
    periods: DataFrame, key: str, start: str, tracked: Sequence[str]
) -> DataFrame:
    """Add `opens_version`: true for a key's first period and whenever a tracked value differs from the previous one.

    The comparison is null-safe.
    """
    current = F.struct(*tracked)
    previous = F.lag(current).over(Window.partitionBy(key).orderBy(start))
    return periods.withColumn("opens_version", ~current.eqNullSafe(previous))


def filter_changed_periods(
    periods: DataFrame, key: str, start: str, tracked: Sequence[str]
) -> DataFrame:
    """Keep the periods that start a version. Only consecutive duplicates are dropped, so X, Y, X keeps all three."""
    return (
        flag_changes(periods, key, start, tracked)
        .filter("opens_version")
        .drop("opens_version")
    )


def close_intervals(df: DataFrame, key: str, start: str) -> DataFrame:
    """Set `valid_to` to the start of the key's next row, and flag its last row as `is_current`."""
    closed = df.withColumn(
        "valid_to", F.lead(start).over(Window.partitionBy(key).orderBy(start))
    )
    return closed.withColumn("is_current", F.col("valid_to").isNull())


def build_versions(
    periods: DataFrame,
    key: str,
    start: str,
    tracked: Sequence[str],
    close_on: CloseOn = CloseOn.NEXT_VERSION,
) -> DataFrame:
    """Merge consecutive periods with the same tracked values into one version.

    A version has the columns of its first period, with `start` renamed to `valid_from`, plus `valid_to`,
    `is_current` and `nb_periods`, the number of merged periods. All windows share one shuffle and one sort.
    """
    window = Window.partitionBy(key).orderBy(start)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = periods.withColumn(
        "_remaining",
        F.count("*").over(unbounded_window) - F.row_number().over(window) + 1,
    )
    if CloseOn(close_on) is CloseOn.NEXT_VERSION:
        versions = close_intervals(
            filter_changed_periods(counted, key, start, tracked), key, start
        )
    else:
        versions = filter_changed_periods(
            close_intervals(counted, key, start), key, start, tracked
        )
    run_length = F.col("_remaining") - F.lead("_remaining", default=0).over(window)
    return (
        versions.withColumn("nb_periods", run_length)
        .drop("_remaining")
        .withColumnRenamed(start, "valid_from")
    )
