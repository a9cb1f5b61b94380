"""Data quality queries that list rule violations in the fact table. They return no rows for a valid table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.dates import OPEN_END_DAY_NUMBER, end_day_number, in_calendar
from firmline.functions.validity import has_valid_interval
from firmline.model.star import CODE_DIMENSIONS, DIM_DATE, FACT, FOREIGN_KEYS, TableSpec
from firmline.operators import constraints
from firmline.operators.keyed import count_by
from firmline.operators.ordering import with_previous


def column_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the not-null and maximum length rules for a star schema table. Each evaluates to true when violated."""
    return {
        "required": constraints.any_null(
            name for name in spec.columns if name not in spec.optional
        ),
        "too_long": constraints.too_long(spec.max_lengths),
    }


def fact_row_rules() -> dict[str, Column]:
    """Return all row-level rules for the fact table."""
    return {
        **column_rules(FACT),
        "bad_state": constraints.outside_domain(FACT.domains),
        "bad_interval": ~has_valid_interval(),
        "current_flag": F.col("is_current") != F.col("valid_to").isNull(),
    }


def broken_row_rules(fact: DataFrame) -> DataFrame:
    """Count the violating rows per key and rule."""
    return constraints.count_rule_violations(fact, FACT.key, fact_row_rules())


def duplicate_versions(fact: DataFrame) -> DataFrame:
    """Return the duplicate keys in the fact table."""
    return constraints.duplicate_keys(fact, FACT.key)


def not_one_current(fact: DataFrame) -> DataFrame:
    """Return the establishments that don't have exactly one current version."""
    counts = count_by(
        fact, ["siret"], {"nb_versions": F.lit(True), "nb_current": F.col("is_current")}
    )
    return counts.filter(F.col("nb_current") != 1)


def flag_unknown_references(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame], run_date: date
) -> DataFrame:
    """Add an `unknown_<column>` flag for each foreign key, true when the value is missing from its dimension.

    If no date dimension is given, it is assumed to contain every date up to the run date.
    """
    for spec in CODE_DIMENSIONS:
        (key_column,) = spec.key
        fact = constraints.flag_orphans(
            fact, dimensions[spec], key_column, f"unknown_{key_column}"
        )
    for date_column in ("valid_from", "valid_to"):
        if DIM_DATE in dimensions:
            calendar = dimensions[DIM_DATE].withColumnRenamed("date_id", date_column)
            fact = constraints.flag_orphans(
                fact, calendar, date_column, f"unknown_{date_column}"
            )
        else:
            fact = fact.withColumn(
                f"unknown_{date_column}", ~in_calendar(date_column, run_date)
            )
    return fact


def missing_references(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame], run_date: date
) -> DataFrame:
    """Return the orphaned values of the five foreign keys, each with a row count and a sample `siret`."""
    orphan_values = (
        F.when(F.col(f"unknown_{name}"), F.col(name).cast("string")).alias(name)
        for name in FOREIGN_KEYS
    )
    return (
        flag_unknown_references(fact, dimensions, run_date)
        .select("siret", *orphan_values)
        .unpivot("siret", list(FOREIGN_KEYS), "column_name", "missing_value")
        .filter(F.col("missing_value").isNotNull())
        .groupBy("column_name", "missing_value")
        .agg(F.count("*").alias("nb_rows"), F.min("siret").alias("first_siret"))
    )


def breaks_in_continuity(fact: DataFrame) -> DataFrame:
    """Return the intervals whose end date differs from the establishment's next start date.

    `fault` is `gap`, `overrun` or `open` (no end date); `nb_days` is the length of the gap or overrun.
    """
    intervals = with_previous(
        fact.withColumn("end", end_day_number("valid_to")),
        "siret",
        "valid_from",
        ["end"],
    )
    discontinuities = intervals.filter(
        F.col("previous.end") != F.unix_date("valid_from")
    ).select(
        "siret",
        "previous.valid_from",
        F.date_from_unix_date(
            F.nullif("previous.end", F.lit(OPEN_END_DAY_NUMBER))
        ).alias("valid_to"),
        F.col("valid_from").alias("next_from"),
    )
    diff_days = F.datediff("valid_to", "next_from")
    violation_type = (
        F.when(diff_days < 0, "gap").when(diff_days > 0, "overrun").otherwise("open")
    )
    return discontinuities.withColumns(
        {"fault": violation_type, "nb_days": F.abs(diff_days)}
    )


def aggregate_by_start_date(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per establishment and start date, so the calendar bounds the rows per establishment.

    Each row has the counts `nb_rows` and `nb_current`, the latest `end` and the `next` start as day numbers, and
    `starts_doubled`, which is true if a row starting on that date overlaps another row valid on that date.
    """
    daily_stats = fact.groupBy(*FACT.key).agg(
        F.count("*").alias("nb_rows"),
        F.count_if("is_current").alias("nb_current"),
        F.count_if(has_valid_interval()).alias("nb_covering"),
        F.max(end_day_number("valid_to")).alias("end"),
    )
    window = Window.partitionBy("siret").orderBy("valid_from")
    start_day = F.unix_date("valid_from")
    overlaps_earlier = (
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)) > start_day
    )
    overlaps_at_start = F.col("nb_covering") > F.when(overlaps_earlier, 0).otherwise(1)
    return daily_stats.withColumns(
        {"next": F.lead(start_day).over(window), "starts_doubled": overlaps_at_start}
    )


def overlaps(fact: DataFrame) -> DataFrame:
    """Return establishments with overlapping intervals, with the number of rows involved and the first overlap date.

    Rows with the same start date all overlap. Any other row overlaps if an earlier row ends after its start or if it
    ends after the next start, so a single pass over the start dates is enough and no self-join is needed.
    """
    return (
        aggregate_by_start_date(fact.filter(has_valid_interval()))
        .filter(F.col("starts_doubled") | (F.col("end") > F.col("next")))
        .groupBy("siret")
        .agg(
            F.sum("nb_rows").alias("nb_overlapping"),
            F.min(F.when(F.col("starts_doubled"), F.col("valid_from"))).alias(
                "first_day"
            ),
        )
    )
