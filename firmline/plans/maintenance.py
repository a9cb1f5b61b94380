"""Maintenance jobs that repair, purge or revise stored data."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import (
    activity_code,
    band_code,
    commune_code,
    department_of,
    is_public,
    state_code,
)
from firmline.functions.dates import day_literal, end_day_number, in_calendar
from firmline.model.register import ACTIVITY, END, START, STATE
from firmline.model.star import FACT, TRACKED_COLUMNS
from firmline.operators.keyed import get_max_row_per_key
from firmline.operators.skew import lookup_join, size_aware_join
from firmline.operators.versioning import build_versions
from firmline.plans.periods import (
    deduplicate_daily_periods,
    filter_public_stock,
    filter_valid_periods,
)
from firmline.plans.warehouse import Warehouse
from firmline.quality.audit import audit_timelines, refuse_breaches, report_violations
from firmline.sources.scratch import materialise
from firmline.sources.table import Table

log = logging.getLogger(__name__)


def repair_versions(fact: DataFrame, run_date: date) -> DataFrame:
    """Rebuild the fact table's history so that each establishment has contiguous versions, exactly one of them current.

    Rows that start outside the calendar are dropped. Duplicate keys are resolved by keeping the latest end date.
    """
    normalised_columns = {
        "etat": state_code("etat"),
        "code_ape": activity_code("code_ape"),
        "code_commune": commune_code("code_commune"),
        "code_tranche": band_code("code_tranche"),
        "valid_to": end_day_number("valid_to"),
    }
    normalised = (
        fact.filter(in_calendar("valid_from", run_date))
        .drop("is_current")
        .withColumns(normalised_columns)
    )
    periods = get_max_row_per_key(
        normalised,
        FACT.key,
        ["valid_to", *TRACKED_COLUMNS, "code_commune", "code_tranche"],
    )
    return build_versions(periods, "siret", "valid_from", TRACKED_COLUMNS).select(
        *FACT.columns
    )


def repair_fact(warehouse: Warehouse, corrupt_fact: DataFrame, run_date: date) -> None:
    """Repair a corrupt fact table and publish it to the warehouse if it passes the timeline audit.

    Rows that start outside the calendar are quarantined first.
    """
    warehouse.quarantine.replace_keys(
        corrupt_fact.filter(~in_calendar("valid_from", run_date)), FACT.key
    )
    repaired = repair_versions(corrupt_fact, run_date)
    warehouse.fact.overwrite(
        repaired,
        check=lambda df: refuse_breaches(report_violations(audit_timelines(df))),
    )


def purge_restricted(warehouse: Warehouse, stock: DataFrame) -> DataFrame:
    """Purge establishments that are no longer public or no longer in the register from the warehouse.

    A refresh never deletes an establishment, so this job applies consent withdrawals between full rebuilds.
    Staging, periods and quarantine are also purged so that the establishment cannot be reloaded. No files are
    deleted: erasure is complete only once the folders returned by `find_folders_to_purge` have been removed.

    Returns per-department counts of retained fact rows, purged fact rows and purged establishments.
    """

    def filter_public(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, filter_public_stock(stock).select("siret"), ["siret"], "left_semi"
        )

    if warehouse.staging.exists():
        warehouse.write_staging(filter_public(warehouse.read_staging()))
    for table in (warehouse.periods, warehouse.quarantine):
        if table.exists():
            table.overwrite(filter_public(table.read()))
    original_fact = warehouse.fact.read()
    warehouse.fact.overwrite(filter_public(original_fact))
    log.warning(
        "erased rows stay readable in the superseded folders of %s until those are removed",
        warehouse.root,
    )

    department = department_of("code_commune").alias("code_departement")
    retained_counts = (
        warehouse.fact.read().groupBy(department).agg(F.count("*").alias("nb_kept"))
    )
    public_status = stock.select("siret", is_public().alias("public"))
    purged_counts = (
        size_aware_join(
            original_fact.groupBy("siret", department).count(),
            public_status,
            ["siret"],
            "left",
        )
        .filter(~F.col("public").eqNullSafe(True))
        .select(
            "code_departement",
            F.when(F.col("public").isNotNull(), F.col("count")).alias("nb_restricted"),
            F.when(F.col("public").isNull(), F.col("count")).alias("nb_vanished"),
            F.lit(1).alias("nb_sirets_erased"),
        )
    )
    counts = retained_counts.unionByName(purged_counts, allowMissingColumns=True)
    return (
        counts.groupBy("code_departement")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        .fillna(0)
    )


def find_folders_to_purge(warehouse: Warehouse, stock: DataFrame) -> list[str]:
    """Return the superseded warehouse folders that still contain rows for non-public establishments."""
    reader = warehouse.spark.read.schema("siret string").option(
        "recursiveFileLookup", True
    )
    public_sirets = materialise(filter_public_stock(stock).select("siret"), "public")

    def has_non_public_rows(folder: str) -> bool:
        return (
            not reader.parquet(folder)
            .dropna()
            .distinct()
            .join(public_sirets, "siret", "left_anti")
            .isEmpty()
        )

    tables = (
        warehouse.staging,
        warehouse.periods,
        warehouse.quarantine,
        warehouse.fact,
        warehouse.served_copy(FACT),
    )
    return [
        folder
        for table in tables
        for folder in table.superseded_folders()
        if has_non_public_rows(folder)
    ]


def single_period_establishments(periods: DataFrame, cutoff_date: date) -> DataFrame:
    """Return establishments with exactly one valid period starting before `cutoff_date`, with its `date_initiale`."""
    prior_periods = filter_valid_periods(periods, cutoff_date - timedelta(days=1))
    period_counts = prior_periods.groupBy("siret").agg(
        F.min(START).alias("date_initiale"), F.count("*").alias("nb_rows")
    )
    return period_counts.filter(F.col("nb_rows") == 1).drop("nb_rows")


def revise_single_periods(
    periods: Table, start_date: date, activity: Column
) -> DataFrame:
    """Append a period with a new activity from `start_date` for each establishment with exactly one earlier period.

    The original rows are retained. Returns the versions of the revised establishments, built from the updated table.
    """
    existing = periods.read()
    sirets = materialise(
        single_period_establishments(existing, start_date).select("siret"),
        "single-periods",
    )
    base_periods = lookup_join(
        filter_valid_periods(existing, start_date - timedelta(days=1)),
        sirets,
        ["siret"],
        "left_semi",
    )
    periods.append(
        base_periods.withColumns(
            {
                START: day_literal(start_date),
                END: F.lit(None).cast("date"),
                ACTIVITY: activity,
            }
        )
    )
    revised = lookup_join(
        periods.read().select("siret", START, END, STATE, ACTIVITY),
        sirets,
        ["siret"],
        "left_semi",
    )
    versions = build_versions(
        deduplicate_daily_periods(revised, start_date),
        "siret",
        "date_debut",
        TRACKED_COLUMNS,
    )
    return versions.select(
        "siret", "valid_from", "valid_to", "is_current", *TRACKED_COLUMNS
    )
