"""Queries that clean periods and convert them into SCD Type 2 versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.dates import format_iso_day
from firmline.model.register import ACTIVITY, EDITION, START, STATE
from firmline.model.star import FACT
from firmline.operators.versioning import CloseOn
from firmline.plans import maintenance, periods, text_extract
from firmline.quality import reconciliation
from firmline.quality.audit import audit_timelines, report_violations
from firmline.queries.settings import (
    DEFAULT_DEPARTMENT,
    RUN_DATE,
    new_table,
    new_warehouse,
)
from firmline.sources.folder import DataFolder


def clean_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text extract with normalised dates, truncated states and five-character commune codes."""
    cleaned = text_extract.clean_lines(DataFolder(spark, data_dir).text_extract())
    return cleaned.withColumn("date_debut", format_iso_day("date_debut"))


def validate_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text extract into accepted and quarantined rows, and return each row's validation result."""
    tables = new_table(spark, "accepted"), new_table(spark, "quarantine")
    return text_extract.validate_lines(
        DataFolder(spark, data_dir).text_extract(), RUN_DATE, *tables
    )


def conform_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid periods of publishable establishments, conformed to the warehouse schema."""
    folder = DataFolder(spark, data_dir)
    history = periods.filter_valid_periods(folder.history(), RUN_DATE).select(
        "siret", START, STATE, ACTIVITY, EDITION
    )
    return periods.conform_periods(
        periods.stage_periods(folder.stock(), history), RUN_DATE
    )


def account_for_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that a load drops, merges and keeps, by reason."""
    folder = DataFolder(spark, data_dir)
    quarantine = new_table(spark, "quarantine")
    return reconciliation.account_for_periods(
        folder.stock(), folder.history(), RUN_DATE, quarantine
    )


def versions_closed_on_next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with the legacy rule that closes each version at the start of the next period.

    Gaps and missing current versions are logged without failing the load.
    """
    folder = DataFolder(spark, data_dir)
    fact = new_warehouse(spark).fact
    versions = periods.build_versions_from_sources(
        folder.stock(), folder.history(), RUN_DATE, close_on=CloseOn.NEXT_PERIOD
    )
    fact.overwrite(
        versions.select(*FACT.columns),
        check=lambda df: report_violations(audit_timelines(df)),
    )
    return fact.read()


def versions_tracking_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build versions that track the employer flag and state, showing when an establishment was open and had staff."""
    folder = DataFolder(spark, data_dir)
    versions = periods.build_versions_from_sources(
        folder.stock(), folder.history(), RUN_DATE, tracked=["employeur", "etat"]
    )
    return versions.select(
        "siret",
        "valid_from",
        "valid_to",
        "is_current",
        "etat",
        "employeur",
        "nb_periods",
    )


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period for each establishment, with dates as ISO strings."""
    latest = periods.get_latest_periods(DataFolder(spark, data_dir).history())
    return latest.withColumns(
        {date_col: format_iso_day(date_col) for date_col in ("date_debut", "date_fin")}
    )


def new_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments that a load would add to the stored fact table."""
    folder = DataFolder(spark, data_dir)
    return reconciliation.find_new_establishments(
        folder.stock(), folder.history(), folder.fact(), RUN_DATE
    )


def replaced_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions that a refresh of one department would replace."""
    folder = DataFolder(spark, data_dir)
    return reconciliation.find_versions_to_replace(
        folder.stock(), folder.history(), folder.fact(), RUN_DATE, DEFAULT_DEPARTMENT
    )


def single_period_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments that have only one period, with its start date."""
    return maintenance.single_period_establishments(
        DataFolder(spark, data_dir).history(), RUN_DATE
    )


def revise_single_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change each single-period establishment's activity code on the run date, and return both of its versions."""
    table = new_table(spark, "periods")
    history = periods.drop_name_columns(DataFolder(spark, data_dir).history())
    table.overwrite(periods.filter_valid_periods(history, RUN_DATE - timedelta(days=1)))
    new_activity_code = F.when(F.col(ACTIVITY) == "9999Z", "0000Z").otherwise("9999Z")
    return maintenance.revise_single_periods(table, RUN_DATE, new_activity_code)
