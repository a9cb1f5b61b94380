"""Data quality checks and repair jobs for the stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from firmline.model.star import FACT, STAR
from firmline.plans import maintenance, periods
from firmline.quality import audit, fact_checks, key_figures, reconciliation
from firmline.queries.settings import RUN_DATE, new_warehouse
from firmline.sources.folder import DataFolder


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for every data quality rule on the stored star schema."""
    tables = {spec: DataFolder(spark, data_dir).stored(spec) for spec in STAR}
    return audit.audit_star(tables[FACT], tables, RUN_DATE)


def check_unique_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations."""
    return fact_checks.duplicate_versions(DataFolder(spark, data_dir).fact())


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return establishments that do not have exactly one current version."""
    return fact_checks.not_one_current(DataFolder(spark, data_dir).fact())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity violations: codes and dates missing from their dimension table."""
    tables = DataFolder(spark, data_dir).stored_star()
    return fact_checks.missing_references(tables[FACT], tables, RUN_DATE)


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing or over-length value, unknown state, invalid interval or incorrect current flag."""
    return fact_checks.broken_row_rules(DataFolder(spark, data_dir).fact())


def check_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose end date does not match the next version's start date."""
    return fact_checks.breaks_in_continuity(DataFolder(spark, data_dir).fact())


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return establishments whose versions have overlapping validity intervals."""
    return fact_checks.overlaps(DataFolder(spark, data_dir).fact())


def repair_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored fact table without reading the sources, and return the result."""
    warehouse = new_warehouse(spark)
    maintenance.repair_fact(warehouse, DataFolder(spark, data_dir).fact(), RUN_DATE)
    return warehouse.fact.read()


def purge_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge restricted and orphaned establishments from a copy of the fact table, and count them per department."""
    folder = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.restore({FACT: folder.fact()})
    return maintenance.purge_restricted(warehouse, folder.stock())


def warehouse_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a rebuild would change each establishment's stored versions."""
    folder = DataFolder(spark, data_dir)
    rebuilt = periods.build_versions_from_sources(
        folder.stock(), folder.history(), RUN_DATE
    )
    return reconciliation.drift(rebuilt, folder.fact())


def key_figure_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's control totals between the stored and rebuilt fact tables."""
    folder = DataFolder(spark, data_dir)
    rebuilt = periods.build_versions_from_sources(
        folder.stock(), folder.history(), RUN_DATE
    )
    return key_figures.compare_control_totals(folder.fact(), rebuilt)
