"""Data profiling and quality check queries for the source files."""

from pyspark.sql import DataFrame, SparkSession

from firmline.functions.dates import format_iso_day
from firmline.functions.scope import NATIONAL_SCOPE
from firmline.model.register import ACTIVITY, END, START, USUAL_NAME
from firmline.quality import profile, sketches, source_checks
from firmline.queries.settings import DEFAULT_DEPARTMENT, DEFAULT_REGION, RUN_DATE
from firmline.sources.folder import ARCHIVE_FILE, HISTORY_FILE, STOCK_FILE, DataFolder


def feasibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the default department's establishments, and the placeholders and out-of-range dates in the sources."""
    folder = DataFolder(spark, data_dir)
    return profile.feasibility(folder.stock(), folder.history(), DEFAULT_DEPARTMENT)


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows at department, region and national level."""
    folder = DataFolder(spark, data_dir)
    return profile.volumes(
        folder.stock(),
        folder.history(),
        [DEFAULT_DEPARTMENT, DEFAULT_REGION, NATIONAL_SCOPE],
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stock and history column: data type, null count, placeholder count and maximum length."""
    folder = DataFolder(spark, data_dir)
    raw_dfs = {
        name: spark.read.parquet(folder.location(name))
        for name in (STOCK_FILE, HISTORY_FILE)
    }
    return profile.profile_columns(raw_dfs)


def source_column_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each history and archive column, count the establishments whose value changes over time."""
    folder = DataFolder(spark, data_dir)
    source_dfs = {
        HISTORY_FILE: folder.history().drop(START, END),
        ARCHIVE_FILE: folder.archive().drop("release_date"),
    }
    return profile.profile_column_variability(source_dfs)


def aberrant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all periods with out-of-range dates, with the dates formatted as ISO strings."""
    periods = profile.find_out_of_range_periods(DataFolder(spark, data_dir).history())
    return periods.withColumns(
        {col_name: format_iso_day(col_name) for col_name in ("date_debut", "date_fin")}
    )


def check_source_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments with duplicate periods, overlaps, gaps or an end date on their latest period."""
    return source_checks.find_invalid_period_sequences(
        DataFolder(spark, data_dir).history()
    )


def check_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the history's change flags."""
    return source_checks.compute_change_flag_accuracy(
        DataFolder(spark, data_dir).history()
    )


def reconcile_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments whose stock and history records do not match."""
    folder = DataFolder(spark, data_dir)
    return source_checks.find_stock_history_mismatches(
        folder.stock(), folder.history(), RUN_DATE
    )


def declaration_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay between period start and declaration for each delivery."""
    return source_checks.compute_declaration_delays(
        DataFolder(spark, data_dir).updates(), RUN_DATE
    )


def approx_distinct_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct establishments and firms that start a period in each year."""
    return sketches.estimate_distinct_establishments(
        DataFolder(spark, data_dir).history()
    )


def approx_period_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate period duration percentiles for each sector division."""
    return sketches.estimate_duration_percentiles(
        DataFolder(spark, data_dir).history(), RUN_DATE
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent SIRETs, names, activities and start dates in the history."""
    return sketches.estimate_frequent_values(
        DataFolder(spark, data_dir).history(), ["siret", USUAL_NAME, ACTIVITY, START]
    )
