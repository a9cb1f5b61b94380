"""Queries on establishment creations, relocations, activity changes and closures."""

from pyspark.sql import DataFrame, SparkSession

from firmline.analytics import demography, firms, nomenclature
from firmline.queries.settings import RUN_DATE
from firmline.sources.folder import DataFolder


def creations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishment creations for each year in the plausible range."""
    return demography.creations_per_year(DataFolder(spark, data_dir).fact())


def closures_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closures and reopenings for each year in the plausible range."""
    return demography.closures_per_year(DataFolder(spark, data_dir).fact())


def net_balance_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute creations minus closures per year and sector."""
    return demography.net_balance_by_sector(DataFolder(spark, data_dir).fact())


def firm_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firm births, deaths, revivals, expansions and contractions for each year in the plausible range."""
    return demography.compute_firm_demography(DataFolder(spark, data_dir).fact())


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishment transitions between sectors."""
    return demography.activity_transitions(DataFolder(spark, data_dir).fact())


def sector_attraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's PageRank in the activity transition graph."""
    return demography.compute_sector_page_rank(DataFolder(spark, data_dir).fact())


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the establishment survival curve for each opening-year cohort."""
    return demography.survival_curve(DataFolder(spark, data_dir).fact(), RUN_DATE)


def nomenclature_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retired activity code to its most frequent replacement."""
    return nomenclature.build_crosswalk(DataFolder(spark, data_dir).history(), RUN_DATE)


def activity_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group activity codes from all nomenclature editions into sectors that are stable over time."""
    return nomenclature.build_code_families(
        DataFolder(spark, data_dir).history(), RUN_DATE
    )


def head_office_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's active establishments by the department of their head office."""
    return firms.compute_head_office_dependence(DataFolder(spark, data_dir).stock())


def firm_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closures identified as relocations, each with its successor establishment."""
    return firms.find_relocations(DataFolder(spark, data_dir).stock(), RUN_DATE)


def relocation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each relocated establishment to its final successor."""
    return firms.relocation_chains(DataFolder(spark, data_dir).stock(), RUN_DATE)


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firms into connected components linked by shared addresses."""
    return firms.group_firms_by_address(DataFolder(spark, data_dir).stock())
