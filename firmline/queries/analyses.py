"""Current-state and point-in-time analytics queries over the register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.analytics import current, past, releases, territory
from firmline.functions.validity import is_active
from firmline.model.codes import PLAUSIBLE_YEARS
from firmline.model.star import DIM_ACTIVITY, DIM_BAND, DIM_COMMUNE
from firmline.queries.settings import AS_OF_DATE, RUN_DATE
from firmline.sources.folder import DataFolder


def warehouse_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored fact table's versions and establishments, and its current, open-ended and active rows."""
    extra_metrics = {
        "null_valid_to": F.col("valid_to").isNull(),
        "nb_actifs": is_active(),
        f"nb_actifs_{AS_OF_DATE.year}": is_active(AS_OF_DATE),
    }
    return current.control_totals(
        DataFolder(spark, data_dir).fact(), **extra_metrics
    ).drop("nb_active")


def top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sectors with the most active establishments."""
    folder = DataFolder(spark, data_dir)
    return current.top_sectors(folder.fact(), folder.stored(DIM_ACTIVITY))


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten commune names with the most active establishments."""
    folder = DataFolder(spark, data_dir)
    return current.top_communes(folder.fact(), folder.stored(DIM_COMMUNE))


def most_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten establishments with the most versions."""
    return current.most_versioned(DataFolder(spark, data_dir).fact())


def active_by_size_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active establishments by headcount band."""
    folder = DataFolder(spark, data_dir)
    return current.active_by_band(folder.fact(), folder.stored(DIM_BAND))


def employment_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate employment per department from headcount bands."""
    return current.employment_estimate(DataFolder(spark, data_dir).fact())


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active establishment, firm and sector counts from commune to country level."""
    return current.geography_rollup(DataFolder(spark, data_dir).fact())


def sector_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the location quotient (local share over national share) per department and sector division."""
    return current.sector_specialisation(DataFolder(spark, data_dir).fact())


def leading_sectors_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's ten largest sectors, computed directly from the source files."""
    folder = DataFolder(spark, data_dir)
    return territory.get_top_sectors_by_department(
        folder.stock(), folder.history(), RUN_DATE
    )


def territory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's key metrics, computed directly from the source files."""
    folder = DataFolder(spark, data_dir)
    profile = territory.territory_profile(
        folder.stock(), folder.history(), RUN_DATE, AS_OF_DATE
    )
    return profile.withColumnRenamed("nb_active_past", f"nb_active_{AS_OF_DATE.year}")


def versions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the register on `AS_OF_DATE`."""
    return past.versions_as_of(DataFolder(spark, data_dir).fact(), AS_OF_DATE)


def sectors_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active establishments by sector on `AS_OF_DATE`."""
    return current.count_active(
        DataFolder(spark, data_dir).fact(), "code_ape", day=AS_OF_DATE
    )


def activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishment's activity on the requested date for each point-in-time lookup."""
    folder = DataFolder(spark, data_dir)
    return past.get_activity_as_of(
        folder.fact(), folder.lookups().select("lookup_id", "siret", "as_of")
    ).drop("as_of")


def sector_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current sector's active establishment count with its count on `AS_OF_DATE`."""
    folder = DataFolder(spark, data_dir)
    evolution = past.sector_evolution(
        folder.fact(), AS_OF_DATE, folder.stored(DIM_ACTIVITY)
    )
    return evolution.withColumnRenamed("nb_past", f"nb_{AS_OF_DATE.year}")


def sector_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten sectors by growth since `AS_OF_DATE`, including those no longer active."""
    evolution = past.sector_evolution(
        DataFolder(spark, data_dir).fact(), AS_OF_DATE, include_vanished=True
    )
    return past.get_top_sector_movers(evolution).withColumnRenamed(
        "nb_past", f"nb_{AS_OF_DATE.year}"
    )


def growth_against_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's active count with the shift-share expectation from its sector mix on `AS_OF_DATE`."""
    return past.compute_shift_share(DataFolder(spark, data_dir).fact(), AS_OF_DATE)


def changed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return establishments that have had multiple activities, with their distinct activity count."""
    return past.find_changed_activity(DataFolder(spark, data_dir).fact())


def activity_change_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of every establishment that has changed activity."""
    return past.activity_change_timelines(DataFolder(spark, data_dir).fact())


def monthly_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active establishments per department at each month start, from the first plausible year to `RUN_DATE`."""
    return past.build_monthly_active_series(
        DataFolder(spark, data_dir).fact(), date(PLAUSIBLE_YEARS[0], 1, 1), RUN_DATE
    )


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishments added, removed or changed in each monthly stock release."""
    return releases.diff_releases(DataFolder(spark, data_dir).archive())


def versions_from_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct commune and band history from the monthly releases."""
    return releases.build_versions_from_releases(DataFolder(spark, data_dir).archive())


def fully_dated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with historical rather than current commune and band, where the releases provide them."""
    folder = DataFolder(spark, data_dir)
    return releases.build_full_history_fact(
        folder.stock(), folder.history(), folder.archive(), RUN_DATE
    )
