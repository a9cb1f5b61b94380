"""Model-based estimates from the register. These have no reference SQL, so tests evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from firmline.learning import closure, forecast, harmonisation, headcount, typology
from firmline.queries.settings import AS_OF_DATE, RUN_DATE
from firmline.sources.folder import DataFolder


def closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the five-year closure probability of each establishment active on `AS_OF_DATE`."""
    return closure.predict_closure_risk(
        DataFolder(spark, data_dir).fact(), AS_OF_DATE
    ).rows


def impute_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the headcount of every active establishment."""
    return headcount.impute_headcount(DataFolder(spark, data_dir).stock()).rows


def commune_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes into five clusters by sector mix."""
    return typology.cluster_communes(DataFolder(spark, data_dir).stock())


def forecast_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly creations per department for the last complete year."""
    return forecast.forecast_creations(
        DataFolder(spark, data_dir).stock(), RUN_DATE.year - 1
    )


def harmonised_sector_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts of active establishments since 1990, mapped to current activity codes."""
    folder = DataFolder(spark, data_dir)
    return harmonisation.harmonised_sector_series(
        folder.stock(), folder.history(), RUN_DATE
    )
