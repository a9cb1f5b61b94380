"""Build the dimension rows for a load, with one row per key.

When a key has several labels, real labels take precedence over the placeholder and the minimum is chosen, so the
result doesn't depend on row order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.codes import band_code, band_label, commune_code, department_of
from firmline.functions.dates import day_literal
from firmline.model.codes import CALENDAR_START, UNKNOWN_EDITION, UNKNOWN_LABEL
from firmline.model.register import COMMUNE_LABEL
from firmline.model.star import DIM_ACTIVITY, DIM_BAND, DIM_COMMUNE, DIM_DATE, TableSpec


def dim_date(spark: SparkSession, end_date: date) -> DataFrame:
    """Build the date dimension, with one row per day from `CALENDAR_START` to `end_date` inclusive."""
    offsets = spark.range(max((end_date - CALENDAR_START).days + 1, 0), numPartitions=1)
    day = F.date_add(day_literal(CALENDAR_START), F.col("id").cast("int"))
    return offsets.select(
        day.alias("date_id"),
        F.year(day).alias("annee"),
        F.quarter(day).alias("trimestre"),
        F.month(day).alias("mois"),
    )


def dim_commune(sites: DataFrame) -> DataFrame:
    """Build the commune dimension, with upper-case name and department, from stock rows or staged periods."""
    distinct_labels = _force_distinct(
        sites.select(commune_code().alias("code_commune"), COMMUNE_LABEL)
    )
    label = F.coalesce(F.min(F.upper(COMMUNE_LABEL)), F.lit(UNKNOWN_LABEL))
    communes = distinct_labels.groupBy("code_commune").agg(
        label.alias("libelle_commune")
    )
    return communes.withColumn("code_departement", department_of("code_commune"))


def build_dim_band(sites: DataFrame) -> DataFrame:
    """Build the headcount band dimension, with labels, from stock rows or staged periods."""
    return (
        sites.select(band_code().alias("code_tranche"))
        .distinct()
        .withColumn("libelle", band_label("code_tranche"))
    )


def build_dim_activity(versions: DataFrame) -> DataFrame:
    """Build the activity dimension from versions with an `edition` column.

    Retired codes are included because the fact table references them.
    """
    edition = F.coalesce(F.min("edition"), F.lit(UNKNOWN_EDITION))
    editions = _force_distinct(versions.select("code_ape", "edition"))
    return editions.groupBy("code_ape").agg(edition.alias("nomenclature"))


def build_dimensions(
    staged: DataFrame, versions: DataFrame, run_date: date
) -> dict[TableSpec, DataFrame]:
    """Build all four dimensions from staged periods and their versions."""
    return {
        DIM_DATE: dim_date(staged.sparkSession, run_date),
        DIM_COMMUNE: dim_commune(staged),
        DIM_ACTIVITY: build_dim_activity(versions),
        DIM_BAND: build_dim_band(staged),
    }


def _force_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate rows in a way that Spark does not optimise away.

    Spark would drop a plain `distinct` below a `min` as redundant, and then sort every row to find the minimum string.
    """
    return df.groupBy(*df.columns).count().filter(F.col("count") > 0).drop("count")
