"""Analytics on currently active establishments.

The fact table has no measures, so queries count its rows. Counts are aggregated before joining a dimension, so each
join sees one row per code, however skewed the fact table is towards a single commune or headcount band.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions import codes
from firmline.functions.validity import is_active
from firmline.model.codes import UNKNOWN_LABEL
from firmline.model.star import CODE_DIMENSIONS, TableSpec
from firmline.operators.ranking import top_k
from firmline.operators.skew import lookup_join


def get_current_versions(fact: DataFrame) -> DataFrame:
    """Return the current version of each establishment, whether active or closed."""
    return fact.filter("is_current")


def get_active_versions(fact: DataFrame, day: date | None = None) -> DataFrame:
    """Return the versions that are currently active, or active as of `day` if given."""
    return fact.filter(is_active(day))


def count_active(
    fact: DataFrame, *group_cols: Column | str, day: date | None = None
) -> DataFrame:
    """Count establishments active now or on `day` as `nb_etablissements`, overall or per group."""
    return (
        get_active_versions(fact, day)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("nb_etablissements"))
    )


def with_labels(
    versions: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Left join the three code dimensions. Rows with an unmatched code get null dimension columns."""
    for spec in CODE_DIMENSIONS:
        versions = lookup_join(versions, dimensions[spec], spec.key, "left")
    return versions.withColumnRenamed("libelle", "libelle_tranche")


def control_totals(
    fact: DataFrame, *group_cols: Column | str, **extra_conditions: Column
) -> DataFrame:
    """Count versions, establishments, current rows and active rows, overall or per group, to reconcile loads.

    Each named extra condition adds a count of the matching rows.
    """
    conditions = {
        "nb_current": F.col("is_current"),
        "nb_active": is_active(),
        **extra_conditions,
    }
    return fact.groupBy(*group_cols).agg(
        F.count("*").alias("nb_versions"),
        F.count_distinct("siret").alias("nb_sirets"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def top_sectors(fact: DataFrame, activities: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sectors in `activities` by active establishment count."""
    sectors = activities.join(count_active(fact, "code_ape"), "code_ape")
    return top_k(sectors, [F.desc("nb_etablissements"), "code_ape"], k)


def top_communes(
    fact: DataFrame, communes: DataFrame, k: int = 10, by_code: bool = False
) -> DataFrame:
    """Return the top `k` communes by active establishments. Same-name communes are merged unless `by_code` is set."""
    group_cols = ["libelle_commune", "code_commune"] if by_code else ["libelle_commune"]
    grouped = communes.join(count_active(fact, "code_commune"), "code_commune").groupBy(
        *group_cols
    )
    totals = grouped.agg(
        F.sum("nb_etablissements").alias("nb_etablissements"),
        F.count("*").alias("nb_communes"),
    )
    return top_k(totals, [F.desc("nb_etablissements"), *group_cols], k)


def most_versioned(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` establishments by version count."""
    return top_k(
        fact.groupBy("siret").agg(F.count("*").alias("nb_versions")),
        [F.desc("nb_versions"), "siret"],
        k,
    )


def active_by_band(fact: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the count and share of active establishments per headcount band, including unreported and unknown."""
    counts = count_active(fact, codes.band_code("code_tranche").alias("code_tranche"))
    return counts.join(bands, "code_tranche", "left").select(
        "code_tranche",
        F.coalesce("libelle", F.lit(UNKNOWN_LABEL)).alias("libelle"),
        "nb_etablissements",
        (
            F.col("nb_etablissements") / counts.agg(F.sum("nb_etablissements")).scalar()
        ).alias("share"),
    )


def employment_estimate(fact: DataFrame) -> DataFrame:
    """Estimate jobs in active establishments per department, using headcount bands.

    `jobs_low` uses band lower bounds and `jobs_mid` uses midpoints. Establishments with an unknown headcount are
    counted separately and contribute no jobs.
    """
    counts = count_active(
        fact,
        codes.department_of("code_commune").alias("code_departement"),
        "code_tranche",
    )
    counts = counts.withColumns(
        {
            "low": codes.band_lower_bound("code_tranche"),
            "high": codes.band_upper_bound("code_tranche"),
        }
    )
    site_count = F.col("nb_etablissements")
    low = F.col("low")
    high = F.col("high")
    totals = counts.groupBy("code_departement").agg(
        F.sum(F.when(low.isNotNull(), site_count)).alias("nb_known"),
        F.sum(F.when(low.isNull(), site_count)).alias("nb_unknown"),
        F.sum(site_count * low).alias("jobs_low"),
        (F.sum(site_count * (low + high)) / 2).alias("jobs_mid"),
    )
    return totals.fillna(0)


def geography_rollup(fact: DataFrame) -> DataFrame:
    """Count active establishments and their distinct firms and sectors by commune, department, region and country.

    Distinct counts are not additive across levels, so firms and sectors are each pre-aggregated to one row per
    commune, and only those rows are expanded to the four levels.
    """
    department = codes.department_of("commune")
    levels = {
        "commune": F.col("commune"),
        "department": department,
        "region": codes.region_of(department),
        "country": F.lit("all"),
    }
    areas = F.stack(
        F.lit(len(levels)),
        *(item for level, area in levels.items() for item in (F.lit(level), area)),
    )

    def count_distinct_by_area(value: Column, output_col: str) -> DataFrame:
        commune_counts = count_active(
            fact,
            value.alias("value"),
            codes.commune_code("code_commune").alias("commune"),
        )
        stacked = commune_counts.select(
            "value", "nb_etablissements", areas.alias("geo_level", "area")
        )
        agg_exprs = F.sum("nb_etablissements").alias("nb_active"), F.count_distinct(
            "value"
        ).alias(output_col)
        return stacked.groupBy("geo_level", "area").agg(*agg_exprs)

    firms = count_distinct_by_area(codes.firm_of(), "nb_firms")
    return firms.join(
        count_distinct_by_area(F.col("code_ape"), "nb_sectors").drop("nb_active"),
        ["geo_level", "area"],
    )


def sector_specialisation(fact: DataFrame) -> DataFrame:
    """Compute each division's share of a department's active sites and its location `quotient` (local / national)."""
    non_null = fact.dropna(subset=["code_commune", "code_ape"])
    counts = count_active(
        non_null, codes.department_of("code_commune"), codes.division_of("code_ape")
    )
    counts = counts.toDF("code_departement", "division", "nb_active")
    total = F.sum("nb_active")
    local_share = F.col("nb_active") / total.over(
        Window.partitionBy("code_departement")
    )
    shares = counts.withColumns(
        {
            "local_share": local_share,
            "in_division": total.over(Window.partitionBy("division")),
        }
    )
    national_share = F.col("in_division") / counts.agg(total).scalar()
    return shares.withColumn("quotient", F.col("local_share") / national_share).drop(
        "in_division"
    )
