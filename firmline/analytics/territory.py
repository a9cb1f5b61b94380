"""Department-level summaries computed directly from the source files, with no warehouse load required."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmline.analytics.demography import is_closure, is_creation
from firmline.functions.codes import department_of
from firmline.functions.validity import is_active
from firmline.model.codes import ACTIVE, PLAUSIBLE_YEARS
from firmline.operators.keyed import count_by
from firmline.operators.ranking import top_k_per_group
from firmline.operators.skew import size_aware_join
from firmline.operators.versioning import close_intervals
from firmline.plans.periods import (
    deduplicate_daily_periods,
    get_latest_valid_periods,
    get_public_sites,
)


def get_top_sectors_by_department(
    stock: DataFrame, history: DataFrame, run_date: date, k: int = 10
) -> DataFrame:
    """Return each department's top `k` sectors by active establishments, using only their latest periods."""
    latest_periods = get_latest_valid_periods(history, run_date)
    active_sites = size_aware_join(
        latest_periods.filter(F.col("etat") == ACTIVE),
        get_public_sites(stock),
        ["siret"],
    )
    by_sector = active_sites.groupBy(
        department_of("code_commune").alias("code_departement"), "code_ape"
    )
    counts = by_sector.agg(F.count("*").alias("nb_etablissements"))
    return top_k_per_group(
        counts, "code_departement", [F.desc("nb_etablissements"), "code_ape"], k
    )


def territory_profile(
    stock: DataFrame,
    history: DataFrame,
    run_date: date,
    past_date: date,
    since_year: int = PLAUSIBLE_YEARS[0],
) -> DataFrame:
    """Count establishments per department: total, active now, active on `past_date`, and recent creations and closures.

    Each period is treated as a version, since merging consecutive identical periods would not change these counts.
    """
    periods = size_aware_join(
        deduplicate_daily_periods(history, run_date), get_public_sites(stock), ["siret"]
    )
    previous = F.lag(F.struct("etat")).over(
        Window.partitionBy("siret").orderBy("date_debut")
    )
    versions = close_intervals(
        periods.withColumn("previous", previous), "siret", "date_debut"
    )
    versions = versions.withColumnRenamed("date_debut", "valid_from")
    is_recent = F.year("valid_from") >= since_year
    conditions = {
        "nb_sirets": is_creation(),
        "nb_active": is_active(),
        "nb_active_past": is_active(past_date),
        "nb_creations": is_creation() & is_recent,
        "nb_closures": is_closure() & is_recent,
    }
    counts = count_by(
        versions, [department_of("code_commune").alias("code_departement")], conditions
    )
    return counts.withColumn("balance", F.col("nb_creations") - F.col("nb_closures"))
