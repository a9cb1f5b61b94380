"""Pure transformations from register periods to warehouse versions. The `load` module writes the results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import (
    activity_code,
    band_code,
    band_label,
    commune_code,
    department_of,
    is_public,
    state_code,
)
from firmline.functions.dates import end_day_number, in_calendar
from firmline.functions.scope import NATIONAL_SCOPE, Scope
from firmline.model.codes import UNKNOWN_EDITION, UNKNOWN_LABEL
from firmline.model.register import (
    ACTIVITY,
    BAND,
    COMMUNE,
    COMMUNE_LABEL,
    EDITION,
    EMPLOYER,
    END,
    NAME_COLUMNS,
    START,
    STATE,
)
from firmline.model.star import TRACKED_COLUMNS
from firmline.operators.keyed import get_max_row_per_key
from firmline.operators.skew import lookup_join, selective_join, size_aware_join
from firmline.operators.versioning import CloseOn, build_versions

PERIOD_KEY = ("siret", "date_debut")

# Attributes a version can track or carry, keyed by warehouse column name. The last two exist only after staging.
_ATTRIBUTES = {
    "code_ape": activity_code,
    "etat": state_code,
    "edition": lambda: F.col(EDITION),
    "employeur": lambda: F.col(EMPLOYER),
    "code_commune": commune_code,
    "code_tranche": band_code,
}


def attribute_columns(*names: str) -> list[Column]:
    """Return the expressions that derive the named warehouse attributes from register columns."""
    unknown = [name for name in names if name not in _ATTRIBUTES]
    if unknown:
        raise ValueError(
            f"unknown attributes {unknown}; choose among {list(_ATTRIBUTES)}"
        )
    return [_ATTRIBUTES[name]().alias(name) for name in names]


def filter_public_stock(stock: DataFrame, scope: Scope = NATIONAL_SCOPE) -> DataFrame:
    """Return the stock rows in scope that may be published."""
    return stock.filter(is_public() & scope.contains(COMMUNE))


def get_public_sites(stock: DataFrame, scope: Scope = NATIONAL_SCOPE) -> DataFrame:
    """Return each public establishment's current `code_commune` and `code_tranche`, which apply to all its versions."""
    return filter_public_stock(stock, scope).select(
        "siret", *attribute_columns("code_commune", "code_tranche")
    )


def drop_name_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that may contain a person's name."""
    return df.drop(*NAME_COLUMNS)


def stage_periods(
    stock: DataFrame, history: DataFrame, scope: Scope = NATIONAL_SCOPE
) -> DataFrame:
    """Join all periods of the public establishments in scope to their current commune and band, dropping name columns."""
    sites = filter_public_stock(stock, scope).select(
        "siret", COMMUNE, COMMUNE_LABEL, BAND
    )
    join = selective_join if scope.departments else lookup_join
    return join(drop_name_columns(history), sites, ["siret"])


def filter_valid_periods(periods: DataFrame, run_date: date) -> DataFrame:
    """Return the periods with a non-null `siret` and a start date within the calendar."""
    return periods.filter(F.col("siret").isNotNull() & in_calendar(START, run_date))


def filter_loadable_stock(
    stock: DataFrame, history: DataFrame, run_date: date, scope: Scope = NATIONAL_SCOPE
) -> DataFrame:
    """Return the stock rows that produce at least one version when the scope is loaded."""
    sirets_with_periods = (
        filter_valid_periods(history, run_date).select("siret").distinct()
    )
    return size_aware_join(
        filter_public_stock(stock, scope), sirets_with_periods, ["siret"], "left_semi"
    )


def conform_periods(staging: DataFrame, run_date: date) -> DataFrame:
    """Map valid staged periods to the warehouse schema, replacing all nulls with defaults."""
    return filter_valid_periods(staging, run_date).select(
        "siret",
        F.col(START).alias("date_debut"),
        *attribute_columns("etat", "code_ape"),
        F.coalesce(EDITION, F.lit(UNKNOWN_EDITION)).alias("nomenclature"),
        *attribute_columns("code_commune"),
        F.coalesce(F.upper(COMMUNE_LABEL), F.lit(UNKNOWN_LABEL)).alias(
            "libelle_commune"
        ),
        department_of(COMMUNE).alias("code_departement"),
        *attribute_columns("code_tranche"),
        band_label(BAND).alias("libelle_tranche"),
    )


def deduplicate_daily_periods(
    periods: DataFrame, run_date: date, attributes: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one valid period per establishment and start date, with the given attributes.

    Keeps the period with the latest end date, breaking ties by the highest value of each attribute in order.
    """
    return _deduplicate_periods(periods, run_date, attributes, PERIOD_KEY)


def get_latest_valid_periods(
    periods: DataFrame, run_date: date, attributes: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return each establishment's latest period that `deduplicate_daily_periods` would keep, using a single shuffle."""
    return _deduplicate_periods(periods, run_date, attributes, ("siret",))


def _deduplicate_periods(
    periods: DataFrame, run_date: date, attributes: Sequence[str], key: Sequence[str]
) -> DataFrame:
    date_columns = [F.col(START).alias("date_debut"), end_day_number(END).alias("_end")]
    valid_periods = filter_valid_periods(periods, run_date).select(
        "siret", *date_columns, *attribute_columns(*attributes)
    )
    order_by = [name for name in valid_periods.columns if name not in key]
    return get_max_row_per_key(valid_periods, key, order_by).drop("_end")


def get_latest_periods(history: DataFrame) -> DataFrame:
    """Return each establishment's latest raw period. Out-of-range start dates are included; null ones are not."""
    periods = history.select("siret", START, END, ACTIVITY, STATE).dropna(
        subset=["siret", START]
    )
    latest = get_max_row_per_key(
        periods, ["siret"], [START, end_day_number(END), ACTIVITY, STATE]
    )
    return latest.toDF("siret", "date_debut", "date_fin", "code_ape", "etat")


def build_versions_from_sources(
    stock: DataFrame,
    history: DataFrame,
    run_date: date,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    carried: Sequence[str] = (),
    close_on: CloseOn = CloseOn.NEXT_VERSION,
) -> DataFrame:
    """Build SCD Type 2 versions for all public establishments, bypassing staging.

    A change in a `tracked` attribute starts a new version; `carried` attributes come from the version's first period.
    Periods are deduplicated by day first, so the join has no hot keys and shares its shuffle with the window functions.
    """
    periods = size_aware_join(
        deduplicate_daily_periods(history, run_date, [*tracked, *carried]),
        get_public_sites(stock),
        ["siret"],
    )
    return build_versions(periods, "siret", "date_debut", tracked, close_on)


def build_versions_from_staging(
    staging: DataFrame, run_date: date, close_on: CloseOn = CloseOn.NEXT_VERSION
) -> DataFrame:
    """Build SCD Type 2 versions from staging, with the fact table's columns and each activity code's `edition`."""
    periods = deduplicate_daily_periods(
        staging, run_date, [*TRACKED_COLUMNS, "edition", "code_commune", "code_tranche"]
    )
    return build_versions(
        periods, "siret", "date_debut", TRACKED_COLUMNS, close_on
    ).drop("nb_periods")
