"""Compare monthly stock releases to detect changes that the history file does not record.

An establishment is present in a release if it is publishable in that release. It has at most one row per release
and one period per day, so every window partition here is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import is_public
from firmline.functions.dates import day_literal
from firmline.model.register import ACTIVITY, BAND, COMMUNE, STATE
from firmline.model.star import FACT, TRACKED_COLUMNS
from firmline.operators.versioning import build_versions
from firmline.plans.periods import (
    attribute_columns,
    deduplicate_daily_periods,
    filter_public_stock,
)

SITE_ATTRIBUTES = ("code_commune", "code_tranche")
CHANGE_FLAG_COLUMNS = {
    "commune_changed": COMMUNE,
    "band_changed": BAND,
    "state_changed": STATE,
    "activity_changed": ACTIVITY,
}


def _with_adjacent_releases(archive: DataFrame, values: Column) -> DataFrame:
    """Return each publishable row's `values` with the previous and next release dates and values (null if absent)."""
    release_dates = archive.agg(F.sort_array(F.collect_set("release_date"))).scalar()
    df = archive.filter(is_public()).select(
        "siret", "release_date", values.alias("values"), release_dates.alias("all")
    )
    index = F.array_position("all", F.col("release_date")).cast("int") - 1
    df = df.withColumns(
        {
            "earlier_release": F.get("all", index - 1),
            "later_release": F.get("all", index + 1),
        }
    )
    window = Window.partitionBy("siret").orderBy("release_date")

    def get_values(release_col: str, offset: int) -> Column:
        is_present = F.lead("release_date", offset).over(window) == F.col(release_col)
        return F.when(is_present, F.lead("values", offset).over(window))

    adjacent_values = {
        "earlier": get_values("earlier_release", -1),
        "later": get_values("later_release", 1),
    }
    return df.drop("all").withColumns(adjacent_values)


def diff_releases(archive: DataFrame) -> DataFrame:
    """Return establishments `added`, `removed` or `changed` in each release, with per-column flags on changed rows."""
    df = _with_adjacent_releases(archive, F.struct(*CHANGE_FLAG_COLUMNS.values()))
    values = F.col("values")
    previous = F.col("earlier")
    is_added = previous.isNull() & F.col("earlier_release").isNotNull()
    upsert = F.when(is_added, "added").when(previous != values, "changed")
    removal = F.when(
        F.col("later").isNull() & F.col("later_release").isNotNull(), "removed"
    )
    events = F.stack(F.lit(2), "release_date", upsert, "later_release", removal).alias(
        "release_date", "change_kind"
    )
    is_changed = F.col("change_kind") == "changed"
    flags = [
        F.when(is_changed, ~values[name].eqNullSafe(previous[name])).alias(flag)
        for flag, name in CHANGE_FLAG_COLUMNS.items()
    ]
    changes = df.select("siret", values, previous, events).filter(
        F.col("change_kind").isNotNull()
    )
    return changes.select("release_date", "siret", "change_kind", *flags)


def build_versions_from_releases(archive: DataFrame) -> DataFrame:
    """Build SCD2 versions of commune and band. Absence from a release closes a version; reappearing opens a new one."""
    df = _with_adjacent_releases(
        archive, F.struct(*attribute_columns(*SITE_ATTRIBUTES))
    )
    values = F.col("values")
    end_date = F.when(~values.eqNullSafe(F.col("later")), F.col("later_release"))
    desc_window = Window.partitionBy("siret").orderBy(F.desc("release_date"))
    versions = df.withColumn("valid_to", F.min(end_date).over(desc_window)).filter(
        ~values.eqNullSafe(F.col("earlier"))
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return versions.select(
        "siret",
        F.col("release_date").alias("valid_from"),
        "valid_to",
        is_current,
        "values.*",
    )


def build_full_history_fact(
    stock: DataFrame, history: DataFrame, archive: DataFrame, run_date: date
) -> DataFrame:
    """Build a fact table that versions commune and headcount band in addition to activity and state.

    The standard fact table puts the current commune and band on every version. Here they are forward-filled from
    the latest release containing the establishment, treating the stock as the release for the run date. Dates
    before its first release are backfilled. Periods and releases are unioned and filled over a window to avoid a join.
    """
    today = day_literal(run_date)
    site_attrs = F.struct(*attribute_columns(*SITE_ATTRIBUTES)).alias("situation")
    archived = (
        filter_public_stock(archive)
        .filter(F.col("release_date") < today)
        .select("siret", "release_date", site_attrs)
    )
    snapshots = (
        filter_public_stock(stock)
        .select("siret", today.alias("date_debut"), site_attrs)
        .union(archived)
    )
    periods = deduplicate_daily_periods(history, run_date).select(
        "siret", "date_debut", F.struct(*TRACKED_COLUMNS).alias("declared")
    )

    window = Window.partitionBy("siret").orderBy("date_debut")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_filled = F.last("situation", ignorenulls=True).over(window)
    filled = periods.unionByName(snapshots, allowMissingColumns=True).select(
        "siret",
        "date_debut",
        F.last("declared", ignorenulls=True).over(window).alias("declared"),
        F.coalesce(
            forward_filled,
            F.first("situation", ignorenulls=True).over(unbounded_window),
        ).alias("situation"),
        F.bool_or(F.col("situation").isNotNull() & (F.col("date_debut") == today))
        .over(unbounded_window)
        .alias("is_public"),
        F.lag("date_debut")
        .over(window)
        .eqNullSafe(F.col("date_debut"))
        .alias("repeats_day"),
    )
    valid_rows = filled.filter(
        F.col("is_public") & F.col("declared").isNotNull() & ~F.col("repeats_day")
    )
    flattened = valid_rows.select("siret", "date_debut", "declared.*", "situation.*")
    return build_versions(
        flattened, "siret", "date_debut", [*TRACKED_COLUMNS, *SITE_ATTRIBUTES]
    ).select(*FACT.columns)
