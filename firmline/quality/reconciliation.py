"""Load reconciliation: the outcome of each source row, and how the result would differ from the stored fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import is_public
from firmline.functions.dates import day_literal
from firmline.functions.scope import Scope
from firmline.model.codes import CALENDAR_START
from firmline.model.register import START
from firmline.model.star import TRACKED_COLUMNS
from firmline.operators.keyed import count_by, semi_join, anti_join, fill_missing_counts
from firmline.operators.skew import (
    lookup_join,
    route_hot_keys,
    size_aware_join,
    estimate_num_partitions,
)
from firmline.operators.versioning import flag_changes
from firmline.plans.periods import (
    attribute_columns,
    deduplicate_daily_periods,
    drop_name_columns,
    filter_loadable_stock,
    get_public_sites,
    filter_valid_periods,
)
from firmline.sources.scratch import materialise
from firmline.sources.table import Table

# Possible outcomes for a history row, in the order a load evaluates them.
OUTCOMES = (
    "no_siret",
    "not_in_stock",
    "not_public",
    "no_start",
    "too_early",
    "future",
    "same_day",
    "unchanged",
    "version",
)


def flag_rejected_periods(
    periods: DataFrame, stock: DataFrame, date_error: Column
) -> DataFrame:
    """Add each period's commune and band, and its first rejection reason as `outcome` (null if accepted).

    Reasons are checked in order: `no_siret`, `not_in_stock`, `not_public`, then the value of `date_error`.
    """
    sites = stock.select(
        "siret",
        is_public().alias("public"),
        *attribute_columns("code_commune", "code_tranche")
    )
    return (
        lookup_join(periods, sites, ["siret"], "left")
        .withColumn("outcome", _rejection_reason(date_error))
        .drop("public")
    )


def _rejection_reason(date_error: Column) -> Column:
    """Return a row's first rejection reason. Expects a `public` column from an outer join to the stock."""
    return (
        F.when(F.col("siret").isNull(), "no_siret")
        .when(F.col("public").isNull(), "not_in_stock")
        .when(~F.col("public"), "not_public")
        .otherwise(date_error)
    )


def account_for_periods(
    stock: DataFrame, history: DataFrame, run_date: date, quarantine: Table
) -> DataFrame:
    """Count history rows by load outcome. The counts sum to the history's total row count.

    Overwrites `quarantine` with the invalid rows, without their name columns. Restricted rows are valid but must not
    be copied anywhere, so they are only counted.

    Rows with the same SIRET and start date error are accepted or rejected together, so they are pre-aggregated before
    the join to the stock. Full rows are only joined to the set of invalid keys, which is normally small.
    """
    start = F.col(START)
    date_error = (
        F.when(start.isNull(), "no_start")
        .when(start < day_literal(CALENDAR_START), "too_early")
        .when(start > day_literal(run_date), "future")
    )
    periods = drop_name_columns(history).withColumn("date_fault", date_error)
    status_df = stock.select("siret", is_public().alias("public"))
    key_counts = size_aware_join(
        periods.groupBy("siret", "date_fault").count(), status_df, ["siret"], "left"
    )
    join_key = F.struct("siret", "date_fault")
    outcome = _rejection_reason(F.col("date_fault"))
    outcomes = key_counts.groupBy(
        outcome.alias("outcome"),
        F.when(outcome != "not_public", join_key).alias("unusable"),
    )
    outcomes = materialise(outcomes.agg(F.sum("count").alias("nb_rows")), "verdicts")

    invalid_keys = outcomes.filter(F.col("unusable").isNotNull()).drop("nb_rows")
    quarantined_df = lookup_join(
        periods.withColumn("unusable", join_key), invalid_keys, ["unusable"]
    )
    quarantine.overwrite(quarantined_df.drop("unusable", "date_fault"))

    # Count all accepted rows as `same_day`, then reclassify each row retained by deduplication with a +1/-1 adjustment.
    base_counts = outcomes.select(
        F.coalesce("outcome", F.lit("same_day")).alias("outcome"), "nb_rows"
    )
    daily_df = size_aware_join(
        deduplicate_daily_periods(history, run_date), get_public_sites(stock), ["siret"]
    )
    retained_outcome = F.when(F.col("opens_version"), "version").otherwise("unchanged")
    deltas = F.stack(F.lit(2), retained_outcome, F.lit(1), F.lit("same_day"), F.lit(-1))
    deltas_df = flag_changes(daily_df, "siret", "date_debut", TRACKED_COLUMNS).select(
        deltas.alias("outcome", "nb_rows")
    )
    return fill_missing_counts(base_counts.unionByName(deltas_df), "outcome", OUTCOMES)


def find_new_establishments(
    stock: DataFrame, history: DataFrame, fact: DataFrame, run_date: date
) -> DataFrame:
    """Return loadable establishments missing from the fact table, with their start date range and period count."""
    date_ranges = filter_valid_periods(history, run_date).groupBy("siret")
    date_ranges = date_ranges.agg(
        F.min(START).alias("first_start"),
        F.max(START).alias("last_start"),
        F.count_distinct(START).alias("nb_periods"),
    )
    new_sites = anti_join(
        get_public_sites(stock).select("siret", "code_commune"), fact, ["siret"]
    )
    return size_aware_join(new_sites, date_ranges, ["siret"])


def find_versions_to_replace(
    stock: DataFrame, history: DataFrame, fact: DataFrame, run_date: date, scope: Scope
) -> DataFrame:
    """Return the fact rows that a refresh of the scope would replace, regardless of their stored location."""
    return semi_join(
        fact, filter_loadable_stock(stock, history, run_date, scope), ["siret"]
    )


def drift(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two fact tables, labelling each establishment `same`, `different`, `only_rebuilt` or `only_stored`.

    Commune and band are excluded from the comparison because they come from the current stock, not the history.

    Nearly every row is its own group, so a task holds its entire input in memory. Rows are therefore repartitioned
    by SIRET in a single shuffle, sized by `estimate_num_partitions`. Hot keys in `stored` are instead pre-aggregated
    and shuffled by version. A rebuilt fact table has at most one version per SIRET and day, so it is not scanned for
    hot keys.
    """
    version_cols = ["siret", "valid_from", "valid_to", *TRACKED_COLUMNS]
    union_df = rebuilt.select(*version_cols, F.lit(True).alias("new")).union(
        stored.select(*version_cols, F.lit(False))
    )

    def compare(df: DataFrame) -> DataFrame:
        version_counts = count_by(
            df, version_cols, {"nb_rebuilt": F.col("new"), "nb_stored": ~F.col("new")}
        )
        return version_counts.groupBy("siret").agg(
            F.bool_and(F.least("nb_rebuilt", "nb_stored") > 0).alias("all_shared"),
            F.sum("nb_rebuilt").alias("nb_rebuilt"),
            F.sum("nb_stored").alias("nb_stored"),
        )

    def repartition_and_compare(df: DataFrame) -> DataFrame:
        return compare(df.repartition(estimate_num_partitions(df), "siret"))

    establishments = route_hot_keys(
        union_df,
        ["siret"],
        ordinary=repartition_and_compare,
        hot=compare,
        hot_in=stored,
    )
    drift_status = (
        F.when(F.col("nb_stored") == 0, "only_rebuilt")
        .when(F.col("nb_rebuilt") == 0, "only_stored")
        .when(F.col("all_shared"), "same")
        .otherwise("different")
    )
    return establishments.select(
        "siret", drift_status.alias("drift"), "nb_rebuilt", "nb_stored"
    )
