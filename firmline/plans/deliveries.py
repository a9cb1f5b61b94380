"""Incremental fact table updates between releases, from a feed of new, back-dated and corrected periods.

A late-arriving period can split a version or merge two, so it cannot be applied from the versions alone. Periods are
stored alongside the fact table, and the full history of each affected establishment is rebuilt. A period that starts
after the run date is also stored, flagged `is_pending`, and enters the fact table once a run reaches its start date.
"""

from contextlib import nullcontext
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.analytics.current import control_totals
from firmline.functions.dates import day_literal
from firmline.functions.scope import NATIONAL_SCOPE, Scope
from firmline.model.register import BAND, COMMUNE, COMMUNE_LABEL, START
from firmline.model.star import DIM_DATE, FACT, TRACKED_COLUMNS
from firmline.operators.keyed import (
    get_max_row_per_key,
    split_by_possible_match,
    semi_join,
)
from firmline.operators.skew import size_aware_join
from firmline.operators.versioning import build_versions
from firmline.plans.dimensions import build_dimensions
from firmline.plans.periods import (
    PERIOD_KEY,
    attribute_columns,
    deduplicate_daily_periods,
    filter_public_stock,
    filter_valid_periods,
)
from firmline.plans.warehouse import Warehouse
from firmline.session import run_concurrently
from firmline.sources.scratch import cached, materialise, new_scratch_path
from firmline.sources.table import Table, hash_partition_args

# The latest declaration of a period takes precedence. Release periods have nulls in both columns and rank lowest.
PRECEDENCE = ("declared_at", "update_id")

_SITE_COLUMNS = (COMMUNE, COMMUNE_LABEL, BAND)


def conform_updates(
    updates: DataFrame, run_date: date, *extra_columns: Column | str
) -> DataFrame:
    """Conform valid updates to the warehouse schema, including any `extra_columns`. Also supports streaming input."""
    start = F.col(START).alias("date_debut")
    return filter_valid_periods(updates, run_date).select(
        "siret",
        start,
        *PRECEDENCE,
        *attribute_columns(*TRACKED_COLUMNS),
        *extra_columns,
    )


def conform_release_periods(history: DataFrame) -> DataFrame:
    """Return one release period per establishment and day, including future dates, ranked below any update."""
    null_precedence = {
        "declared_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("long"),
    }
    return deduplicate_daily_periods(
        history, date.max, [*TRACKED_COLUMNS, "edition"]
    ).withColumns(null_precedence)


def get_delivery_dates(updates: DataFrame) -> list[date]:
    """Return the distinct delivery dates, oldest first. Deliveries are monthly, so there are few to collect."""
    return sorted(
        day for (day,) in updates.select("delivery_date").distinct().collect()
    )


def rebase_periods(
    warehouse: Warehouse, staged: DataFrame, recomputed: DataFrame, run_date: date
) -> None:
    """Make the `staged` periods the baseline for later updates to the `recomputed` establishments.

    The release replaces their previously applied periods and updates, but pending updates are preserved. All other
    establishments keep their periods and updates.
    """
    baseline = _with_pending_flag(conform_release_periods(staged), run_date)
    pending = warehouse.periods.read().filter("is_pending AND update_id IS NOT NULL")
    periods = get_max_row_per_key(
        semi_join(baseline.unionByName(pending), recomputed, ["siret"]),
        PERIOD_KEY,
        PRECEDENCE,
    )
    warehouse.periods.replace_keys(materialise(periods, "periods"), ["siret"])


class VersionKeeper:
    """Applies updates to the warehouse's fact table for the publishable establishments in the stock."""

    def __init__(
        self,
        warehouse: Warehouse,
        stock: DataFrame,
        run_date: date,
        scope: Scope = NATIONAL_SCOPE,
    ):
        self.warehouse = warehouse
        self.stock = filter_public_stock(stock, scope).select("siret", *_SITE_COLUMNS)
        self.run_date = run_date

    def start_from(self, history: DataFrame) -> None:
        """Initialise the periods and fact tables from `history`.

        If they have been initialised since the last rebuild or reset, apply the pending periods now due instead.
        """
        if self._has_started():
            pending = (
                self.warehouse.periods.read().filter("is_pending").drop("is_pending")
            )
            self._take(
                pending.filter(F.col("date_debut") <= day_literal(self.run_date))
            )
        else:
            self.warehouse.periods.drop()
            self._store(
                size_aware_join(conform_release_periods(history), self.stock, ["siret"])
            )

    def apply(self, updates: DataFrame) -> None:
        """Store the updates and replace the versions of the affected establishments.

        The fact table update is idempotent and independent of delivery order.
        """
        if not self._has_started():
            raise FileNotFoundError(
                "updates need the periods of the loaded release; start from its history first"
            )
        conformed = conform_updates(updates, date.max, *attribute_columns("edition"))
        self._take(get_max_row_per_key(conformed, PERIOD_KEY, PRECEDENCE))

    def _has_started(self) -> bool:
        return self.warehouse.periods.is_loaded() and self.warehouse.fact.is_loaded()

    @cached_property
    def _sites(self) -> Table:
        """The stock, hash-partitioned by `siret` so that a small batch reads only the buckets it needs."""
        spark = self.warehouse.spark
        sites = Table(
            spark,
            new_scratch_path(spark, "sites"),
            **hash_partition_args(spark, "siret"),
        )
        sites.overwrite(self.stock)
        return sites

    def _take(self, incoming: DataFrame) -> None:
        """Upsert into the stored periods. Both sides have one row per establishment and day, so no key is hot."""
        with cached(incoming):
            if buckets := self.warehouse.periods.partitions_of(incoming):
                affected = incoming.select("siret").distinct()
                existing, _ = split_by_possible_match(
                    self.warehouse.periods.read(buckets).drop("is_pending"),
                    incoming,
                    ["siret"],
                )
                sites, _ = split_by_possible_match(
                    self._sites.read(self._sites.partitions_of(incoming)),
                    incoming,
                    ["siret"],
                )
                merged = get_max_row_per_key(
                    existing.unionByName(incoming), PERIOD_KEY, PRECEDENCE
                )
                # Joining only the affected sites also removes the Bloom filter's false positives.
                self._store(
                    size_aware_join(
                        merged,
                        size_aware_join(sites, affected, ["siret"], "left_semi"),
                        ["siret"],
                    )
                )

    def _store(self, periods: DataFrame) -> None:
        """Publish `periods`, which holds the full history and site columns of each affected establishment.

        All tables are written concurrently and published in order: dimensions, fact, then periods. The periods
        table shows the work as unapplied until that last step, so an interrupted run can be retried.
        """
        periods = materialise(_with_pending_flag(periods, self.run_date), "periods")
        due = periods.filter(~F.col("is_pending"))
        conformed = due.select(
            *PERIOD_KEY,
            *TRACKED_COLUMNS,
            *attribute_columns("code_commune", "code_tranche"),
        )
        # Skip caching on the initial load, which reads the versions only once.
        maybe_cached = cached if self.warehouse.fact.is_loaded() else nullcontext
        with maybe_cached(
            build_versions(conformed, "siret", "date_debut", TRACKED_COLUMNS).select(
                *FACT.columns
            )
        ) as versions:
            publish_fact, publish_periods, _ = run_concurrently(
                self.warehouse.spark,
                lambda: self.warehouse.draft_fact(versions),
                lambda: self.warehouse.periods.draft_keys(
                    periods.drop(*_SITE_COLUMNS), ["siret"]
                ),
                lambda: self._extend_dimensions(due),
            )
        publish_fact()
        publish_periods()

    def _extend_dimensions(self, periods: DataFrame) -> None:
        if self.warehouse.table(DIM_DATE).exists():
            self.warehouse.load_dimensions(
                build_dimensions(periods, periods, self.run_date)
            )


def apply_deliveries(updater: VersionKeeper, updates: DataFrame) -> DataFrame:
    """Apply the updates one delivery at a time, oldest first. Return the fact table's control totals after each."""

    def compute_totals(delivery_date: Column) -> DataFrame:
        return control_totals(updater.warehouse.fact.read()).select(
            delivery_date.alias("delivery_date"), "*"
        )

    totals = compute_totals(F.lit(None).cast("date")).filter(F.lit(False))
    for day in get_delivery_dates(updates):
        updater.apply(updates.filter(F.col("delivery_date") == day_literal(day)))
        totals = totals.union(compute_totals(day_literal(day)))
    return totals


def _with_pending_flag(periods: DataFrame, run_date: date) -> DataFrame:
    return periods.withColumn("is_pending", F.col("date_debut") > day_literal(run_date))
