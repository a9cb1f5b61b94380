"""Bitemporal history of the fact table, used to reproduce figures published before a correction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.dates import day_literal
from firmline.model.register import DAY, build_schema
from firmline.model.star import FACT, TRACKED_COLUMNS
from firmline.operators.keyed import (
    get_max_row_per_key,
    split_by_possible_match,
    semi_join,
    anti_join,
)
from firmline.operators.skew import size_aware_join
from firmline.operators.versioning import build_versions
from firmline.plans.deliveries import (
    PRECEDENCE,
    conform_updates,
    get_delivery_dates,
    conform_release_periods,
)
from firmline.plans.periods import PERIOD_KEY, filter_public_stock
from firmline.sources.scratch import cached, materialise, new_scratch_path
from firmline.sources.table import Table

VERSION_COLUMNS = ("siret", "valid_from", "valid_to", *TRACKED_COLUMNS)
_SCHEMA = build_schema(
    {
        **{name: FACT.schema[name].dataType for name in VERSION_COLUMNS},
        "known_from": DAY,
        "known_to": DAY,
    }
)


class RevisionLog:
    """Stores one row per version and run of consecutive loads containing it, over [`known_from`, `known_to`).

    The table is partitioned by `known_to`. A load rewrites only the open rows, whose `known_to` is null, and adds a
    partition for the rows it expires, so historical partitions are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            partition_by="ended",
            partition_rule="known_to",
            sort_by=FACT.key,
        )
        self.table.create(_SCHEMA)

    def last_load(self) -> date | None:
        """Return the date of the latest recorded load, or None if there is none."""
        batch_id = self.table.last_batch()
        return None if batch_id is None else date.fromordinal(batch_id)

    def begin(self, versions: DataFrame, load_date: date) -> None:
        """Record the initial load, which needs no change detection. `versions` must not contain duplicates."""
        if self.last_load() is not None:
            raise ValueError(
                f"the log has already begun, and holds the load of {self.last_load()}"
            )
        known_interval = {
            "known_from": day_literal(load_date),
            "known_to": F.lit(None).cast(DAY),
        }
        self.table.append(
            versions.select(*VERSION_COLUMNS).withColumns(known_interval),
            batch=load_date.toordinal(),
        )

    def record(self, versions: DataFrame, load_date: date) -> None:
        """Record a load, given the full history of each affected establishment. Replaying the latest load is a no-op.

        `versions` is read several times, so it should be cached or materialised.
        """
        if load_date < (self.last_load() or load_date):
            raise ValueError(
                f"the load of {load_date} comes too late, after that of {self.last_load()}"
            )
        versions = versions.select(*VERSION_COLUMNS)
        candidates, unaffected = split_by_possible_match(
            self.table.read_to_copy([None]), versions, ["siret"]
        )
        with cached(candidates):
            matched = semi_join(candidates, versions, ["siret"])
            combined = matched.unionByName(
                versions.withColumn("is_loaded", F.lit(True)), allowMissingColumns=True
            )
            merged = combined.groupBy(*VERSION_COLUMNS).agg(
                F.coalesce(F.max("known_from"), day_literal(load_date)).alias(
                    "known_from"
                ),
                F.when(F.count("is_loaded") == 0, day_literal(load_date)).alias(
                    "known_to"
                ),
            )
            updated = anti_join(candidates, versions, ["siret"]).unionByName(merged)
            self.table.replace_partitions(
                updated, [None], kept=unaffected, batch=load_date.toordinal()
            )

    def as_known_on(self, as_of_date: date) -> DataFrame:
        """Return the versions that were in the fact table as of the given date."""
        as_of = day_literal(as_of_date)
        is_known = (F.col("known_from") <= as_of) & (
            F.col("known_to").isNull() | (F.col("known_to") > as_of)
        )
        return self.table.read().filter(is_known).select(*VERSION_COLUMNS)


def record_delivery_loads(
    revision_log: RevisionLog, stock: DataFrame, history: DataFrame, updates: DataFrame
) -> None:
    """Record a load for each delivery not yet in the revision log, oldest first.

    A period takes effect at the first load on or after both its delivery date and its start date. Each load rebuilds
    only the establishments with a period that took effect since the previous load. Versions don't depend on the
    log, so they are built for all incremental loads at once and then recorded one load at a time.
    """
    conformed_updates = conform_updates(updates, date.max, "delivery_date")
    conformed_updates = get_max_row_per_key(
        conformed_updates, [*PERIOD_KEY, "delivery_date"], PRECEDENCE
    )
    periods = (
        conform_release_periods(history)
        .drop("edition")
        .unionByName(conformed_updates, allowMissingColumns=True)
    )
    periods = size_aware_join(
        periods, filter_public_stock(stock).select("siret"), ["siret"], "left_semi"
    )
    periods = materialise(
        periods.withColumn("effective", F.greatest("date_debut", "delivery_date")),
        "periods",
    )
    last_load_date = revision_log.last_load() or date.min
    load_dates = [day for day in get_delivery_dates(updates) if day > last_load_date]
    if load_dates and revision_log.last_load() is None:
        last_load_date = load_dates.pop(0)
        deduplicated = get_max_row_per_key(
            periods.filter(F.col("effective") <= day_literal(last_load_date)),
            PERIOD_KEY,
            PRECEDENCE,
        )
        revision_log.begin(
            build_versions(deduplicated, "siret", "date_debut", TRACKED_COLUMNS),
            last_load_date,
        )
    if load_dates:
        spark = periods.sparkSession
        revised_versions = Table(
            spark, new_scratch_path(spark, "versions"), partition_by="loaded_on"
        )
        revised_versions.overwrite(
            _build_revised_versions(periods, last_load_date, load_dates)
        )
        for day in load_dates:
            revision_log.record(revised_versions.read([day.isoformat()]), day)


def _build_revised_versions(
    periods: DataFrame, last_load_date: date, load_dates: Sequence[date]
) -> DataFrame:
    """Rebuild the full history of the establishments changed by each load after `last_load_date`, dated by `loaded_on`."""
    effective_date = F.col("effective")
    next_load_date = F.coalesce(
        *(
            F.when(effective_date <= day_literal(day), day_literal(day))
            for day in load_dates
        )
    )
    new_periods = periods.filter(
        (effective_date > day_literal(last_load_date))
        & (effective_date <= day_literal(load_dates[-1]))
    )
    changes = materialise(
        new_periods.select("siret", next_load_date.alias("loaded_on")).distinct(),
        "changes",
    )
    candidates, _ = split_by_possible_match(periods, changes, ["siret"])
    effective_periods = size_aware_join(candidates, changes, ["siret"]).filter(
        effective_date <= F.col("loaded_on")
    )
    history_key = F.struct("siret", "loaded_on").alias("history")
    effective_periods = effective_periods.select(
        history_key, "date_debut", *TRACKED_COLUMNS, *PRECEDENCE
    )
    deduplicated = get_max_row_per_key(
        effective_periods, ["history", "date_debut"], PRECEDENCE
    )
    return build_versions(
        deduplicated, "history", "date_debut", TRACKED_COLUMNS
    ).select("history.*", *VERSION_COLUMNS[1:])
