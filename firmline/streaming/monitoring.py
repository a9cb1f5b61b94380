"""Feed monitoring jobs: daily volume, filing bursts, and lookups outdated by later declarations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmline.functions.codes import department_of
from firmline.functions.dates import day_literal, time_bucket
from firmline.model.codes import CALENDAR_START, CLOSED
from firmline.model.register import COMMUNE, START, STATE
from firmline.operators.asof import aggregate_as_of
from firmline.operators.keyed import count_by, semi_join
from firmline.operators.skew import (
    flag_by_bloom_filter,
    lookup_join,
    get_shuffle_partitions,
    size_aware_join,
)
from firmline.plans.periods import filter_public_stock
from firmline.session import bind_to_session, clone_session
from firmline.sources.scratch import cached
from firmline.streaming.job import StreamJob, deduplicate_updates

# A period is back-dated if it starts more than this many days before it is declared.
BACKDATED_AFTER_DAYS = 30
# Session gap: a burst of declarations ends when inactivity exceeds this duration.
BURST_GAP = timedelta(minutes=30)
# How long after a lookup a back-dated declaration can mark its result as potentially outdated.
LOOKUP_TTL = timedelta(days=30)


class DailyDeclarations(StreamJob):
    """Counts declarations, closures and back-dated periods of publishable establishments per day and department.

    Each batch is pre-aggregated by establishment before joining the stock, reducing a hot key to one row per day.
    """

    KEY = ("declared_on", "code_departement")

    def __init__(self, spark: SparkSession, root: str, stock: DataFrame):
        super().__init__(spark, root)
        self.sites = filter_public_stock(stock).select(
            "siret", department_of(COMMUNE).alias("code_departement")
        )
        self.counts = self.table(
            "daily_declarations",
            partition_by="month",
            partition_rule="trunc(declared_on, 'MM')",
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        declared_on = F.col("declared_at").cast("date").alias("declared_on")
        return deduplicate_updates(
            updates.select("update_id", "siret", declared_on, START, STATE)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = {
            "nb_updates": F.lit(True),
            "nb_closed": F.col(STATE) == CLOSED,
            "nb_backdated": F.datediff("declared_on", START) > BACKDATED_AFTER_DAYS,
        }
        site_counts = count_by(batch_df, ["siret", "declared_on"], metrics)
        batch_counts = size_aware_join(site_counts, self.sites, ["siret"]).select(
            *self.KEY, *metrics
        )
        self.counts.create(batch_counts.schema)
        existing_counts = semi_join(
            self.counts.read(self.counts.partitions_of(batch_df)),
            batch_df,
            ["declared_on"],
        )
        daily_counts = (
            existing_counts.unionByName(batch_counts)
            .groupBy(*self.KEY)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        with cached(daily_counts):
            self.counts.replace_keys(daily_counts, self.KEY, batch=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class FilingBursts(StreamJob):
    """Sessionizes each establishment's declarations into bursts.

    A session window would send all declarations for a hot key to one task. Instead, declarations are bucketed into
    tumbling windows (slots) of length `BURST_GAP`, so a slot never spans two bursts. A table stores one aggregate per
    establishment and slot. Bursts are derived on read, so a late row that merges two bursts needs no special handling.

    Each batch is merged into the stored aggregates. Also keeping them in streaming state would require an
    all-to-all shuffle between state partitions, which AQE cannot resize.
    """

    KEY = ("siret", "slot")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        week_expr = f"slot div {timedelta(weeks=1) // BURST_GAP}"
        self.slots = self.table(
            "filing_slots", partition_by="week", partition_rule=week_expr
        )
        # Let AQE coalesce the cached aggregates; otherwise even a small batch keeps every shuffle partition.
        self._caching = clone_session(
            spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        filings = updates.filter(F.col("siret").isNotNull()).select(
            "update_id", "siret", "declared_at"
        )
        # Coalesce to discard the partitioning by key, which causes a cache miss in plans that read the batch twice.
        return deduplicate_updates(filings).coalesce(get_shuffle_partitions(updates))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        filing = F.struct("declared_at", "update_id")
        slot = time_bucket("declared_at", BURST_GAP)
        summary_cols = {
            "slot": slot,
            "first": filing,
            "last": filing,
            "nb_updates": F.lit(1).cast("long"),
        }
        partial_aggs = batch_df.withColumns(summary_cols).select("siret", *summary_cols)
        if self.slots.exists():
            # Bloom filter false positives are harmless: those slots are rewritten unchanged.
            flagged_df = flag_by_bloom_filter(
                self.slots.read(self.slots.partitions_of(partial_aggs)),
                partial_aggs,
                self.KEY,
                "is_touched",
            )
            # The upsert never replaces a null slot, so including it would double-count it.
            partial_aggs = partial_aggs.unionByName(
                flagged_df.filter("is_touched AND slot IS NOT NULL").drop("is_touched")
            )
        slot_aggs = partial_aggs.groupBy(*self.KEY).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("nb_updates").alias("nb_updates"),
        )
        with cached(bind_to_session(self._caching, slot_aggs)) as slot_aggs:
            self.slots.replace_keys(slot_aggs, self.KEY, batch=batch_id)

    def result(self) -> DataFrame:
        """Return each burst's first and last update IDs, update count and duration in seconds."""
        window = Window.partitionBy("siret").orderBy("slot")
        gap = F.col("first.declared_at") - F.lag("last.declared_at").over(window)
        slot_aggs = self.slots.read().withColumn("breaks", gap > F.lit(BURST_GAP))
        by_burst = slot_aggs.withColumn(
            "burst", F.count_if("breaks").over(window)
        ).groupBy("siret", "burst")
        first_filing = F.min("first")
        last_filing = F.max("last")
        return by_burst.agg(
            first_filing["update_id"].alias("first_update_id"),
            last_filing["update_id"].alias("last_update_id"),
            F.sum("nb_updates").alias("nb_updates"),
            (last_filing["declared_at"] - first_filing["declared_at"])
            .cast("long")
            .alias("span_seconds"),
        ).drop("burst")


def find_outdated_lookups(events: DataFrame) -> DataFrame:
    """Return lookups followed within `LOOKUP_TTL` by a declaration effective on or before their as-of date.

    `events` contains lookups and declarations, each with an event time (`moment`), an as-of or start date (`day`)
    and an event-time bucket (`slot`); only lookups have a `lookup_id`. Slots are one TTL long, so a lookup's TTL
    covers the rest of its own slot and the start of the next. Among declarations effective by its as-of date, a
    lookup is outdated if the last in its own slot came after it, or the first in the next slot came within the TTL.
    This avoids a pairwise join between lookups and declarations.
    """
    is_lookup = F.col("lookup_id").isNotNull()
    event_time = F.col("moment")
    declarations = events.filter(~is_lookup).withColumns(
        {"first": event_time, "last": event_time}
    )
    lookups = events.filter(is_lookup).withColumn(
        "ahead", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    probes = lookups.withColumn("slot", F.col("slot") + F.col("ahead"))
    time_bounds = aggregate_as_of(
        probes, declarations, ["siret", "slot"], "day", {"first": F.min, "last": F.max}
    )
    is_within_ttl = F.col("first") - event_time <= F.lit(LOOKUP_TTL)
    is_outdated = F.when(F.col("ahead") == 0, F.col("last") > event_time).otherwise(
        is_within_ttl
    )
    matched_df = lookup_join(probes, time_bounds.dropna(), ["siret", "slot", "day"])
    lookup_slot = (F.col("slot") - F.col("ahead")).alias("slot")
    return (
        matched_df.filter(is_outdated)
        .select("lookup_id", "siret", lookup_slot)
        .distinct()
    )


class OutdatedLookups(StreamJob):
    """Flags, exactly once, each point-in-time lookup whose result a later declaration may have invalidated.

    Lookups and declarations can arrive in either order, so both are stored in a journal table. Each batch reads back
    only the affected establishments, in the affected and adjacent time slots.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.journal = self.table("journal", partition_by="slot")
        self.flagged = self.table("outdated_lookups", partition_by="slot")

    def transform(self, lookups: DataFrame, updates: DataFrame) -> DataFrame:
        lookup_events = lookups.select("siret", "asked_at", "as_of", "lookup_id").toDF(
            "siret", "moment", "day", "lookup_id"
        )
        events = lookup_events.union(
            updates.select("siret", "declared_at", START, F.lit(None))
        )
        valid_events = events.filter(
            F.col("siret").isNotNull() & (F.col("day") >= day_literal(CALENDAR_START))
        )
        return valid_events.withColumn("slot", time_bucket("moment", LOOKUP_TTL))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.journal.append(batch_df, batch=batch_id)
        slot_range = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
            "slot"
        )
        partitions = self.journal.partitions_of(batch_df.select(slot_range))
        with cached(
            semi_join(
                self.journal.read(partitions),
                batch_df.select("siret", slot_range),
                ["siret", "slot"],
            )
        ) as events:
            outdated_df = find_outdated_lookups(events)
            self.flagged.create(outdated_df.schema)
            already_flagged_df = self.flagged.read(partitions).join(
                events.select("lookup_id").dropna(), "lookup_id", "left_semi"
            )
            self.flagged.append(
                outdated_df.join(already_flagged_df, "lookup_id", "left_anti"),
                batch=batch_id,
            )

    def result(self) -> DataFrame:
        return self.flagged.read().drop("slot")
