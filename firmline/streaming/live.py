"""Live views of the register. They reflect the latest period, so late corrections to older periods have no effect."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.model.codes import ACTIVE
from firmline.model.register import START
from firmline.model.star import TRACKED_COLUMNS
from firmline.operators.keyed import get_max_row_per_key
from firmline.operators.skew import lookup_join, size_aware_join
from firmline.plans.deliveries import PRECEDENCE, conform_updates
from firmline.plans.periods import attribute_columns, filter_public_stock
from firmline.sources.scratch import cached
from firmline.sources.table import hash_partition_args
from firmline.streaming.job import StreamJob


def get_latest_declarations(updates: DataFrame, run_date: date) -> DataFrame:
    """Return the latest declaration for each establishment's latest period. Streaming state is one row per key."""
    return get_max_row_per_key(
        conform_updates(updates, run_date), ["siret"], ["date_debut", *PRECEDENCE]
    )


class LatestState(StreamJob):
    """Maintains a table of each establishment's latest declared state and activity."""

    def __init__(self, spark: SparkSession, root: str, run_date: date):
        super().__init__(spark, root)
        self.run_date = run_date
        self.latest = self.table("latest_state", **hash_partition_args(spark, "siret"))

    def transform(self, updates: DataFrame) -> DataFrame:
        return get_latest_declarations(updates, self.run_date)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.replace_keys(batch_df, ["siret"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.latest.read().select(
            "siret", "update_id", "date_debut", *TRACKED_COLUMNS
        )


class ActiveBySector(StreamJob):
    """Maintains counts of publishable, active establishments per sector, initialized from the stock.

    Counts are updated incrementally: each establishment in a batch is subtracted from the sector where it was last
    counted and added to its new one.
    """

    def __init__(
        self, spark: SparkSession, root: str, stock: DataFrame, run_date: date
    ):
        super().__init__(spark, root)
        self.run_date = run_date
        self.sites = filter_public_stock(stock).select(
            "siret",
            START,
            F.struct(*attribute_columns(*TRACKED_COLUMNS)).alias("in_stock"),
        )
        self.counts = self.table("active_by_sector")
        self.positions = self.table("positions", **hash_partition_args(spark, "siret"))
        self.positions.create(
            self.sites.select("siret", F.col("in_stock").alias("position")).schema
        )
        if not self.counts.exists():
            by_sector = (
                self.sites.select("in_stock.*")
                .filter(F.col("etat") == ACTIVE)
                .groupBy("code_ape")
            )
            self.counts.overwrite(
                by_sector.agg(
                    F.count("*").alias("nb_before"), F.count("*").alias("nb_active")
                )
            )

    def transform(self, updates: DataFrame) -> DataFrame:
        return get_latest_declarations(updates, self.run_date)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        joined_df = size_aware_join(batch_df, self.sites, ["siret"])
        applicable_df = joined_df.filter(
            F.col(START).isNull() | (F.col("date_debut") >= F.col(START))
        )
        with cached(
            applicable_df.select(
                "siret", "in_stock", F.struct(*TRACKED_COLUMNS).alias("declared")
            )
        ) as declarations:
            # Write the counts first, because they depend on the positions from before this batch.
            self.counts.overwrite(self._counts_after(declarations), batch=batch_id)
            positions = declarations.select(
                "siret", F.col("declared").alias("position")
            )
            self.positions.replace_keys(positions, ["siret"], batch=batch_id)

    def _counts_after(self, declarations: DataFrame) -> DataFrame:
        delta_expr = F.stack(
            F.lit(2),
            F.coalesce("position", "in_stock"),
            F.lit(-1),
            "declared",
            F.lit(1),
        )
        positions = self.positions.read(self.positions.partitions_of(declarations))
        deltas = lookup_join(declarations, positions, ["siret"], "left").select(
            delta_expr.alias("at", "step")
        )
        active_deltas = deltas.filter(F.col("at.etat") == ACTIVE).select(
            "at.code_ape", F.lit(0), "step"
        )
        by_sector = self.counts.read().union(active_deltas).groupBy("code_ape")
        counts = by_sector.agg(
            F.sum("nb_before").alias("nb_before"), F.sum("nb_active").alias("nb_active")
        )
        return counts.filter(F.greatest("nb_before", "nb_active") > 0)

    def result(self) -> DataFrame:
        """Return active establishment counts per sector, in the stock (`nb_before`) and now (`nb_active`)."""
        return self.counts.read()
