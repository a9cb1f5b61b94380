"""Streaming ingestion jobs for the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.dates import in_calendar
from firmline.model.register import START
from firmline.plans.deliveries import VersionKeeper
from firmline.plans.warehouse import Warehouse
from firmline.quality.reconciliation import flag_rejected_periods
from firmline.sources.scratch import cached
from firmline.streaming.job import StreamJob, deduplicate_updates


class StagingIngest(StreamJob):
    """Deduplicates updates, stages publishable ones with valid dates, and quarantines the rest.

    Staged updates are enriched with commune and size band. The quarantine table stores only the update ID and
    rejection reason, because the other columns may contain restricted data.
    """

    def __init__(
        self, spark: SparkSession, root: str, stock: DataFrame, run_date: date
    ):
        super().__init__(spark, root)
        self.stock, self.run_date = stock, run_date
        self.staging, self.quarantine = self.table("staged_updates"), self.table(
            "quarantined_updates"
        )

    def transform(self, updates: DataFrame) -> DataFrame:
        return deduplicate_updates(updates)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        date_error = F.when(
            ~in_calendar(START, self.run_date).eqNullSafe(True), "bad_start"
        )
        is_accepted = F.col("outcome").isNull()
        with cached(
            flag_rejected_periods(batch_df, self.stock, date_error)
        ) as flagged_df:
            rejected_df = flagged_df.filter(~is_accepted).select("update_id", "outcome")
            self.staging.append(
                flagged_df.filter(is_accepted).drop("outcome").hint("rebalance"),
                batch=batch_id,
            )
            self.quarantine.append(rejected_df.hint("rebalance"), batch=batch_id)

    def result(self) -> DataFrame:
        """Return each update's outcome, with establishment, start date, commune and size band if accepted."""
        staged_df = self.staging.read().withColumns(
            {"outcome": F.lit("accepted"), "date_debut": F.col(START)}
        )
        accepted_df = staged_df.select(
            "update_id",
            "outcome",
            "siret",
            "date_debut",
            "code_commune",
            "code_tranche",
        )
        return accepted_df.unionByName(self.quarantine.read(), allowMissingColumns=True)


class VersionRefresh(StreamJob):
    """Incrementally updates the fact table under `root` to match a full rebuild from history and all updates so far."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stock: DataFrame,
        history: DataFrame,
        run_date: date,
    ):
        super().__init__(spark, root)
        self.keeper = VersionKeeper(Warehouse(spark, root), stock, run_date)
        self.keeper.start_from(history)

    def transform(self, updates: DataFrame) -> DataFrame:
        return updates

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.keeper.apply(batch_df)

    def result(self) -> DataFrame:
        return self.keeper.warehouse.fact.read()
