"""Base class and shared utilities for streaming jobs.

No job sets a watermark on declaration time: updates must be processed however late they arrive, and a watermark
would drop late data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NoReturn
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmline.operators.skew import get_shuffle_partitions
from firmline.sources import files
from firmline.sources.scratch import cached
from firmline.sources.table import Table

# Maximum delay between an update's first arrival and any duplicate, as an interval such as "90 days".
RESEND_HORIZON_SETTING = "spark.firmline.resendHorizon"
# Target task size when coalescing a micro-batch. Limits small files, since each task writes its own.
ROWS_PER_TASK = 50_000


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate the stream by `update_id`.

    State is retained indefinitely unless the session sets `RESEND_HORIZON_SETTING`. That horizon is measured in
    processing time from the update's arrival, so it bounds the state without dropping late data.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["update_id"]), batch["update_id"])
            )

    # Streaming deduplication has no map-side step, so a heavily duplicated update would otherwise skew one task.
    updates = updates.mapInArrow(deduplicate_arrow_batches, updates.schema)
    horizon = updates.sparkSession.conf.get(RESEND_HORIZON_SETTING, None)
    if horizon is None:
        return updates.dropDuplicates(["update_id"])
    watermarked_df = updates.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(["update_id"]).drop("_arrived")


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables and a checkpoint under `root`.

    After a crash, Spark retries the last micro-batch with the same batch ID. Each table records its last committed
    batch ID, so every batch is written to every table exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, **table_options) -> Table:
        """Return the named table under the job's root directory."""
        return Table(self.spark, f"{self.root}/{name}", **table_options)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of `transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, resuming from any existing checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        checkpoint_dir = f"{self.root}/progress"
        marker_path = f"{self.root}/_started"
        has_run = bool(files.list_matching_names(self.spark, marker_path))
        if has_run and not files.list_matching_names(self.spark, f"{checkpoint_dir}/*"):
            # Batch IDs would restart at 0, and the tables would skip those batches as already committed.
            raise FileNotFoundError(
                f"{checkpoint_dir} is gone; put it back, or start the job anew in another folder"
            )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        writer = writer.option("checkpointLocation", checkpoint_dir)
        query = (writer.trigger(**trigger) if trigger else writer).start()
        if not has_run:
            files.create_text_file(self.spark, marker_path, query.id)
        return query

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The micro-batch's session has AQE disabled, so pass the batch to the job's session via a global temp view.
        view_name = f"batch_{uuid4().hex}"
        # Coalesce to discard the output ordering of an aggregated batch, which otherwise makes caching fail.
        batch_df.coalesce(get_shuffle_partitions(batch_df)).createGlobalTempView(
            view_name
        )
        try:
            with cached(self.spark.table(f"global_temp.{view_name}")) as batch_df:
                # count() materializes the whole batch, which is required for Spark to update its streaming state.
                self.store(
                    batch_df.coalesce(1 + batch_df.count() // ROWS_PER_TASK), batch_id
                )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)


def run_continuously(
    job_factory: Callable[[date], StreamJob],
    streams: Sequence[DataFrame],
    trigger_interval: str,
    today: Callable[[], date] = date.today,
) -> NoReturn:
    """Run a job until it fails, with a micro-batch every `trigger_interval`, such as "1 minute".

    A job rejects periods that start after its run date, so it must be restarted daily. After midnight, the query is
    stopped between batches and a job with the new run date resumes from its checkpoint.
    """
    while True:
        run_date = today()
        query = job_factory(run_date).start(*streams, processingTime=trigger_interval)
        try:
            while not query.awaitTermination(1) and (
                today() == run_date or query.status["isTriggerActive"]
            ):
                continue
        finally:
            query.stop()
