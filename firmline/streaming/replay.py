"""Utilities for running streaming jobs on incoming files or replaying recorded feeds."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmline.session import run_concurrently, clone_session
from firmline.sources.files import list_matching_names
from firmline.streaming.job import StreamJob

# Below this row count, a state partition spends more time on file overhead than on processing rows.
_STATE_ROWS_PER_TASK = 5_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def replay(
    job: StreamJob, feeds: Sequence[tuple[DataFrame, str]], instalments: int = 3
) -> DataFrame:
    """Replay recorded feeds through a new job, for a backfill or test run, and return its result.

    Each feed is a DataFrame and the name of its arrival-order column, which is used to split it into `instalments`
    batches. The job processes the first batch and stops. The remaining batches are then written, and the job resumes
    from its checkpoint, processing roughly one per trigger.
    """
    if instalments < 2:
        raise ValueError(
            "a replay needs an instalment before its restart and one after"
        )
    input_dirs = [f"{job.root}/inbox-{feed_index}" for feed_index in range(len(feeds))]
    feed_batches = [
        _split_into_batches(df, arrival_col, instalments) for df, arrival_col in feeds
    ]
    session = _limit_shuffle_partitions(job.spark, sum(df.count() for df, _ in feeds))
    for batch_indices in (range(1), range(1, instalments)):
        write_tasks = [
            partial(batches[batch_index].write.parquet, f"{input_dir}/{batch_index}")
            for input_dir, batches in zip(input_dirs, feed_batches)
            for batch_index in batch_indices
        ]
        run_concurrently(job.spark, *write_tasks)
        streams = []
        for input_dir, (df, _) in zip(input_dirs, feeds):
            num_files = sum(
                len(
                    list_matching_names(
                        job.spark, f"{input_dir}/{batch_index}/*.parquet"
                    )
                )
                for batch_index in batch_indices
            )
            streams.append(
                read_parquet_stream(
                    session,
                    input_dir,
                    df.schema,
                    math.ceil(num_files / len(batch_indices)),
                )
            )
        job.catch_up(*streams)
    return job.result()


def _limit_shuffle_partitions(spark: SparkSession, num_rows: int) -> SparkSession:
    """Clone the session, capping its shuffle partitions to suit a stream of `num_rows` rows.

    AQE cannot coalesce streaming state partitions, and each one writes several files per batch.
    """
    config_key = "spark.sql.shuffle.partitions"
    return clone_session(
        spark,
        {
            config_key: str(
                min(
                    int(spark.conf.get(config_key)),
                    1 + num_rows // _STATE_ROWS_PER_TASK,
                )
            )
        },
    )


def _split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    boundaries = df.approxQuantile(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((F.col(arrival_col) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]
