"""Streaming queries. Each replays the recorded feed in three batches, restarting the job after the first."""

from pyspark.sql import DataFrame, SparkSession

from firmline.queries.settings import RUN_DATE
from firmline.sources.folder import DataFolder
from firmline.sources.scratch import new_scratch_path
from firmline.streaming.ingest import StagingIngest, VersionRefresh
from firmline.streaming.live import ActiveBySector, LatestState
from firmline.streaming.monitoring import (
    DailyDeclarations,
    FilingBursts,
    OutdatedLookups,
)
from firmline.streaming.replay import replay


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates and route each to staging or quarantine."""
    folder = DataFolder(spark, data_dir)
    job = StagingIngest(
        spark, new_scratch_path(spark, "stream"), folder.stock(), RUN_DATE
    )
    return replay(job, [(folder.updates(), "update_id")])


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest declared state and activity for each establishment."""
    job = LatestState(spark, new_scratch_path(spark, "stream"), RUN_DATE)
    return replay(job, [(DataFolder(spark, data_dir).updates(), "update_id")])


def stream_version_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the history and return all resulting versions."""
    folder = DataFolder(spark, data_dir)
    job = VersionRefresh(
        spark,
        new_scratch_path(spark, "stream"),
        folder.stock(),
        folder.history(),
        RUN_DATE,
    )
    return replay(job, [(folder.updates(), "update_id")]).drop(
        "code_commune", "code_tranche"
    )


def stream_active_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active establishments per sector, before and after the updates."""
    folder = DataFolder(spark, data_dir)
    job = ActiveBySector(
        spark, new_scratch_path(spark, "stream"), folder.stock(), RUN_DATE
    )
    return replay(job, [(folder.updates(), "update_id")])


def stream_daily_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declarations, closures and backdated periods per day and department."""
    folder = DataFolder(spark, data_dir)
    job = DailyDeclarations(spark, new_scratch_path(spark, "stream"), folder.stock())
    return replay(job, [(folder.updates(), "update_id")])


def stream_filing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each establishment's declarations into session windows (filing bursts)."""
    job = FilingBursts(spark, new_scratch_path(spark, "stream"))
    return replay(job, [(DataFolder(spark, data_dir).updates(), "update_id")])


def stream_outdated_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookups whose result may have been invalidated by a later, backdated declaration."""
    folder = DataFolder(spark, data_dir)
    job = OutdatedLookups(spark, new_scratch_path(spark, "stream"))
    return replay(
        job, [(folder.lookups(), "lookup_id"), (folder.updates(), "update_id")]
    )
