"""Tests for crash recovery, duplicate delivery and late data. `test_queries` checks job results on an in-order replay."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firmline.functions.scope import Scope
from firmline.model.register import LOOKUPS_SCHEMA, UPDATES_SCHEMA
from firmline.plans import load
from firmline.queries import streams_sql
from firmline.queries.settings import RUN_DATE
from firmline.sources.table import Table
from firmline.streaming.ingest import StagingIngest, VersionRefresh
from firmline.streaming.job import RESEND_HORIZON_SETTING, run_continuously
from firmline.streaming.live import ActiveBySector, LatestState
from firmline.streaming.monitoring import (
    DailyDeclarations,
    FilingBursts,
    OutdatedLookups,
)
from firmline.streaming.replay import read_parquet_stream, replay
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.registers import (
    day,
    make_lookup,
    make_period,
    make_establishment,
    update,
    write_rows,
)


class InputDirectory:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, base_dir, table):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark,
            str(self.folder),
            {"updates": UPDATES_SCHEMA, "lookups": LOOKUPS_SCHEMA}[table],
        )

    def receive(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


@pytest.fixture
def updates(spark, tmp_path):
    return InputDirectory(spark, tmp_path, "updates")


@pytest.fixture
def lookups(spark, tmp_path):
    return InputDirectory(spark, tmp_path, "lookups")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("job_type", "arguments", "last_table", "statement"),
    [
        (
            StagingIngest,
            "stock run_date",
            "quarantined_updates",
            "STREAM_STAGING_INGEST",
        ),
        (
            VersionRefresh,
            "stock history run_date",
            "fait_etablissement_version",
            "STREAM_VERSION_REFRESH",
        ),
        (LatestState, "run_date", "latest_state", "STREAM_LATEST_STATE"),
        (ActiveBySector, "stock run_date", "positions", "STREAM_ACTIVE_BY_SECTOR"),
        (DailyDeclarations, "stock", "daily_declarations", "STREAM_DAILY_DECLARATIONS"),
        (FilingBursts, "", "filing_slots", "STREAM_FILING_BURSTS"),
        (OutdatedLookups, "", "outdated_lookups", "STREAM_OUTDATED_LOOKUPS"),
    ],
)
def test_results_are_unaffected_by_out_of_order_input_and_crashes(
    spark,
    hostile,
    updates,
    lookups,
    root,
    monkeypatch,
    job_type,
    arguments,
    last_table,
    statement,
):
    job_args = {
        "stock": hostile.stock(),
        "history": hostile.history(),
        "run_date": RUN_DATE,
    }
    feeds = {lookups: hostile.lookups()} if job_type is OutdatedLookups else {}
    feeds[updates] = hostile.updates()
    original_publish = Table._publish

    def write_half(offset):
        for input_dir, feed_df in feeds.items():
            rows = feed_df.toArrow().to_pylist()
            input_dir.receive(random.Random(5).sample(rows, len(rows))[offset::2])

    def run_job():
        job = job_type(spark, root, *(job_args[name] for name in arguments.split()))
        job.catch_up(*(input_dir.stream for input_dir in feeds))
        return job

    def simulate_crash(after_publishing):
        def publish_with_failure(table, *args):
            if after_publishing or not table.path.endswith(last_table):
                original_publish(table, *args)
            if table.path.endswith(last_table):
                raise OSError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(Table, "_publish", publish_with_failure)
            run_job()

    write_half(0)
    run_job()
    write_half(1)
    simulate_crash(after_publishing=False)
    simulate_crash(after_publishing=True)
    result_df = run_job().result()
    if job_type is VersionRefresh:
        result_df = result_df.drop("code_commune", "code_tranche")
    assert_matches_sql(result_df, getattr(streams_sql, statement), hostile.path)


def test_update_persists_after_other_department_refresh_and_restart(
    spark, register, updates, warehouse
):
    def run_and_collect_activities():
        job = VersionRefresh(
            spark, warehouse.root, folder.stock(), folder.history(), RUN_DATE
        )
        job.catch_up(updates.stream)
        return [
            "".join(row)
            for row in collect_sorted_rows(job.result().select("siret", "code_ape"))
        ]

    stock = [make_establishment("1", "01001"), make_establishment("2", "69001")]
    folder = register(
        stock=stock, history=[make_period(siret, "2010-01-01") for siret in "12"]
    )
    updates.receive([update(1, "1", "2020-01-01", "Y")])
    assert run_and_collect_activities() == ["1X", "1Y", "2X"]
    folder = register(
        stock=stock,
        history=[make_period("1", "2010-01-01"), make_period("2", "2010-01-01", "R")],
    )
    load.acquire(warehouse, folder.sources(), Scope.of("69"))
    load.historise(warehouse, RUN_DATE, Scope.of("69"))
    updates.receive(
        [
            update(update_id, siret, "2022-01-01", "Z")
            for update_id, siret in enumerate("12", 2)
        ]
    )
    assert run_and_collect_activities() == ["1X", "1Y", "1Z", "2R", "2Z"]


def test_job_fails_to_restart_when_checkpoint_is_missing(spark, updates, root):
    job = LatestState(spark, root, RUN_DATE)
    updates.receive([update(1, "1", "2020-01-01")])
    job.catch_up(updates.stream)
    moved_checkpoint = Path(root, "progress").rename(Path(root, "elsewhere"))
    updates.receive([update(2, "2", "2020-01-01")])
    with pytest.raises(FileNotFoundError, match="progress is gone"):
        job.catch_up(updates.stream)
    moved_checkpoint.rename(Path(root, "progress"))
    job.catch_up(updates.stream)
    assert job.result().count() == 2


def test_replay_commits_requested_number_of_micro_batches(spark, typical, root):
    replay(
        LatestState(spark, root, RUN_DATE),
        [(typical.updates(), "update_id")],
        instalments=4,
    )
    assert sorted(
        path.name for path in Path(root).glob("progress/commits/[0-9]*")
    ) == list("0123")


def test_small_replay_uses_one_state_partition_and_restores_session_conf(
    spark, typical, root, configured
):
    with configured({"spark.sql.shuffle.partitions": "200"}):
        replay(LatestState(spark, root, RUN_DATE), [(typical.updates(), "update_id")])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert len(list(Path(root).glob("progress/state/0/[0-9]*"))) == 1


@pytest.mark.parametrize(("horizon", "counted"), [("90 days", 1), ("1 millisecond", 2)])
def test_resend_horizon_expires_dedup_state_without_dropping_late_updates(
    spark, configured, updates, root, horizon, counted
):
    job = FilingBursts(spark, root)
    first_update = update(1, "1", None)
    with configured({RESEND_HORIZON_SETTING: horizon}):
        for declaration in (
            first_update,
            update(2, "2", None, at="2001-01-01T00:00"),
            first_update,
        ):
            updates.receive([declaration])
            job.catch_up(updates.stream)
    assert collect_sorted_rows(job.result().select("siret", "nb_updates")) == [
        ("1", counted),
        ("2", 1),
    ]


def test_continuous_job_processes_new_periods_after_date_rollover(spark, updates, root):
    run_dates = [RUN_DATE, day("2026-07-02"), None]
    latest_table = LatestState(spark, root, RUN_DATE).latest

    def create_job(run_date):
        if run_date is None:
            raise InterruptedError
        updates.receive([update(run_date.day, str(run_date.day), str(run_date))])
        return LatestState(spark, root, run_date)

    # The fake clock advances one day per committed batch.
    with pytest.raises(InterruptedError):
        run_continuously(
            create_job,
            [updates.stream],
            "2 seconds",
            today=lambda: run_dates[latest_table.count()],
        )
    assert collect_sorted_rows(latest_table.read().select("date_debut")) == [
        (start,) for start in run_dates[:2]
    ]


def test_bulk_duplicates_are_dropped_before_state_store(spark, updates, root):
    job = FilingBursts(spark, root)
    updates.receive([update(1, "1", None)] * 30_000)
    query = job.start(updates.stream, availableNow=True)
    query.awaitTermination()
    dropped_count = sum(
        state_op.customMetrics.get("numDroppedDuplicateRows", 0)
        for state_op in query.lastProgress.stateOperators
    )
    assert dropped_count < 10 and collect_sorted_rows(job.result()) == [
        ("1", 1, 1, 1, 0)
    ]


def test_late_declaration_merges_two_bursts(spark, updates, root):
    job = FilingBursts(spark, root)
    updates.receive(
        [
            update(1, "1", None, at="2026-03-01T10:00"),
            update(2, "1", None, at="2026-03-01T11:00"),
        ]
    )
    job.catch_up(updates.stream)
    assert collect_sorted_rows(job.result()) == [("1", 1, 1, 1, 0), ("1", 2, 2, 1, 0)]
    updates.receive([update(3, "1", None, at="2026-03-01T10:30")])
    updates.receive([update(4, "1", None, at="2026-03-01T11:30:00.000001")])
    job.catch_up(updates.stream)
    assert collect_sorted_rows(job.result()) == [
        ("1", 1, 2, 3, 3600),
        ("1", 4, 4, 1, 0),
    ]


def test_bursts_extend_stored_slots_using_only_dedup_state(
    spark, updates, root, as_if_large
):
    def make_update(update_id, siret, time):
        return update(update_id, siret, None, at=f"2026-03-01T{time}")

    job = FilingBursts(spark, root)
    undated_update = make_update(9, "2", "10:00") | {"declared_at": None}
    batches = [
        [make_update(1, None, "10:00")],
        [
            make_update(5, "1", "10:10"),
            make_update(5, "1", "10:10"),
            make_update(2, "", "10:00"),
            undated_update,
        ],
        [
            make_update(5, "1", "10:10"),
            make_update(7, "1", "10:05"),
            make_update(6, "1", "10:10"),
            undated_update,
        ],
    ]
    for batch in batches:
        updates.receive(batch)
        query = job.start(updates.stream, availableNow=True)
        query.awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        ("", 2, 2, 1, 0),
        ("1", 7, 6, 3, 300),
        ("2", 9, 9, 1, None),
    ]
    assert job.slots.count() == 3
    assert [
        state_op.operatorName for state_op in query.lastProgress.stateOperators
    ] == ["dedupe"]


def test_sector_counts_are_published_after_each_batch(spark, register, updates, root):
    job = ActiveBySector(
        spark,
        root,
        register(
            stock=[make_establishment("1") | make_period("1", "2020-01-01")]
        ).stock(),
        RUN_DATE,
    )

    def run_and_collect_counts(declaration):
        updates.receive([declaration])
        job.catch_up(updates.stream)
        return collect_sorted_rows(job.result())

    assert run_and_collect_counts(update(1, "1", "2019-12-31", "Y")) == [("X", 1, 1)]
    assert run_and_collect_counts(update(2, "1", "2021-01-01", "Y")) == [
        ("X", 1, 0),
        ("Y", 0, 1),
    ]
    assert run_and_collect_counts(update(3, "1", "2022-01-01", "Y", "F")) == [
        ("X", 1, 0)
    ]


def test_outdated_lookup_is_flagged_when_it_arrives_after_update(
    spark, updates, lookups, root
):
    job = OutdatedLookups(spark, root)
    updates.receive([update(1, "1", "2020-01-01", at="2026-03-31T12:00")])
    job.catch_up(lookups.stream, updates.stream)
    request_times = [
        "2026-03-01T11:59:59",
        "2026-03-01T12:00",
        "2026-03-31T11:59:59",
        "2026-03-31T12:00",
    ]
    lookups.receive(
        [
            *(
                make_lookup(i, "1", "2020-01-01", ts)
                for i, ts in enumerate(request_times)
            ),
            make_lookup(9, "1", "2019-12-31"),
        ]
    )
    job.catch_up(lookups.stream, updates.stream)
    assert collect_sorted_rows(job.result()) == [(1, "1"), (2, "1")]
