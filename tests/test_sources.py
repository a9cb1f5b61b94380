from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmline.model.register import START
from firmline.sources import files
from firmline.sources.database import SETTING_PREFIX, Database
from firmline.sources.folder import ARCHIVE_FILE, HISTORY_FILE, STOCK_FILE
from firmline.sources.register import (
    SourceError,
    SourcePair,
    open_first_complete,
    read_history,
)
from firmline.sources.scratch import materialise, new_scratch_path
from tests.compare import collect_sorted_rows
from tests.registers import day, make_period, make_establishment


def test_missing_column_raises_source_error(spark, empty, tmp_path):
    empty.history().drop(START).write.parquet(str(tmp_path / "history"))
    with pytest.raises(SourceError, match=START):
        read_history(spark, str(tmp_path / "history"))


@pytest.mark.parametrize("stored_as", ["string", "timestamp_ntz"])
def test_read_history_casts_strings_and_timestamps_to_dates(
    spark, register, tmp_path, stored_as
):
    history_df = register(history=[make_period("1", "2020-03-04")]).history()
    history_df.withColumn(START, F.col(START).cast(stored_as)).write.parquet(
        str(tmp_path / "history")
    )
    assert collect_sorted_rows(
        read_history(spark, str(tmp_path / "history"))
    ) == collect_sorted_rows(history_df)


def test_uses_first_complete_pair_without_mixing_sources(spark, register, tmp_path):
    releases = [
        make_establishment("old", release_date=day("2026-05-01")),
        make_establishment("new", release_date=day("2026-06-01")),
    ]
    folder = register(stock=[make_establishment("today")], archive=releases)
    stock_path, archive_path, history_path = map(
        folder.location, (STOCK_FILE, ARCHIVE_FILE, HISTORY_FILE)
    )
    # Simulate a truncated download.
    (tmp_path / "cut.parquet").write_bytes(b"PAR1 and nothing more")
    complete_pair = SourcePair("complete", stock_path, history_path)
    archived_pair = SourcePair("archived", archive_path, history_path)
    invalid_pairs = [
        SourcePair(name, stock_path, str(tmp_path / f"{name}.parquet"))
        for name in ("absent", "cut")
    ]

    assert open_first_complete(spark, [complete_pair, archived_pair]).name == "complete"
    fallback = open_first_complete(spark, [*invalid_pairs, archived_pair])
    assert (fallback.name, collect_sorted_rows(fallback.stock.select("siret"))) == (
        "archived",
        [("new",)],
    )
    with pytest.raises(SourceError, match="no pair .* absent: .* cut: "):
        open_first_complete(spark, invalid_pairs)


def test_materialise_writes_to_session_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )
    assert materialised_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "test")


def test_create_text_file_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text_file(spark, str(tmp_path / "note"), "première")
    with pytest.raises(FileExistsError):
        files.create_text_file(spark, str(tmp_path / "note"), "seconde")
    assert files.read_text(spark, str(tmp_path / "note")) == "première"


def test_database_is_configured_from_spark_conf(spark, configured):
    # Dummy settings: no connection is opened.
    settings = {
        "url": "jdbc:example://host/star",
        "user": "someone",
        "password": "made-up",
        "numPartitions": "3",
    }
    with configured({SETTING_PREFIX + name: value for name, value in settings.items()}):
        database = Database.from_settings(spark)
    assert (database.url, database.connections) == ("jdbc:example://host/star", 3)
    assert database.options == {"user": "someone", "password": "made-up"}
    assert "made-up" not in repr(database)


def test_database_round_trip_preserves_values(spark, hostile):
    database = Database.from_settings(spark)
    database.overwrite("there_and_back", hostile.fact())
    result_df = database.read("there_and_back", split_on="valid_to")
    assert result_df.rdd.getNumPartitions() == database.connections
    assert collect_sorted_rows(result_df) == collect_sorted_rows(hostile.fact())
