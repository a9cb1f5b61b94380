from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmline.operators import keyed
from firmline.sources import table as tables
from firmline.sources.table import BUCKETS_SETTING, Table, hash_partition_args
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), partition_by="key")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_table_exists_only_between_create_and_drop(table, frame):
    assert not table.exists() and table.count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame().schema)
    assert table.read().schema == frame().schema and table.count() == 0
    table.append(frame(("a", 1), ("b", 2)))
    table.create(frame().schema)
    assert (table.count(), table.count(F.col("value") > 1)) == (2, 1)
    table.drop()
    assert not table.exists()


def test_partition_values_preserve_type_and_leading_zeros(table, frame):
    table.overwrite(frame(("01", 1), ("69", 2), (None, 3)))
    assert collect_sorted_rows(table.read()) == [(None, 3), ("01", 1), ("69", 2)]


def test_empty_overwrite_preserves_schema(table, frame):
    table.overwrite(frame())
    assert table.read().schema == frame().schema and table.count() == 0


def test_self_overwrite_preserves_snapshot_for_existing_readers(table, frame):
    table.overwrite(frame(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_is_not_visible_to_readers(table, frame):
    table.overwrite(frame(("a", 1)))
    failing_expr = F.when(F.col("value") == 3, F.raise_error(F.lit("lost"))).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(frame(("b", 2), ("c", 3)).withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.append(frame(("d", 4)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("d", 4)]


def test_check_receives_pending_snapshot_and_can_abort_write(table, frame):
    def reject_write(df):
        raise ValueError(collect_sorted_rows(df))

    table.overwrite(frame(("a", 1)))
    with pytest.raises(ValueError, match=r"\('a', 1\), \('b', 2\)"):
        table.append(frame(("b", 2)), check=reject_write)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_rejects_schema_mismatch(table, frame):
    table.overwrite(frame(("a", 1)))
    table.append(frame(("b", 2)).select("value", "key"))
    with pytest.raises(ValueError, match="holds"):
        table.append(frame(("c", 3)).withColumn("value", F.lit("three")))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    table, frame
):
    table.overwrite(frame(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.replace_partitions(frame(("a", 2)), ["a", "b"])
    assert collect_sorted_rows(table.read()) == [(None, 1), ("a", 2), ("c", 1)]
    table.replace_partitions(frame(("b", 3)), ["b"])
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        ("a", 2),
        ("b", 3),
        ("c", 1),
    ]


def test_table_reopened_by_path_preserves_partitions(spark, table, frame):
    table.overwrite(frame(("a", 1), ("b", 1)))
    table.replace_partitions(frame(("a", 2)), ["a"])
    reopened = Table(spark, table.path)
    reopened.append(frame(("c", 3)))
    assert collect_sorted_rows(reopened.read()) == [("a", 2), ("b", 1), ("c", 3)]


def test_replace_keys_replaces_all_matching_rows_when_interleaved_with_appends(
    table, frame
):
    table.replace_keys(frame(("a", 1), ("a", 1), ("b", 1), ("b", 1)), ["key"])
    table.replace_keys(frame(("a", 2), ("c", 2)), ["key"])
    table.append(frame(("a", 3), ("c", 3)))
    table.replace_keys(frame(("c", 4)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("b", 1),
        ("c", 4),
    ]
    table.replace_keys(frame(("d", 1)), ["value"], can_move=True)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("a", 3), ("c", 4), ("d", 1)]


def test_replace_keys_rewrites_only_affected_buckets_without_merge_on_read(
    spark, tmp_path, frame, configured
):
    Table(spark, str(tmp_path), **hash_partition_args(spark, "key")).overwrite(
        frame(*((str(key), 0) for key in range(99)))
    )
    with configured({BUCKETS_SETTING: "3"}):
        table = Table(spark, str(tmp_path), **hash_partition_args(spark, "key"))
    folders_before = set(table.folders())
    table.replace_keys(frame(("7", 1)), ["key"])
    assert len(folders_before) == 16 and table.superseded_folders() == list(
        folders_before - set(table.folders())
    )
    assert len(
        folders_before & set(table.folders())
    ) == 15 and "Join" not in get_physical_plan(table.read())
    assert dict(collect_sorted_rows(table.read())) == {
        str(key): int(key == 7) for key in range(99)
    }


@pytest.mark.parametrize("most_keys", [0, 100])
def test_replace_keys_shuffles_only_affected_rows(
    spark, tmp_path, frame, as_if_large, monkeypatch, most_keys
):
    shuffled_counts = []
    original_hint = type(frame()).hint

    def count_and_hint(df, name, *columns):
        shuffled_counts.append(df.count() if name == "rebalance" else 0)
        return original_hint(df, name, *columns)

    table = Table(spark, str(tmp_path), **hash_partition_args(spark, "key"))
    table.overwrite(
        frame((None, 0), ("7", 0), ("999", 0), *((str(key), 0) for key in range(1000)))
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", most_keys)
    monkeypatch.setattr(type(frame()), "hint", count_and_hint)
    table.replace_keys(frame((None, 1), *((str(key), 1) for key in range(50))), ["key"])
    non_null_rows = sorted(
        [("999", 0), *((str(key), int(key < 50)) for key in range(1000))]
    )
    assert (
        collect_sorted_rows(table.read()) == [(None, 0), (None, 1), *non_null_rows]
        and 51 <= sum(shuffled_counts) < 60
    )


@pytest.mark.parametrize("most_keys", [0, 100])
def test_large_table_preserves_order_of_unchanged_rows_without_sorting(
    spark, tmp_path, frame, as_if_large, monkeypatch, most_keys
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(tables, "_MAX_SORTED_BYTES", 0, raising=False)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", most_keys)
    table = Table(
        spark, str(tmp_path), sort_by=["key"], **hash_partition_args(spark, "key")
    )
    table.overwrite(
        frame((None, 0), ("", 0), ("999", 0), *((str(key), 0) for key in range(1000)))
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    table.replace_keys(frame((None, 1), *((str(key), 1) for key in range(25))), ["key"])
    table.replace_keys(frame(*((str(key), 1) for key in range(25, 50))), ["key"])
    assert (
        51
        <= sum(df.count() for df in written_dfs if "Sort" in get_physical_plan(df))
        < 60
    )
    copied_dfs = [df for df in written_dfs if "Sort" not in get_physical_plan(df)]
    assert len(copied_dfs) == 2 and all(
        df.rdd.getNumPartitions() == len(df.inputFiles()) for df in copied_dfs
    )
    non_null_rows = sorted(
        [("", 0), ("999", 0), *((str(key), int(key < 50)) for key in range(1000))]
    )
    assert collect_sorted_rows(table.read()) == [(None, 0), (None, 1), *non_null_rows]
    for file in (
        file for folder in table.folders() for file in Path(folder).glob("*.parquet")
    ):
        keys = pq.read_table(file)["key"].drop_null().to_pylist()
        assert keys == sorted(keys)


def test_repeated_replace_keys_limits_file_count(
    spark, tmp_path, frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_FILES_PER_PARTITION", 2)
    table = Table(
        spark, str(tmp_path), partition_by="sign", partition_rule="value >= 0"
    )
    for value in range(4):
        table.replace_keys(frame((str(value), value)), ["key"])
    assert (
        collect_sorted_rows(table.read()) == [(str(value), value) for value in range(4)]
        and len(table.read().inputFiles()) == 1
    )
    table.replace_keys(frame(("0", -1)), ["key"], can_move=True)
    assert collect_sorted_rows(table.read()) == [
        ("0", -1),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]


def test_partition_values_support_nulls_and_special_characters(table, frame):
    keys = [None, "a/b=c", "50%", "x y"]
    table.overwrite(frame(*((key, 1) for key in keys)))
    table.replace_keys(frame(*((key, 2) for key in keys)), ["value"])
    table.replace_partitions(frame(), keys[:3])
    assert collect_sorted_rows(table.read()) == [("x y", 1), ("x y", 2)]


def test_appends_do_not_rewrite_files_until_compaction(table, frame):
    table.overwrite(frame(("a", 0), ("b", 0)))
    for value in range(1, 4):
        table.append(frame(("b", value)))
    folders_before = table.folders()
    rows_before = collect_sorted_rows(table.read())
    assert len(folders_before) == 5 and table.superseded_folders() == []
    table.compact()
    assert (
        len(table.folders()) == 2
        and table.folders()[0] == folders_before[0]
        and collect_sorted_rows(table.read()) == rows_before
    )


def test_append_is_idempotent_per_batch_id(table, frame):
    for batch_id in (0, 0, 1, 1, 0):
        table.append(frame(("a", batch_id)), batch=batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_superseded_folders_are_listed_but_not_deleted(table, frame):
    table.overwrite(frame(("a", 1)))
    (original_folder,) = map(Path, table.folders())
    table.overwrite(frame(("a", 2)))
    assert (
        table.superseded_folders() == [str(original_folder.parent)]
        and original_folder.is_dir()
    )


def test_staged_write_is_visible_only_after_publish(table, frame):
    publish = table.draft_keys(frame(("a", 1), ("b", 2)), ["key"])
    assert not table.exists()
    publish()
    publish = table.draft_keys(frame(("a", 3)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    publish()
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2)]


def test_staged_write_is_rejected_after_concurrent_write(table, frame):
    publish = table.draft_overwrite(frame(("a", 1)))
    table.overwrite(frame(("b", 2)))
    with pytest.raises(FileExistsError, match="has changed"):
        publish()
    assert (
        collect_sorted_rows(table.read()) == [("b", 2)]
        and len(table.superseded_folders()) == 1
    )
