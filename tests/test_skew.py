import pytest
from pyspark.sql import functions as F

from firmline.operators import skew
from firmline.operators.skew import (
    build_hot_key_predicate,
    lookup_join,
    selective_join,
    size_aware_join,
)
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are identical, and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(6000, numPartitions=8).select(
        key.alias("key"), (key % 5).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1, 4000, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("found").alias("label")
    )


def test_hot_key_predicate_matches_only_skewed_keys(rows, as_if_large):
    assert collect_sorted_rows(
        rows.filter(build_hot_key_predicate(rows, ["key"])).select("key").distinct()
    ) == [(None,), (7,)]
    assert build_hot_key_predicate(rows.distinct(), ["key"]) is None


def test_hot_key_detection_is_deterministic_at_threshold(spark, as_if_large):
    df = spark.range(6400, numPartitions=8).select((F.col("id") % 16).alias("key"))
    first, second, third = (
        collect_sorted_rows(df.filter(build_hot_key_predicate(df, ["key"])).distinct())
        for _ in range(3)
    )
    assert first == second == third


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    joined_df = lookup_join(rows, lookup, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_salting_distributes_duplicate_rows_across_tasks(
    rows, lookup, as_if_large, configured
):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(rows, lookup, ["key"]).select(
            "key", F.spark_partition_id().alias("task")
        )
        rows_per_task = [
            row["count"]
            for row in joined_df.filter("key = 7").groupBy("task").count().collect()
        ]
    assert sum(rows_per_task) == 2001 and max(rows_per_task) < 1000


def test_salts_are_deterministic_when_shuffle_output_is_recomputed(
    spark, rows, lookup, as_if_large, configured
):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        joined_rdd = lookup_join(rows, lookup, ["key"], "left").rdd
        rows_before_loss = spark.sparkContext.runJob(joined_rdd, list, range(4))
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows_after_loss = spark.sparkContext.runJob(joined_rdd, list, range(4, 8))
    assert sort_rows(rows_before_loss + rows_after_loss) == collect_sorted_rows(
        rows.join(lookup, "key", "left")
    )


def test_salting_is_skipped_only_when_broadcast_is_guaranteed(rows, lookup, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        unsalted_plan = get_physical_plan(
            lookup_join(rows, lookup.select("key"), ["key"], "left")
        )
        assert "BroadcastHashJoin" in unsalted_plan and "_salt" not in unsalted_plan
    with configured({"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "_salt" in get_physical_plan(
            lookup_join(rows, lookup.select("key"), ["key"], "left")
        )


def test_aqe_does_not_demote_unsalted_broadcast_join(rows, lookup, configured):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        joined_df = lookup_join(
            rows, lookup.select("key").distinct(), ["key"], "left_semi"
        )
        assert sort_rows(joined_df.collect()) == collect_sorted_rows(
            rows.join(lookup, "key", "left_semi")
        )
        final_plan = get_physical_plan(joined_df).split("Initial Plan")[0]
    assert (
        "isFinalPlan=true" in final_plan
        and "BroadcastHashJoin" in final_plan
        and "_salt" not in final_plan
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_lookup_is_filtered_by_small_side_keys_before_shuffle(
    spark, rows, configured, how
):
    large_lookup_df = spark.range(0, 300_000, 3).select(
        F.col("id").alias("key"), F.lit("found").alias("label")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        joined_df = lookup_join(rows, large_lookup_df, ["key"], how)
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(joined_df).split("Exchange hashpartitioning")[-1]
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows.join(large_lookup_df, "key", how)
        )


@pytest.mark.parametrize(("most_keys", "is_broadcast"), [(2000, True), (1999, False)])
def test_selective_join_respects_max_broadcast_keys(
    rows, lookup, as_if_large, monkeypatch, most_keys, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    joined_df = selective_join(rows, lookup, ["key"])
    assert (
        "Broadcast" in get_physical_plan(joined_df)
    ) == is_broadcast and "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key")
    )


def test_rejects_join_types_incompatible_with_salting(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_join_partition_count_scales_with_input_size(
    spark, configured, large_scale, monkeypatch, how
):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    left_df, right_df = (
        spark.range(0, step * 100 * num_tasks, step) for step in (2, 3)
    )
    monkeypatch.setattr(skew, "INPUT_BYTES_PER_TASK", 2 * 100 * 8)
    with configured(large_scale | {"spark.sql.shuffle.partitions": str(2 * num_tasks)}):
        joined_df = size_aware_join(left_df, right_df, ["id"], how)
        assert (
            joined_df.rdd.getNumPartitions() == num_tasks
            and "SortMergeJoin" in get_physical_plan(joined_df)
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "id", how)
        )


def test_join_exceeds_session_shuffle_partitions_only_for_known_file_sizes(
    spark, as_if_large, monkeypatch, tmp_path
):
    spark.range(1000).write.parquet(str(tmp_path / "ids"))
    parquet_df = spark.read.parquet(str(tmp_path / "ids"))
    num_tasks = 3 * skew.get_shuffle_partitions(parquet_df)
    size_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(skew, "INPUT_BYTES_PER_TASK", 2 * size_bytes // num_tasks)
    assert (
        size_aware_join(parquet_df, parquet_df, ["id"]).rdd.getNumPartitions()
        == num_tasks
    )

    monkeypatch.setattr(skew, "MAX_SIZED_TASKS", num_tasks - 1)
    assert (
        size_aware_join(parquet_df, parquet_df, ["id"]).rdd.getNumPartitions()
        == num_tasks - 1
    )

    no_stats_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 1), "id long"
    )
    assert size_aware_join(
        no_stats_df, no_stats_df, ["id"]
    ).rdd.getNumPartitions() == skew.get_shuffle_partitions(no_stats_df)
