from pyspark.sql import functions as F

from firmline.llm.frames import (
    BROADCAST_SETTING,
    fits_broadcast,
    flag_possible_matches,
    floor_div,
    join_lookup,
    with_running_sums,
    exclude_documents,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.texts import with_extra_columns


def test_running_sums_span_blocks_and_order_null_blocks_last(spark):
    rows = [
        (key, position) for key in ("a", None) for position in (-3, -1, 0, 1, 7, None)
    ]
    sums_df = with_running_sums(
        spark.createDataFrame(rows, "key string, place int"),
        {"rows": F.lit(1)},
        key=["key"],
        block=floor_div(F.col("place"), 2),
        order=["place"],
    )
    assert set(collect_sorted_rows(sums_df)) == {
        (*row, i % 6, 6) for i, row in enumerate(rows)
    }


def test_fits_broadcast_compares_table_size_to_threshold(spark, configured):
    with configured({BROADCAST_SETTING: "1000"}):
        assert fits_broadcast(spark.range(10)) and fits_broadcast(spark.range(0))
        assert not fits_broadcast(spark.range(100)) and not fits_broadcast(
            spark.range(10), F.col("id") * 100
        )


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(
    spark, without_broadcasts
):
    skewed_df = spark.range(3000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    joined_df = join_lookup(
        skewed_df, spark.range(2).selectExpr("id AS key", "id + 7 AS value"), "key"
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
        (None, 1999),
        (7, 1000),
        (8, 1),
    ]


def test_prefilter_rejects_most_unmatched_keys_when_lookup_is_too_large_to_broadcast(
    spark, configured
):
    lookup_df = spark.range(0, 20_000, 10)
    with configured({BROADCAST_SETTING: "32000"}):
        flagged_df = flag_possible_matches(
            spark.range(20_000), lookup_df, "id", "may_match"
        )
        assert not fits_broadcast(lookup_df)
    counts_df = flagged_df.groupBy(F.col("id") % 10 == 0).agg(
        F.count("*"), F.count_if("may_match")
    )
    (_, unmatched_count, false_positives), matched_counts = collect_sorted_rows(
        counts_df
    )
    assert (
        matched_counts == (True, 2000, 2000)
        and unmatched_count == 18_000
        and false_positives < 360
    )


def test_exclude_documents_drops_only_listed_ids(corpus, either_join):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    documents_df = with_extra_columns(
        corpus((doc_id, "text") for doc_id in ids), "block bits"
    )
    for parity in (0, 1):
        remaining_df = exclude_documents(
            documents_df, corpus((doc_id, None) for doc_id in 2 * ids[parity::2])
        )
        assert collect_sorted_rows(remaining_df) == [
            (doc_id, "text", "extra", "extra") for doc_id in ids[1 - parity :: 2]
        ]


def test_exclude_documents_avoids_shuffle_when_raw_ids_exceed_broadcast_threshold(
    spark, configured, large_scale
):
    documents_df = spark.range(6400).toDF("doc_id")
    excluded_df = documents_df.filter("doc_id % 2 = 0")
    with configured(large_scale | {BROADCAST_SETTING: "10000"}):
        remaining_df = exclude_documents(documents_df, excluded_df)
        assert (
            not fits_broadcast(excluded_df)
            and "hashpartitioning" not in get_physical_plan(remaining_df)
            and remaining_df.count() == 3200
        )
