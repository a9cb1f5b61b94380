"""Key-based deduplication, joins, upserts and counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.operators.skew import (
    MAX_BROADCAST_KEYS,
    flag_by_bloom_filter,
    is_broadcastable,
    lookup_join,
)


def get_max_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the maximum row per key by `order`, with nulls lowest. The remaining columns break ties.

    Each task keeps only its top row per key before the shuffle, so a hot key shuffles one row per task. Spark does
    this both for a `row_number` window filtered to the first row, which is faster, and for a `max` aggregation,
    which is the only option in streaming.
    """
    order_names = [item for item in order if isinstance(item, str)]
    sort_columns = [
        *order,
        *(name for name in rows.columns if name not in (*key, *order_names)),
    ]
    if rows.isStreaming:
        max_rows = rows.groupBy(*key).agg(F.max(F.struct(*sort_columns)).alias("_best"))
        return max_rows.select(
            *(name if name in key else f"_best.{name}" for name in rows.columns)
        )
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(F.desc, sort_columns))
    )
    return rows.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return lookup_join(rows, _select_join_keys(other, key), key, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`. Null keys never match."""
    return lookup_join(rows, _select_join_keys(other, key), key, "left_anti").select(
        *rows.columns
    )


def _select_join_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the join keys. Duplicates don't affect matching, so deduplicate only if they might be shuffled."""
    keys = rows.select(*key)
    return keys if is_broadcastable(keys) else keys.distinct()


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows`, without shuffling them, into possible key matches in `other` and definite non-matches.

    Only the possible matches need an exact join. A broadcastable input is not worth splitting and is returned as
    `(rows, None)`.
    """
    if is_broadcastable(rows):
        return rows, None
    flagged = flag_by_bloom_filter(rows, other, key, "_may_match")
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "NOT _may_match"
    ).drop("_may_match")


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not in `incoming`."""
    return anti_join(existing, incoming, key).unionByName(incoming)


def upsert_in_parts(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the result of `upsert_by_key` in two parts. The second, if present, holds unshuffled existing rows.

    The incoming keys are counted and broadcast if there are at most `MAX_BROADCAST_KEYS`. Above that limit, the
    existing rows are prefiltered with a Bloom filter.
    """
    keys = incoming.select(*key).distinct()
    if not is_broadcastable(existing) and keys.count() <= MAX_BROADCAST_KEYS:
        return existing.limit(0).unionByName(incoming), existing.join(
            F.broadcast(keys), list(key), "left_anti"
        )
    candidates, unmatched = split_by_possible_match(existing, incoming, key)
    return upsert_by_key(candidates, incoming, key), unmatched


def count_by(
    rows: DataFrame, key: Sequence[Column | str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition per key, with one output column per condition."""
    return rows.groupBy(*key).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def fill_missing_counts(counts: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Return one row per key in `values`, summing the other columns and filling in 0 for missing keys."""
    all_keys = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name != key
    ]
    filtered = counts.filter(F.col(key).isin(list(values)))
    return (
        filtered.unionByName(all_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(*totals)
    )
