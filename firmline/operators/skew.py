"""Skew handling: joins, windows and data layouts that stay parallel when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.naming import quoted

# Minimum row count for a key to be considered hot. The session setting overrides the default.
HOT_KEY_SETTING = "spark.firmline.hotKeyRows"
HOT_KEY_ROWS = 1000
# Keys are counted on a sample sized so that a hot key is expected to appear at least this many times.
_SAMPLES_PER_HOT_KEY = 10
# Maximum number of key hashes to broadcast. This many take about 130 MB in Spark.
MAX_BROADCAST_KEYS = 2_000_000
# Target stored input size per task for `estimate_num_partitions`. Each sort or aggregation needs several times this.
INPUT_BYTES_PER_TASK = 12 * 2**20
# Spark tracks a shuffle block for each map/reduce task pair, so only the session setting may exceed this cap.
MAX_SIZED_TASKS = 10_000
# Bloom filter size in 64-bit words. Gives a false positive rate of about 5% with ten million keys.
BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 3

Transform = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether both `rows` and its full source inputs are within the session's broadcast threshold.

    Spark's own estimate scales a file's compressed size by the fraction of columns selected. For the key of a
    wide table, that is about 1% of the memory that the broadcast needs.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= threshold and _get_input_size_bytes(rows) <= threshold


def get_input_file_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files in bytes, ignoring column pruning."""
    return _get_input_size_bytes(rows, only_files=True)


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Build a non-nullable predicate that matches the hot keys of `rows`, or return None if there are none.

    A key is hot if it alone would fill half an average shuffle partition, so there are at most two per partition.
    Detection costs one scan of the key columns. Sampling only affects how keys are routed, never a job's results.
    """
    min_rows = int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    max_hot_keys = 2 * get_shuffle_partitions(rows)
    hash_expr = f"xxhash64({', '.join(map(quoted, key))})"
    # PySpark 4.1 ignores a seed passed by keyword unless the fraction is also passed by keyword.
    sample = (
        rows.select(*key)
        .sample(fraction=fraction, seed=0)
        .select(F.expr(hash_expr).alias("fingerprint"))
    )
    counts = dict(
        sample.rollup("fingerprint")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(min_rows * fraction, counts.pop(None, 0) / max_hot_keys)
    hot = [f"{key_hash}L" for key_hash, count in counts.items() if count >= threshold]
    return F.expr(f"{hash_expr} IN ({', '.join(hot)})") if hot else None


def route_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    *,
    ordinary: Transform,
    hot: Transform,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Apply `hot` to the rows of hot keys and `ordinary` to the rest. The two transforms must be equivalent.

    `ordinary` may send all rows of a key to one task, which usually takes a single shuffle. `hot` must not, and
    only the hot keys pay for its extra shuffles. `rows` is read once per branch, so it should be a scan or allow
    predicate pushdown on the key to one. If only a subset can contain hot keys, pass it as `hot_in`.
    """
    candidates = rows if hot_in is None else hot_in
    is_hot = (
        None
        if is_broadcastable(candidates)
        else build_hot_key_predicate(candidates, key)
    )
    if is_hot is None:
        return ordinary(rows)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def estimate_num_partitions(*inputs: DataFrame) -> int:
    """Estimate a partition count that keeps the partition size stable as the input grows.

    Only file sizes can raise it above the session's shuffle partitions. Size estimates for other inputs, such as a
    micro-batch or a cached join, may be far too high.
    """
    target_partitions = sum(map(_get_input_size_bytes, inputs)) // INPUT_BYTES_PER_TASK
    file_partitions = (
        sum(_get_input_size_bytes(rows, only_files=True) for rows in inputs)
        // INPUT_BYTES_PER_TASK
    )
    max_partitions = max(
        get_shuffle_partitions(inputs[0]), min(file_partitions, MAX_SIZED_TASKS)
    )
    return min(
        max(target_partitions, inputs[0].sparkSession.sparkContext.defaultParallelism),
        max_partitions,
    )


def size_aware_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two potentially large tables that have no hot keys. `how` is inner, left, left_semi or left_anti.

    A side is broadcast only if it `is_broadcastable`. Otherwise a sort-merge join is used, which can spill to disk,
    with the partition count scaled to the input by `estimate_num_partitions`. Adaptive execution would coalesce
    partitions by compressed size, ignoring the sorts that the join and downstream windows hold in memory at once.
    """
    if is_broadcastable(other):
        return rows.join(F.broadcast(other), list(key), how)
    if how == "inner" and is_broadcastable(rows):
        return F.broadcast(rows).join(other, list(key))
    num_partitions = estimate_num_partitions(rows, other)
    # Spark overrides the partition count of a shuffle directly below a join, so insert a projection between them.
    repartitioned = other.repartition(num_partitions, *key).withMetadata(
        key[0], {"partitions": num_partitions}
    )
    return rows.join(repartitioned.hint("merge"), list(key), how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, which has at most one row per key. `how` is inner, left, left_semi or left_anti.

    If either side is broadcastable, the other is scanned but not shuffled. Otherwise the hot keys of `rows` are
    salted and a sort-merge join is used, which can spill to disk.
    """
    is_hot = None
    if is_broadcastable(lookup):
        # Without the hint, adaptive execution might still choose a shuffle join, which would be unsalted.
        lookup = F.broadcast(lookup)
    elif not is_broadcastable(rows):
        is_hot = build_hot_key_predicate(rows, key)
        lookup = lookup.hint("merge")
    elif how == "inner":
        rows = F.broadcast(rows)
    else:
        # Spark cannot broadcast the left side of these joins, but it can broadcast its keys to prefilter the right.
        lookup = lookup.join(rows.select(*key), list(key), "left_semi")
    return salted_join(rows, lookup, key, is_hot, how)


def selective_join(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an inner `lookup_join` optimised for a lookup that matches few rows, such as a single department.

    Spark's size estimates ignore filters, so it would shuffle all the rows. Instead the lookup is counted, and if it
    has at most `MAX_BROADCAST_KEYS` rows, its key hashes are broadcast to drop non-matching rows during the scan.
    """
    if (
        not (is_broadcastable(rows) or is_broadcastable(lookup))
        and lookup.count() <= MAX_BROADCAST_KEYS
    ):
        hashes = _align_key_types(lookup, rows, key).select(
            F.xxhash64(*key).alias("_hash")
        )
        rows = rows.join(
            F.broadcast(hashes), F.xxhash64(*key) == F.col("_hash"), "left_semi"
        )
    return lookup_join(rows, lookup, key)


def flag_by_bloom_filter(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    flag_column: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add `flag_column`, which is true for every row whose key is in `other` and for a few false positives.

    `rows` is not shuffled. The keys are broadcast as a Bloom filter of at most `num_words` 64-bit words, regardless
    of their cardinality.
    """
    key_schema = rows.select(*key).union(other.select(*key)).schema
    key_hash = F.xxhash64(
        *(F.col(name).cast(field.dataType) for name, field in zip(key, key_schema))
    )
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), num_words)
    bloom = other.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    return probed.withColumn(
        flag_column, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_word", "_bits")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join with each hot key salted across all shuffle partitions and its lookup row replicated for every salt.

    The salt is a hash of the row and its source partition ID. This also splits exact duplicates and, unlike a
    random salt, is stable across task retries. Spark does not push filters or projections below the salt, so
    apply them to `rows` first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_hot is None:
        return rows.join(lookup, list(key), how)
    num_salts = get_shuffle_partitions(rows)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), F.lit(num_salts)).cast("int")
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    aligned = _align_key_types(lookup, rows, key)
    exploded = aligned.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(exploded, [*key, "_salt"], how).drop("_salt")


def cluster_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by `columns` and sort within each partition.

    Writing the result produces few files, whose statistics enable data skipping. The source partition ID is the
    last range key, so that even duplicate rows can be split across partitions.
    """
    partitioned = rows.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        *columns, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*columns)


def _get_input_size_bytes(rows: DataFrame, only_files: bool = False) -> int:
    """Return the total stored size of the query plan's inputs in bytes, ignoring column pruning."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    inputs = [leaves.apply(i) for i in range(leaves.size())]
    if only_files:
        tables = [leaf for leaf in inputs if leaf.nodeName() == "LogicalRelation"]
        inputs = [
            table
            for table in tables
            if table.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ]
    return sum(leaf.stats().sizeInBytes() for leaf in inputs)


def _align_key_types(
    lookup: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join key to the types in `rows`, since equal values of different types hash differently."""
    return lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in key}
    )
