"""Database-style constraint checks. Parquet enforces no constraints, so each check queries for violating rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in characters."""
    return any_of(F.length(name) > limit for name, limit in max_lengths.items())


def outside_domain(domains: Mapping[str, Sequence]) -> Column:
    """Check whether any column has a value outside its allowed set. Nulls are not violations."""
    return any_of(~F.col(name).isin(list(values)) for name, values in domains.items())


def violated_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules a row violates, in order. A rule is true on violation; null counts as passing."""
    return F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )


def count_rule_violations(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Count violating rows as `nb_rows` per key and `rule_name`."""
    violations = df.filter(any_of(rules.values())).select(
        *key, F.explode(violated_rules(rules)).alias("rule_name")
    )
    return violations.groupBy(*key, "rule_name").agg(F.count("*").alias("nb_rows"))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicated keys with `nb_rows` and `nb_distinct`, which is 1 if the rows are exact duplicates."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*key).agg(
        F.sum("_copies").alias("nb_rows"), F.count("*").alias("nb_distinct")
    )
    return key_counts.filter(F.col("nb_rows") > 1)


def flag_orphans(
    df: DataFrame, dimension: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where the foreign key `key_col` has no match in the dimension. Nulls are not flagged.

    Duplicate dimension keys cause no fan-out. Spark either broadcasts the keys or splits skewed partitions itself.
    """
    joined = df.join(
        dimension.select(key_col, F.lit(False).alias(flag_col)).distinct(),
        key_col,
        "left",
    )
    return joined.withColumn(flag_col, F.coalesce(flag_col, F.col(key_col).isNotNull()))
