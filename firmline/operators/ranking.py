"""Top-k reports. The sort order must break all ties for the results to be deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `rang`. Each task keeps its local top `k`, avoiding a global sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rang"), "*")
    )


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1 in `rang`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    other_columns = [name for name in df.columns if name != group]
    return df.select(group, rank.alias("rang"), *other_columns).filter(
        F.col("rang") <= k
    )
