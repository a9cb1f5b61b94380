"""Deterministic, exact-size sampling."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each stratum is split into 2**12 buckets by the leading bits of the key hash.
_SLICE_BITS = 12


def stratified_sample(
    df: DataFrame, key: str, stratum: str, fraction: float, seed: int
) -> DataFrame:
    """Sample `fraction` of the rows in each stratum, rounded up. Keys must be unique and strata non-null.

    The rows with the smallest seeded key hash are selected, so the sample is independent of row order and
    partitioning. No stratum is fully sorted: the bucket counts determine how many rows each bucket contributes,
    and only contributing buckets are ranked.
    """
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key))
    bucketed = hashed.withColumn("_slice", F.shiftright("_ticket", 64 - _SLICE_BITS))
    stratum_window = Window.partitionBy(stratum)
    quota = F.ceil(F.sum("count").over(stratum_window) * F.lit(Decimal(str(fraction))))
    offset = F.sum("count").over(stratum_window.orderBy("_slice")) - F.col("count")
    limits = (
        bucketed.groupBy(stratum, "_slice")
        .count()
        .select(stratum, "_slice", (quota - offset).alias("_wanted"))
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum, "_slice").orderBy("_ticket", key)
    )
    ranked = bucketed.join(
        limits.filter(F.col("_wanted") > 0), [stratum, "_slice"]
    ).withColumn("_rank", rank)
    return ranked.filter(F.col("_rank") <= F.col("_wanted")).select(*df.columns)
