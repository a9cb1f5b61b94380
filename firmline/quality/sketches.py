"""Fast approximate aggregations over the history. Each task emits a fixed-size sketch, regardless of input size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import activity_code, division_of, firm_of
from firmline.functions.dates import day_literal, in_calendar
from firmline.functions.naming import quoted
from firmline.model.codes import PLAUSIBLE_YEARS
from firmline.model.register import END, START

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A quantile's rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2000
# With this many counters, a value's frequency error is below 0.1% of the row count.
_MAX_ITEMS_TRACKED = 4096
# Partial frequency sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_distinct_establishments(
    history: DataFrame, years: range = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count periods and estimate distinct establishments and firms, per start year and overall (`all`)."""
    in_range = F.col(START).between(
        day_literal(date(years[0], 1, 1)), day_literal(date(years[-1], 12, 31))
    )
    distinct_cols = {"approx_sirets": F.col("siret"), "approx_firms": firm_of()}
    yearly_df = (
        history.filter(F.col("siret").isNotNull() & in_range)
        .groupBy(F.year(START).alias("span"))
        .agg(
            F.count("*").alias("nb_rows"),
            *(
                F.hll_sketch_agg(column, _DISTINCT_PRECISION).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    overall_df = yearly_df.agg(
        F.lit("all").alias("span"),
        F.sum("nb_rows").alias("nb_rows"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_cols),
    )
    sketches = yearly_df.withColumn("span", F.col("span").cast("string")).unionByName(
        overall_df
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in distinct_cols}
    ).fillna(0)


def estimate_duration_percentiles(history: DataFrame, run_date: date) -> DataFrame:
    """Count ended periods and estimate their p10, p50 and p90 duration in days, per sector division."""
    has_ended = (
        in_calendar(START, run_date)
        & in_calendar(END, run_date)
        & (F.col(END) >= F.col(START))
    )
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        F.datediff(END, START) + 1, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    by_division = history.filter(has_ended).groupBy(
        division_of(activity_code()).alias("division")
    )
    return by_division.agg(
        F.count("*").alias("nb_periods"), quantiles.alias("days")
    ).select(
        "division",
        "nb_periods",
        *(F.col("days")[i].alias(f"p{p}_days") for i, p in enumerate(percentiles)),
    )


def estimate_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values that occur in at least 1% of rows, as strings, with approximate counts.

    The threshold is lowered to 0.75% so that estimation error cannot cause false negatives.
    """
    aggs = (
        F.expr(f"approx_top_k_accumulate(string({quoted(name)}), {_MAX_ITEMS_TRACKED})")
        for name in columns
    )
    sketches = (
        df.select(*columns, (F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            F.count("*").alias("nb_rows"),
            *(agg.alias(name) for agg, name in zip(aggs, columns)),
        )
        .unpivot("nb_rows", list(columns), "column_name", "part")
        .groupBy("column_name")
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.expr(f"approx_top_k_combine(part, {_MAX_ITEMS_TRACKED})").alias("whole"),
        )
    )
    # The top 200 is enough: at most 200 values can each account for 0.5% of rows.
    top_values = sketches.select(
        "column_name", "nb_rows", F.inline(F.expr("approx_top_k_estimate(whole, 200)"))
    )
    frequent_df = top_values.filter(
        F.col("item").isNotNull() & (F.col("count") >= 0.0075 * F.col("nb_rows"))
    )
    return frequent_df.select(
        "column_name",
        F.col("item").alias("frequent_value"),
        F.col("count").alias("approx_rows"),
    )
