"""Consistency checks on the register's source data.

Each check first aggregates to one row per key and day, so window partition size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.dates import OPEN_END_DAY_NUMBER, end_day_number
from firmline.model import register
from firmline.model.register import ACTIVITY, END, START, STATE
from firmline.operators.keyed import count_by
from firmline.plans.periods import get_latest_periods, filter_valid_periods

# Maps each attribute to its value column and its change flag column in the register.
FLAGGED_ATTRIBUTES = {
    "state": (STATE, register.STATE_CHANGED),
    "activity": (ACTIVITY, register.ACTIVITY_CHANGED),
    "employer": (register.EMPLOYER, register.EMPLOYER_CHANGED),
}


def find_invalid_period_sequences(history: DataFrame) -> DataFrame:
    """Return establishments with duplicate start dates, gaps or overlaps between periods, or a closed last period."""
    by_day = history.dropna(subset=["siret", START]).groupBy("siret", START)
    periods = by_day.agg(
        F.count("*").alias("nb_rows"), F.max(end_day_number(END)).alias("end")
    )
    periods = periods.withColumn(
        "next",
        F.lead(F.unix_date(START)).over(Window.partitionBy("siret").orderBy(START)),
    )
    end, next_start = F.col("end"), F.col("next")
    violations = {
        "nb_same_day": F.col("nb_rows") > 1,
        "nb_gaps": end < next_start - 1,
        "nb_overlaps": end >= next_start,
        "last_ended": next_start.isNull() & (end != OPEN_END_DAY_NUMBER),
    }
    counts = count_by(periods, ["siret"], {"nb_periods": F.lit(True), **violations})
    return counts.filter(F.greatest(*violations) > 0).withColumn(
        "last_ended", F.col("last_ended") > 0
    )


def compute_change_flag_accuracy(history: DataFrame) -> DataFrame:
    """Count each attribute's changes between consecutive periods, and its flag's false negatives and false positives.

    A start date with multiple rows is ambiguous, so its comparisons with the previous and next periods are skipped.
    """
    attributes = F.struct(
        *(name for pair in FLAGGED_ATTRIBUTES.values() for name in pair)
    )
    by_day = history.dropna(subset=["siret", START]).groupBy("siret", START)
    periods = by_day.agg(
        F.when(F.count("*") == 1, F.any_value(attributes)).alias("this")
    )
    pairs = periods.withColumn(
        "previous", F.lag("this").over(Window.partitionBy("siret").orderBy(START))
    )

    def flag_stats_expr(attribute: str, value_col: str, flag_col: str) -> Column:
        has_changed = ~F.col("this")[value_col].eqNullSafe(F.col("previous")[value_col])
        is_flagged = F.col("this")[flag_col].eqNullSafe(True)
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.count("*").alias("nb_compared"),
            F.count_if(has_changed).alias("nb_changed"),
            F.count_if(has_changed & ~is_flagged).alias("nb_unflagged"),
            F.count_if(~has_changed & is_flagged).alias("nb_false_flags"),
        )

    stats = F.array(
        *(
            flag_stats_expr(attribute, *columns)
            for attribute, columns in FLAGGED_ATTRIBUTES.items()
        )
    )
    return (
        pairs.dropna(subset=["this", "previous"])
        .agg(stats.alias("measures"))
        .select(F.inline("measures"))
    )


def find_stock_history_mismatches(
    stock: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Return establishments whose stock row differs from their latest valid period, or where either is missing."""
    stock_df = stock.select(
        "siret",
        F.struct(F.col(STATE).alias("etat"), F.col(ACTIVITY).alias("ape")).alias(
            "stock"
        ),
    )
    latest_periods = get_latest_periods(filter_valid_periods(history, run_date))
    history_df = latest_periods.select(
        "siret", F.struct("etat", F.col("code_ape").alias("ape")).alias("history")
    )
    state_differs, activity_differs = (
        ~F.col("stock")[name].eqNullSafe(F.col("history")[name])
        for name in ("etat", "ape")
    )
    mismatch_type = (
        F.when(F.col("history").isNull(), "no_period")
        .when(F.col("stock").isNull(), "not_in_stock")
        .when(state_differs & activity_differs, "both")
        .when(state_differs, "state")
        .when(activity_differs, "activity")
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("stock", "history")
        for name in ("etat", "ape")
    ]
    joined_df = stock_df.join(history_df, "siret", "full").select(
        "siret", mismatch_type.alias("fault"), *value_cols
    )
    return joined_df.filter(F.col("fault").isNotNull())


def compute_declaration_delays(updates: DataFrame, run_date: date) -> DataFrame:
    """Return each delivery's valid update count and its median, p90 and max delay in days from start to declaration.

    This shows how long late-arriving updates keep changing a past date's metrics. A period declared in advance has a
    negative delay. Percentiles are exact and computed from a histogram of delays, to avoid sorting a whole delivery.
    """
    delay = F.datediff(F.col("declared_at").cast("date"), START).alias("days")
    delays_df = (
        filter_valid_periods(updates, run_date)
        .select("update_id", "delivery_date", delay)
        .distinct()
    )
    window = Window.partitionBy("delivery_date")
    histogram = delays_df.groupBy("delivery_date", "days").count()
    cumulative_df = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("days")),
            "nb_updates": F.sum("count").over(window),
        }
    )
    percentiles = (
        F.min(
            F.when(
                100 * F.col("reached") >= percent * F.col("nb_updates"), F.col("days")
            )
        ).alias(f"p{percent}_days")
        for percent in (50, 90)
    )
    return cumulative_df.groupBy("delivery_date", "nb_updates").agg(
        *percentiles, F.max("days").alias("max_days")
    )
