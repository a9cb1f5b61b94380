"""Point-in-time and historical queries over the register.

Every version carries the current commune and headcount band, so historical breakdowns by area or size use the
current values too.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import activity_code, department_of, division_of
from firmline.functions.dates import day_literal
from firmline.functions.validity import is_active, valid_on
from firmline.model.codes import ACTIVE
from firmline.operators.asof import point_in_time_join
from firmline.operators.keyed import count_by
from firmline.operators.ordering import number_rows
from firmline.operators.ranking import top_k
from firmline.operators.skew import route_hot_keys

TIMELINE_COLUMNS = ("valid_from", "valid_to", "is_current", "etat", "code_ape")


def versions_as_of(fact: DataFrame, day: date) -> DataFrame:
    """Return the versions valid on `day`."""
    return fact.filter(valid_on(day))


def get_activity_as_of(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Enrich each (`siret`, `as_of`) request with the start date, activity and state of the version valid then.

    If versions overlap, the one with the latest start is used. If none matches, the added columns are null.
    """
    return point_in_time_join(
        requests, fact, "siret", "as_of", ["valid_from", "code_ape", "etat"]
    )


def sector_evolution(
    fact: DataFrame,
    day: date,
    activities: DataFrame | None = None,
    include_vanished: bool = False,
) -> DataFrame:
    """Count each sector's active establishments on `day` (`nb_past`) and now, with the difference, in one pass.

    If the `activities` dimension is given, it is inner joined to filter the codes and add their edition. Sectors
    with no currently active establishments are omitted unless `include_vanished` is set.
    """
    conditions = {"nb_past": is_active(day), "nb_current": is_active()}
    active_versions = fact.filter(
        F.col("code_ape").isNotNull() & (is_active(day) | is_active())
    )
    counts = count_by(active_versions, ["code_ape"], conditions)
    if not include_vanished:
        counts = counts.filter(F.col("nb_current") > 0)
    if activities is not None:
        counts = activities.join(counts, "code_ape")
    return counts.withColumn("evolution", F.col("nb_current") - F.col("nb_past"))


def get_top_sector_movers(evolution: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` (`up`) and bottom `k` (`down`) sectors from `sector_evolution` by net change."""
    gains, losses = (
        top_k(evolution, [order, "code_ape"], k).select(
            F.lit(direction).alias("direction"), "*"
        )
        for direction, order in (
            ("up", F.desc("evolution")),
            ("down", F.asc("evolution")),
        )
    )
    return gains.unionByName(losses)


def compute_shift_share(fact: DataFrame, day: date) -> DataFrame:
    """Run a shift-share analysis of each department's growth since `day`, separating sector mix from local effects.

    `expected_national` is the expected active count at the overall national growth rate, and `expected_by_sector`
    at each division's national rate. `local_factor` is the actual count divided by the latter, or null if that is 0.
    """
    group_cols = [
        department_of("code_commune").alias("code_departement"),
        division_of(activity_code("code_ape")).alias("division"),
    ]
    conditions = {"nb_past": is_active(day), "nb_current": is_active()}
    counts = count_by(fact.filter(is_active(day) | is_active()), group_cols, conditions)
    past = F.sum("nb_past")
    current = F.sum("nb_current")
    division_window = Window.partitionBy("division")
    projected_count = F.col("nb_past") * F.try_divide(
        current.over(division_window), past.over(division_window)
    )
    by_department = counts.withColumn("grown", projected_count).groupBy(
        "code_departement"
    )
    totals = by_department.agg(
        past.alias("nb_past"),
        current.alias("nb_current"),
        F.sum("grown").alias("grown"),
    )
    expected_cols = {
        "expected_national": F.col("nb_past")
        * counts.agg(F.try_divide(current, past)).scalar(),
        "expected_by_sector": F.col("grown"),
    }
    expected = (
        totals.withColumns(expected_cols).drop("grown").fillna(0.0, list(expected_cols))
    )
    return expected.withColumn(
        "local_factor", F.try_divide("nb_current", "expected_by_sector")
    )


def timeline(fact: DataFrame, siret: str) -> DataFrame:
    """Return one establishment's versions in chronological order."""
    return (
        fact.filter(F.col("siret") == siret)
        .select("siret", *TIMELINE_COLUMNS)
        .orderBy(*TIMELINE_COLUMNS)
    )


def find_changed_activity(fact: DataFrame) -> DataFrame:
    """Return establishments with more than one distinct activity code, with the count as `nb_activities`."""
    counts = fact.groupBy("siret").agg(
        F.count_distinct("code_ape").alias("nb_activities")
    )
    return counts.filter(F.col("nb_activities") > 1)


def activity_change_timelines(fact: DataFrame) -> DataFrame:
    """Return all versions of establishments that changed activity, numbered chronologically in `version_no`."""
    tiebreakers = ("etat", "code_ape", "valid_to", "is_current")

    def process_regular_keys(versions: DataFrame) -> DataFrame:
        window = Window.partitionBy("siret").orderBy("valid_from", *tiebreakers)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        has_changed = F.min("code_ape").over(unbounded_window) != F.max(
            "code_ape"
        ).over(unbounded_window)
        numbered = versions.withColumns(
            {"number": F.row_number().over(window), "has_changed": has_changed}
        )
        return numbered.filter("has_changed").drop("has_changed")

    def process_hot_keys(versions: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most two hot keys per shuffle partition.
        changed = F.broadcast(find_changed_activity(versions))
        return number_rows(versions, "siret", "valid_from", tiebreakers, "number").join(
            changed, "siret", "left_semi"
        )

    numbered = route_hot_keys(
        fact.select("siret", *TIMELINE_COLUMNS),
        ["siret"],
        ordinary=process_regular_keys,
        hot=process_hot_keys,
    )
    return numbered.select(
        "siret", F.col("number").cast("int").alias("version_no"), *TIMELINE_COLUMNS
    )


def build_monthly_active_series(
    fact: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count active establishments per department on the first of each month, with the month-over-month change.

    To avoid exploding versions into one row per month, each active version contributes +1 at its start and -1 at
    its end. The series is the running sum of these deltas.
    """
    start_date = day_literal(first_month.replace(day=1))
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )

    def ceil_to_month_index(date_col: str) -> Column:
        """Return the index of the first series month starting on or after the date, or `num_months` if none does."""
        offset = (
            (F.year(date_col) - first_month.year) * 12
            + F.month(date_col)
            - first_month.month
        )
        rounded_up = F.coalesce(
            offset + (F.dayofmonth(date_col) > 1).cast("int"), F.lit(num_months)
        )
        return F.least(F.greatest(rounded_up, F.lit(0)), F.lit(num_months))

    group_cols = [
        department_of("code_commune").alias("code_departement"),
        ceil_to_month_index("valid_from").alias("enters"),
        ceil_to_month_index("valid_to").alias("leaves"),
    ]
    intervals = count_by(fact, group_cols, {"active": F.col("etat") == ACTIVE})
    active_count = F.when(F.col("enters") < F.col("leaves"), F.col("active")).otherwise(
        0
    )
    deltas = F.stack(F.lit(2), "enters", active_count, "leaves", -active_count).alias(
        "month", "change"
    )
    changes = (
        intervals.select("code_departement", deltas)
        .groupBy("code_departement", "month")
        .sum("change")
    )
    # The map size is bounded by the length of the series: at most one entry per month index.
    by_month = F.map_from_entries(
        F.collect_list(F.struct("month", "sum(change)"))
    ).alias("by_month")
    monthly = (
        changes.groupBy("code_departement")
        .agg(by_month)
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(num_months - 1))))
        .withColumn(
            "change", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0))
        )
    )
    return monthly.select(
        "code_departement",
        F.add_months(start_date, "month").alias("month_start"),
        F.sum("change")
        .over(Window.partitionBy("code_departement").orderBy("month"))
        .alias("nb_active"),
        F.when(F.col("month") > 0, F.col("change")).alias("net_change"),
    )
