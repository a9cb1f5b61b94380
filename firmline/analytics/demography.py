"""Business demography: openings, closures and activity changes over time.

Events are detected over the full history before filtering to the requested years. Otherwise an older
establishment's first version within those years would be counted as a creation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import activity_code, firm_of
from firmline.functions.dates import day_literal
from firmline.model.codes import ACTIVE, CLOSED, PLAUSIBLE_YEARS
from firmline.operators.graph import page_rank
from firmline.operators.keyed import count_by, fill_missing_counts
from firmline.operators.ordering import with_previous


def is_creation() -> Column:
    """Check whether a version is the establishment's first, regardless of state. Requires the `previous` column."""
    return F.col("previous").isNull()


def is_closure() -> Column:
    """Check whether the state changed from active in `previous` to closed. An establishment can close repeatedly."""
    return (F.col("previous.etat") == ACTIVE) & (F.col("etat") == CLOSED)


def is_reopening() -> Column:
    """Check whether the state changed from closed in `previous` to active."""
    return (F.col("previous.etat") == CLOSED) & (F.col("etat") == ACTIVE)


def _get_transitions(
    fact: DataFrame, years: range, value_cols: tuple[str, ...] = ("etat", "code_ape")
) -> DataFrame:
    """Return the distinct versions starting in `years`, with their start year (`annee`) and `previous` version."""
    versions = with_previous(fact, "siret", "valid_from", value_cols).withColumn(
        "annee", F.year("valid_from")
    )
    return versions.filter(F.col("annee").between(years[0], years[-1]))


def creations_per_year(fact: DataFrame, years: range = PLAUSIBLE_YEARS) -> DataFrame:
    """Count establishments by the start year of their first version."""
    creations = fact.groupBy("siret").agg(F.year(F.min("valid_from")).alias("annee"))
    return fill_missing_counts(
        creations.select("annee", F.lit(1).alias("nb_creations")), "annee", years
    )


def closures_per_year(fact: DataFrame, years: range = PLAUSIBLE_YEARS) -> DataFrame:
    """Count closures and reopenings per year."""
    event_flags = is_closure().cast("int").alias("nb_closures"), is_reopening().cast(
        "int"
    ).alias("nb_reopenings")
    return fill_missing_counts(
        _get_transitions(fact, years, ("etat",)).select("annee", *event_flags),
        "annee",
        years,
    )


def net_balance_by_sector(fact: DataFrame, years: range = PLAUSIBLE_YEARS) -> DataFrame:
    """Compute creations minus closures per year and sector. Events are attributed to the new version's sector."""
    events = _get_transitions(fact, years).filter(is_creation() | is_closure())
    group_cols = ["annee", activity_code("code_ape").alias("code_ape")]
    counts = count_by(
        events, group_cols, {"nb_creations": is_creation(), "nb_closures": is_closure()}
    )
    return counts.withColumn("balance", F.col("nb_creations") - F.col("nb_closures"))


def compute_firm_demography(
    fact: DataFrame, years: range = PLAUSIBLE_YEARS
) -> DataFrame:
    """Count firm births, deaths, revivals, and days of expansion or contraction per year.

    Establishment counts overstate how many businesses start and fail, because firms also open and close branches.
    A firm is active while at least one of its establishments is. Openings and closures are netted per day, so a
    same-day relocation produces no event and even the largest firm's window partition has at most one row per day.
    """
    active, prev_active = (
        F.col(name).eqNullSafe(ACTIVE).cast("int") for name in ("etat", "previous.etat")
    )
    changes = with_previous(fact, "siret", "valid_from", ["etat"]).filter(
        active != prev_active
    )
    deltas = changes.groupBy(firm_of().alias("siren"), "valid_from").agg(
        F.sum(active - prev_active).alias("change")
    )
    firm_window = Window.partitionBy("siren").orderBy("valid_from")
    change = F.col("change")
    running_totals = deltas.filter(change != 0).withColumns(
        {
            "sites": F.sum(change).over(firm_window),
            "is_first": F.row_number().over(firm_window) == 1,
        }
    )
    site_count = F.col("sites")
    events = {
        "nb_births": F.col("is_first"),
        "nb_deaths": site_count == 0,
        "nb_revivals": (site_count == change) & ~F.col("is_first"),
        "nb_expansions": (change > 0) & (site_count > change),
        "nb_contractions": (change < 0) & (site_count > 0),
    }
    return fill_missing_counts(
        count_by(running_totals, [F.year("valid_from").alias("annee")], events),
        "annee",
        years,
    )


def _get_activity_changes(fact: DataFrame, years: range) -> DataFrame:
    """Return one row per establishment transition between two different non-null activity codes."""
    activity_cols = F.col("previous.code_ape").alias("from_ape"), F.col(
        "code_ape"
    ).alias("to_ape")
    return (
        _get_transitions(fact, years)
        .select("siret", *activity_cols)
        .filter(F.col("from_ape") != F.col("to_ape"))
    )


def activity_transitions(fact: DataFrame, years: range = PLAUSIBLE_YEARS) -> DataFrame:
    """Count transitions and distinct establishments per sector pair, with its share of the source sector's outflow."""
    pairs = _get_activity_changes(fact, years).groupBy("from_ape", "to_ape")
    counts = pairs.agg(
        F.count("*").alias("nb_moves"), F.count_distinct("siret").alias("nb_sirets")
    )
    return counts.withColumn(
        "share",
        F.col("nb_moves") / F.sum("nb_moves").over(Window.partitionBy("from_ape")),
    )


def compute_sector_page_rank(
    fact: DataFrame, years: range = PLAUSIBLE_YEARS
) -> DataFrame:
    """Compute PageRank on the sector transition graph, estimating the long-run distribution of establishments."""
    edges = (
        _get_activity_changes(fact, years)
        .groupBy("from_ape", "to_ape")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).withColumnRenamed("node", "code_ape")


def survival_curve(
    fact: DataFrame, run_date: date, years: range = PLAUSIBLE_YEARS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of each opening-year cohort by age in years.

    Establishments that have not closed are right-censored at the run date. The first closure is treated as
    final, so reopenings are ignored.
    """
    start = F.col("valid_from")
    recent_closure = F.when(
        (F.col("etat") == CLOSED) & (F.year(start) >= years[0]), start
    )
    # collect_set only holds distinct closure dates since the first cohort year, so a few thousand at most.
    lifetimes = (
        fact.filter(start <= day_literal(run_date))
        .groupBy("siret")
        .agg(
            F.min(F.when(F.col("etat") == ACTIVE, start)).alias("opened"),
            F.collect_set(recent_closure).alias("ends"),
        )
        .filter(F.year("opened").between(years[0], years[-1]))
        .withColumn(
            "closed", F.array_min(F.filter("ends", lambda day: day > F.col("opened")))
        )
    )
    final_age = F.floor(
        F.datediff(F.coalesce("closed", day_literal(run_date)), "opened") / 365
    ).cast("int")
    exits = count_by(
        lifetimes,
        [F.year("opened").alias("cohort"), final_age.alias("final_age")],
        {"leaving": F.lit(True), "closing": F.col("closed").isNotNull()},
    )
    by_age = exits.withColumn(
        "age", F.explode(F.sequence(F.lit(0), "final_age"))
    ).groupBy("cohort", "age")
    life_table = by_age.agg(
        F.sum("leaving").alias("nb_at_risk"),
        F.sum(
            F.when(F.col("age") == F.col("final_age"), F.col("closing")).otherwise(0)
        ).alias("nb_closed"),
    )
    survival_rate = 1 - F.col("nb_closed") / F.col("nb_at_risk")
    return life_table.withColumn(
        "survival",
        F.product(survival_rate).over(Window.partitionBy("cohort").orderBy("age")),
    )
