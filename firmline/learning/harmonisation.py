"""Harmonise historical sector time series to the current activity codes.

The classification has been replaced three times, so a raw series by code breaks at each new edition. A period
recorded under a retired code is converted in one of two ways:

* It is *traced* if the establishment kept the same activity until it was assigned a current code.
* Otherwise it is *estimated*: allocated across current codes in proportion to how other establishments with the
  same code (or the same division, as a fallback) were recoded over successive editions. Always assigning the most
  likely code would inflate the large sectors.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import decode, division_of
from firmline.model.codes import ACTIVE, EDITIONS, UNKNOWN_ACTIVITY
from firmline.model.register import ACTIVITY, EDITION, END, START, STATE
from firmline.operators.keyed import get_max_row_per_key
from firmline.operators.skew import lookup_join, size_aware_join
from firmline.operators.versioning import close_intervals
from firmline.plans.periods import (
    deduplicate_daily_periods,
    get_public_sites,
    filter_valid_periods,
)
from firmline.sources.scratch import materialise

METHODS = ("recorded", "traced", "estimated")


def trace_codes(
    stock: DataFrame,
    history: DataFrame,
    run_date: date,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Return publishable periods with their `code`, the `prior` code and the `newest` code for the same activity.

    Each code is a struct of `rank` (its edition's index in `editions`) and `code_ape`. An unknown edition is imputed
    with the most frequent edition for that code. The activity is considered unchanged as long as every code change
    coincides with a move to a later edition.
    """
    history = filter_valid_periods(history, run_date).select(
        "siret", START, END, STATE, ACTIVITY, EDITION
    )
    rank = decode(
        EDITION, {edition: index for index, edition in enumerate(editions)}, "int"
    )
    edition_counts = (
        history.groupBy(ACTIVITY, rank.alias("usual_rank")).count().dropna()
    )
    most_frequent_editions = get_max_row_per_key(
        edition_counts, [ACTIVITY], ["count"]
    ).drop("count")
    ranked = lookup_join(
        history, materialise(most_frequent_editions, "editions"), [ACTIVITY], "left"
    )
    ranked = ranked.withColumn(
        EDITION, F.when(F.col(ACTIVITY).isNotNull(), F.coalesce(rank, "usual_rank"))
    )
    deduplicated = deduplicate_daily_periods(
        ranked, run_date, ["code_ape", "etat", "edition"]
    )
    periods = size_aware_join(deduplicated, get_public_sites(stock), ["siret"])

    siret_window = Window.partitionBy("siret").orderBy("date_debut")
    code = F.when(
        F.col("edition").isNotNull(),
        F.struct(F.col("edition").alias("rank"), "code_ape"),
    )
    prior = F.last("code", ignorenulls=True).over(
        siret_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    activity_changed = (F.col("code.code_ape") != F.col("prior.code_ape")) & (
        F.col("code.rank") <= F.col("prior.rank")
    )
    return (
        close_intervals(periods, "siret", "date_debut")
        .withColumn("code", code)
        .withColumn("prior", prior)
        .withColumn("spell", F.count_if(activity_changed).over(siret_window))
        .withColumn("newest", F.max("code").over(Window.partitionBy("siret", "spell")))
        .select(
            "siret",
            F.col("date_debut").alias("valid_from"),
            "valid_to",
            "etat",
            "code",
            "prior",
            "newest",
        )
    )


def compute_conversion_shares(recodings: DataFrame, current_rank: int) -> DataFrame:
    """Compute the `share` of establishments with each retired `code` that map to each current `code_ape`.

    `recodings` holds the `count` of each transition from a `prior` code to a `code` in a later edition. Editions are
    processed from newest to oldest, so each reuses the shares computed for later editions.
    """
    current_codes = (
        recodings.filter(F.col("code.rank") == current_rank).select("code").distinct()
    )
    shares = current_codes.select("code", "code.code_ape", F.lit(1.0).alias("share"))
    for rank in reversed(range(current_rank)):
        transitions = recodings.filter(F.col("prior.rank") == rank).join(shares, "code")
        flows = transitions.groupBy("prior", "code_ape").agg(
            F.sum(F.col("count") * F.col("share")).alias("flow")
        )
        share = F.col("flow") / F.sum("flow").over(Window.partitionBy("prior"))
        shares = shares.union(
            materialise(
                flows.select("prior", "code_ape", share.alias("share")), "shares"
            )
        )
    return shares


def allocate_to_current_codes(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """Expand each row into one row per current code that its `code` maps to, adding `code_ape` and `share`.

    A code with no observed recoding falls back to the average shares for its division and edition, then to nulls.
    """
    division = F.struct("code.rank", division_of("code.code_ape").alias("prefix"))
    pooled = shares.groupBy(division.alias("division"), "code_ape").agg(
        F.sum("share").alias("share")
    )
    pooled = pooled.withColumn(
        "share", F.col("share") / F.sum("share").over(Window.partitionBy("division"))
    )
    unmatched = counts.join(shares, "code", "left_anti").withColumn(
        "division", division
    )
    return counts.join(shares, "code").unionByName(
        unmatched.join(pooled, "division", "left").drop("division")
    )


def harmonised_sector_series(
    stock: DataFrame,
    history: DataFrame,
    run_date: date,
    first_year: int = 1990,
    editions: Sequence[str] = EDITIONS,
) -> DataFrame:
    """Count establishments active on 1 January of each year, by current activity code.

    `nb_active` is the sum of `nb_recorded`, `nb_traced` and `nb_estimated`. Counts that cannot be mapped are
    assigned to `UNKNOWN_ACTIVITY`, so that yearly totals reconcile with the warehouse.
    """
    current_rank = len(editions) - 1
    method = (
        F.when(F.col("code.rank") == current_rank, "recorded")
        .when(F.col("newest.rank") == current_rank, "traced")
        .otherwise("estimated")
    )
    is_active = F.col("etat") == ACTIVE
    # Aggregate the periods by code and year range in a single pass. Everything below derives from these counts.
    counts = trace_codes(stock, history, run_date, editions).groupBy(
        F.when(
            is_active,
            F.greatest(F.year(F.date_sub("valid_from", 1)) + 1, F.lit(first_year)),
        ).alias("first"),
        F.when(
            is_active, F.least(F.year(F.date_sub("valid_to", 1)), F.lit(run_date.year))
        ).alias("last"),
        method.alias("method"),
        F.when(method == "recorded", F.col("code"))
        .otherwise(F.col("newest"))
        .alias("code"),
        F.when(
            F.col("prior.rank") < F.col("code.rank"), F.struct("prior", "code")
        ).alias("recoding"),
    )
    counts = materialise(counts.count(), "sector-years")

    recodings = (
        counts.filter(F.col("recoding").isNotNull())
        .groupBy("recoding")
        .agg(F.sum("count").alias("count"))
    )
    shares = compute_conversion_shares(
        recodings.select("recoding.*", "count"), current_rank
    )
    exploded = counts.filter(F.col("first") <= F.col("last")).withColumn(
        "annee", F.explode(F.sequence("first", "last"))
    )
    yearly = allocate_to_current_codes(
        exploded.groupBy("annee", "method", "code").agg(F.sum("count").alias("count")),
        shares,
    )
    known_code = F.when(F.col("method") != "estimated", F.col("code.code_ape"))
    weight = F.col("count") * F.coalesce("share", F.lit(1.0))
    series = yearly.groupBy(
        "annee",
        F.coalesce(known_code, "code_ape", F.lit(UNKNOWN_ACTIVITY)).alias("code_ape"),
    ).agg(
        F.sum(weight).alias("nb_active"),
        *(
            F.sum(F.when(F.col("method") == name, weight).otherwise(0)).alias(
                f"nb_{name}"
            )
            for name in METHODS
        ),
    )
    return series.withColumns(
        {name: F.col(name).cast("long") for name in ("nb_recorded", "nb_traced")}
    )
