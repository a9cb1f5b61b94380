"""Relationships between establishments: head offices, relocations and shared addresses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import department_of
from firmline.functions.dates import in_calendar
from firmline.model.codes import ACTIVE, CLOSED, WITHHELD
from firmline.model.register import (
    ADDRESS_COLUMNS,
    COMMUNE,
    CREATED,
    HEAD_OFFICE,
    START,
    STATE,
)
from firmline.operators.asof import aggregate_as_of
from firmline.operators.constraints import any_of
from firmline.operators.graph import find_connected_components, resolve_chains
from firmline.operators.skew import lookup_join
from firmline.plans.periods import filter_public_stock

# A closure counts as a relocation if the firm opens another site within this many days.
MAX_GAP_DAYS = 30
NO_HEAD_OFFICE = "none"


def compute_head_office_dependence(stock: DataFrame) -> DataFrame:
    """Count each department's publishable, active establishments by the department of their firm's head office.

    Returns `nb_active`, `nb_firms` and the `share` of the department total per `code_departement` and
    `head_departement`. Head offices count regardless of state; if a firm has several, the smallest SIRET is used.
    Sites are pre-aggregated, so even the largest firm's window partition has at most one row per department.
    """
    department = department_of(COMMUNE).alias("code_departement")
    firm_counts = filter_public_stock(stock).groupBy("siren", department)
    firm_counts = firm_counts.agg(
        F.count_if(F.col(STATE) == ACTIVE).alias("nb_active"),
        F.min(
            F.when(F.col(HEAD_OFFICE) & F.col("siren").isNotNull(), F.col("siret"))
        ).alias("head_siret"),
    )
    firm_window = Window.partitionBy("siren")
    department_window = Window.partitionBy("code_departement")
    head_department = F.coalesce(
        F.min_by("code_departement", "head_siret").over(firm_window),
        F.lit(NO_HEAD_OFFICE),
    )
    active_counts = firm_counts.withColumn("head_departement", head_department).filter(
        F.col("nb_active") > 0
    )
    pairs = active_counts.groupBy("code_departement", "head_departement")
    pairs = pairs.agg(
        F.sum("nb_active").alias("nb_active"), F.count("siren").alias("nb_firms")
    )
    return pairs.withColumn(
        "share", F.col("nb_active") / F.sum("nb_active").over(department_window)
    )


def find_relocations(
    stock: DataFrame, run_date: date, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Match each closed site to its firm's next opening within `max_gap_days`. Sites may share a successor.

    Ties between sites opened on the same day are broken by the smallest SIRET.
    """
    sites = filter_public_stock(stock).filter(
        F.col("siren").isNotNull() & in_calendar(CREATED, run_date)
    )
    closed_sites = sites.filter(
        (F.col(STATE) == CLOSED) & (F.col(START) > F.col(CREATED))
    )
    closures = closed_sites.select("siren", F.col(START).alias("day"), "siret", COMMUNE)
    openings = sites.select(
        "siren",
        F.col(CREATED).alias("day"),
        F.struct(CREATED, "siret", COMMUNE).alias("next"),
    )
    successors = aggregate_as_of(
        closures, openings, ["siren"], "day", {"next": F.min}, forward=True
    )
    gap_days = F.datediff(F.col("next")[CREATED], "day")
    return lookup_join(
        closures, successors.filter(gap_days <= max_gap_days), ["siren", "day"]
    ).select(
        "siret",
        F.col("next.siret").alias("successor_siret"),
        F.col("day").alias("closed_on"),
        gap_days.alias("gap_days"),
        F.col(COMMUNE).alias("from_commune"),
        F.col("next")[COMMUNE].alias("to_commune"),
    )


def relocation_chains(stock: DataFrame, run_date: date) -> DataFrame:
    """Return each relocated site's final successor, the number of moves, and whether that successor is active.

    A successor is always created after its predecessor, so chains are acyclic.
    """
    chains = resolve_chains(
        find_relocations(stock, run_date)
        .select("siret", "successor_siret")
        .toDF("node", "next")
    )
    states = stock.select(
        F.col("siret").alias("end"),
        F.col(STATE).eqNullSafe(ACTIVE).alias("still_active"),
    )
    return lookup_join(chains, states, ["end"]).select(
        F.col("node").alias("siret"),
        F.col("end").alias("final_siret"),
        F.col("steps").cast("int").alias("nb_moves"),
        "still_active",
    )


def group_firms_by_address(stock: DataFrame) -> DataFrame:
    """Group firms into connected components by shared address, with each group's smallest SIREN and its size.

    Matching ignores case and surrounding spaces; incomplete or withheld addresses never match. Each firm is linked
    only to the smallest SIREN at its address, so the edge count stays linear even if a million firms share one
    mailbox.
    """
    sites = filter_public_stock(stock).filter(F.col("siren").isNotNull())
    fields = {name: F.upper(F.trim(name)) for name in ADDRESS_COLUMNS}
    valid_sites = sites.filter(
        ~any_of(field.isin("", WITHHELD) for field in fields.values())
    )
    # Put the hash first because Spark's fast sort prefix comparison only uses a key's first eight bytes.
    address_key = ["address_hash", *fields]
    addresses = valid_sites.withColumns(fields).select(
        "siren", F.xxhash64(*fields).alias("address_hash"), *fields
    )
    siren_bounds = addresses.groupBy(*address_key).agg(
        F.min("siren").alias("parent"), F.max("siren").alias("largest")
    )
    shared_addresses = siren_bounds.filter(F.col("parent") != F.col("largest")).drop(
        "largest"
    )
    edges = lookup_join(addresses, shared_addresses, address_key).select(
        F.col("siren").alias("node"), "parent"
    )

    roots = find_connected_components(edges).toDF("siren", "group_siren")
    sizes = roots.groupBy("group_siren").agg((F.count("*") + 1).alias("group_size"))
    members = lookup_join(roots, sizes, ["group_siren"]).unionByName(
        sizes.withColumn("siren", F.col("group_siren"))
    )
    firms = sites.select("siren").distinct().join(members, "siren", "left")
    return firms.withColumn("group_siren", F.coalesce("group_siren", "siren")).fillna(
        {"group_size": 1}
    )
