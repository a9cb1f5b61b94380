"""Map sectors across editions of the activity classification.

The register has no crosswalk between editions, but one can be inferred from its history: when a new edition takes
effect, every active establishment is assigned a new code.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmline.model.register import ACTIVITY, EDITION, START
from firmline.operators.graph import find_connected_components
from firmline.operators.keyed import get_max_row_per_key
from firmline.operators.skew import lookup_join
from firmline.plans.periods import filter_valid_periods
from firmline.sources.scratch import materialise

OLD_CODE = ("from_edition", "from_ape")
NEW_CODE = ("to_edition", "to_ape")

# Two codes share a family if at least 1/N of the first code's recodings map to the second, where N is this value.
FAMILY_MIN_SHARE_DENOMINATOR = 5


def recodings(history: DataFrame, run_date: date) -> DataFrame:
    """Count direct transitions between each pair of codes from different editions, as `nb_recodings`."""
    periods = (
        filter_valid_periods(history, run_date)
        .select("siret", START, EDITION, ACTIVITY)
        .dropna()
    )
    code = F.struct(EDITION, ACTIVITY)
    pairs = get_max_row_per_key(periods, ["siret", START], [EDITION, ACTIVITY]).select(
        F.lag(code).over(Window.partitionBy("siret").orderBy(START)).alias("old"),
        code.alias("new"),
    )
    recoded = (
        pairs.select("old.*", "new.*")
        .toDF(*OLD_CODE, *NEW_CODE)
        .filter("from_edition != to_edition")
    )
    return recoded.groupBy(*OLD_CODE, *NEW_CODE).agg(F.count("*").alias("nb_recodings"))


def build_crosswalk(history: DataFrame, run_date: date) -> DataFrame:
    """Map each code to its most frequent replacement per target edition, with its share and the number of targets."""
    top_target = F.min(F.struct((-F.col("nb_recodings")).alias("rank"), "to_ape"))
    return (
        recodings(history, run_date)
        .groupBy(*OLD_CODE, "to_edition")
        .agg(
            top_target["to_ape"].alias("to_ape"),
            F.sum("nb_recodings").alias("nb_recodings"),
            F.count("*").alias("nb_targets"),
            (F.max("nb_recodings") / F.sum("nb_recodings")).alias("share"),
        )
    )


def build_code_families(history: DataFrame, run_date: date) -> DataFrame:
    """Group codes into families that are stable across editions, using connected components of the recoding graph.

    A family is named after its smallest `edition:code_ape`. Rare recodings add no edges, because most are real
    activity changes that coincided with the start of a new edition.
    """

    def build_node_id(edition_col: str, code_col: str):
        return F.to_json(F.array(edition_col, code_col))

    counts = materialise(recodings(history, run_date), "recodings")
    with_totals = counts.withColumn(
        "nb_out", F.sum("nb_recodings").over(Window.partitionBy(*OLD_CODE))
    )
    edges = with_totals.filter(
        F.col("nb_recodings") * FAMILY_MIN_SHARE_DENOMINATOR >= F.col("nb_out")
    )
    roots = find_connected_components(
        edges.select(
            build_node_id(*OLD_CODE).alias("node"),
            build_node_id(*NEW_CODE).alias("parent"),
        )
    )

    codes = counts.select(
        F.stack(F.lit(2), *OLD_CODE, *NEW_CODE).alias("edition", "code_ape")
    ).distinct()
    members = codes.withColumn("node", build_node_id("edition", "code_ape")).join(
        roots, "node", "left"
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    family_name = F.min(F.concat_ws(":", "edition", "code_ape"))
    families = members.groupBy("root").agg(
        family_name.alias("family"), F.count("*").alias("family_size")
    )
    return lookup_join(members, families, ["root"]).select(
        "edition", "code_ape", "family", "family_size"
    )
