"""Combine the standard warehouse analyses into a single report table."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.analytics.current import most_versioned, top_communes
from firmline.analytics.past import sector_evolution
from firmline.functions.validity import is_active
from firmline.model.star import DIM_ACTIVITY, DIM_COMMUNE, FACT, TableSpec
from firmline.operators.keyed import count_by
from firmline.operators.ranking import top_k


def build_analysis_report(
    tables: Mapping[TableSpec, DataFrame], past_date: date, k: int = 10
) -> DataFrame:
    """Build a long-format report with one `figure` per `section` and `item`.

    Sections cover the totals, the top `k` sectors and communes, the largest sector gains and losses since
    `past_date`, and the establishments with the most versions.
    """
    fact = tables[FACT]
    totals = {
        "nb_actifs": is_active(),
        "total_rows": F.lit(True),
        "null_valid_to": F.col("valid_to").isNull(),
    }
    sectors = sector_evolution(fact, past_date, tables[DIM_ACTIVITY])
    sections = {
        "totals": count_by(fact, [], totals).unpivot(
            [], list(totals), "item", "figure"
        ),
        "sectors": top_k(sectors, [F.desc("nb_current"), "code_ape"], k).select(
            "code_ape", "nb_current"
        ),
        "communes": top_communes(fact, tables[DIM_COMMUNE], k).select(
            "libelle_commune", "nb_etablissements"
        ),
        "gains": top_k(sectors, [F.desc("evolution"), "code_ape"], k).select(
            "code_ape", "evolution"
        ),
        "losses": top_k(sectors, ["evolution", "code_ape"], k).select(
            "code_ape", "evolution"
        ),
        "versions": most_versioned(fact, k).select("siret", "nb_versions"),
    }
    section_dfs = (
        df.select(F.lit(name), "*").toDF("section", "item", "figure")
        for name, df in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)
