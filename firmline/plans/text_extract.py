"""Clean and validate periods exported from a spreadsheet as text."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.dates import in_calendar, parse_iso_day
from firmline.model.register import START
from firmline.model.star import FACT
from firmline.operators.constraints import violated_rules
from firmline.session import run_concurrently
from firmline.sources.table import Table

_COMMUNE_LENGTH = FACT.max_lengths["code_commune"]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse the date, truncate the state to two characters and left-pad the commune code with zeros.

    No lines are dropped: unparseable dates become null, and existing nulls are preserved.
    """
    commune = F.col("code_commune")
    return lines.select(
        "line_id",
        "siret",
        parse_iso_day(START).alias("date_debut"),
        F.substring("etat", 1, 2).alias("etat"),
        "code_ape",
        F.lpad(
            commune, F.greatest(F.length(commune), F.lit(_COMMUNE_LENGTH)), F.lit("0")
        ).alias("code_commune"),
        "code_tranche",
    )


def add_rejection_reasons(lines: DataFrame, run_date: date) -> DataFrame:
    """Add the parsed `date_debut` and `reasons`, a comma-separated list of the rules each line violates."""
    rules: dict[str, Column] = {
        "siret": F.col("siret").rlike(r"\A[0-9]{14}\z"),
        "date_format": F.col("date_debut").isNotNull(),
        "date_range": F.col("date_debut").isNull()
        | in_calendar("date_debut", run_date),
        "etat": F.col("etat").isin(*FACT.domains["etat"]),
        "code_ape": F.length("code_ape").between(1, FACT.max_lengths["code_ape"]),
        "code_commune": F.length("code_commune") == _COMMUNE_LENGTH,
        "code_tranche": F.col("code_tranche").isNull()
        | (F.length("code_tranche") <= FACT.max_lengths["code_tranche"]),
    }
    violations = violated_rules(
        {name: ~condition.eqNullSafe(True) for name, condition in rules.items()}
    )
    return lines.withColumn("date_debut", parse_iso_day(START)).withColumn(
        "reasons", F.array_join(violations, ",")
    )


def validate_lines(
    lines: DataFrame, run_date: date, accepted: Table, quarantine: Table
) -> DataFrame:
    """Write valid lines to `accepted` with a parsed date, and quarantine the rest unchanged with rejection reasons.

    Returns the validation result for every line, read back from the two tables.
    """
    validated = add_rejection_reasons(lines, run_date)
    is_valid = F.col("reasons") == ""
    run_concurrently(
        lines.sparkSession,
        lambda: accepted.overwrite(validated.filter(is_valid).drop(START, "reasons")),
        lambda: quarantine.overwrite(validated.filter(~is_valid).drop("date_debut")),
    )
    results = accepted.read().select("line_id", F.lit("").alias("reasons"))
    results = results.unionByName(quarantine.read().select("line_id", "reasons"))
    return results.select("line_id", is_valid.alias("accepted"), "reasons")
