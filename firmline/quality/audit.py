"""Data quality audits run before publishing. Audits count violations; `fact_checks` lists them.

An audit returns one row per `rule_name` with its violation count, `nb_breaches`. All counts are 0 for a valid table.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.dates import day_literal
from firmline.model.codes import CALENDAR_START
from firmline.model.star import (
    CODE_DIMENSIONS,
    DIM_DATE,
    DIMENSIONS,
    FOREIGN_KEYS,
    TableSpec,
)
from firmline.operators.constraints import any_of, outside_domain
from firmline.operators.keyed import count_by
from firmline.quality.fact_checks import (
    column_rules,
    fact_row_rules,
    flag_unknown_references,
    aggregate_by_start_date,
)

log = logging.getLogger(__name__)

# Violation count per rule. Rules with no violations are omitted.
Violations = dict[str, int]


class IntegrityError(Exception):
    """Raised when data about to be published violates the warehouse's integrity rules."""


def report_violations(audit: DataFrame) -> Violations:
    """Run an audit, then log and return the violation counts of the failed rules."""
    violations = {rule: count for rule, count in audit.collect() if count}
    if violations:
        log.warning("rules are broken: %s", violations)
    return violations


def refuse_breaches(violations: Violations) -> None:
    """Raise `IntegrityError` if there are any violations."""
    if violations:
        raise IntegrityError(f"rules are broken: {violations}")


def audit_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Count duplicate keys, which would cause join fan-out, and keys with out-of-domain values."""
    key_counts = count_by(
        df,
        spec.key,
        {"nb_rows": F.lit(True), "nb_outside": outside_domain(spec.domains)},
    )
    rules = {
        "duplicate_key": F.col("nb_rows") > 1,
        "outside_domain": F.col("nb_outside") > 0,
    }
    return _count_violations(key_counts, rules, f"{spec.name}.")


def audit_timelines(fact: DataFrame) -> DataFrame:
    """Count establishments that lack a contiguous, non-overlapping history with exactly one current version."""
    rules = {
        "duplicate_key": F.max("nb_rows") > 1,
        "not_one_current": F.sum("nb_current") != 1,
        "empty_interval": F.bool_or(F.col("nb_covering") < F.col("nb_rows")),
        "gap": F.bool_or(F.col("end") < F.col("next")),
        "overlap": F.bool_or("starts_doubled"),
    }
    establishments = (
        aggregate_by_start_date(fact)
        .groupBy("siret")
        .agg(*(rule.alias(name) for name, rule in rules.items()))
    )
    return _count_violations(establishments, {name: F.col(name) for name in rules})


def audit_rows(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame], run_date: date
) -> DataFrame:
    """Count row-level and foreign key violations in the fact table in a single pass."""
    foreign_key_rules = {
        f"unknown_{name}": F.col(f"unknown_{name}") for name in FOREIGN_KEYS
    }
    return _count_violations(
        flag_unknown_references(fact, dimensions, run_date),
        fact_row_rules() | foreign_key_rules,
    )


def audit_calendar(calendar: DataFrame) -> DataFrame:
    """Count missing dates in the date dimension, and rows whose year, quarter or month doesn't match their date."""
    day = F.col("date_id")
    start_date = day_literal(CALENDAR_START)
    date_parts = {"annee": F.year, "trimestre": F.quarter, "mois": F.month}
    expected_days = F.greatest(F.datediff(F.max(day), start_date) + 1, F.lit(0))
    counts = calendar.agg(
        F.count_if(
            any_of(F.col(name) != extract(day) for name, extract in date_parts.items())
        ).alias("wrong_part"),
        (expected_days - F.count_distinct(F.when(day >= start_date, day))).alias(
            "missing_day"
        ),
    )
    return _to_audit_report(counts, f"{DIM_DATE.name}.")


def audit_load(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame], run_date: date
) -> DataFrame:
    """Audit a load, skipping the date dimension it has just populated and the dimension keys it has already validated."""
    code_dimensions = {spec: dimensions[spec] for spec in CODE_DIMENSIONS}
    column_audits = (
        _count_violations(df, column_rules(spec), f"{spec.name}.")
        for spec, df in code_dimensions.items()
    )
    return reduce(
        DataFrame.unionByName,
        [
            audit_timelines(fact),
            audit_rows(fact, code_dimensions, run_date),
            *column_audits,
        ],
    )


def audit_star(
    fact: DataFrame, dimensions: Mapping[TableSpec, DataFrame], run_date: date
) -> DataFrame:
    """Audit the fact table's timelines and rows, and the dimensions' keys and columns. The date dimension is optional."""
    audits = [audit_timelines(fact), audit_rows(fact, dimensions, run_date)]
    for spec in (spec for spec in DIMENSIONS if spec in dimensions):
        dimension = dimensions[spec]
        audits += [
            audit_keys(spec, dimension),
            _count_violations(dimension, column_rules(spec), f"{spec.name}."),
        ]
    if DIM_DATE in dimensions:
        audits.append(audit_calendar(dimensions[DIM_DATE]))
    return reduce(DataFrame.unionByName, audits)


def _count_violations(
    df: DataFrame, rules: Mapping[str, Column], prefix: str = ""
) -> DataFrame:
    return _to_audit_report(count_by(df, [], rules), prefix)


def _to_audit_report(counts: DataFrame, prefix: str) -> DataFrame:
    audit = counts.unpivot([], counts.columns, "rule_name", "nb_breaches")
    return audit.withColumn("rule_name", F.concat(F.lit(prefix), "rule_name"))
