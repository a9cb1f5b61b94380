"""Predicates on version validity intervals."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmline.functions.dates import day_literal
from firmline.model.codes import ACTIVE


def valid_on(as_of_date: date) -> Column:
    """Check whether the version is valid on `as_of_date`. `valid_from` is inclusive and `valid_to` is exclusive."""
    as_of = day_literal(as_of_date)
    return (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )


def has_valid_interval() -> Column:
    """Check that the version's validity interval is neither empty nor reversed."""
    return F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))


def is_active(as_of_date: date | None = None) -> Column:
    """Check whether the version shows an active establishment on `as_of_date`, or currently if omitted."""
    return (F.col("is_current") if as_of_date is None else valid_on(as_of_date)) & (
        F.col("etat") == ACTIVE
    )
