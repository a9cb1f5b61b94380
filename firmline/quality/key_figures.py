"""Detect unexpected changes in control totals between loads.

A truncated source file violates no star schema constraint; it only produces fewer rows. This can be detected only by
comparing with the previous load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.analytics.current import control_totals
from firmline.functions.codes import department_of
from firmline.quality.audit import IntegrityError


def compare_control_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the control totals of two fact tables by department, reporting the relative change as `shift`.

    `shift` is null where the previous total is zero or missing.
    """
    department = department_of("code_commune").alias("code_departement")
    old_totals, new_totals = (
        control_totals(fact, department).unpivot(
            "code_departement", None, "figure", name
        )
        for name, fact in (("nb_before", before), ("nb_after", after))
    )
    comparison = old_totals.join(
        new_totals, ["code_departement", "figure"], "full"
    ).fillna(0)
    return comparison.withColumn(
        "shift", F.try_divide(F.col("nb_after") - F.col("nb_before"), "nb_before")
    )


def validate_control_totals(
    before: DataFrame, after: DataFrame, max_loss: float
) -> None:
    """Raise `IntegrityError` if any control total drops by more than `max_loss`, a fraction of its previous value."""
    if not 0 <= max_loss <= 1:
        raise ValueError(f"the greatest loss is a share from 0 to 1, not {max_loss}")
    old_totals, new_totals = (
        control_totals(fact).first().asDict() for fact in (before, after)
    )
    failed_metrics = [
        name
        for name in old_totals
        if old_totals[name] - new_totals[name] > max_loss * old_totals[name]
    ]
    if failed_metrics:
        details = ", ".join(
            f"{name} from {old_totals[name]} to {new_totals[name]}"
            for name in failed_metrics
        )
        raise IntegrityError(
            f"key figures would fall by more than {max_loss:.1%}: {details}"
        )
