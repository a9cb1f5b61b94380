"""Closure risk prediction for establishments."""

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import division_of
from firmline.functions.dates import day_literal
from firmline.functions.validity import is_active
from firmline.learning.regression import ModelResult, is_held_out, learn_probability
from firmline.model.codes import CLOSED
from firmline.sources.scratch import materialise

log = logging.getLogger(__name__)


def predict_closure_risk(
    fact: DataFrame, as_of_date: date, horizon_years: int = 5
) -> ModelResult:
    """Predict the closure `risk` of each establishment active on `as_of_date`.

    The `closed` label indicates whether it actually closed within the horizon. The model is a logistic regression
    on sector division, headcount band, age and past changes. To avoid target leakage, features only use versions
    that had started by `as_of_date`, and never use version end dates.
    """
    start = F.col("valid_from")
    cutoff = day_literal(as_of_date)
    is_past = start <= cutoff
    is_closed = F.col("etat") == CLOSED
    histories = fact.groupBy("siret").agg(
        F.count_if(is_active(as_of_date)).alias("nb_active"),
        F.count_if(
            is_closed & ~is_past & (start <= F.add_months(cutoff, 12 * horizon_years))
        ).alias("nb_later_closed"),
        F.min(start).alias("opened"),
        F.max(F.when(is_past, F.struct(start, "code_ape", "code_tranche"))).alias(
            "latest"
        ),
        F.count_if(is_past).alias("nb_versions"),
        F.count_if(is_past & is_closed).alias("nb_earlier_closed"),
    )
    features = {
        "division": division_of("latest.code_ape"),
        "band": F.col("latest.code_tranche"),
        "age": F.floor(F.log2(1 + F.datediff(cutoff, "opened") / 365)),
        "changes": F.least("nb_versions", F.lit(4)),
        "reopened": F.col("nb_earlier_closed") > 0,
    }
    examples = histories.filter(F.col("nb_active") > 0).select(
        "siret",
        is_held_out().alias("held_out"),
        (F.col("nb_later_closed") > 0).alias("closed"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    examples = materialise(examples, "closure")
    risk = learn_probability(
        examples.filter(~F.col("held_out")), list(features), "closed"
    )
    predictions = examples.withColumn("risk", risk).drop(*features)
    result = ModelResult(
        predictions, _evaluate_predictions(predictions.filter("held_out"))
    )
    log.info("closure risk on held-out firms: %s", result.quality)
    return result


def _evaluate_predictions(test_df: DataFrame) -> dict[str, float | None]:
    eval_df = test_df.select("risk", F.col("closed").cast("double").alias("label"))
    row_count, mean_risk, closure_rate = eval_df.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    has_both_classes = row_count > 0 and 0 < closure_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
        if has_both_classes
        else None
    )
    return {
        "rows": row_count,
        "area_under_roc": auc,
        "mean_risk": mean_risk,
        "closure_rate": closure_rate,
    }
