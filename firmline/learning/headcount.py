"""Headcount imputation. Most establishments do not report a headcount."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import band_lower_bound, division_of
from firmline.learning.regression import ModelResult, is_held_out, learn_value
from firmline.model.codes import ACTIVE, BANDS
from firmline.model.register import (
    ACTIVITY,
    BAND,
    CREATED,
    EMPLOYER,
    HEAD_OFFICE,
    STATE,
)
from firmline.plans.periods import filter_public_stock

log = logging.getLogger(__name__)

_MAX_BAND_LOWER_BOUND = max(band.low or 0 for band in BANDS.values())


def impute_headcount(stock: DataFrame) -> ModelResult:
    """Predict the headcount band's lower bound for each publishable, active establishment.

    The reported lower bound is also returned where available. The model is a linear regression on
    ln(1 + headcount). Sector and head office status have different effects for employers and non-employers, so
    both are modelled as interactions with the employer flag.
    """
    features = {
        "employer": F.col(EMPLOYER),
        "division": F.concat_ws("/", EMPLOYER, division_of(ACTIVITY)),
        "head_office": F.concat_ws("/", EMPLOYER, F.col(HEAD_OFFICE).cast("string")),
        "decade": F.floor(F.year(CREATED) / 10),
    }
    active_sites = filter_public_stock(stock).filter(F.col(STATE) == ACTIVE)
    examples = active_sites.select(
        "siret",
        is_held_out().alias("held_out"),
        band_lower_bound(BAND).alias("known_low"),
        *(feature.alias(name) for name, feature in features.items()),
    ).withColumn("known_log", F.log1p("known_low"))
    train_df = examples.filter(F.col("known_low").isNotNull() & ~F.col("held_out"))
    predicted = F.expm1(learn_value(train_df, list(features), "known_log"))
    clipped = F.least(
        F.greatest(predicted, F.lit(0.0)), F.lit(float(_MAX_BAND_LOWER_BOUND))
    )
    predictions = examples.select(
        "siret", "held_out", "known_low", clipped.alias("predicted_low")
    )

    log_actual = F.log1p("known_low")
    train_mean = train_df.agg(F.avg("known_log")).scalar()
    errors = predictions.filter(F.col("held_out") & log_actual.isNotNull()).select(
        (F.log1p("predicted_low") - log_actual).alias("log_rmse"),
        (train_mean - log_actual).alias("baseline_log_rmse"),
    )
    metrics = errors.agg(
        F.count("*").alias("rows"),
        *(F.sqrt(F.avg(F.pow(e, 2))).alias(e) for e in errors.columns),
    )
    result = ModelResult(predictions, metrics.first().asDict())
    log.info("headcount on held-out firms: %s", result.quality)
    return result
