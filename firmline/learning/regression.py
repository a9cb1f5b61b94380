"""Regression on categorical features, with a firm-level train/test split."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import decode
from firmline.sources.scratch import cached

# Ridge penalty strength, expressed as a number of examples. Shrinks the coefficients of rare categories.
_PRIOR_EXAMPLES = 10.0


@dataclass(frozen=True)
class ModelResult:
    """Model predictions and evaluation metrics on held-out data. A metric is None if there is too little data."""

    rows: DataFrame
    quality: dict[str, float | None]


def is_held_out() -> Column:
    """Flag test set establishments. Splits on the firm ID's last digit, so no firm is in both train and test."""
    return F.substring("siret", 9, 1).isin("0", "1")


def learn_probability(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return a column expression for the probability that `label` is true."""
    grouped = train_df.groupBy(
        *features, F.col(label).cast("double").alias("label")
    ).agg(F.count("*").alias("size"))
    mean, log_odds = _fit(
        LogisticRegression(standardization=False, tol=1e-5), grouped, features
    )
    return F.lit(mean) if log_odds is None else 1 / (1 + F.exp(-log_odds))


def learn_value(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression and return a column expression for the expected value of `label`."""
    grouped = train_df.groupBy(*features).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.count("*").alias("size")
    )
    mean, prediction = _fit(LinearRegression(standardization=False), grouped, features)
    return F.lit(mean) if prediction is None else prediction


def _fit(
    estimator: LogisticRegression | LinearRegression,
    grouped: DataFrame,
    features: Sequence[str],
) -> tuple[float, Column | None]:
    """Fit the estimator and return the label mean and the linear predictor (None if the label has no variance).

    `grouped` is the training data aggregated by feature combination, with a `label` and a `size` weight per row.
    It gives the same fit as the raw examples, so the register is read once regardless of the number of solver
    iterations. Features are one-hot encoded, so each observed category gets its own coefficient.
    """
    terms = F.array(
        *(
            F.concat_ws("=", F.lit(feature), F.col(feature).cast("string"))
            for feature in features
        )
    )
    with cached(grouped.select(terms.alias("terms"), "label", "size")) as grouped:
        row_count, total, variance = grouped.agg(
            F.sum("size"), F.expr("sum(size * label)"), F.var_pop("label")
        ).first()
        mean = total / row_count if row_count else 0.0
        if not variance:
            return mean, None
        vocabulary = sorted(
            term for (term,) in grouped.select(F.explode("terms")).distinct().collect()
        )
        encoded = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        ).transform(grouped)
        model = (
            estimator.setWeightCol("size")
            .setRegParam(_PRIOR_EXAMPLES / row_count)
            .fit(encoded)
        )
    coefficients = dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    contributions = (
        F.coalesce(decode(terms[i], coefficients, "double"), F.lit(0.0))
        for i in range(len(features))
    )
    return mean, sum(contributions, F.lit(model.intercept))
