"""Year-ahead forecast of monthly establishment creations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmline.functions.codes import department_of
from firmline.model.codes import PLAUSIBLE_YEARS
from firmline.model.register import COMMUNE, CREATED
from firmline.operators.keyed import fill_missing_counts
from firmline.plans.periods import filter_public_stock
from firmline.sources.scratch import materialise

# Exponential decay for a department's yearly level: the weight of each year relative to the next.
_DECAY_FACTOR = 0.75
# Prior weight of national seasonality. A department's own seasonality dominates above this many creations.
_SEASON_PRIOR = 2000


def count_monthly_creations(
    stock: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count publishable establishments created per department, `year` and `month`. Empty months are omitted."""
    created = filter_public_stock(stock).select(
        department_of(COMMUNE).alias("code_departement"),
        F.year(CREATED).alias("year"),
        F.month(CREATED).alias("month"),
    )
    return (
        created.filter(F.col("year").between(first_year, last_year))
        .groupBy(*created.columns)
        .count()
    )


def forecast_creations(
    stock: DataFrame, year: int, first_year: int = PLAUSIBLE_YEARS[0]
) -> DataFrame:
    """Forecast monthly creations per department for `year`, returning `forecast` alongside `nb_actual`.

    Trains only on `first_year` through `year - 1`. The forecast is the department's yearly level, extrapolated at
    the national growth rate, times the month's seasonal share. Most departments have too few creations to estimate
    their own trend or seasonality, so the trend is national and seasonality is shrunk towards the national pattern.
    """
    train_years = range(first_year, year)
    counts = materialise(count_monthly_creations(stock, first_year, year), "creations")
    train = counts.filter(F.col("year") < year)

    national_counts = fill_missing_counts(
        train.select("year", "count"), "year", train_years
    )
    growth = national_counts.agg(
        F.coalesce(F.regr_slope(F.log1p("count"), "year"), F.lit(0.0))
    ).scalar()
    horizon = year - F.col("year")
    weight = F.pow(F.lit(_DECAY_FACTOR), horizon) / sum(
        _DECAY_FACTOR ** (year - y) for y in train_years
    )
    weighted = train.withColumns(
        {
            "level": F.col("count") * F.exp(growth * horizon) * weight,
            "seen": F.col("count"),
        }
    )
    actuals = counts.filter(F.col("year") == year).withColumn(
        "nb_actual", F.col("count")
    )
    grid = (
        train.select("code_departement")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    monthly_totals = (
        weighted.unionByName(actuals, allowMissingColumns=True)
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("code_departement", "month")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("level", "seen", "nb_actual")
            )
        )
    )

    department_window = Window.partitionBy("code_departement")
    observed_total = F.sum("seen")
    window_totals = {
        "yearly_level": F.sum("level").over(department_window),
        "seen_in_department": observed_total.over(department_window),
        "seen_in_month": observed_total.over(Window.partitionBy("month")),
    }
    national_share = F.col("seen_in_month") / train.agg(F.sum("count")).scalar()
    seasonal_share = (F.col("seen") + _SEASON_PRIOR * national_share) / (
        F.col("seen_in_department") + _SEASON_PRIOR
    )
    return (
        monthly_totals.withColumns(window_totals)
        .filter(F.col("seen_in_department") > 0)
        .select(
            "code_departement",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            "nb_actual",
            (F.col("yearly_level") * seasonal_share).alias("forecast"),
        )
    )
