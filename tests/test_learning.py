"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmline.functions.validity import is_active
from firmline.learning.closure import predict_closure_risk
from firmline.learning.forecast import forecast_creations
from firmline.learning.harmonisation import harmonised_sector_series, trace_codes
from firmline.learning.headcount import impute_headcount
from firmline.learning.regression import is_held_out, learn_probability, learn_value
from firmline.learning.typology import cluster_communes
from firmline.model.register import BAND, CREATED, START
from firmline.queries.settings import AS_OF_DATE, RUN_DATE
from firmline.queries.shared_sql import (
    ACTIVE_IN_2020,
    BANDS_CTE,
    SOURCES_CTE,
    VERSIONS_CTE,
)
from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    arrow_to_sorted_rows,
)
from tests.registers import day, make_period, make_establishment, version

CLOSURES_SQL = f"""
SELECT siret, siret[9:9] IN ('0', '1') AS held_out,
       count(*) FILTER (etat = 'F' AND valid_from BETWEEN '2020-01-02' AND '2025-01-01') > 0 AS closed
FROM stored_versions GROUP BY siret HAVING bool_or({ACTIVE_IN_2020})
"""

HEADCOUNTS_SQL = f"""
WITH {SOURCES_CTE}, {BANDS_CTE}
SELECT siret, siret[9:9] IN ('0', '1') AS held_out, low AS known_low
FROM stock LEFT JOIN bands ON band = code_tranche WHERE diffusion = 'O' AND state = 'A'
"""

SECTOR_MIX_SQL = f"""
WITH {SOURCES_CTE}
SELECT commune, activity[:2] AS division, count(*) AS size FROM stock
WHERE diffusion = 'O' AND state = 'A' AND commune IS NOT NULL AND activity IS NOT NULL
GROUP BY 1, 2 QUALIFY sum(count(*)) OVER (PARTITION BY commune) >= 5
"""

CREATIONS_SQL = f"""
WITH {SOURCES_CTE}
SELECT coalesce(commune[:2], '99'), year(created), month(created) FROM stock WHERE diffusion = 'O' AND created NOTNULL
"""

YEARLY_TOTALS_SQL = f"""
WITH {VERSIONS_CTE}, first_days AS (SELECT range AS annee, make_date(range, 1, 1) AS first_day FROM range(1990, 2027))
SELECT annee, count(*) FROM first_days JOIN versions
  ON valid_from <= first_days.first_day AND coalesce(valid_to, 'infinity') > first_days.first_day
WHERE etat = 'A' GROUP BY ALL
"""


def test_closure_risk_auc_and_calibration_on_held_out_firms(large):
    estimates = predict_closure_risk(large.fact(), AS_OF_DATE)
    held_out_pdf = estimates.rows.where("held_out").toArrow().to_pandas()
    closed_scores, survived_scores = (
        held_out_pdf.risk[held_out_pdf.closed == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(closed_scores[:, None] - survived_scores).mean() + 1) / 2
    assert (
        auc >= 0.63
        and abs(held_out_pdf.risk.mean() - held_out_pdf.closed.mean()) <= 0.05
    )
    assert estimates.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_closure_risk_does_not_leak_future_data_of_held_out_firms(typical):
    fact_df = typical.fact()
    truncated_df = fact_df.where(~is_held_out() | (F.col("valid_from") <= AS_OF_DATE))
    full_scores, truncated_scores = (
        collect_sorted_rows(
            predict_closure_risk(df, AS_OF_DATE).rows.select("siret", "risk")
        )
        for df in (fact_df, truncated_df)
    )
    assert dict(truncated_scores) == pytest.approx(dict(full_scores))


def test_closure_risk_scores_all_edge_case_rows(hostile):
    scored_df = predict_closure_risk(hostile.fact(), AS_OF_DATE).rows
    assert_matches_sql(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), CLOSURES_SQL, hostile.path
    )


@pytest.mark.parametrize(
    "siret", ["00000000000001", "22222222200001"], ids=["no examples", "no closures"]
)
def test_closure_risk_is_zero_without_positive_training_examples(register, siret):
    scored_df = predict_closure_risk(
        register(fact=[version(siret, "2010-01-01")]).fact(), AS_OF_DATE
    ).rows
    assert collect_sorted_rows(scored_df.select("risk")) == [(0.0,)]


def test_headcount_imputation_beats_mean_baseline_on_held_out_firms(large):
    estimates = impute_headcount(large.stock())
    labelled_pdf = estimates.rows.dropna().toArrow().to_pandas()
    actual = np.log1p(labelled_pdf.known_low)
    predicted = np.log1p(labelled_pdf.predicted_low)
    rmse = np.sqrt(((predicted - actual)[labelled_pdf.held_out] ** 2).mean())
    baseline_rmse = np.sqrt(
        (
            (actual[~labelled_pdf.held_out].mean() - actual[labelled_pdf.held_out]) ** 2
        ).mean()
    )
    assert rmse <= 0.9 * baseline_rmse
    assert (
        estimates.quality["log_rmse"],
        estimates.quality["baseline_log_rmse"],
    ) == pytest.approx((rmse, baseline_rmse))


def test_headcount_imputation_covers_edge_case_rows_and_ignores_held_out_bands(hostile):
    stock_df = hostile.stock()
    altered_stock_df = stock_df.withColumn(
        BAND, F.when(is_held_out(), "53").otherwise(F.col(BAND))
    )
    imputed_df = impute_headcount(stock_df).rows
    altered_imputed_df = impute_headcount(altered_stock_df).rows
    assert_matches_sql(
        imputed_df.where("predicted_low BETWEEN 0 AND 10000").drop("predicted_low"),
        HEADCOUNTS_SQL,
        hostile.path,
    )
    assert [
        row[-1] for row in collect_sorted_rows(altered_imputed_df)
    ] == pytest.approx([row[-1] for row in collect_sorted_rows(imputed_df)])


@pytest.mark.parametrize("data", ["typical", "large"])
def test_commune_clusters_are_compact_and_assigned_by_nearest_centroid(request, data):
    dataset = request.getfixturevalue(data)
    counts_pdf = (
        run_sql(SECTOR_MIX_SQL, dataset.path)
        .to_pandas()
        .pivot(index="commune", columns="division", values="size")
    )
    sector_shares = counts_pdf.fillna(0).div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    communes, totals, cluster_ids = map(
        np.array, zip(*collect_sorted_rows(cluster_communes(dataset.stock())))
    )
    assert list(communes) == list(counts_pdf.index) and list(totals) == list(
        counts_pdf.sum(axis=1)
    )
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [
            sector_shares[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    assert (
        ((sector_shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.99
    assert ((sector_shares - centroids[cluster_ids]) ** 2).sum() <= 0.85 * (
        (sector_shares - sector_shares.mean(axis=0)) ** 2
    ).sum()


def test_clustering_assigns_all_communes_in_small_dataset(hostile):
    expected = sorted(
        {
            commune
            for commune, *_ in arrow_to_sorted_rows(
                run_sql(SECTOR_MIX_SQL, hostile.path)
            )
        }
    )
    assert [
        code
        for code, _, cluster_id in collect_sorted_rows(
            cluster_communes(hostile.stock())
        )
        if cluster_id in range(5)
    ] == expected


@pytest.mark.parametrize("data", ["typical", "large", "hostile"])
def test_forecast_covers_every_month_and_beats_seasonal_naive_baseline(request, data):
    dataset = request.getfixturevalue(data)
    creation_counts = Counter(
        arrow_to_sorted_rows(run_sql(CREATIONS_SQL, dataset.path))
    )
    departments = sorted(
        {department for department, year, _ in creation_counts if 2015 <= year <= 2024}
    )
    rows = collect_sorted_rows(forecast_creations(dataset.stock(), 2025))
    assert [
        (code, start.month, actual)
        for code, start, actual, forecast in rows
        if forecast >= 0
    ] == [
        (code, month, creation_counts[code, 2025, month])
        for code in departments
        for month in range(1, 13)
    ]
    if data != "hostile":
        squared_error = sum((forecast - actual) ** 2 for *_, actual, forecast in rows)
        assert squared_error < 0.8 * sum(
            (creation_counts[code, 2024, start.month] - actual) ** 2
            for code, start, actual, _ in rows
        )


def test_forecast_does_not_leak_target_year_data(typical):
    stock_df = typical.stock()
    full_forecast, truncated_forecast = (
        collect_sorted_rows(forecast_creations(df, 2025))
        for df in (stock_df, stock_df.where(F.year(CREATED) < 2025))
    )
    assert [row[-1] for row in truncated_forecast] == pytest.approx(
        [row[-1] for row in full_forecast]
    )


def test_legacy_codes_are_traced_or_allocated_proportionally(register):
    def make_history(siret, *codes):
        periods = zip(
            ("1990-01-01", "1993-01-01", "2008-01-01"),
            ("NAP", "NAF1993", "NAFRev2"),
            codes,
        )
        return [
            make_period(siret, start, code, edition=edition)
            for start, edition, code in periods
        ]

    history = [
        *(
            row
            for siret, code in zip("1234", "PPPQ")
            for row in make_history(siret, "old", "mid", code)
        ),
        *make_history("5", "old"),
        *make_history("6", "never recoded"),
        *make_history("7", "old"),
        make_period("7", "1992-01-01", "other", edition="NAP"),
        make_period("7", "2008-01-01", "R"),
    ]
    dataset = register(
        stock=[make_establishment(siret) for siret in "1234567"], history=history
    )
    series_df = harmonised_sector_series(dataset.stock(), dataset.history(), RUN_DATE)
    assert collect_sorted_rows(series_df.where("annee IN (1990, 2008)")) == [
        (1990, "00000", 1.0, 0, 0, 1.0),
        (1990, "P", 4.5, 0, 3, 1.5),
        (1990, "Q", 1.5, 0, 1, 0.5),
        (2008, "00000", 1.0, 0, 0, 1.0),
        (2008, "P", 3.75, 3, 0, 0.75),
        (2008, "Q", 1.25, 1, 0, 0.25),
        (2008, "R", 1.0, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("data", ["typical", "hostile"])
def test_harmonisation_preserves_yearly_totals(request, as_if_large, data):
    dataset = request.getfixturevalue(data)
    totals_df = (
        harmonised_sector_series(dataset.stock(), dataset.history(), RUN_DATE)
        .groupBy("annee")
        .sum("nb_active")
    )
    assert dict(collect_sorted_rows(totals_df)) == pytest.approx(
        dict(arrow_to_sorted_rows(run_sql(YEARLY_TOTALS_SQL, dataset.path)))
    )


def test_unmapped_code_falls_back_to_division_mapping(register):
    history = [
        make_period(siret, "1990-01-01", f"10.{siret}", edition="NAP") for siret in "12"
    ]
    dataset = register(
        stock=[make_establishment("1"), make_establishment("2")],
        history=[*history, make_period("1", "2008-01-01", "P")],
    )
    series_df = harmonised_sector_series(dataset.stock(), dataset.history(), RUN_DATE)
    assert collect_sorted_rows(series_df.where("annee = 1990")) == [
        (1990, "P", 2.0, 0, 1, 1.0)
    ]


def test_estimated_codes_approximate_held_out_recodings(large):
    """Truncate the histories of held-out firms with a traceable year-2000 code, then compare estimated and true codes."""

    def count_by_sector_in_2000(periods_df):
        series_df = harmonised_sector_series(stock_df, periods_df, RUN_DATE).where(
            "annee = 2000"
        )
        return Counter(
            dict(collect_sorted_rows(series_df.select("code_ape", "nb_active")))
        )

    stock_df = large.stock()
    history_df = large.history()
    cutoff_date = day("2000-01-01")
    traced_df = (
        trace_codes(stock_df, history_df, RUN_DATE)
        .where(is_held_out() & is_active(cutoff_date))
        .where("newest.rank = 3")
    )
    true_codes = dict(collect_sorted_rows(traced_df.select("siret", "newest.code_ape")))
    is_training_row = ~F.col("siret").isin(list(true_codes))
    errors = count_by_sector_in_2000(
        history_df.where(is_training_row | (F.col(START) <= cutoff_date))
    )
    errors.subtract(count_by_sector_in_2000(history_df.where(is_training_row)))
    errors.subtract(true_codes.values())
    misallocated_count = sum(map(abs, errors.values())) / 2
    assert misallocated_count < 0.25 * len(true_codes)


def test_estimated_codes_approximate_synthetic_ground_truth(register):
    """Assign each establishment a ground-truth current code. Half of them close before they are recoded."""
    rng = random.Random(1)
    history = []
    true_counts = Counter()
    successors = {
        "10.1": ["A1"] * 7 + ["A2"] * 3,
        "20.1": ["A2", "B1"],
        "A1": "PPPQ",
        "A2": "QR",
        "B1": "S",
    }
    for i in range(4000):
        legacy_code = rng.choice(["10.1", "20.1"])
        intermediate_code = rng.choice(successors[legacy_code])
        true_counts[current_code := rng.choice(successors[intermediate_code])] += 1
        closure_periods = [("1992-01-01", legacy_code, "F", None, "NAP")]
        recoded_periods = [
            ("1993-01-01", intermediate_code, "A", None, "NAF1993"),
            ("2008-01-01", current_code),
        ]
        periods = [
            ("1985-01-01", legacy_code, "A", None, "NAP"),
            *(closure_periods if i % 2 else recoded_periods),
        ]
        history += [make_period(str(i), *period) for period in periods]
    dataset = register(
        stock=[make_establishment(str(i)) for i in range(4000)], history=history
    )
    rows = (
        harmonised_sector_series(dataset.stock(), dataset.history(), RUN_DATE)
        .where("annee = 1990")
        .collect()
    )
    assert sum(row.nb_estimated for row in rows) == pytest.approx(2000)
    assert {row.code_ape for row in rows} == set(true_counts)
    assert (
        sum(abs(row.nb_active - true_counts[row.code_ape]) for row in rows) / 2
        < 0.05 * 2000
    )


@pytest.mark.parametrize("learn", [learn_probability, learn_value])
def test_learns_effect_of_rarest_category_in_high_cardinality_feature(spark, learn):
    training_df = spark.range(100_010).selectExpr(
        "id div 20 AS trait", "id >= 100000 AS outcome"
    )
    predictions = dict(
        collect_sorted_rows(
            training_df.select(
                "trait", learn(training_df, ["trait"], "outcome")
            ).distinct()
        )
    )
    assert predictions.pop(5000) > 2 * max(predictions.values())
