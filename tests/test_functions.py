from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from firmline.functions import codes, dates
from firmline.functions.naming import to_camel_case, rename_columns_to_camel_case
from firmline.functions.scope import NATIONAL_SCOPE, Scope
from tests.registers import day


def evaluate(spark, expression, values):
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    return [result for (result,) in df.select(expression).collect()]


def test_scopes_ignore_case_and_expand_regions():
    assert Scope.of("2a").departments == ("2A",)
    assert Scope.of("ara").departments == tuple(
        "01 03 07 15 26 38 42 43 63 69 73 74".split()
    )
    assert Scope.of("69", "01", "69").departments == ("01", "69")
    assert Scope.of(None) == Scope.of("") == NATIONAL_SCOPE


@pytest.mark.parametrize("code", ["6", "971", "IDF", "6%", "69\n", "2C"])
def test_rejects_malformed_scope(code):
    with pytest.raises(ValueError, match="department code"):
        Scope.of(code)


def test_null_commune_matches_only_national_scope(spark):
    communes = ["2A004", "69001", None]
    assert evaluate(spark, Scope.of("2a").contains("value"), communes) == [
        True,
        False,
        None,
    ]
    assert evaluate(spark, NATIONAL_SCOPE.contains("value"), communes) == [
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("name", "renamed"),
    [
        ("date_debut", "dateDebut"),
        ("code_APE", "codeApe"),
        ("siret", "siret"),
        ("aB__c_", "aBC"),
        ("_id", "Id"),
    ],
)
def test_camel_case(name, renamed):
    assert to_camel_case(name) == renamed


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="code_ape.*codeape"):
        rename_columns_to_camel_case(
            spark.range(1).selectExpr("id AS code_ape", "id AS codeape", "id")
        )


def test_state_code_maps_only_exact_f_to_closed(spark):
    assert evaluate(
        spark, codes.state_code("value"), ["F", "A", "f", "F ", "X", None]
    ) == list("FAAAAA")


def test_headcount_bands_map_to_labels_and_bounds(spark):
    bands = ["NN", "00", "12", "53", "77", None]
    unknown_label = "Inconnu / Non renseigné"
    labels = [
        "non renseigné",
        "0 salarié",
        "20-49",
        "10000+",
        unknown_label,
        unknown_label,
    ]
    assert evaluate(spark, codes.band_label("value"), bands) == labels
    assert evaluate(spark, codes.band_lower_bound("value"), bands) == [
        None,
        0,
        20,
        10000,
        None,
        None,
    ]
    assert evaluate(spark, codes.band_upper_bound("value"), bands) == [
        None,
        0,
        49,
        10000,
        None,
        None,
    ]


def test_parses_only_complete_iso_dates(spark):
    valid_dates = [" 2020-02-29 ", "2020-02-29T10:00", "2020-02-29 noon"]
    invalid_dates = [
        "2019",
        "2018-3-7",
        "2021-02-30",
        "01/02/2020",
        "0000-01-01",
        "2020-02-29\n",
        "",
        None,
    ]
    assert (
        evaluate(spark, dates.parse_iso_day("value"), valid_dates + invalid_dates)
        == [day("2020-02-29")] * 3 + [None] * 8
    )


def test_calendar_bounds_are_inclusive(spark):
    boundary_dates = map(day, ["1899-12-31", "1900-01-01", "2026-07-01", "2026-07-02"])
    assert evaluate(
        spark, dates.in_calendar("value", day("2026-07-01")), boundary_dates
    ) == [False, True, True, False]


def test_time_buckets_have_fixed_width_across_dst_transition(spark):
    timestamps_df = spark.range(6).selectExpr(
        "TIMESTAMP_NTZ '2026-03-29 01:00:00' + id * INTERVAL 30 MINUTES AS moment"
    )
    buckets = [
        bucket
        for (bucket,) in timestamps_df.select(
            dates.time_bucket("moment", timedelta(minutes=30))
        ).collect()
    ]
    assert buckets == list(range(buckets[0], buckets[0] + 6))
