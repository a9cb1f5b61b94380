from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from firmline.functions.scope import Scope
from firmline.model.register import ACTIVITY, END, NAME_COLUMNS, START, USUAL_NAME
from firmline.model.star import STAR
from firmline.quality import (
    fact_checks,
    key_figures,
    profile,
    reconciliation,
    source_checks,
)
from firmline.quality.audit import audit_star, report_violations
from firmline.queries import profiling
from firmline.queries.settings import RUN_DATE
from tests.compare import collect_sorted_rows
from tests.registers import (
    calendar_day,
    day,
    make_period,
    make_establishment,
    update,
    version,
)

DIMENSIONS = {
    "communes": [
        {"code_commune": "69001", "libelle_commune": "VILLE", "code_departement": "69"}
    ],
    "activities": [{"code_ape": "X", "nomenclature": "NAP"}],
    "bands": [{"code_tranche": "NN", "libelle": "non renseigné"}],
}

VALID_VERSIONS = [
    version("sound", "2010-01-01", "2020-01-01"),
    version("sound", "2020-01-01", state="F", code_tranche=None),
]

# Synthetic data: each establishment is named after the violation it triggers.
INVALID_VERSIONS = [
    *[version("repeated", "2010-01-01")] * 2,
    version("none current", "2010-01-01", "2020-01-01"),
    version("gap", "2010-01-01", "2019-12-30"),
    version("gap", "2020-01-01"),
    version("overrun", "2010-01-01", "2020-01-04"),
    version("overrun", "2020-01-01"),
    version("orphan", "1899-12-31", activity="Y"),
    version("odd state", "2010-01-01", state="X"),
    version("empty", "2010-01-01", "2010-01-01", is_current=True),
    version("no commune", "2010-01-01", code_commune=None),
    version("fifteen letters", "2010-01-01"),
]


def test_valid_star_schema_passes_audit(register):
    folder = register(fact=VALID_VERSIONS, **DIMENSIONS)
    assert (
        report_violations(audit_star(folder.fact(), folder.stored_star(), RUN_DATE))
        == {}
    )


def test_audit_counts_all_violations(register):
    folder = register(fact=VALID_VERSIONS + INVALID_VERSIONS, **DIMENSIONS)
    rules_violated_once = "duplicate_key empty_interval gap required too_long bad_state bad_interval current_flag"
    assert report_violations(
        audit_star(folder.fact(), folder.stored_star(), RUN_DATE)
    ) == {
        **dict.fromkeys(
            [*rules_violated_once.split(), "unknown_valid_from", "unknown_code_ape"], 1
        ),
        "not_one_current": 2,
        "overlap": 2,
    }


def test_audit_detects_dimension_violations_without_duplicating_fact_rows(register):
    dates = [
        *map(calendar_day, ["1900-01-01", "1900-01-01"]),
        calendar_day("1900-01-04", mois=13),
    ]
    duplicated_dims = {name: rows * 2 for name, rows in DIMENSIONS.items()}
    folder = register(
        fact=[version("1", "1900-01-01", state="X"), version("2", "1900-01-02")],
        dates=dates,
        **duplicated_dims,
    )
    assert report_violations(
        audit_star(
            folder.fact(), {spec: folder.stored(spec) for spec in STAR}, RUN_DATE
        )
    ) == {
        **{f"{spec.name}.duplicate_key": 1 for spec in STAR[:-1]},
        "dim_date.outside_domain": 1,
        "dim_date.wrong_part": 1,
        "dim_date.missing_day": 2,
        "unknown_valid_from": 1,
        "bad_state": 1,
    }


def test_each_fact_check_returns_only_its_own_violations(register):
    folder = register(fact=VALID_VERSIONS + INVALID_VERSIONS, **DIMENSIONS)
    fact_df = folder.fact()
    assert collect_sorted_rows(fact_checks.duplicate_versions(fact_df)) == [
        ("repeated", day("2010-01-01"), 2, 1)
    ]
    assert collect_sorted_rows(fact_checks.not_one_current(fact_df)) == [
        ("none current", 1, 0),
        ("repeated", 2, 2),
    ]
    assert collect_sorted_rows(
        fact_checks.breaks_in_continuity(fact_df).select("siret", "fault", "nb_days")
    ) == [
        ("gap", "gap", 2),
        ("overrun", "overrun", 3),
    ]
    assert collect_sorted_rows(fact_checks.overlaps(fact_df)) == [
        ("overrun", 2, day("2020-01-01")),
        ("repeated", 2, day("2010-01-01")),
    ]
    assert collect_sorted_rows(
        fact_checks.missing_references(fact_df, folder.stored_star(), RUN_DATE)
    ) == [
        ("code_ape", "Y", 1, "orphan"),
        ("valid_from", "1899-12-31", 1, "orphan"),
    ]
    assert collect_sorted_rows(
        fact_checks.broken_row_rules(fact_df).select("siret", "rule_name")
    ) == [
        ("empty", "bad_interval"),
        ("empty", "current_flag"),
        ("fifteen letters", "too_long"),
        ("no commune", "required"),
        ("odd state", "bad_state"),
    ]


def test_quarantine_excludes_name_columns_and_restricted_periods(hostile, warehouse):
    quarantine = warehouse.side_table("quarantine")
    counts = dict(
        collect_sorted_rows(
            reconciliation.account_for_periods(
                hostile.stock(), hostile.history(), RUN_DATE, quarantine
            )
        )
    )
    assert all(counts.values()) and sum(counts.values()) == hostile.history().count()
    reject_reasons = ("no_siret", "not_in_stock", "no_start", "too_early", "future")
    assert dict(collect_sorted_rows(quarantine.read().groupBy("outcome").count())) == {
        name: counts[name] for name in reject_reasons
    }
    assert not set(quarantine.read().columns) & set(NAME_COLUMNS)


def test_profiling_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(" ", 1), ("NN", None)], "a string, b int").toDF(
        "it's `odd`", "a.b"
    )
    assert collect_sorted_rows(profile.profile_columns({"odd": df})) == [
        ("odd", "a.b", 2, "int", 2, 1, None, None, None),
        ("odd", "it's `odd`", 1, "string", 2, 0, 1, 1, 2),
    ]


@pytest.mark.parametrize("data", ["large", "hostile"])
class TestSketches:
    @pytest.fixture
    def folder(self, request, data):
        return request.getfixturevalue(data)

    def test_distinct_counts_are_within_five_percent(self, spark, folder):
        sirets_by_span = defaultdict(list)
        for siret, start in collect_sorted_rows(
            folder.history().select("siret", START).dropna()
        ):
            if 2015 <= start.year <= 2026:
                sirets_by_span[str(start.year)].append(siret)
                sirets_by_span["all"].append(siret)
        estimates = collect_sorted_rows(
            profiling.approx_distinct_establishments(spark, folder.path)
        )
        assert [row[:2] for row in estimates] == sorted(
            (span, len(sirets)) for span, sirets in sirets_by_span.items()
        )
        for span, _, sirets, firms in estimates:
            assert sirets == pytest.approx(
                len(set(sirets_by_span[span])), rel=0.05, abs=2
            )
            assert firms == pytest.approx(
                len({siret[:9] for siret in sirets_by_span[span]}), rel=0.05, abs=2
            )

    def test_percentile_rank_error_is_within_one_percent(self, spark, folder):
        durations = defaultdict(list)
        for activity, start, end in collect_sorted_rows(
            folder.history().select(ACTIVITY, START, END).dropna(subset=[START, END])
        ):
            if day("1900-01-01") <= start <= end <= RUN_DATE:
                durations["00" if activity is None else activity[:2]].append(
                    (end - start).days + 1
                )
        estimates = collect_sorted_rows(
            profiling.approx_period_durations(spark, folder.path)
        )
        assert [row[:2] for row in estimates] == sorted(
            (division, len(days)) for division, days in durations.items()
        )
        for division, row_count, *percentiles in estimates:
            days = sorted(durations[division])
            for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
                assert value in days
                assert (
                    bisect_left(days, value) / row_count - 0.01
                    <= quantile
                    <= bisect_right(days, value) / row_count + 0.01
                )

    def test_all_frequent_values_are_found_with_counts_within_tolerance(
        self, spark, folder
    ):
        history = (
            folder.history()
            .select("siret", USUAL_NAME, ACTIVITY, START)
            .toArrow()
            .to_pydict()
        )
        row_count = len(history["siret"])
        exact_counts = Counter(
            (name, str(value))
            for name, values in history.items()
            for value in values
            if value is not None
        )
        approx_counts = {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                profiling.approx_frequent_values(spark, folder.path)
            )
        }
        assert {
            item for item, count in exact_counts.items() if count >= 0.01 * row_count
        } <= set(approx_counts)
        for item, estimate in approx_counts.items():
            assert (
                exact_counts[item] >= 0.005 * row_count
                and abs(estimate - exact_counts[item]) <= 0.001 * row_count
            )


def test_delays_are_counted_once_per_update_and_may_be_negative(register):
    # The updates are declared on 1 March, giving delays of 28, 10, 1, 0 and -4 days for the valid start dates.
    start_dates = [
        "2026-02-01",
        "2026-02-19",
        "2026-02-28",
        "2026-03-01",
        "2026-03-05",
        None,
        "1899-01-01",
    ]
    updates = [
        update(update_id, "1", start) for update_id, start in enumerate(start_dates)
    ]
    updates_df = register(
        updates=[
            *updates,
            *updates[:1] * 9,
            update(9, "1", "2026-02-22", delivery="2026-05-01"),
        ]
    ).updates()
    assert collect_sorted_rows(
        source_checks.compute_declaration_delays(updates_df, RUN_DATE)
    ) == [
        (day("2026-04-01"), 5, 1, 28, 28),
        (day("2026-05-01"), 1, 7, 7, 7),
    ]


def test_column_variability_treats_null_as_distinct_value(spark):
    rows = [
        ("1", "a", 1),
        ("1", "a", None),
        ("2", "", 0),
        ("2", None, 2),
        ("3", "b", 3),
        (None, "c", 4),
    ]
    df = spark.createDataFrame(rows, "siret string, name string, size int")
    assert collect_sorted_rows(profile.profile_column_variability({"t": df})) == [
        ("t", "name", 3, 1),
        ("t", "size", 3, 2),
    ]


def test_refresh_replaces_loadable_establishments_regardless_of_previous_department(
    register,
):
    stock = [
        make_establishment("moved in"),
        make_establishment("moved out", "01001"),
        make_establishment("restricted", diffusion="P"),
        make_establishment("future"),
    ]
    history = [
        make_period(
            row["siret"], "2030-01-01" if row["siret"] == "future" else "2020-01-01"
        )
        for row in stock
    ]
    fact = [
        version(
            row["siret"],
            "2010-01-01",
            code_commune="01001" if row is stock[0] else "69001",
        )
        for row in stock
    ]
    folder = register(stock=stock, history=history, fact=fact * 2)
    to_replace_df = reconciliation.find_versions_to_replace(
        folder.stock(), folder.history(), folder.fact(), RUN_DATE, Scope.of("69")
    )
    assert (
        collect_sorted_rows(to_replace_df.select("siret", "code_commune"))
        == [("moved in", "01001")] * 2
    )


def test_control_totals_report_change_relative_to_previous_value(register):
    before_df = register(fact=[version(siret, "2010-01-01") for siret in "1234"]).fact()
    after_df = register(
        fact=[
            *VALID_VERSIONS,
            version("1", "2010-01-01"),
            version("5", "2010-01-01", code_commune="01001"),
        ]
    ).fact()
    changes = collect_sorted_rows(
        key_figures.compare_control_totals(before_df, after_df)
    )
    assert {row[2:] for row in changes if row[0] == "01"} == {(0, 1, None)}
    assert [row[1:] for row in changes if row[0] == "69"] == [
        ("nb_active", 4, 1, -0.75),
        ("nb_current", 4, 2, -0.5),
        ("nb_sirets", 4, 2, -0.5),
        ("nb_versions", 4, 3, -0.25),
    ]
