from datetime import date, timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmline.model.register import USUAL_NAME
from firmline.operators.versioning import CloseOn, build_versions
from firmline.plans import periods
from firmline.queries.settings import RUN_DATE
from tests.compare import sort_rows, collect_sorted_rows
from tests.registers import day, make_period, make_establishment

RENAMED_THEN_CLOSED = [
    make_period("1", "2017-01-20", "70.22Z", end="2017-04-23"),
    make_period("1", "2017-04-24", "70.22Z", end="2017-06-05", **{USUAL_NAME: "SHOP"}),
    make_period("1", "2017-06-06", "68.31Z", end="2024-03-04", **{USUAL_NAME: "SHOP"}),
    make_period("1", "2024-03-05", "68.31Z", "F", **{USUAL_NAME: "SHOP"}),
]


@pytest.fixture
def versions_of(register):
    def collect_versions(history, **options):
        folder = register(stock=[make_establishment("1")], history=history)
        versions_df = periods.build_versions_from_sources(
            folder.stock(), folder.history(), RUN_DATE, **options
        )
        return collect_sorted_rows(
            versions_df.selectExpr(
                "string(valid_from)",
                "string(valid_to)",
                "is_current",
                "code_ape",
                "etat",
            )
        )

    return collect_versions


def test_name_change_does_not_create_version(versions_of):
    assert versions_of(RENAMED_THEN_CLOSED) == [
        ("2017-01-20", "2017-06-06", False, "70.22Z", "A"),
        ("2017-06-06", "2024-03-05", False, "68.31Z", "A"),
        ("2024-03-05", None, True, "68.31Z", "F"),
    ]


def test_close_on_next_period_leaves_gap(versions_of):
    assert versions_of(RENAMED_THEN_CLOSED, close_on=CloseOn.NEXT_PERIOD) == [
        ("2017-01-20", "2017-04-24", False, "70.22Z", "A"),
        ("2017-06-06", "2024-03-05", False, "68.31Z", "A"),
        ("2024-03-05", None, True, "68.31Z", "F"),
    ]


def test_close_on_next_period_can_leave_no_current_version(versions_of):
    unchanged_history = [make_period("1", "2020-01-01"), make_period("1", "2021-01-01")]
    assert versions_of(unchanged_history) == [("2020-01-01", None, True, "X", "A")]
    assert versions_of(unchanged_history, close_on=CloseOn.NEXT_PERIOD) == [
        ("2020-01-01", "2021-01-01", False, "X", "A")
    ]


def test_reverting_to_previous_value_creates_new_version(versions_of):
    history = [
        make_period("1", f"202{year}-01-01", activity)
        for year, activity in enumerate("XYX")
    ]
    assert [version[3] for version in versions_of(history)] == list("XYX")


def test_duplicate_start_dates_keep_period_with_latest_end(versions_of):
    history = [
        make_period("1", "2020-01-01", "Z", end="9999-12-31"),
        *(make_period("1", "2020-01-01", code) for code in "AB"),
    ]
    assert versions_of(history) == [("2020-01-01", None, True, "B", "A")]


def test_excludes_start_dates_outside_calendar_range(versions_of):
    start_dates = [
        None,
        "0001-01-01",
        "1899-12-31",
        "1900-01-01",
        "2026-07-01",
        "2026-07-02",
        "7490-01-01",
    ]
    history = [make_period("1", start, str(start)) for start in start_dates]
    assert [version[:2] for version in versions_of(history)] == [
        ("1900-01-01", "2026-07-01"),
        ("2026-07-01", None),
    ]


def test_rejects_unknown_tracked_attribute(versions_of):
    with pytest.raises(ValueError, match="colour"):
        versions_of([], tracked=["colour"])


def test_nulls_are_replaced_with_defaults(register):
    period_with_nulls = make_period("1", "2020-01-01", None, None, edition=None)
    folder = register(
        stock=[make_establishment("1", commune=None, band=None, label=None)],
        history=[period_with_nulls],
    )
    unknown_label = "Inconnu / Non renseigné"
    assert collect_sorted_rows(
        periods.conform_periods(
            periods.stage_periods(folder.stock(), folder.history()), RUN_DATE
        )
    ) == [
        (
            "1",
            day("2020-01-01"),
            "A",
            "00000",
            "Inconnu",
            "99999",
            unknown_label,
            "99",
            "99",
            unknown_label,
        )
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abc"), st.integers(0, 30)),
        st.sampled_from(["X", "Y", None]),
    )
)
def test_consecutive_equal_values_collapse_into_one_version(spark, values):
    rows = [
        (key, date(2020, 1, 1) + timedelta(offset), value)
        for (key, offset), value in values.items()
    ]
    expected = []
    for key, timeline in groupby(sort_rows(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(timeline, key=lambda row: row[2])]
        end_dates = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], end, end is None, len(run)) for run, end in zip(runs, end_dates)
        ]
    df = spark.createDataFrame(rows, "key string, start date, value string")
    assert collect_sorted_rows(
        build_versions(df, "key", "start", ["value"])
    ) == sort_rows(expected)
