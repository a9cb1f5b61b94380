"""Tests for the analytics business rules, using datasets small enough to verify by hand."""

from firmline.analytics import current, demography, firms, past, releases
from firmline.model.register import CREATED, HEAD_OFFICE, START, STATE
from firmline.model.star import DIM_COMMUNE
from firmline.queries.settings import AS_OF_DATE, RUN_DATE
from tests.compare import collect_sorted_rows
from tests.registers import day, make_period, make_establishment, version

ACTIVITY_CHANGED_IN_2020 = [
    version("1", "2020-01-01", activity="Y"),
    version("1", "2010-01-01", "2020-01-01"),
]


def test_as_of_boundary_date_returns_only_later_version(register):
    fact_df = register(fact=ACTIVITY_CHANGED_IN_2020).fact()
    assert collect_sorted_rows(
        past.versions_as_of(fact_df, AS_OF_DATE).select("code_ape")
    ) == [("Y",)]
    assert collect_sorted_rows(
        current.count_active(fact_df, "code_ape", day=day("2019-12-31"))
    ) == [("X", 1)]


def test_timeline_is_sorted_oldest_first(register):
    fact_df = register(
        fact=[*ACTIVITY_CHANGED_IN_2020, version("2", "2000-01-01")]
    ).fact()
    assert [row.code_ape for row in past.timeline(fact_df, "1").collect()] == ["X", "Y"]


def test_sector_evolution_includes_vanished_sectors_only_when_requested(register):
    fact_df = register(fact=ACTIVITY_CHANGED_IN_2020).fact()
    baseline_date = day("2015-01-01")
    assert collect_sorted_rows(past.sector_evolution(fact_df, baseline_date)) == [
        ("Y", 0, 1, 1)
    ]
    assert collect_sorted_rows(
        past.sector_evolution(fact_df, baseline_date, include_vanished=True)
    ) == [("X", 1, 0, -1), ("Y", 0, 1, 1)]


def test_top_communes_groups_by_name_unless_by_code_is_set(register):
    codes = ("01001", "69001")
    dataset = register(
        fact=[version(code, "2020-01-01", code_commune=code) for code in codes],
        communes=[
            dict(zip(DIM_COMMUNE.columns, (code, "SAINT-MARTIN", code[:2])))
            for code in codes
        ],
    )
    fact_df = dataset.fact()
    communes_df = dataset.stored(DIM_COMMUNE)
    assert collect_sorted_rows(current.top_communes(fact_df, communes_df)) == [
        (1, "SAINT-MARTIN", 2, 2)
    ]
    assert [
        row[2]
        for row in collect_sorted_rows(
            current.top_communes(fact_df, communes_df, by_code=True)
        )
    ] == list(codes)


def test_establishment_is_created_once_and_can_close_twice(register):
    fact_df = register(
        fact=[
            *(
                version("twice", f"{2016 + age}-01-01", state=state)
                for age, state in enumerate("AFAF")
            ),
            version("born closed", "2016-01-01", state="F"),
            version("old", "1990-01-01"),
            version("old", "2017-01-01", state="F"),
        ]
    ).fact()
    years = range(2016, 2020)
    assert collect_sorted_rows(demography.creations_per_year(fact_df, years)) == [
        (2016, 2),
        (2017, 0),
        (2018, 0),
        (2019, 0),
    ]
    closures_df = demography.closures_per_year(fact_df, years)
    assert collect_sorted_rows(closures_df) == [
        (2016, 0, 0),
        (2017, 2, 0),
        (2018, 0, 1),
        (2019, 1, 0),
    ]


def test_firm_is_active_while_any_establishment_is_active(register):
    timelines = {
        "1": {2015: "A", 2016: "F"},
        "2": {2016: "A", 2019: "F"},
        "3": {2017: "A", 2018: "F", 2020: "A"},
    }
    rows = [
        version(f"123456789{suffix}", f"{year}-01-01", state=state)
        for suffix, states in timelines.items()
        for year, state in states.items()
    ]
    events_df = demography.compute_firm_demography(register(fact=rows).fact()).unpivot(
        "annee", None, "event", "count"
    )
    assert collect_sorted_rows(events_df.filter("count > 0")) == [
        (2015, "nb_births", 1),
        (2017, "nb_expansions", 1),
        (2018, "nb_contractions", 1),
        (2019, "nb_deaths", 1),
        (2020, "nb_revivals", 1),
    ]


def test_relocation_requires_successor_within_thirty_days(register):
    def make_site(siret, created, closed=None):
        return make_establishment(
            siret,
            siren="firm",
            **{
                CREATED: day(created),
                START: day(closed),
                STATE: "F" if closed else "A",
            },
        )

    stock_df = register(
        stock=[
            make_site("1", "2000-01-01", "2010-01-01"),
            make_site("2", "2010-01-31", "2015-01-01"),
            make_site("3", "2015-01-01", "2020-01-01"),
            make_site("4", "2015-01-01"),
            make_site("5", "2020-02-01"),
        ]
    ).stock()
    relocations_df = firms.find_relocations(stock_df, RUN_DATE).select(
        "siret", "successor_siret", "gap_days"
    )
    assert collect_sorted_rows(relocations_df) == [("1", "2", 30), ("2", "3", 0)]
    assert collect_sorted_rows(firms.relocation_chains(stock_df, RUN_DATE)) == [
        ("1", "3", 2, False),
        ("2", "3", 1, False),
    ]


def test_commune_change_starts_new_version_on_release_date(register):
    def make_archive_row(siret, release_date, commune, **kwargs):
        return make_establishment(siret, commune, **kwargs) | {
            "release_date": day(release_date)
        }

    dataset = register(
        stock=[
            make_establishment("1", "69003"),
            make_establishment("2", diffusion="P"),
        ],
        history=[
            make_period("1", "2010-01-01"),
            make_period("1", "2026-03-01", "Y"),
            make_period("2", "2010-01-01"),
        ],
        archive=[
            make_archive_row("1", "2026-01-01", "69001"),
            make_archive_row("1", "2026-02-01", "75001", diffusion="P"),
            make_archive_row("1", "2026-03-01", "69002"),
            make_archive_row("2", "2026-01-01", "69001"),
        ],
    )
    versions_df = releases.build_full_history_fact(
        dataset.stock(), dataset.history(), dataset.archive(), RUN_DATE
    )
    assert collect_sorted_rows(
        versions_df.select(
            "siret", "valid_from", "valid_to", "code_commune", "code_ape"
        )
    ) == [
        ("1", day("2010-01-01"), day("2026-03-01"), "69001", "X"),
        ("1", day("2026-03-01"), RUN_DATE, "69002", "Y"),
        ("1", RUN_DATE, None, "69003", "Y"),
    ]


def test_changed_activity_counts_distinct_non_null_codes(register):
    timelines = {
        "1": ["X", "Y", "X"],
        "2": ["X", "X"],
        "3": ["X", None],
        "4": ["X", "Y", "Z"],
    }
    periods = [
        (siret, *period)
        for siret, codes in timelines.items()
        for period in enumerate(codes, 2010)
    ]
    fact_rows = [
        version(siret, f"{year}-01-01", None, code) for siret, year, code in periods
    ]
    assert collect_sorted_rows(
        past.find_changed_activity(register(fact=fact_rows).fact())
    ) == [("1", 2), ("4", 3)]


def test_shift_share_compares_department_growth_with_national_and_sector_growth(
    register,
):
    # Division 10 grows from 2 to 6, with all growth in department 01. Division 20 stays at 2. The national total doubles.
    baseline_rows = [
        ("01001", "10.1A"),
        ("69001", "10.2B"),
        ("69001", "20.1A"),
        ("69001", "20.1A"),
    ]
    creations = [("2010-01-01", *row) for row in baseline_rows] + [
        ("2022-01-01", "01001", "10.1A")
    ] * 4
    fact_rows = [
        version(str(i), start, None, code, code_commune=commune)
        for i, (start, commune, code) in enumerate(creations)
    ]
    assert collect_sorted_rows(
        past.compute_shift_share(register(fact=fact_rows).fact(), AS_OF_DATE)
    ) == [
        ("01", 1, 5, 2.0, 3.0, 5 / 3),
        ("69", 3, 3, 6.0, 5.0, 0.6),
    ]


def test_head_office_dependence_uses_first_publishable_head_office_even_if_closed(
    register,
):
    def make_office(
        siret, commune, is_head_office, state="A", siren="firm", diffusion="O"
    ):
        return make_establishment(
            siret,
            commune,
            diffusion=diffusion,
            siren=siren,
            **{HEAD_OFFICE: is_head_office, STATE: state},
        )

    head_offices = [
        make_office("0", "13001", True, diffusion="P"),
        make_office("1", "75001", True, "F"),
        make_office("2", "69001", True),
    ]
    other_offices = [
        make_office("3", "69001", None),
        make_office("4", "69001", True, siren=None),
        make_office("5", "69001", None, siren="b"),
    ]
    assert collect_sorted_rows(
        firms.compute_head_office_dependence(
            register(stock=head_offices + other_offices).stock()
        )
    ) == [
        ("69", "75", 2, 1, 0.5),
        ("69", "none", 2, 1, 0.5),
    ]
