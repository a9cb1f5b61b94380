"""Test the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter
from pathlib import Path

import pytest

from firmline.analytics import current, past
from firmline.functions.scope import Scope
from firmline.model.star import DIM_ACTIVITY, FACT
from firmline.operators.skew import HOT_KEY_SETTING
from firmline.plans import dimensions, load, periods
from firmline.quality import fact_checks, reconciliation
from firmline.queries.settings import RUN_DATE
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.registers import version


@pytest.fixture(autouse=True)
def unabridged(configured):
    with configured({"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_shuffle_keys(df):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*?)\)", get_physical_plan(df)
        )
    ]


def get_scan_details(df, field):
    return re.findall(rf"{field}: (.*)", get_physical_plan(df, "formatted"))


def test_staging_pushes_down_scope_and_privacy_filters_and_prunes_name_columns(typical):
    staged_df = periods.stage_periods(
        typical.stock(), typical.history(), Scope.of("69", "01")
    )
    pushed_filters = " ".join(get_scan_details(staged_df, "PushedFilters"))
    assert (
        "StringStartsWith(codeCommuneEtablissement,69)" in pushed_filters
        and "statutDiffusionEtablissement,O" in pushed_filters
    )
    assert sorted(
        schema.count(":") for schema in get_scan_details(staged_df, "ReadSchema")
    ) == [5, 14]


def test_versions_are_deduplicated_per_day_before_shared_join_and_window_shuffle(
    typical, as_if_large
):
    versions_df = periods.build_versions_from_sources(
        typical.stock(), typical.history(), RUN_DATE
    )
    assert get_shuffle_keys(versions_df) == [
        ["siret"],
        ["siret", "date_debut"],
        ["siret"],
    ]
    pre_shuffle_plan = re.split(
        r"hashpartitioning\(siret#\d+, date_debut", get_physical_plan(versions_df)
    )[1]
    assert re.match(r".*\n.*WindowGroupLimit .*, 1, Partial", pre_shuffle_plan)
    assert "GreaterThanOrEqual(dateDebut,1900-01-01)" in " ".join(
        get_scan_details(versions_df, "PushedFilters")
    )


def test_dimensions_deduplicate_before_comparing_labels(typical):
    versions_df = typical.history().select(
        *periods.attribute_columns("code_ape", "edition")
    )
    assert len(get_shuffle_keys(dimensions.dim_commune(typical.stock()))[-1]) == 2
    assert get_shuffle_keys(dimensions.build_dim_activity(versions_df))[-1] == [
        "code_ape",
        "edition",
    ]


@pytest.mark.parametrize(
    "analysis", [past.activity_change_timelines, fact_checks.breaks_in_continuity]
)
def test_timelines_without_hot_keys_use_one_shuffle(
    typical, configured, large_scale, analysis
):
    with configured(large_scale | {HOT_KEY_SETTING: "1000000"}):
        assert get_shuffle_keys(analysis(typical.fact())) == [["siret"]]


def test_staging_salts_skewed_join_key(typical, as_if_large):
    assert (
        get_shuffle_keys(periods.stage_periods(typical.stock(), typical.history()))
        == [["siret", "_salt"]] * 2
    )


def test_top_sectors_prunes_columns_and_avoids_global_sort(typical):
    top_sectors_df = current.top_sectors(typical.fact(), typical.stored(DIM_ACTIVITY))
    assert "TakeOrderedAndProject" in get_physical_plan(top_sectors_df)
    assert "struct<is_current:boolean,code_ape:string,etat:string>" in get_scan_details(
        top_sectors_df, "ReadSchema"
    )


def test_scoped_staging_read_prunes_partitions(hostile, warehouse):
    load.acquire(warehouse, hostile.sources())
    assert (
        "= 69"
        in get_scan_details(warehouse.read_staging(Scope.of("69")), "PartitionFilters")[
            0
        ]
    )


def test_staging_splits_large_partitions_and_writes_one_file_for_small_ones(
    typical, warehouse, configured
):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "200",
    }
    with configured(small_partition_conf):
        warehouse.write_staging(
            periods.stage_periods(typical.stock(), typical.history().repartition(8))
        )
    file_counts = Counter(
        path.parent.name for path in Path(warehouse.staging.path).rglob("*.parquet")
    )
    assert file_counts["dept=69"] > 2 and file_counts["dept=2A"] == 1


def test_refreshed_fact_is_read_in_one_scan_with_predicate_pushdown(
    hostile, warehouse, as_if_large
):
    warehouse.restore({FACT: hostile.fact()})
    warehouse.refresh_fact(hostile.fact().filter("siret = '12'"))
    refreshed_df = warehouse.fact.read()
    assert not re.search("Join|Exchange", get_physical_plan(refreshed_df))
    assert (
        "EqualTo(is_current,true)"
        in get_scan_details(
            current.get_current_versions(refreshed_df), "PushedFilters"
        )[0]
    )
    assert (
        "EqualTo(siret,12)"
        in get_scan_details(past.timeline(refreshed_df, "12"), "PushedFilters")[0]
    )


STOCK_JOINS = [
    "relocation_chains",
    "harmonised_sector_series",
    "merge_dim_activite",
    "versions_tracking_employer",
    "territory_profile",
    "leading_sectors_from_sources",
    "warehouse_drift",
    "purge_restricted",
    "account_for_periods",
]


def test_drift_compares_individual_versions_only_for_hot_keys(register, as_if_large):
    single_versions = [
        version("1", "2010-01-01"),
        version("2", "2010-01-01", activity=None),
    ]
    yearly_versions = [version("3", f"{year}-01-01") for year in range(1900, 2000)]
    rebuilt_df = register(fact=single_versions + yearly_versions[1:]).fact()
    stored_df = register(
        fact=single_versions + single_versions[:1] * 99 + yearly_versions
    ).fact()
    drift_df = reconciliation.drift(rebuilt_df, stored_df)
    assert get_shuffle_keys(drift_df) == [
        ["siret"],
        ["siret"],
        ["siret", "valid_from", "valid_to", "code_ape", "etat"],
    ]
    assert collect_sorted_rows(drift_df) == [
        ("1", "same", 1, 100),
        ("2", "same", 1, 1),
        ("3", "different", 99, 100),
    ]
