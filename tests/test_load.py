from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmline.analytics.current import control_totals
from firmline.functions.scope import Scope
from firmline.model.register import NAME_COLUMNS
from firmline.model.star import (
    DIM_ACTIVITY,
    DIM_BAND,
    DIM_COMMUNE,
    DIM_DATE,
    FACT,
    STAR,
)
from firmline.operators.versioning import CloseOn
from firmline.plans import load
from firmline.plans.warehouse import Warehouse
from firmline.quality.audit import (
    IntegrityError,
    audit_star,
    refuse_breaches,
    report_violations,
)
from firmline.queries.settings import RUN_DATE
from tests.compare import collect_sorted_rows
from tests.registers import day, make_period, make_establishment

SIRETS = [f"{number:014}" for number in range(21)]


def read_warehouse_rows(warehouse):
    return [
        collect_sorted_rows(df)
        for df in (warehouse.read_staging(), *warehouse.read(STAR).values())
    ]


@pytest.fixture
def refresh(register, warehouse):
    """Load 20 single-period establishments and return a function that reloads them with extra periods."""

    def run_load(*extra_periods):
        history = [
            *(make_period(siret, "2020-01-01") for siret in SIRETS[:20]),
            *extra_periods,
        ]
        load.acquire(
            warehouse,
            register(
                stock=[make_establishment(siret) for siret in SIRETS], history=history
            ).sources(),
        )
        assert load.historise(warehouse, RUN_DATE).breaches == {}
        return tuple(control_totals(warehouse.fact.read()).first()[:3])

    assert run_load() == (20, 20, 20)
    return run_load


def test_load_is_idempotent(refresh, warehouse):
    rows_before = read_warehouse_rows(warehouse)
    refresh()
    assert read_warehouse_rows(warehouse) == rows_before


def test_new_establishment_adds_one_current_version(refresh):
    assert refresh(make_period(SIRETS[20], "2021-01-01")) == (21, 21, 21)


@pytest.mark.parametrize("changed_on", ["2020-01-02", "2026-07-01"])
def test_activity_change_closes_current_version_and_opens_new_one(
    refresh, warehouse, changed_on
):
    assert refresh(make_period(SIRETS[0], changed_on, "Y")) == (21, 20, 20)
    changed_df = warehouse.fact.read().filter(F.col("siret") == SIRETS[0])
    assert collect_sorted_rows(
        changed_df.select("valid_from", "valid_to", "is_current", "code_ape")
    ) == [
        (day("2020-01-01"), day(changed_on), False, "X"),
        (day(changed_on), None, True, "Y"),
    ]
    assert collect_sorted_rows(warehouse.table(DIM_ACTIVITY).read()) == [
        ("X", "NAFRev2"),
        ("Y", "NAFRev2"),
    ]


def test_rebuild_passes_audit_and_is_idempotent(typical, warehouse):
    report = load.rebuild(warehouse, typical.sources(), RUN_DATE, Scope.of("ARA"))
    initial_rows = read_warehouse_rows(warehouse)
    assert report.historisation.breaches == {}
    assert (report.acquisition.staging_rows, report.historisation.fact_rows) == (
        len(initial_rows[0]),
        len(initial_rows[-1]),
    )
    assert all(warehouse.table(spec).read().schema == spec.schema for spec in STAR)
    load.rebuild(warehouse, typical.sources(), RUN_DATE, Scope.of("ARA"))
    assert read_warehouse_rows(warehouse) == initial_rows


def test_staging_files_exclude_names_and_restricted_establishments(
    spark, register, warehouse
):
    stock = [
        make_establishment("1"),
        make_establishment("2", diffusion="P"),
        make_establishment("3", diffusion=None),
    ]
    history = [make_period(siret, "2020-01-01") for siret in ("1", "2", "3", "4", None)]
    load.acquire(warehouse, register(stock=stock, history=history).sources())
    on_disk_df = spark.read.parquet(*warehouse.staging.folders())
    assert collect_sorted_rows(on_disk_df.select("siret")) == [("1",)]
    assert not set(on_disk_df.columns) & set(NAME_COLUMNS)


def test_scoped_reload_leaves_other_departments_unchanged(register, warehouse):
    history = [make_period(siret, "2020-01-01") for siret in "12345"]
    stock = [
        make_establishment("1", "01001"),
        make_establishment("2", "38001"),
        make_establishment("3", "69001"),
        make_establishment("4", None),
    ]
    old_release = register(stock=stock, history=history)
    new_release = register(
        stock=[make_establishment("1", "01002"), make_establishment("5", "69002")],
        history=history,
    )
    load.acquire(warehouse, old_release.sources())
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root).rglob("*.parquet")
    }
    for _ in range(2):
        load.acquire(warehouse, new_release.sources(), Scope.of("69", "38"))
        assert collect_sorted_rows(
            warehouse.staging.read().select("siret", "dept")
        ) == [("1", "01"), ("4", None), ("5", "69")]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert warehouse.read_staging(Scope.of("99")).count() == 0


def test_violations_are_reported_and_rows_kept_unless_quality_gate_fails(
    register, warehouse
):
    history = [
        make_period("1", start, "FAR TOO LONG")
        for start in ("2020-01-01", "2021-01-01")
    ]
    sources = register(stock=[make_establishment("1")], history=history).sources()
    rebuild = partial(
        load.rebuild, warehouse, sources, RUN_DATE, close_on=CloseOn.NEXT_PERIOD
    )
    with pytest.raises(IntegrityError, match="too_long"):
        rebuild(gate=refuse_breaches)
    assert not warehouse.fact.exists()
    report = rebuild().historisation
    assert report.breaches == {
        "too_long": 1,
        "dim_activite.too_long": 1,
        "not_one_current": 1,
    }
    assert report.fact_rows == 1


def test_failed_rebuild_resumes_from_staging(spark, hostile, warehouse, tmp_path):
    scope = Scope.of("69")
    expected_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    load.rebuild(expected_warehouse, hostile.sources(), RUN_DATE, scope)
    warehouse.restore({FACT: hostile.fact()})
    with pytest.raises(IntegrityError):
        load.rebuild(
            warehouse, hostile.sources(), RUN_DATE, scope, gate=refuse_breaches
        )
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(
        hostile.fact()
    )
    load.historise(Warehouse(spark, warehouse.root), RUN_DATE, scope, replace=True)
    assert read_warehouse_rows(warehouse) == read_warehouse_rows(expected_warehouse)


def test_rejected_rebuild_preserves_referential_integrity(register, warehouse):
    def rebuild(commune, activity):
        sources = register(
            stock=[make_establishment("1", commune)],
            history=[make_period("1", "2020-01-01", activity)],
        ).sources()
        load.rebuild(warehouse, sources, RUN_DATE, gate=refuse_breaches)

    rebuild("69001", "X")
    with pytest.raises(IntegrityError):
        rebuild("01001", "FAR TOO LONG")
    star = warehouse.read()
    assert not [
        rule
        for rule in report_violations(audit_star(star[FACT], star, RUN_DATE))
        if "unknown" in rule
    ]
    rebuild("38001", "Y")
    assert collect_sorted_rows(
        warehouse.table(DIM_COMMUNE).read().select("code_commune")
    ) == [("38001",)]
    assert collect_sorted_rows(
        warehouse.table(DIM_ACTIVITY).read().select("code_ape")
    ) == [("Y",)]


def test_truncated_source_is_rejected_before_writing_star_tables(register, warehouse):
    def rebuild(num_sirets, scope):
        stock = [
            make_establishment(siret, "69001" if index < 10 else "01001")
            for index, siret in enumerate(SIRETS)
        ]
        sources = register(
            stock=stock,
            history=[make_period(siret, "2020-01-01") for siret in SIRETS[:num_sirets]],
        ).sources()
        return load.rebuild(
            warehouse, sources, RUN_DATE, Scope.of(scope), max_loss=0.1
        ).historisation.fact_rows

    assert rebuild(21, "ARA") == 21
    folders_before = [warehouse.table(spec).folders() for spec in STAR]
    with pytest.raises(IntegrityError, match="nb_sirets from 10 to 8"):
        rebuild(8, "69")
    assert [warehouse.table(spec).folders() for spec in STAR] == folders_before
    assert rebuild(9, "69") == 9


def test_dimension_merge_keeps_existing_labels_and_uses_min_non_null_label_for_new_keys(
    register, warehouse
):
    commune_labels = [
        ("69001", "b"),
        ("69001", "z"),
        ("69001", None),
        ("69002", "a"),
        ("69003", None),
    ]
    dataset = register(
        stock=[
            make_establishment(str(index), commune, label=label)
            for index, (commune, label) in enumerate(commune_labels)
        ],
        history=[make_period(str(index), "2020-01-01") for index in range(5)],
        communes=[
            {
                "code_commune": "69002",
                "libelle_commune": "OLD",
                "code_departement": "69",
            }
        ],
    )
    warehouse.restore(dataset.stored_star())
    load.acquire(warehouse, dataset.sources())
    load.historise(warehouse, RUN_DATE)
    labels = [
        label
        for _, label, _ in collect_sorted_rows(warehouse.table(DIM_COMMUNE).read())
    ]
    assert labels == ["B", "OLD", "Inconnu / Non renseigné"]


def test_dimension_merge_rejects_duplicate_keys_and_out_of_range_months(
    spark, warehouse
):
    with pytest.raises(IntegrityError, match="duplicate_key"):
        warehouse.merge_dimension(
            DIM_BAND,
            spark.createDataFrame([("01", "one"), ("01", "un")], DIM_BAND.schema),
        )
    with pytest.raises(IntegrityError, match="outside_domain"):
        warehouse.merge_dimension(
            DIM_DATE, spark.createDataFrame([(RUN_DATE, 2026, 3, 13)], DIM_DATE.schema)
        )
    assert warehouse.sizes().filter("nb_rows > 0").isEmpty()


def test_extend_calendar_adds_only_missing_dates(warehouse):
    assert (
        warehouse.extend_calendar(day("2026-06-29")).filter("is_new").count() == 46_201
    )
    assert collect_sorted_rows(
        warehouse.extend_calendar(RUN_DATE).filter("is_new").drop("is_new")
    ) == [
        (day("2026-06-30"), 2026, 2, 6),
        (day("2026-07-01"), 2026, 3, 7),
    ]
    assert warehouse.extend_calendar(RUN_DATE).filter("is_new").count() == 0


def test_reset_truncates_only_star_tables(spark, hostile, warehouse):
    staging_count = load.acquire(warehouse, hostile.sources()).staging_rows
    warehouse.restore(hostile.stored_star())
    warehouse.side_table("notes").overwrite(spark.range(3))
    warehouse.reset(RUN_DATE)
    assert dict(collect_sorted_rows(warehouse.sizes())) == {
        spec.name: 0 for spec in STAR
    } | {"dim_date": 46_203}
    assert all(warehouse.table(spec).read().schema == spec.schema for spec in STAR)
    assert (warehouse.staging.count(), warehouse.side_table("notes").count()) == (
        staging_count,
        3,
    )
