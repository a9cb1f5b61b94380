import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from firmline.functions.scope import Scope
from firmline.model.register import START
from firmline.model.star import DIM_ACTIVITY, FACT, STAR
from firmline.plans import load, maintenance, text_extract
from firmline.plans.deliveries import VersionKeeper, apply_deliveries
from firmline.plans.revisions import RevisionLog, record_delivery_loads
from firmline.quality.audit import audit_star, audit_timelines, report_violations
from firmline.queries.loading_sql import FACT_REVISION_LOG
from firmline.queries.settings import RUN_DATE
from firmline.queries.streams_sql import STREAM_VERSION_REFRESH
from firmline.sources import table as tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.registers import day, make_period, make_establishment, update, version


def test_late_arriving_period_splits_version_and_correction_merges_it_back(
    register, warehouse
):
    dataset = register(
        stock=[make_establishment("1")],
        history=[make_period("1", "2010-01-01"), make_period("1", "2020-01-01")],
    )
    updater = VersionKeeper(warehouse, dataset.stock(), RUN_DATE)
    updater.start_from(dataset.history())

    def apply_and_get_activities(update_row):
        updater.apply(register(updates=[update_row]).updates())
        assert report_violations(audit_timelines(warehouse.fact.read())) == {}
        return "".join(
            code
            for _, code in collect_sorted_rows(
                warehouse.fact.read().select("valid_from", "code_ape")
            )
        )

    assert (
        apply_and_get_activities(
            update(1, "1", "2015-01-01", "Y", at="2026-03-01T12:00")
        )
        == "XYX"
    )
    assert (
        apply_and_get_activities(
            update(2, "1", "2015-01-01", "X", at="2026-03-02T12:00")
        )
        == "X"
    )
    assert (
        apply_and_get_activities(
            update(3, "1", "2015-01-01", "Z", at="2026-02-01T12:00")
        )
        == "X"
    )


def test_incremental_deliveries_match_full_rebuild_and_are_idempotent(
    hostile, warehouse
):
    updater = VersionKeeper(warehouse, hostile.stock(), RUN_DATE)
    updates_df = hostile.updates()
    updater.start_from(hostile.history())
    apply_deliveries(updater, updates_df)
    final_df = warehouse.fact.read()
    assert_matches_sql(
        final_df.drop("code_commune", "code_tranche"),
        STREAM_VERSION_REFRESH,
        hostile.path,
    )
    updater.start_from(hostile.history())
    updater.apply(updates_df.filter("delivery_date = '2026-05-01'"))
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(final_df)


def test_updates_after_rebuild_apply_to_new_release(register, warehouse):
    old_release, new_release = (
        register(
            stock=[make_establishment("1")],
            history=[make_period("1", "2010-01-01", code)],
        )
        for code in "XY"
    )
    updates_df = register(updates=[update(1, "1", "2020-01-01", "Z")]).updates()
    updater = VersionKeeper(warehouse, new_release.stock(), RUN_DATE)
    updater.start_from(old_release.history())
    load.rebuild(warehouse, new_release.sources(), RUN_DATE)
    with pytest.raises(FileNotFoundError, match="start from"):
        updater.apply(updates_df)
    updater.start_from(new_release.history())
    updater.apply(updates_df)
    for spec in (FACT, DIM_ACTIVITY):
        assert collect_sorted_rows(warehouse.table(spec).read().select("code_ape")) == [
            ("Y",),
            ("Z",),
        ]


def test_updater_reinitializes_from_history_after_reset(register, warehouse):
    history = [make_period(siret, "2010-01-01") for siret in "12"]
    dataset = register(
        stock=[make_establishment("1"), make_establishment("2")],
        history=history,
        updates=[update(1, "1", "2020-01-01", "Y")],
    )
    updater = VersionKeeper(warehouse, dataset.stock(), RUN_DATE)
    updater.start_from(dataset.history())
    warehouse.reset(RUN_DATE)
    updater.start_from(dataset.history())
    updater.apply(dataset.updates())
    assert collect_sorted_rows(warehouse.fact.read().select("siret", "code_ape")) == [
        ("1", "X"),
        ("1", "Y"),
        ("2", "X"),
    ]


def test_refresh_and_small_batch_rewrite_only_affected_partitions(
    spark, register, warehouse
):
    def get_rewritten_departments(action):
        folders_before = set(warehouse.fact.folders())
        action()
        return sorted(
            folder[-2:] for folder in folders_before - set(warehouse.fact.folders())
        )

    communes = {"1": "01001", "2": "38001", "3": "69001", "4": "75001"}
    stored_versions = [
        version(siret, "2000-01-01", code_commune=commune)
        for siret, commune in communes.items()
    ]
    history = [make_period(siret, "2010-01-01") for siret in communes]
    stock = [
        make_establishment(siret, commune)
        for siret, commune in (communes | {"2": "69002"}).items()
    ]
    dataset = register(
        stock=stock,
        history=history,
        fact=stored_versions,
        updates=[update(1, "4", "2020-01-01", "Y")],
    )
    warehouse.restore({FACT: dataset.fact()})
    load.acquire(warehouse, dataset.sources(), Scope.of("69"))
    assert get_rewritten_departments(
        lambda: load.historise(warehouse, RUN_DATE, Scope.of("69"))
    ) == ["38", "69"]
    on_disk_df = spark.read.parquet(*warehouse.fact.folders()).select(
        "siret", "code_commune"
    )
    assert collect_sorted_rows(on_disk_df) == [
        ("1", "01001"),
        ("2", "69002"),
        ("3", "69001"),
        ("4", "75001"),
    ]
    updater = VersionKeeper(warehouse, dataset.stock(), RUN_DATE)
    updater.start_from(dataset.history())
    buckets = set(warehouse.periods.folders())
    assert get_rewritten_departments(lambda: updater.apply(dataset.updates())) == ["75"]
    assert len(buckets - set(warehouse.periods.folders())) == 1 < len(buckets)


def test_future_dated_period_takes_effect_on_start_date_even_after_refresh(
    register, warehouse
):
    def run_and_get_activities(run_date):
        VersionKeeper(warehouse, dataset.stock(), day(run_date)).start_from(
            dataset.history()
        )
        return "".join(
            code
            for _, code in collect_sorted_rows(
                warehouse.fact.read().select("valid_from", "code_ape")
            )
        )

    history = [make_period("1", "2010-01-01"), make_period("1", "2026-08-01", "Z")]
    dataset = register(
        stock=[make_establishment("1")],
        history=history,
        updates=[update(1, "1", "2026-07-02", "Y")],
    )
    assert run_and_get_activities("2026-07-01") == "X"
    VersionKeeper(warehouse, dataset.stock(), RUN_DATE).apply(dataset.updates())
    load.acquire(warehouse, dataset.sources())
    load.historise(warehouse, RUN_DATE)
    assert list(
        map(run_and_get_activities, ["2026-07-01", "2026-07-02", "2026-09-09"])
    ) == ["X", "XY", "XYZ"]
    star = warehouse.read(STAR)
    assert report_violations(audit_star(star[FACT], star, day("2026-09-09"))) == {}


def test_revision_log_records_versions_known_at_each_load(spark, register, tmp_path):
    updates = [
        update(1, "1", "2015-01-01", "Y", delivery="2026-02-01"),
        update(2, "2", "2026-02-15", delivery="2026-02-01"),
        update(3, "1", "2015-01-01", "X", at="2026-03-02T00:00", delivery="2026-03-01"),
        update(4, "1", "2015-01-01", "Y", at="2026-03-03T00:00", delivery="2026-04-01"),
    ]
    dataset = register(
        stock=[make_establishment("1"), make_establishment("2")],
        history=[make_period("1", "2010-01-01")],
        updates=updates,
    )
    log = RevisionLog(spark, str(tmp_path))
    record_delivery_loads(
        log,
        dataset.stock(),
        dataset.history(),
        dataset.updates().filter("update_id < 4"),
    )
    closed_partitions = [
        path for path in log.table.folders() if path.endswith("2026-03-01")
    ]
    record_delivery_loads(log, dataset.stock(), dataset.history(), dataset.updates())
    log.record(log.as_known_on(day("2026-04-01")), day("2026-04-01"))
    revisions_df = log.table.read().select(
        "siret",
        "code_ape",
        F.year("valid_to"),
        F.month("known_from"),
        F.month("known_to"),
    )
    assert collect_sorted_rows(revisions_df) == [
        ("1", "X", None, 3, 4),
        ("1", "X", 2015, 2, 3),
        ("1", "X", 2015, 4, None),
        ("1", "Y", None, 2, 3),
        ("1", "Y", None, 4, None),
        ("2", "X", None, 3, None),
    ]
    assert closed_partitions and set(closed_partitions) <= set(log.table.folders())
    assert collect_sorted_rows(
        log.as_known_on(day("2026-03-31")).select("siret", "code_ape")
    ) == [("1", "X"), ("2", "X")]
    with pytest.raises(ValueError, match="too late"):
        log.record(log.as_known_on(day("2026-02-01")), day("2026-02-01"))


@pytest.mark.parametrize("most_sorted", [0, 2**20])
def test_additional_loads_do_not_rescan_periods(
    spark, register, tmp_path, as_if_large, monkeypatch, most_sorted
):
    input_files = []
    original_write = DataFrameWriter.parquet

    def write_and_record_inputs(writer, *args, **options):
        input_files.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **options)

    updates = [
        update(1, "2", "2026-04-15", "Z", delivery="2026-02-01"),
        *[update(2, "1", "2015-01-01", None, None, delivery="2026-03-01")] * 2,
        update(3, None, "2015-01-01", delivery="2026-04-01"),
        update(4, "1", "2015-01-01", "Y", at="2026-01-01T00:00", delivery="2026-05-01"),
        update(5, "3", "2027-01-01", "Y", delivery="2026-05-01"),
    ]
    history = [
        *(make_period(siret, "2010-01-01") for siret in ("1", "1", "2", "3", "", None)),
        make_period("3", None),
    ]
    dataset = register(
        stock=[make_establishment(siret) for siret in ("1", "2", "3", "")],
        history=history,
        updates=updates,
    )
    monkeypatch.setattr(tables, "_MAX_SORTED_BYTES", most_sorted, raising=False)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_inputs)
    log = RevisionLog(spark, str(tmp_path))
    record_delivery_loads(log, dataset.stock(), dataset.history(), dataset.updates())
    assert_matches_sql(log.table.read(), FACT_REVISION_LOG, dataset.path)
    assert sum("/periods-" in files for files in input_files) == 3


def test_repair_fact_is_idempotent(hostile, warehouse):
    maintenance.repair_fact(warehouse, hostile.fact(), RUN_DATE)
    repaired_df = warehouse.fact.read()
    maintenance.repair_fact(warehouse, repaired_df, RUN_DATE)
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(
        repaired_df
    )
    out_of_range = [
        row
        for row in collect_sorted_rows(hostile.fact())
        if not day("1900-01-01") <= row[1] <= RUN_DATE
    ]
    assert (
        collect_sorted_rows(warehouse.side_table("quarantined_versions").read())
        == out_of_range
    )


def test_purge_deletes_restricted_and_missing_establishments_and_is_idempotent(
    register, warehouse
):
    stock = [
        make_establishment("1"),
        make_establishment("2", diffusion="P"),
        make_establishment("3", diffusion=None),
    ]
    dataset = register(
        stock=stock, fact=[version(siret, "2020-01-01") for siret in "112234"]
    )
    warehouse.restore({FACT: dataset.fact()})
    assert collect_sorted_rows(
        maintenance.purge_restricted(warehouse, dataset.stock())
    ) == [("69", 2, 3, 1, 3)]
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(
        dataset.fact().filter("siret = '1'")
    )
    assert collect_sorted_rows(
        maintenance.purge_restricted(warehouse, dataset.stock())
    ) == [("69", 2, 0, 0, 0)]
    restored_folder, _ = warehouse.fact.superseded_folders()
    assert maintenance.find_folders_to_purge(warehouse, dataset.stock()) == [
        restored_folder
    ]


def test_purge_cascades_to_staging_periods_and_quarantine(register, warehouse):
    dataset = register(
        stock=[make_establishment("1"), make_establishment("2")],
        history=[make_period(siret, "2020-01-01") for siret in "12"],
    )
    load.acquire(warehouse, dataset.sources())
    VersionKeeper(warehouse, dataset.stock(), RUN_DATE).start_from(dataset.history())
    warehouse.quarantine.overwrite(warehouse.fact.read())
    maintenance.purge_restricted(warehouse, dataset.stock().filter("siret = '1'"))
    for table in (
        warehouse.staging,
        warehouse.periods,
        warehouse.quarantine,
        warehouse.fact,
    ):
        assert collect_sorted_rows(table.read().select("siret")) == [("1",)]


def test_revise_single_periods_keeps_originals_and_skips_duplicates(
    register, warehouse
):
    history_df = register(
        history=[
            make_period("1", "2020-01-01", state="F"),
            *[make_period("2", "2020-01-01")] * 2,
        ]
    ).history()
    periods_table = warehouse.side_table("revised")
    periods_table.overwrite(history_df)
    assert collect_sorted_rows(
        maintenance.revise_single_periods(periods_table, RUN_DATE, F.lit("Y"))
    ) == [
        ("1", day("2020-01-01"), RUN_DATE, False, "X", "F"),
        ("1", RUN_DATE, None, True, "Y", "F"),
    ]
    assert collect_sorted_rows(
        periods_table.read().filter(F.year(START) == 2020)
    ) == collect_sorted_rows(history_df)


@pytest.mark.parametrize("data", ["typical", "hostile"])
def test_every_text_line_is_parsed_or_quarantined_unchanged(request, warehouse, data):
    lines_df = request.getfixturevalue(data).text_extract()
    accepted_table = warehouse.side_table("accepted")
    quarantine_table = warehouse.side_table("quarantine")
    text_extract.validate_lines(lines_df, RUN_DATE, accepted_table, quarantine_table)
    assert dict(accepted_table.read().dtypes)["date_debut"] == "date"
    assert collect_sorted_rows(
        quarantine_table.read().drop("reasons")
    ) == collect_sorted_rows(
        lines_df.join(accepted_table.read(), "line_id", "left_anti")
    )
