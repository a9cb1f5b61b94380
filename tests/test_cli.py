import pytest

from firmline.cli import ANALYTICS_QUERIES, main
from firmline.model.star import FACT
from firmline.sources.folder import HISTORY_FILE, STOCK_FILE
from firmline.sources.table import Table
from tests.registers import make_period, make_establishment, update


@pytest.fixture
def folder(register):
    history = [
        make_period("1", "2010-01-01"),
        make_period("1", "2021-01-01", "Y"),
        make_period("2", "2010-01-01"),
    ]
    return register(
        stock=[make_establishment("1"), make_establishment("2", "75001")],
        history=history,
        updates=[update(1, "1", "2022-01-01", "Z")],
    )


@pytest.fixture
def run(spark, configured, folder, tmp_path, capsys):
    """Yield a function that expands path placeholders in a CLI command, runs it and returns the captured output."""
    placeholders = {
        "stock": f"--stock {folder.location(STOCK_FILE)}",
        "sources": f"--stock {folder.location(STOCK_FILE)} --history {folder.location(HISTORY_FILE)}",
        "updates": f"--updates {folder.location('period_updates')}",
        "warehouse": f"--warehouse {tmp_path}/warehouse",
        "output": f"--output {tmp_path}/output",
        "fact": f"{tmp_path}/warehouse/{FACT.name}",
        "data": folder.path,
    }

    def run_command(command, expected_exit_code=0):
        assert main(command.format(**placeholders).split(" ")) == expected_exit_code
        return "".join(capsys.readouterr())

    with configured({"spark.sql.session.timeZone": "UTC"}):
        yield run_command


def test_pipeline_runs_end_to_end(spark, run, tmp_path):
    assert "staging_rows=2" in run("rebuild ara {sources} {warehouse} --strict")
    assert "no rule is broken" in run("audit {warehouse}")
    assert "|Y " in run("sql TABLE\tv_etablissement_actif {warehouse}")
    assert run("timeline 1 {warehouse}").count("2021-01-01") == 2
    assert "VILLE" in run("report {warehouse} {output}")
    assert "dim_date" in run("publish {warehouse}")
    assert f"served/{FACT.name}/table_load=" in run("serve command_line {warehouse}")
    assert spark.newSession().table("command_line.v_etablissement_actif").count() == 1
    for table in (
        "{fact}",
        f"{FACT.name} --from-database",
        f"{FACT.name} --from-database --split-on valid_from",
    ):
        assert "2 rows" in run(f"export {table} {{output}}-export")
        exported_df = spark.read.parquet(f"{tmp_path}/output-export")
        assert "validFrom" in exported_df.columns and exported_df.count() == 2
    assert "3 rows" in run(
        "export {data}/stock_historique.parquet/0.parquet {output}-export"
    )


def test_star_schema_restored_from_database_supports_all_queries(spark, run, tmp_path):
    run("rebuild {sources} {warehouse} --max-loss 0")
    for command in ("publish {warehouse}", "reset {warehouse}"):
        run(command)
    assert f"|{FACT.name}|3 " in run("restore {warehouse}")
    outputs = {
        query_name: run(f"ask {query_name} {{warehouse}} --run-date 2030-01-01")
        for query_name in ANALYTICS_QUERIES
    }
    assert "|Y " in outputs["top-sectors"] and "|2030 " in outputs["creations"]
    assert outputs["overlaps"].count("\n|") == 1
    run("ask past-register {warehouse} --past-day 2015-01-01 {output}")
    assert [
        row.code_ape for row in Table(spark, f"{tmp_path}/output").read().collect()
    ] == ["X", "X"]


def test_individual_stages_and_warehouse_maintenance_commands(run):
    run("create {warehouse} --run-date 2026-07-01")
    run("acquire 69 {sources} {warehouse}")
    run("acquire 75 {sources} {warehouse}")
    assert "fact_rows=3" in run("historise {warehouse} --run-date 2026-07-01")
    assert "|2026-04-01   |4 " in run(
        "deliver {sources} {updates} {warehouse} --run-date 2026-07-01"
    )
    assert "no rule is broken" in run("audit {warehouse} --run-date 2026-07-01")
    assert f"|{FACT.name}|4 " in run("repair {warehouse}")
    purge_output = run("purge {stock} {warehouse}")
    assert (
        "nb_sirets_erased" in purge_output
        and "no erased row is left on disk" in purge_output
    )
    run("compact {warehouse}")
    assert "dim_date/table_load=" in run("superseded {warehouse}")
    assert f"|{FACT.name}|0 " in run("reset {warehouse}")


def test_extract_and_profiling_commands(run):
    assert "nb_diffusibles" in run("feasibility 69 {sources}")
    assert "|ARA       |1 " in run("volumes 75 ara {sources}")
    assert "output/stock/table_load=" in run("sample {sources} {output}")
    assert run("extract-stock {stock} {output}").strip() == "2"
    assert run("extract-history 75 {sources} {output}").strip() == "1"


def test_revisions_are_logged(run):
    assert "2026-04-01" in run("log-revisions {sources} {updates} {output}")


def test_stream_processes_available_updates(spark, run, tmp_path):
    run("stream latest-state {updates} {output}")
    assert Table(spark, f"{tmp_path}/output/latest_state").count() == 1
