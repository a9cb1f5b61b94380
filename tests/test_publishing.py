import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmline.functions.scope import Scope
from firmline.model.register import NAME_COLUMNS, USUAL_NAME
from firmline.model.star import ACTIVE_VIEW, CURRENT_VIEW, DIM_DATE, FACT
from firmline.plans import extracts, load, maintenance
from firmline.plans.dimensions import dim_date
from firmline.plans.warehouse import Warehouse
from firmline.queries.settings import RUN_DATE, new_namespace
from tests.compare import collect_sorted_rows, arrow_to_sorted_rows
from tests.registers import day, make_period, make_establishment, version


def test_export_overwrites_with_plain_parquet_in_bounded_row_groups(spark, tmp_path):
    extracts.export_table(spark.range(5), str(tmp_path))
    exported_df = extracts.export_table(
        spark.range(250_000, numPartitions=1).toDF("row_NUMBER"), str(tmp_path)
    )
    (metadata,) = [pq.read_metadata(path) for path in tmp_path.glob("*.parquet")]
    row_groups = [metadata.row_group(index) for index in range(metadata.num_row_groups)]
    assert [group.num_rows for group in row_groups] == [100_000, 100_000, 50_000]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}
    assert (exported_df.columns, exported_df.count()) == (["rowNumber"], 250_000)
    assert pq.read_table(tmp_path).to_pydict() == {"rowNumber": list(range(250_000))}


def test_export_leaves_target_unchanged_on_failure_or_unrelated_files(spark, tmp_path):
    extracts.export_table(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        extracts.export_table(
            spark.range(9).select(F.raise_error(F.lit("lost")).cast("int").alias("n")),
            str(tmp_path),
        )
    assert pq.read_table(tmp_path).num_rows == 5
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="notes.txt"):
        extracts.export_table(spark.range(9), str(tmp_path))


def test_stock_extract_preserves_schema_and_overwrites_target(typical, warehouse):
    target = warehouse.side_table("stock")
    row_counts = [
        extracts.extract_stock(typical.stock(), target, Scope.of(code))
        for code in (None, "69")
    ]
    assert row_counts[0] > row_counts[1] == target.count()
    assert target.read().schema == typical.stock().schema


def test_empty_history_extract_is_rejected(hostile, warehouse):
    stock_df = hostile.stock()
    history_df = hostile.history()
    target = warehouse.side_table("history")
    assert extracts.extract_history(stock_df, history_df, target) == history_df.count()
    with pytest.raises(extracts.EmptyExtract, match="75"):
        extracts.extract_history(stock_df, history_df, target, Scope.of("75"))
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(history_df)


def test_sample_preserves_source_schemas_and_redacts_names(spark, hostile, tmp_path):
    sample = extracts.write_sample(
        hostile.stock(), hostile.history(), str(tmp_path), 0.5, seed=1
    ).open(spark)
    assert (sample.stock.schema, sample.history.schema) == (
        hostile.stock().schema,
        hostile.history().schema,
    )
    assert collect_sorted_rows(sample.history.select(*NAME_COLUMNS).distinct()) == [
        (None,) * 4
    ]
    assert collect_sorted_rows(sample.stock.select(USUAL_NAME).distinct()) == [(None,)]


def test_catalog_tables_are_readable_from_another_session_after_refresh_and_purge(
    spark, register, warehouse
):
    def assert_published(all_sirets, current_sirets, active_sirets):
        view_rows = [
            collect_sorted_rows(
                reader_session.table(f"{namespace}.{view}").select("siret")
            )
            for view in (CURRENT_VIEW, ACTIVE_VIEW)
        ]
        assert view_rows == [list(zip(current_sirets)), list(zip(active_sirets))]
        reader_session.catalog.refreshTable(fact_table_name)
        assert collect_sorted_rows(
            reader_session.table(fact_table_name).select("siret")
        ) == list(zip(all_sirets))
        location = (
            reader_session.sql(f"DESCRIBE EXTENDED {fact_table_name}")
            .filter("col_name = 'Location'")
            .first()
            .data_type
        )
        assert arrow_to_sorted_rows(
            pq.read_table(urlparse(location).path)
        ) == collect_sorted_rows(warehouse.fact.read())

    stored_versions = [
        version("1", "2000-01-01"),
        version("2", "2000-01-01"),
        version("3", "2000-01-01", "2001-01-01"),
    ]
    history = [
        make_period("1", "2000-01-01"),
        make_period("1", "2020-01-01", "Y", "F"),
        make_period("4", "2000-01-01"),
    ]
    dataset = register(
        stock=[make_establishment(siret) for siret in "134"],
        history=history,
        fact=stored_versions,
    )
    reader_session = spark.newSession()
    namespace = new_namespace()
    fact_table_name = f"{namespace}.{FACT.name}"
    warehouse.fact.create(FACT.schema)
    Warehouse(spark.newSession(), warehouse.root).serve_as(namespace)
    assert_published("", "", "")
    warehouse.restore(dataset.stored_star())
    assert_published("123", "12", "12")
    load.acquire(warehouse, dataset.sources())
    load.historise(warehouse, RUN_DATE)
    assert_published("11234", "124", "24")
    assert collect_sorted_rows(
        reader_session.table(f"{namespace}.dim_activite").select("code_ape")
    ) == [("X",), ("Y",)]
    maintenance.purge_restricted(warehouse, dataset.stock())
    with pytest.raises(Exception, match="lost"):
        warehouse.fact.overwrite(
            dataset.fact().withColumn(
                "etat", F.raise_error(F.lit("lost")).cast("string")
            )
        )
    assert_published("1134", "14", "4")


def test_publishing_does_not_replace_managed_table(spark, warehouse):
    namespace = new_namespace()
    spark.sql(f"CREATE DATABASE {namespace}")
    spark.range(3).write.saveAsTable(f"{namespace}.dim_date")
    with pytest.raises(ValueError, match="dim_date"):
        warehouse.serve_as(namespace)
    assert spark.table(f"{namespace}.dim_date").count() == 3


def test_published_fact_files_are_range_partitioned(typical, warehouse, configured):
    warehouse.restore({FACT: typical.fact().dropna(subset=["is_current"])})
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.serve_as(new_namespace())
    paths = sorted(Path(*warehouse.served_copy(FACT).folders()).glob("*.parquet"))
    keys = [
        key
        for path in paths
        for key in arrow_to_sorted_rows(
            pq.ParquetFile(path).read().select(["is_current", "siret"])
        )
    ]
    assert len(paths) > 4 and keys == sorted(keys)
