"""Queries that build and refresh the warehouse."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.codes import commune_code, department_of
from firmline.functions.dates import format_iso_day
from firmline.functions.scope import Scope
from firmline.functions.validity import is_active
from firmline.model.register import COMMUNE, END, START
from firmline.model.star import DIM_ACTIVITY, DIM_BAND, DIM_COMMUNE, TableSpec
from firmline.plans import dimensions, load, periods
from firmline.plans.deliveries import VersionKeeper, apply_deliveries
from firmline.plans.revisions import RevisionLog, record_delivery_loads
from firmline.plans.warehouse import STAGING, Warehouse
from firmline.quality.audit import Violations
from firmline.queries.settings import DEFAULT_DEPARTMENT, RUN_DATE, new_warehouse
from firmline.sources.folder import ARCHIVE_FILE, HISTORY_FILE, STOCK_FILE, DataFolder
from firmline.sources.register import SourcePair, open_first_complete
from firmline.sources.scratch import new_scratch_path


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the star schema for the whole country, and return the fact table."""
    warehouse = new_warehouse(spark)
    load.rebuild(warehouse, DataFolder(spark, data_dir).sources(), RUN_DATE)
    return warehouse.fact.read()


def rebuild_region_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse for one department, overwrite it with a region, and return row counts per table."""
    warehouse = new_warehouse(spark)
    sources = DataFolder(spark, data_dir).sources()
    for territory in ("2a", "ara"):
        load.rebuild(warehouse, sources, RUN_DATE, Scope.of(territory))
    return warehouse.sizes().union(
        warehouse.staging.size().select(F.lit(STAGING), "nb_rows")
    )


def resume_stopped_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a department rebuild before the fact load, resume from staging, and return fact metrics per commune."""

    def abort_load(_: Violations) -> None:
        raise InterruptedError

    warehouse = new_warehouse(spark)
    with suppress(InterruptedError):
        load.rebuild(
            warehouse,
            DataFolder(spark, data_dir).sources(),
            RUN_DATE,
            DEFAULT_DEPARTMENT,
            gate=abort_load,
        )
    load.historise(warehouse, RUN_DATE, DEFAULT_DEPARTMENT, replace=True)
    by_commune = warehouse.fact.read().groupBy("code_commune")
    return by_commune.agg(
        F.count("*").alias("nb_versions"),
        F.count_distinct("siret").alias("nb_sirets"),
        F.count_if(is_active()).alias("nb_active"),
        F.max("valid_from").alias("last_change"),
    )


def acquire_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one department, and return the staging table with dates as ISO strings."""
    warehouse = new_warehouse(spark)
    load.acquire(warehouse, DataFolder(spark, data_dir).sources(), DEFAULT_DEPARTMENT)
    return warehouse.read_staging().withColumns(
        {date_col: format_iso_day(date_col) for date_col in (START, END)}
    )


def reload_staging_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the whole country, reload two departments from the archive, and return staging counts per commune."""
    folder = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    load.acquire(warehouse, folder.sources())
    load.acquire(
        warehouse,
        _get_archive_source_pair(folder, "archive").open(spark),
        Scope.of("69", "38"),
    )
    return _count_staged_by(
        warehouse, code_commune=commune_code(), code_departement=department_of(COMMUNE)
    )


def acquire_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the whole country, and return staging counts per department.

    The latest history file is missing, so the load falls back to the archive.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    primary = SourcePair(
        "primary",
        folder.location(STOCK_FILE),
        f"{warehouse.root}/downloads/{HISTORY_FILE}.parquet",
    )
    report = load.acquire(
        warehouse,
        open_first_complete(
            spark, [primary, _get_archive_source_pair(folder, "fallback")]
        ),
    )
    return _count_staged_by(
        warehouse,
        code_departement=department_of(COMMUNE),
        source_pair=F.lit(report.source_pair),
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one department's SCD Type 2 versions in a copy of the stored star schema, and return the fact table."""
    folder = DataFolder(spark, data_dir)
    warehouse = new_warehouse(spark)
    warehouse.restore(folder.stored_star())
    load.acquire(warehouse, folder.sources(), DEFAULT_DEPARTMENT)
    load.historise(warehouse, RUN_DATE, DEFAULT_DEPARTMENT)
    return warehouse.fact.read()


def apply_monthly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, apply monthly deliveries incrementally, and return the control totals after each."""
    folder = DataFolder(spark, data_dir)
    updater = VersionKeeper(new_warehouse(spark), folder.stock(), RUN_DATE)
    updater.start_from(folder.history())
    return apply_deliveries(updater, folder.updates())


def fact_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load per delivery date, and return when each version was added to and removed from the fact table."""
    folder = DataFolder(spark, data_dir)
    revision_log = RevisionLog(spark, new_scratch_path(spark, "revisions"))
    record_delivery_loads(
        revision_log, folder.stock(), folder.history(), folder.updates()
    )
    return revision_log.table.read()


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per star schema table before creation, after restoring the stored rows, and after a reset."""
    warehouse = new_warehouse(spark)
    before = warehouse.sizes().toDF("table_name", "rows_before")
    warehouse.create(RUN_DATE)
    warehouse.restore(DataFolder(spark, data_dir).stored_star())
    warehouse.create(RUN_DATE)
    loaded = warehouse.sizes().toDF("table_name", "rows_loaded")
    warehouse.reset(RUN_DATE)
    return before.join(loaded, "table_name").join(
        warehouse.sizes().toDF("table_name", "rows_reset"), "table_name"
    )


def merge_dim_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new communes into a copy of the stored dimension, and return the result."""
    folder = DataFolder(spark, data_dir)
    establishments = periods.filter_loadable_stock(
        folder.stock(), folder.history(), RUN_DATE
    )
    return _merge_into_stored(
        folder, DIM_COMMUNE, dimensions.dim_commune(establishments)
    )


def merge_dim_activite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new activity codes from a load's versions into a copy of the stored dimension, and return the result."""
    folder = DataFolder(spark, data_dir)
    versions = periods.build_versions_from_sources(
        folder.stock(), folder.history(), RUN_DATE, carried=["edition"]
    )
    return _merge_into_stored(
        folder, DIM_ACTIVITY, dimensions.build_dim_activity(versions)
    )


def merge_dim_tranche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new headcount bands into a copy of the stored dimension, and return the result."""
    folder = DataFolder(spark, data_dir)
    establishments = periods.filter_loadable_stock(
        folder.stock(), folder.history(), RUN_DATE
    )
    return _merge_into_stored(
        folder, DIM_BAND, dimensions.build_dim_band(establishments)
    )


def _merge_into_stored(
    folder: DataFolder, spec: TableSpec, incoming: DataFrame
) -> DataFrame:
    warehouse = new_warehouse(folder.spark)
    warehouse.restore({spec: folder.stored(spec)})
    return warehouse.merge_dimension(spec, incoming)


def _get_archive_source_pair(folder: DataFolder, name: str) -> SourcePair:
    return SourcePair(
        name, folder.location(ARCHIVE_FILE), folder.location(HISTORY_FILE)
    )


def _count_staged_by(warehouse: Warehouse, **group_cols: Column) -> DataFrame:
    grouped = warehouse.read_staging().groupBy(
        *(column.alias(name) for name, column in group_cols.items())
    )
    return grouped.agg(
        F.count("*").alias("nb_rows"), F.count_distinct("siret").alias("nb_sirets")
    )
