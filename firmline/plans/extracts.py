"""Exports, extracts and samples of source and warehouse data for downstream use."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import department_of
from firmline.functions.naming import rename_columns_to_camel_case
from firmline.functions.scope import NATIONAL_SCOPE, Scope
from firmline.model.register import ACTIVITY, COMMUNE, COMMUNE_LABEL, NAME_COLUMNS
from firmline.operators.ranking import top_k
from firmline.operators.sampling import stratified_sample
from firmline.operators.skew import selective_join
from firmline.plans.periods import filter_public_stock
from firmline.sources import files
from firmline.sources.register import SourcePair
from firmline.sources.scratch import materialise
from firmline.sources.table import Table

log = logging.getLogger(__name__)

EXPORT_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": "100000"}
_EXPORT_PREFIX = "export-"


class EmptyExtract(Exception):
    """Raised when an extract has no rows, which indicates an incorrect scope or a broken source."""


def export_table(df: DataFrame, folder: str) -> DataFrame:
    """Export a table as plain ZSTD Parquet files with camel-case column names, then read it back and return it.

    The folder must be new or contain only a previous export. Once the new files are complete, that export is archived
    under `_superseded`, which Parquet readers skip. A failed write leaves it in place, and nothing is deleted.
    """
    spark = df.sparkSession
    renamed = rename_columns_to_camel_case(df)
    run_id = uuid4().hex
    existing_files = files.list_matching_names(spark, f"{folder}/[^._]*")
    if unexpected_files := [
        name for name in existing_files if not name.startswith(_EXPORT_PREFIX)
    ]:
        raise ValueError(
            f"{folder} holds {unexpected_files[0]}, which is not part of an export"
        )
    renamed.write.options(**EXPORT_OPTIONS).parquet(f"{folder}/_incoming/{run_id}")
    for name in existing_files:
        files.move(spark, f"{folder}/{name}", f"{folder}/_superseded/{run_id}/{name}")
    for name in files.list_matching_names(
        spark, f"{folder}/_incoming/{run_id}/*.parquet"
    ):
        files.move(
            spark,
            f"{folder}/_incoming/{run_id}/{name}",
            f"{folder}/{_EXPORT_PREFIX}{name}",
        )
    return spark.read.schema(renamed.schema).parquet(folder)


def extract_stock(
    stock: DataFrame, target: Table, scope: Scope = NATIONAL_SCOPE
) -> int:
    """Overwrite `target` with the full stock rows of the publishable establishments in scope. Return its row count."""
    target.overwrite(filter_public_stock(stock, scope))
    return _report_size(target)


def extract_history(
    stock: DataFrame, history: DataFrame, target: Table, scope: Scope = NATIONAL_SCOPE
) -> int:
    """Overwrite `target` with the raw periods in scope, including restricted ones. Return its row count.

    An empty extract raises `EmptyExtract` and leaves the existing table unchanged.
    """
    if scope.departments:
        history = selective_join(
            history, stock.filter(scope.contains(COMMUNE)).select("siret"), ["siret"]
        )

    def validate_not_empty(df: DataFrame) -> None:
        if df.isEmpty():
            raise EmptyExtract(
                f"scope {scope.name} has no periods; {target.path} is left as it was"
            )

    target.overwrite(history, check=validate_not_empty)
    return _report_size(target)


def _report_size(table: Table) -> int:
    row_count = table.count()
    log.info("%s now holds %d rows", table.path, row_count)
    return row_count


def preview_stock(
    stock: DataFrame, scope: Scope = NATIONAL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the first `limit` publishable establishments in scope, ordered by `siret`."""
    preview_columns = [
        F.col(COMMUNE_LABEL).alias("libelle_commune"),
        F.col(ACTIVITY).alias("code_ape"),
    ]
    return top_k(
        filter_public_stock(stock, scope).select("siret", *preview_columns),
        ["siret"],
        limit,
    )


def write_sample(
    stock: DataFrame, history: DataFrame, folder: str, fraction: float, seed: int
) -> SourcePair:
    """Write sample stock and history files for development, and return their paths.

    Samples `fraction` of each department's publishable establishments that have a history, rounded up, with all
    their periods. Name columns are set to null rather than dropped, so the sample loads like the real sources.
    """
    candidates = filter_public_stock(stock).select(
        "siret", department_of(COMMUNE).alias("department")
    )
    candidates = materialise(
        candidates.join(history.select("siret").distinct(), "siret", "left_semi"),
        "candidates",
    )
    sampled = materialise(
        stratified_sample(candidates, "siret", "department", fraction, seed).select(
            "siret"
        ),
        "drawn",
    )
    stock_table, history_table = (
        Table(stock.sparkSession, f"{folder}/{name}") for name in ("stock", "history")
    )
    stock_table.overwrite(
        selective_join(_nullify_name_columns(stock), sampled, ["siret"])
    )
    history_table.overwrite(
        selective_join(_nullify_name_columns(history), sampled, ["siret"])
    )
    return SourcePair("sample", *stock_table.folders(), *history_table.folders())


def _nullify_name_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in NAME_COLUMNS
            if name in df.columns
        }
    )
