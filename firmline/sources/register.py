"""Readers for the register's Parquet files."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmline.model.register import HISTORY_SCHEMA, SITE_SCHEMA, STOCK_SCHEMA

log = logging.getLogger(__name__)


class SourceError(Exception):
    """Raised when a source is missing or lacks required columns."""


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, directory or glob and enforce the declared schema.

    Missing columns raise `SourceError`, whereas Spark would fill them with nulls. Columns with mismatched types
    are cast, so dates may also arrive as timestamps or ISO strings. Extra columns pass through unchanged.
    """
    df = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in schema.fieldNames() if name not in actual_types]
    if missing_cols:
        raise SourceError(f"{path} lacks the columns {missing_cols}")
    fields_to_cast = [
        field for field in schema if actual_types[field.name] != field.dataType
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast}
    )


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """Read the stock, the current snapshot of all establishments."""
    return read_source(spark, path, STOCK_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the period history of all establishments."""
    return read_source(spark, path, HISTORY_SCHEMA)


def get_latest_release(archive_df: DataFrame) -> DataFrame:
    """Filter an archive of stock snapshots to the latest release."""
    return archive_df.filter(
        F.col("release_date") == archive_df.agg(F.max("release_date")).scalar()
    )


@dataclass(frozen=True)
class Sources:
    """Matching stock and history DataFrames used as input to a load."""

    name: str
    stock: DataFrame
    history: DataFrame


@dataclass(frozen=True)
class SourcePair:
    """Paths to a stock file and its history. If the stock is an archive, its latest release is used."""

    name: str
    stock_path: str
    history_path: str

    def open(self, spark: SparkSession) -> Sources:
        """Open both files, raising an error if either is missing, is unreadable or lacks a required column."""
        stock_df = read_source(spark, self.stock_path, SITE_SCHEMA)
        if "release_date" in stock_df.columns:
            stock_df = get_latest_release(stock_df)
        return Sources(self.name, stock_df, read_history(spark, self.history_path))


def open_first_complete(spark: SparkSession, pairs: Iterable[SourcePair]) -> Sources:
    """Open the first source pair whose files are both readable. Files from different pairs are never mixed."""
    failures = []
    for pair in pairs:
        try:
            sources = pair.open(spark)
        except (SourceError, PySparkException, Py4JJavaError) as error:
            reason = str(getattr(error, "java_exception", error)).splitlines()[0]
            failures.append(f"{pair.name}: {reason}")
            log.warning("skipping source pair %s", failures[-1])
        else:
            log.info("using source pair %s", pair.name)
            return sources
    raise SourceError("no pair of source files is complete; " + "; ".join(failures))
