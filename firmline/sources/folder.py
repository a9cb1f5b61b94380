"""Readers for a data directory containing the register's source files and the tables written by previous loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmline.model import register, star
from firmline.sources.register import SourcePair, Sources, read_source

STOCK_FILE = "stock_etablissement"
HISTORY_FILE = "stock_historique"
ARCHIVE_FILE = "stock_archive"

STAR_TABLE_FILES = {
    star.DIM_DATE: "stored_dates",
    star.DIM_COMMUNE: "stored_communes",
    star.DIM_ACTIVITY: "stored_activities",
    star.DIM_BAND: "stored_bands",
    star.FACT: "stored_versions",
}


@dataclass(frozen=True)
class DataFolder:
    """Reader for inputs at `<path>/<name>.parquet` (a file or directory) that enforces their declared schemas."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def sources(self) -> Sources:
        """Open the stock and history as the sources for a load."""
        return SourcePair(
            "primary", self.location(STOCK_FILE), self.location(HISTORY_FILE)
        ).open(self.spark)

    def stock(self) -> DataFrame:
        return read_source(self.spark, self.location(STOCK_FILE), register.STOCK_SCHEMA)

    def history(self) -> DataFrame:
        return read_source(
            self.spark, self.location(HISTORY_FILE), register.HISTORY_SCHEMA
        )

    def archive(self) -> DataFrame:
        return read_source(
            self.spark, self.location(ARCHIVE_FILE), register.ARCHIVE_SCHEMA
        )

    def updates(self) -> DataFrame:
        return read_source(
            self.spark, self.location("period_updates"), register.UPDATES_SCHEMA
        )

    def text_extract(self) -> DataFrame:
        return read_source(
            self.spark, self.location("text_extract"), register.TEXT_EXTRACT_SCHEMA
        )

    def lookups(self) -> DataFrame:
        return read_source(
            self.spark, self.location("activity_lookups"), register.LOOKUPS_SCHEMA
        )

    def stored(self, spec: star.TableSpec) -> DataFrame:
        """Read a stored dimension or fact table."""
        return read_source(
            self.spark, self.location(STAR_TABLE_FILES[spec]), spec.schema
        ).select(*spec.columns)

    def fact(self) -> DataFrame:
        return self.stored(star.FACT)

    def stored_star(self) -> dict[star.TableSpec, DataFrame]:
        """Read the three stored code dimensions and the fact table, keyed by table spec."""
        return {spec: self.stored(spec) for spec in (*star.CODE_DIMENSIONS, star.FACT)}
