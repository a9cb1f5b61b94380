"""Register tables and views in the catalog shared with other sessions and tools. Never drops tables or their files."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from firmline.functions.naming import quoted
from firmline.sources import files


@dataclass(frozen=True)
class Namespace:
    """A catalog database whose tables and views are backed by Parquet directories."""

    spark: SparkSession
    name: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a namespace is made of letters, digits and underscores, unlike {self.name!r}"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified identifier of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def create(self, path: str) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {self._location(path)}"
        )

    def point_table(self, name: str, path: str, schema: StructType) -> None:
        """Create an external table or update its location. Sessions that already read it must run `REFRESH TABLE`."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {self._location(path)}"
            )
        elif self.spark.catalog.getTable(table).tableType == "EXTERNAL":
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {self._location(path)}")
        else:
            raise ValueError(
                f"{table} is already something other than an external table"
            )

    def point_view(self, name: str, path: str, condition: str) -> None:
        """Create or update a view over a Parquet directory, filtered by `condition`.

        The view queries the path directly rather than through a table. Sessions cache table locations but not
        view definitions, so all readers see the change immediately.
        """
        view = self.qualified(name)
        ddl_command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        source = f"parquet.{quoted(files.qualified(self.spark, path))}"
        self.spark.sql(
            f"{ddl_command} VIEW {view} AS SELECT * FROM {source} WHERE {condition}"
        )

    def _location(self, path: str) -> str:
        return (
            "'" + re.sub(r"(['\\])", r"\\\1", files.qualified(self.spark, path)) + "'"
        )
