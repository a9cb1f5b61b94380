"""Distributed reads and writes of SQL database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.session import is_local

# `spark.firmline.jdbc.url` sets the connection URL. Other settings with this prefix, such as `user`, are JDBC options.
SETTING_PREFIX = "spark.firmline.jdbc."
IN_PROCESS_URL = "jdbc:derby:memory:firmline;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a `Database` from the session's JDBC config.

        If no URL is set, fall back to an embedded in-memory Derby database, which needs no server. Executors in
        other processes cannot access it, so the fallback only works in local mode.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = options.pop("url", IN_PROCESS_URL)
        if url == IN_PROCESS_URL:
            if not is_local(spark):
                raise ValueError(
                    f"set {SETTING_PREFIX}url: executors cannot see a database inside this process"
                )
            # Prevent Derby from writing a log file to the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        max_connections = int(options.pop("numPartitions", cls.connections))
        return cls(spark, url, options, max_connections)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, creating it if it does not exist."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="overwrite", properties=options)

    def read(
        self,
        table: str,
        split_on: str | None = None,
        reference_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally range-partitioned evenly across connections on `split_on`, a date or numeric column.

        Bounds are the column's approximate quantiles in `reference_df` if given, otherwise in the table (an extra scan).
        """
        options = {
            "url": self.url,
            "dbtable": table,
            "fetchsize": "10000",
            **self.options,
        }
        df = self.spark.read.format("jdbc").options(**options).load()
        if split_on is None or self.connections < 2:
            return df
        partition_col = F.col(split_on)
        probabilities = [i / self.connections for i in range(1, self.connections)]
        quantiles_expr = F.array_distinct(
            F.percentile_approx(partition_col, probabilities)
        ).cast("array<string>")
        quantiles = (
            (df if reference_df is None else reference_df)
            .agg(quantiles_expr)
            .first()[0]
        )
        if not quantiles:
            return df
        bounds = [
            F.lit(value).cast(df.schema[split_on].dataType) for value in quantiles
        ]
        inner_predicates = [
            (partition_col > lower) & (partition_col <= upper)
            for lower, upper in pairwise(bounds)
        ]
        predicates = [
            partition_col.isNull() | (partition_col <= bounds[0]),
            *inner_predicates,
            partition_col > bounds[-1],
        ]
        return reduce(DataFrame.union, map(df.where, predicates))
