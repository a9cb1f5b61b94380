"""A Parquet table with write-audit-publish semantics.

Plain Parquet has no transactions: an overwrite deletes the old rows before the new ones exist, and cannot read
the table it replaces. Each write is therefore staged in a new `table_load=N` directory, then published by adding
a manifest to `_published` that lists the directories in the new snapshot. Reads scan only those directories, so
failed writes are never visible and existing DataFrames stay valid. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmline.operators.keyed import (
    upsert_in_parts,
    upsert_by_key,
    split_by_possible_match,
    semi_join,
)
from firmline.operators.skew import INPUT_BYTES_PER_TASK, get_input_file_bytes
from firmline.session import bind_to_session, clone_session
from firmline.sources import files

LOAD = "table_load"
# Bucket count for tables that are upserted by establishment. The session setting overrides the default.
BUCKETS_SETTING = "spark.firmline.tableBuckets"
BUCKETS = 16

# Each upsert adds a file per partition. Above this average file count, all rows are repartitioned.
_MAX_FILES_PER_PARTITION = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sorting needs over ten times the rows' stored size. Up to this limit, it is still cheaper than one task per file.
_MAX_SORTED_BYTES = 32 * 2**20
# Each file holds sorted rows from one partition, so a task that reads a single file can rewrite it without sorting.
_PER_FILE_TASK_SETTINGS = {
    # An open cost above the maximum input size per task prevents Spark from packing several files into one task.
    "spark.sql.files.openCostInBytes": "1t",
    # With concurrent writers, Spark sorts a task's rows by partition only when it encounters a second partition.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

Check = Callable[[DataFrame], object]
# Callback that publishes a staged write, making it visible to readers.
Publish = Callable[[], None]
# Partition values as strings. An unpartitioned table has a single partition, None.
Partitions = Collection[str | None]


def hash_partition_args(spark: SparkSession, column: str) -> dict[str, str]:
    """Return the `Table` keyword arguments for hash partitioning on `column`."""
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))
    return {
        "partition_by": "bucket",
        "partition_rule": f"pmod(xxhash64({column}), {num_buckets})",
    }


@dataclass
class _TableSnapshot:
    """Metadata for one version of a table. A `schema` of None means the table does not exist."""

    schema: dict | None = None
    is_loaded: bool = False
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    partition_rule: str | None = None
    last_batch: int | None = None


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`.

    `partition_by` names the partition column, which is derived from the SQL expression `partition_rule` if one is
    given. Partitioning is fixed until the next `overwrite`. `on_publish` is called after every change.

    A write's `check` callback receives the resulting table and can raise to prevent publication. Its `batch` is a
    streaming micro-batch ID. Batches that are already committed are skipped, so retrying the last batch after a
    crash does not create duplicates.

    The `draft_` methods stage a write without publishing it, so several tables can be written concurrently and
    published in a fixed order. A staged write that is never published is treated as failed.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    partition_rule: str | None = None
    sort_by: Sequence[str] = ()
    on_publish: Callable[[], object] | None = None

    def exists(self) -> bool:
        """Return whether the table has been created or written, and not dropped since."""
        return self._contents().schema is not None

    def is_loaded(self) -> bool:
        """Return whether the table has been written to since it was created."""
        return self._contents().is_loaded

    def last_batch(self) -> int | None:
        """Return the ID of the last committed micro-batch."""
        return self._contents().last_batch

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `partitions`. Later writes do not affect the result."""
        snapshot = self._contents()
        if partitions is not None:
            snapshot.folders = [
                folder
                for folder in snapshot.folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._rows(snapshot)

    def read_to_copy(self, partitions: Partitions) -> DataFrame:
        """Read partitions that will be rewritten mostly unchanged. Large inputs use at most one file per task."""
        existing_df = self.read(partitions)
        if get_input_file_bytes(existing_df) <= _MAX_SORTED_BYTES:
            return existing_df
        return replace(self, spark=self._file_by_file).read(partitions)

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values of `rows`."""
        return {
            value for (value,) in rows.select(self._partition()).distinct().collect()
        }

    def size(self, where: Column | None = None) -> DataFrame:
        """Return the row count as column `nb_rows`, optionally filtered by `where`. A missing table counts as 0."""
        if not self.exists():
            return self.spark.sql("SELECT 0L AS nb_rows")
        return (
            self.read()
            .filter(F.lit(True) if where is None else where)
            .agg(F.count("*").alias("nb_rows"))
        )

    def count(self, where: Column | None = None) -> int:
        """Return the row count from `size` as an integer."""
        return self.size(where).first().nb_rows

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(
                self._next_load(), _TableSnapshot(schema.toNullable().jsonValue())
            )

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files."""
        if self.exists():
            self._publish(self._next_load(), _TableSnapshot())

    def overwrite(
        self, rows: DataFrame, *, check: Check | None = None, batch: int | None = None
    ) -> None:
        """Replace all rows. The new rows may be computed from the old ones."""
        self.draft_overwrite(rows, check=check, batch=batch)()

    def draft_overwrite(
        self, rows: DataFrame, *, check: Check | None = None, batch: int | None = None
    ) -> Publish:
        """Stage an `overwrite` and return a callback that publishes it."""
        return self._draft(
            rows,
            self._laid_out(_TableSnapshot(last_batch=self.last_batch())),
            check,
            batch,
        )

    def append(
        self, rows: DataFrame, *, check: Check | None = None, batch: int | None = None
    ) -> None:
        """Append rows, creating the table if needed. Existing data is neither read nor rewritten."""
        self._draft(rows, self._contents(), check, batch)()

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        *,
        kept: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Truncate the given partitions and append `rows`. Files in other partitions are left unchanged.

        `kept` holds rows from `read_to_copy` to retain in the given partitions, without a shuffle where possible.
        """
        if kept is not None and not self._can_copy(kept, partitions):
            rows = bind_to_session(self.spark, rows.unionByName(kept))
            kept = None
        self._draft(rows, self._without(partitions), batch=batch, untouched=kept)()

    def replace_keys(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        can_move: bool = False,
        batch: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows for each key and rewriting only the affected partitions.

        Set `can_move` if the key does not determine the partition; existing keys are then scanned to find their
        previous partitions. `rows` is evaluated several times, so it should be cached or materialized.
        """
        self.draft_keys(rows, key, can_move=can_move, batch=batch)()

    def draft_keys(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        can_move: bool = False,
        batch: int | None = None,
    ) -> Publish:
        """Stage a `replace_keys` upsert and return a callback that publishes it."""
        if not (snapshot := self._contents()).folders:
            return self._draft(rows, snapshot, batch=batch)
        partitions = self.partitions_of(rows)
        if can_move and (
            other_partitions := set(map(_parse_partition_value, snapshot.folders))
            - partitions
        ):
            candidates, _ = split_by_possible_match(
                self.read(other_partitions).select(*key, self._partition()), rows, key
            )
            partitions |= {
                value
                for (value,) in semi_join(candidates, rows, key)
                .drop(*key)
                .distinct()
                .collect()
            }
        existing_df = self.read_to_copy(partitions)
        if self._can_copy(existing_df, partitions):
            upserted_df, untouched_df = upsert_in_parts(existing_df, rows, key)
        else:
            upserted_df = upsert_by_key(self.read(partitions), rows, key)
            untouched_df = None
        return self._draft(
            upserted_df, self._without(partitions), batch=batch, untouched=untouched_df
        )

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single directory to speed up reads."""
        partition_values = sorted(
            map(_parse_partition_value, self._contents().folders), key=str
        )
        if fragmented := {
            value
            for value, next_value in zip(partition_values, partition_values[1:])
            if value == next_value
        }:
            self.replace_partitions(self.read(fragmented), fragmented)

    def folders(self) -> list[str]:
        """Return the current snapshot's directories, which can be read as plain Parquet."""
        return [f"{self.path}/{folder}" for folder in self._contents().folders]

    def superseded_folders(self) -> list[str]:
        """Return directories left by replaced or failed loads. They can be deleted once no running job reads them."""
        latest_load_id, active_folders, superseded = (
            self._last_number("_published/*.json"),
            set(self._contents().folders),
            [],
        )
        active_load_dirs = {folder.partition("/")[0] for folder in active_folders}
        for load_dir in files.list_matching_names(self.spark, f"{self.path}/{LOAD}=*"):
            if (
                _parse_number(load_dir) < latest_load_id
                and load_dir not in active_folders
            ):
                superseded += (
                    sorted(set(self._partition_folders(load_dir)) - active_folders)
                    if load_dir in active_load_dirs
                    else [load_dir]
                )
        return [f"{self.path}/{folder}" for folder in superseded]

    def _can_copy(self, existing_df: DataFrame, partitions: Partitions) -> bool:
        """Return whether existing rows can be rewritten without repartitioning."""
        # Scale the limit with data size: large partitions have many files even right after repartitioning.
        max_files = _MAX_FILES_PER_PARTITION * max(
            len(partitions), get_input_file_bytes(existing_df) // INPUT_BYTES_PER_TASK
        )
        return (
            bool(self._contents().partition_rule)
            and len(existing_df.inputFiles()) <= max_files
        )

    @cached_property
    def _file_by_file(self) -> SparkSession:
        return clone_session(self.spark, _PER_FILE_TASK_SETTINGS)

    def _rows(self, snapshot: _TableSnapshot) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table is published at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        if not snapshot.folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = self.spark.read.schema(schema)
        if snapshot.partition_by in schema.names:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in snapshot.folders)
        ).to(schema)

    def _without(self, partitions: Partitions) -> _TableSnapshot:
        snapshot = self._contents()
        snapshot.folders = [
            folder
            for folder in snapshot.folders
            if _parse_partition_value(folder) not in partitions
        ]
        return snapshot

    def _draft(
        self,
        rows: DataFrame,
        snapshot: _TableSnapshot,
        check: Check | None = None,
        batch: int | None = None,
        untouched: DataFrame | None = None,
    ) -> Publish:
        """Stage `rows` as a new load and return a callback that publishes `snapshot` with the new directories added.

        `untouched` holds rows from `read_to_copy` to include in the load. They are read by partition, so they need no
        shuffle. When read with one file per task, they also skip the sort and are written by their own session.
        """
        if (
            batch is not None
            and snapshot.last_batch is not None
            and batch <= snapshot.last_batch
        ):
            return lambda: None
        schema = rows.schema.toNullable()
        table_schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else schema
        )
        if {c.name: c.dataType for c in table_schema} != {
            c.name: c.dataType for c in schema
        }:
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {schema.simpleString()}"
            )
        partition_cols = [snapshot.partition_by] if snapshot.partition_by else []
        if snapshot.partition_rule:
            # The rebalance hint lets AQE split large partitions into normally sized tasks.
            rows = rows.withColumn(
                snapshot.partition_by, F.expr(snapshot.partition_rule)
            ).hint("rebalance", *partition_cols)
        copy_per_file = (
            untouched is not None and untouched.sparkSession is not self.spark
        )
        if untouched is not None:
            untouched = untouched.withColumn(
                snapshot.partition_by, F.expr(snapshot.partition_rule)
            )
            rows = (
                bind_to_session(self.spark, rows)
                if copy_per_file
                else rows.unionByName(untouched)
            )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        load_id = self._next_load()
        load_dir = f"{LOAD}={load_id:08}"
        rows.write.parquet(f"{self.path}/{load_dir}", partitionBy=partition_cols)
        if copy_per_file:
            untouched.write.parquet(
                f"{self.path}/{load_dir}", mode="append", partitionBy=partition_cols
            )
        snapshot.schema, snapshot.is_loaded = table_schema.jsonValue(), True
        snapshot.folders += (
            self._partition_folders(load_dir) if partition_cols else [load_dir]
        )
        snapshot.last_batch = snapshot.last_batch if batch is None else batch
        if check:
            check(self._rows(snapshot))
        return partial(self._publish, load_id, snapshot)

    def _publish(self, load_id: int, snapshot: _TableSnapshot) -> None:
        if load_id < self._last_number("_published/*.json"):
            raise FileExistsError(
                f"{self.path} has changed since load {load_id} was written"
            )
        files.create_text_file(
            self.spark, self._record(load_id), json.dumps(asdict(snapshot))
        )
        if self.on_publish:
            self.on_publish()

    def _contents(self) -> _TableSnapshot:
        latest_load_id = self._last_number("_published/*.json")
        manifest = (
            json.loads(files.read_text(self.spark, self._record(latest_load_id)))
            if latest_load_id
            else {}
        )
        return self._laid_out(_TableSnapshot(**manifest))

    def _laid_out(self, snapshot: _TableSnapshot) -> _TableSnapshot:
        if not snapshot.is_loaded:
            snapshot.partition_by, snapshot.partition_rule = (
                self.partition_by,
                self.partition_rule,
            )
        return snapshot

    def _partition(self) -> Column:
        snapshot = self._contents()
        value = F.expr(snapshot.partition_rule or snapshot.partition_by or "NULL").cast(
            "string"
        )
        return F.nullif(value, F.lit("")).alias("_partition")

    def _partition_folders(self, load_dir: str) -> list[str]:
        return [
            f"{load_dir}/{name}"
            for name in files.list_matching_names(
                self.spark, f"{self.path}/{load_dir}/*=*"
            )
        ]

    def _next_load(self) -> int:
        return (
            max(self._last_number(f"{LOAD}=*"), self._last_number("_published/*.json"))
            + 1
        )

    def _last_number(self, pattern: str) -> int:
        return _parse_number(
            files.find_last_matching_name(self.spark, f"{self.path}/{pattern}") or "0"
        )

    def _record(self, load_id: int) -> str:
        return f"{self.path}/_published/{load_id:08}.json"


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _parse_number(name: str) -> int:
    return int(re.search("[0-9]+", name).group())
