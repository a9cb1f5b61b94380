"""Warehouse tables under one root folder: staging, four dimensions and the fact table."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmline.functions.scope import NATIONAL_SCOPE, DEPARTMENT_PATTERN, Scope
from firmline.model.register import COMMUNE
from firmline.model.star import CODE_DIMENSIONS, DIM_DATE, FACT, STAR, VIEWS, TableSpec
from firmline.operators.skew import cluster_by
from firmline.plans.dimensions import dim_date
from firmline.quality.audit import audit_keys, refuse_breaches, report_violations
from firmline.session import run_concurrently
from firmline.sources import files
from firmline.sources.catalog import Namespace
from firmline.sources.scratch import materialise
from firmline.sources.table import Check, Publish, Table, hash_partition_args

STAGING = "staging"
SERVED = "served"

_FACT_ORDER = ("is_current", *FACT.key)

# By default, every task writes one file per department. Above this many departments, rows are first rebalanced by
# department, and adaptive query execution splits the large departments into normally sized tasks.
_MAX_FILES_PER_TASK = 16


class Warehouse:
    """Staging and the fact table are partitioned by department. The fact table is sorted by `is_current` and its key.

    `periods` exists only while the fact table is maintained incrementally from an update feed; see `deliveries`.
    `quarantine` holds the versions rejected during a repair.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Table(spark, f"{root}/{STAGING}", partition_by="dept")
        self.fact = self.table(FACT)
        self.periods = Table(
            spark,
            f"{root}/periods",
            sort_by=["siret"],
            **hash_partition_args(spark, "siret"),
        )
        self.quarantine = self.side_table("quarantined_versions")

    def tables(self) -> list[Table]:
        """Return the staging, periods, quarantine, star schema and serving tables, whether or not they exist yet."""
        return [
            self.staging,
            self.periods,
            self.quarantine,
            *map(self.table, STAR),
            *map(self.served_copy, STAR),
        ]

    def table(self, spec: TableSpec) -> Table:
        """Return the star schema table for `spec`."""
        layout = (
            ("dept", _department_partition_expr("code_commune"), _FACT_ORDER)
            if spec is FACT
            else ()
        )
        return Table(
            self.spark,
            f"{self.root}/{spec.name}",
            *layout,
            on_publish=partial(self._serve, spec),
        )

    def side_table(self, name: str) -> Table:
        """Return an auxiliary table stored under the warehouse root, such as a report."""
        return Table(self.spark, f"{self.root}/{name}")

    def read(
        self, specs: Iterable[TableSpec] = (*CODE_DIMENSIONS, FACT)
    ) -> dict[TableSpec, DataFrame]:
        """Read the given star schema tables."""
        return {spec: self.table(spec).read() for spec in specs}

    def create(self, run_date: date) -> None:
        """Create any missing star schema tables and populate the date dimension up to the run date."""
        for spec in STAR:
            self.table(spec).create(spec.schema)
        self.extend_calendar(run_date)

    def reset(self, run_date: date) -> None:
        """Drop and recreate the five star schema tables. Staging and auxiliary tables are unaffected."""
        for spec in reversed(STAR):
            self.table(spec).drop()
        self.create(run_date)

    def restore(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite the given star schema tables with external data as is, without validation."""
        if FACT in tables:
            self.periods.drop()
        self._for_each(
            tables,
            lambda spec, rows: self.table(spec).overwrite(rows.select(*spec.columns)),
        )

    def replace_dimension(self, spec: TableSpec, rows: DataFrame) -> None:
        """Overwrite a dimension, unless the new rows contain duplicate keys or out-of-domain values."""
        self.table(spec).overwrite(
            rows.select(*spec.columns), check=partial(_validate_keys, spec)
        )

    def merge_dimension(self, spec: TableSpec, incoming: DataFrame) -> DataFrame:
        """Insert the rows of `incoming` with new keys into a dimension. Existing rows are never updated or deleted.

        Returns the merged dimension, with `is_new` flagging the inserted rows.
        """
        existing = self._add_unseen(spec, incoming, check=partial(_validate_keys, spec))
        existing_keys = existing.select(*spec.key, F.lit(False).alias("is_new"))
        return (
            self.table(spec)
            .read()
            .join(existing_keys, list(spec.key), "left")
            .fillna({"is_new": True})
        )

    def load_dimensions(
        self, incoming: Mapping[TableSpec, DataFrame], *, replace: bool = False
    ) -> None:
        """Merge rows into several dimensions concurrently, or overwrite the dimensions if `replace` is set."""
        self._for_each(
            incoming, self.replace_dimension if replace else self.merge_dimension
        )

    @contextmanager
    def loading_dimensions(
        self, incoming: Mapping[TableSpec, DataFrame], *, replace: bool = False
    ) -> Iterator[dict[TableSpec, DataFrame]]:
        """Load the dimensions around a block that publishes the fact table, yielding their final contents.

        Referential integrity must hold for readers even if the block fails. While a previous fact table is still
        published, the dimensions are therefore append-only, and any overwrite is deferred until after the block.
        """
        if replace and self.fact.is_loaded():
            incoming = self._for_each(
                incoming, lambda spec, rows: materialise(rows, spec.name)
            )
            self._for_each(incoming, self._add_unseen)
            yield incoming
            self.load_dimensions(incoming, replace=True)
        else:
            self.load_dimensions(incoming, replace=replace)
            yield self.read(incoming)

    def extend_calendar(self, run_date: date) -> DataFrame:
        """Insert missing dates up to the run date into the date dimension; see `merge_dimension`."""
        return self.merge_dimension(DIM_DATE, dim_date(self.spark, run_date))

    def refresh_fact(self, versions: DataFrame) -> None:
        """Replace the full history of each establishment in `versions`, leaving all others unchanged.

        Only the partitions for these establishments' current and previous departments are rewritten.
        """
        self.draft_fact(versions)()

    def draft_fact(self, versions: DataFrame, *, replace: bool = False) -> Publish:
        """Write the result of `refresh_fact`, or a full overwrite if `replace` is set, without publishing it."""
        if replace:
            return self.fact.draft_overwrite(versions)
        return self.fact.draft_keys(versions, ["siret"], can_move=True)

    def write_staging(
        self,
        periods: DataFrame,
        scope: Scope = NATIONAL_SCOPE,
        *,
        replace: bool = False,
    ) -> None:
        """Overwrite the staging partitions in scope. Other departments are retained unless `replace` is set."""
        rows = periods.withColumn("dept", F.expr(_department_partition_expr(COMMUNE)))
        if not 0 < len(scope.departments) <= _MAX_FILES_PER_TASK:
            rows = rows.hint("rebalance", "dept")
        if replace or not scope.departments:
            self.staging.overwrite(rows)
        else:
            self.staging.replace_partitions(rows, scope.departments)

    def read_staging(self, scope: Scope = NATIONAL_SCOPE) -> DataFrame:
        """Read the staged periods in scope, using partition pruning."""
        rows = self.staging.read()
        return (
            rows.filter(F.col("dept").isin(*scope.departments))
            if scope.departments
            else rows
        ).drop("dept")

    def sizes(self) -> DataFrame:
        """Return the current row count (`nb_rows`) per star schema `table_name`, or 0 for a missing table."""
        row_counts = (
            self.table(spec)
            .size()
            .select(F.lit(spec.name).alias("table_name"), "nb_rows")
            for spec in STAR
        )
        return reduce(DataFrame.union, row_counts)

    def serve_as(self, namespace: str) -> None:
        """Register the star schema tables and fact views in the session catalog, and keep them up to date.

        The namespace is persisted, so any job that later changes a table also updates its catalog entry. Each entry
        points to one plain Parquet folder containing exactly the table's rows, so every change writes a copy.
        """
        marker_path = (
            f"{self.root}/{SERVED}/{Namespace(self.spark, namespace).name}.namespace"
        )
        run_concurrently(
            self.spark, *(partial(self._serve, spec, namespace) for spec in STAR)
        )
        if not files.list_matching_names(self.spark, marker_path):
            files.create_text_file(self.spark, marker_path, "")

    def served_copy(self, spec: TableSpec) -> Table:
        """Return the serving copy of a star schema table, which its catalog entries point to."""
        return self.side_table(f"{SERVED}/{spec.name}")

    def _serve(self, spec: TableSpec, *new_namespaces: str) -> None:
        """Refresh a table's serving copy and catalog entries, if it is served. A missing table is served as empty."""
        markers = files.list_matching_names(
            self.spark, f"{self.root}/{SERVED}/*.namespace"
        )
        namespace_names = {
            *new_namespaces,
            *(marker.removesuffix(".namespace") for marker in markers),
        }
        if not namespace_names:
            return
        table = self.table(spec)
        serving_copy = self.served_copy(spec)
        rows = (
            table.read()
            if table.exists()
            else self.spark.createDataFrame([], spec.schema)
        )
        # Range-cluster the fact table so that filters on current rows or an establishment can skip most files.
        serving_copy.overwrite(cluster_by(rows, _FACT_ORDER) if spec is FACT else rows)
        (folder,) = serving_copy.folders()
        for name in namespace_names:
            namespace = Namespace(self.spark, name)
            namespace.create(f"{self.root}/{SERVED}/{name}.db")
            namespace.point_table(spec.name, folder, spec.schema)
            for view, condition in VIEWS.items() if spec is FACT else ():
                namespace.point_view(view, folder, condition)

    def _add_unseen(
        self, spec: TableSpec, incoming: DataFrame, check: Check | None = None
    ) -> DataFrame:
        """Append rows with new keys to a dimension and return its contents from before the append."""
        table = self.table(spec)
        table.create(spec.schema)
        existing = table.read()
        table.append(incoming.join(existing, list(spec.key), "left_anti"), check=check)
        return existing

    def _for_each(
        self,
        tables: Mapping[TableSpec, DataFrame],
        action: Callable[[TableSpec, DataFrame], Any],
    ) -> dict[TableSpec, Any]:
        results = run_concurrently(
            self.spark, *(partial(action, spec, rows) for spec, rows in tables.items())
        )
        return dict(zip(tables, results))


def _department_partition_expr(commune_column: str) -> str:
    """Build the partition expression. Malformed departments go to the null partition, as no scope can select them."""
    return f"nullif(regexp_extract({commune_column}, '^({DEPARTMENT_PATTERN})'), '')"


def _validate_keys(spec: TableSpec, rows: DataFrame) -> None:
    refuse_breaches(report_violations(audit_keys(spec, rows)))
