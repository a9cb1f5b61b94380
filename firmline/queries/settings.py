"""Default settings for the named queries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from firmline.functions.scope import Scope
from firmline.plans.warehouse import Warehouse
from firmline.sources.scratch import new_scratch_path
from firmline.sources.table import Table

# Release date of the register, and the baseline date for point-in-time comparisons.
RUN_DATE = date(2026, 7, 1)
AS_OF_DATE = date(2020, 1, 1)

# Default geographic scopes: the main department of interest and its region.
DEFAULT_DEPARTMENT = Scope.of("69")
DEFAULT_REGION = Scope.of("ARA")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def new_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a table that does not exist yet, in the shared scratch directory."""
    return Table(spark, new_scratch_path(spark, name))


def new_namespace() -> str:
    """Generate a unique name for a catalog namespace."""
    return f"firmline_{uuid4().hex}"
