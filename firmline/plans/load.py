"""Warehouse load: ingest the sources into staging, then build the star schema's SCD Type 2 history from staging.

There is no cross-table transaction. Instead each table is published atomically, dimensions before the fact table,
and every step is idempotent. To recover from a failure at any point, rerun the load.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from firmline.functions.scope import NATIONAL_SCOPE, Scope
from firmline.model.star import FACT
from firmline.operators.versioning import CloseOn
from firmline.plans.deliveries import rebase_periods
from firmline.plans.dimensions import build_dimensions
from firmline.plans.periods import (
    stage_periods,
    filter_valid_periods,
    build_versions_from_staging,
)
from firmline.plans.warehouse import Warehouse
from firmline.quality.audit import Violations, audit_load, report_violations
from firmline.quality.key_figures import validate_control_totals
from firmline.session import meanwhile
from firmline.sources.register import Sources
from firmline.sources.scratch import cached

log = logging.getLogger(__name__)

# Callback that receives the audit violations for the new versions and raises to block publication.
QualityGate = Callable[[Violations], None]


@dataclass(frozen=True)
class Acquisition:
    """Result of `acquire`. `staging_rows` is the total row count of the staging table after the run."""

    scope: str
    source_pair: str
    staging_rows: int
    seconds: float


@dataclass(frozen=True)
class Historisation:
    """Result of `historise`. `fact_rows` is the total row count of the fact table after the run."""

    scope: str
    fact_rows: int
    breaches: Violations
    seconds: float


@dataclass(frozen=True)
class Rebuild:
    """Results of both stages of a rebuild."""

    acquisition: Acquisition
    historisation: Historisation
    seconds: float


def acquire(
    warehouse: Warehouse,
    sources: Sources,
    scope: Scope = NATIONAL_SCOPE,
    *,
    replace: bool = False,
) -> Acquisition:
    """Stage the periods of the publishable establishments in scope, overwriting that scope's staged data.

    Other departments are preserved unless `replace` is set.
    """
    start_time = time.perf_counter()
    warehouse.write_staging(
        stage_periods(sources.stock, sources.history, scope), scope, replace=replace
    )
    result = Acquisition(
        scope.name,
        sources.name,
        warehouse.staging.count(),
        time.perf_counter() - start_time,
    )
    log.info("%s", result)
    return result


def historise(
    warehouse: Warehouse,
    run_date: date,
    scope: Scope = NATIONAL_SCOPE,
    *,
    replace: bool = False,
    close_on: CloseOn = CloseOn.NEXT_VERSION,
    gate: QualityGate | None = None,
    max_loss: float | None = None,
) -> Historisation:
    """Build versions from the staged periods in scope, and load the dimensions followed by the fact table.

    By default this is an upsert. New codes are added to the dimensions and each staged establishment has its full
    history replaced. All other establishments and their updates are preserved, even those no longer in the
    register. With `replace`, this load overwrites the entire star schema.

    The new versions are audited and violations are reported, but no rows are dropped. A `gate` may reject the load.
    With `max_loss`, a load whose control totals fall below those stored for the scope by more than that fraction is
    rejected before it modifies the star schema.
    """
    start_time = time.perf_counter()
    staged = filter_valid_periods(warehouse.read_staging(scope), run_date)
    # Cached versions keep their partitioning by establishment, so the audit needs no extra shuffle.
    with cached(build_versions_from_staging(staged, run_date, close_on)) as versions:
        fact = versions.select(*FACT.columns)
        if max_loss is not None and warehouse.fact.exists():
            validate_control_totals(
                warehouse.fact.read().filter(scope.contains("code_commune")),
                fact,
                max_loss,
            )
        # The many small dimension jobs would leave the cluster idle, so write the fact table concurrently.
        with (
            meanwhile(
                warehouse.spark, lambda: warehouse.draft_fact(fact, replace=replace)
            ) as fact_future,
            warehouse.loading_dimensions(
                build_dimensions(staged, versions, run_date), replace=replace
            ) as dimensions,
        ):
            violations = report_violations(audit_load(fact, dimensions, run_date))
            if gate:
                gate(violations)
            publish_fact = fact_future.result()
            # Later updates must apply to this release's periods, not the previous release's.
            if replace or not warehouse.fact.is_loaded():
                warehouse.periods.drop()
            elif warehouse.periods.is_loaded():
                rebase_periods(warehouse, warehouse.read_staging(scope), fact, run_date)
            publish_fact()
    result = Historisation(
        scope.name, warehouse.fact.count(), violations, time.perf_counter() - start_time
    )
    log.info("%s", result)
    return result


def rebuild(
    warehouse: Warehouse,
    sources: Sources,
    run_date: date,
    scope: Scope = NATIONAL_SCOPE,
    *,
    close_on: CloseOn = CloseOn.NEXT_VERSION,
    gate: QualityGate | None = None,
    max_loss: float | None = None,
) -> Rebuild:
    """Overwrite staging and the entire star schema with a full load of the scope."""
    acquisition = acquire(warehouse, sources, scope, replace=True)
    historisation = historise(
        warehouse,
        run_date,
        scope,
        replace=True,
        close_on=close_on,
        gate=gate,
        max_loss=max_loss,
    )
    return Rebuild(
        acquisition, historisation, acquisition.seconds + historisation.seconds
    )
