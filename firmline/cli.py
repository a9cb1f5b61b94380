"""Command-line interface. Each command is a function whose docstring is used as its help text."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmline.analytics import current, demography, past
from firmline.analytics.report import build_analysis_report
from firmline.functions.scope import NATIONAL_SCOPE, Scope
from firmline.model.codes import PLAUSIBLE_YEARS
from firmline.model.register import LOOKUPS_SCHEMA, UPDATES_SCHEMA
from firmline.model.star import DIM_ACTIVITY, DIM_BAND, DIM_COMMUNE, FACT, STAR
from firmline.operators.versioning import CloseOn
from firmline.plans import extracts, load, maintenance, serving
from firmline.plans.deliveries import VersionKeeper, apply_deliveries
from firmline.plans.revisions import RevisionLog, record_delivery_loads
from firmline.plans.warehouse import Warehouse
from firmline.quality import fact_checks, profile
from firmline.quality.audit import (
    Violations,
    IntegrityError,
    audit_star,
    refuse_breaches,
    report_violations,
)
from firmline.queries.catalogue import named_queries
from firmline.queries.settings import AS_OF_DATE
from firmline.session import build_session
from firmline.sources import files
from firmline.sources.database import Database
from firmline.sources.register import (
    SourceError,
    SourcePair,
    Sources,
    open_first_complete,
    read_history,
    read_source,
    read_stock,
)
from firmline.sources.table import Table
from firmline.streaming import ingest, live, monitoring
from firmline.streaming.job import StreamJob, run_continuously
from firmline.streaming.replay import read_parquet_stream

Command = Callable[[SparkSession, Namespace], object]

# Job name -> (job class, constructor arguments that follow the session and output folder).
STREAM_JOBS = {
    "staging-ingest": (ingest.StagingIngest, ("stock", "run_date")),
    "version-refresh": (ingest.VersionRefresh, ("stock", "history", "run_date")),
    "latest-state": (live.LatestState, ("run_date",)),
    "active-by-sector": (live.ActiveBySector, ("stock", "run_date")),
    "daily-declarations": (monitoring.DailyDeclarations, ("stock",)),
    "filing-bursts": (monitoring.FilingBursts, ()),
    "outdated-lookups": (monitoring.OutdatedLookups, ()),
}

# Query name -> (query function, table and date arguments that follow the fact table).
ANALYTICS_QUERIES = {
    "totals": (current.control_totals, ()),
    "top-sectors": (current.top_sectors, (DIM_ACTIVITY,)),
    "top-communes": (current.top_communes, (DIM_COMMUNE,)),
    "most-versioned": (current.most_versioned, ()),
    "size-bands": (current.active_by_band, (DIM_BAND,)),
    "employment": (current.employment_estimate, ()),
    "geography": (current.geography_rollup, ()),
    "specialisation": (current.sector_specialisation, ()),
    "past-register": (past.versions_as_of, ("past_day",)),
    "sector-evolution": (past.sector_evolution, ("past_day", DIM_ACTIVITY)),
    "activity-changes": (past.activity_change_timelines, ()),
    "creations": (demography.creations_per_year, ("years",)),
    "closures": (demography.closures_per_year, ("years",)),
    "net-balance": (demography.net_balance_by_sector, ("years",)),
    "transitions": (demography.activity_transitions, ("years",)),
    "survival": (demography.survival_curve, ("run_date", "years")),
    "duplicate-keys": (fact_checks.duplicate_versions, ()),
    "not-one-current": (fact_checks.not_one_current, ()),
    "missing-references": (fact_checks.missing_references, ("star", "run_date")),
    "broken-rows": (fact_checks.broken_row_rules, ()),
    "gaps": (fact_checks.breaks_in_continuity, ()),
    "overlaps": (fact_checks.overlaps, ()),
}

ARGUMENTS = {
    "scope": {
        "nargs": "*",
        "help": "department codes such as 69 or 2A, or ARA; none for the whole country",
    },
    "territories": {
        "nargs": "*",
        "help": "department codes or ARA, each measured apart",
    },
    "siret": {"help": "the establishment's number"},
    "statement": {"help": "a Spark SQL query"},
    "table": {
        "help": "a table's folder, any Parquet file or folder, or a table's name with --from-database"
    },
    "namespace": {"help": "the catalog's database in which the star is named"},
    "name": {"help": "one of the names that the command `queries` lists"},
    "job": {"choices": STREAM_JOBS},
    "question": {
        "choices": ANALYTICS_QUERIES,
        "metavar": "QUESTION",
        "help": "one of %(choices)s",
    },
    "--warehouse": {"help": "the warehouse's folder"},
    "--stock": {"help": "the stock's Parquet file, folder or glob"},
    "--history": {"help": "the history's Parquet file, folder or glob"},
    "--updates": {"help": "the Parquet file or folder of declared periods"},
    "--lookups": {"help": "the folder in which point-in-time requests arrive"},
    "--data": {"help": "the folder that holds the input files"},
    "--output": {"help": "the folder to write to"},
    "--fallback": {
        "nargs": 2,
        "metavar": ("STOCK", "HISTORY"),
        "help": "the pair to use if the first is incomplete",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the last day that counts; today",
    },
    "--past-day": {
        "type": date.fromisoformat,
        "default": AS_OF_DATE,
        "help": "the day to compare with; %(default)s",
    },
    "--close-on": {
        "choices": list(map(str, CloseOn)),
        "default": CloseOn.NEXT_VERSION,
        "help": "where versions end",
    },
    "--fraction": {
        "type": float,
        "default": 0.02,
        "help": "the share of each department to draw; %(default)s",
    },
    "--seed": {
        "type": int,
        "default": 42,
        "help": "the same seed draws the same sample; %(default)s",
    },
    "--every": {
        "help": "keep running on each day's date, with a batch at this interval, such as '1 minute'"
    },
    "--replace": {"action": "store_true", "help": "keep nothing of earlier loads"},
    "--strict": {"action": "store_true", "help": "publish no fact that breaks a rule"},
    "--max-loss": {
        "type": float,
        "help": "publish no fact whose key figures fall by more than this share",
    },
    "--from-database": {
        "action": "store_true",
        "help": "read from the database in spark.firmline.jdbc.url",
    },
    "--split-on": {
        "metavar": "COLUMN",
        "help": "read a database in parallel, by ranges of a date or number",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows of a result to print; %(default)s",
    },
}

LOAD_ARGUMENTS = ("scope", "--run-date", "--close-on", "--strict", "--max-loss")

_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `ARGUMENTS` entries. Its return value is printed."""

    def register(function: Command) -> Command:
        _COMMANDS.append((function, required, optional))
        return function

    return register


@command(
    "--stock", "--history", "--warehouse", optional=[*LOAD_ARGUMENTS, "--fallback"]
)
def rebuild(spark: SparkSession, args: Namespace) -> load.Rebuild:
    """Rebuild staging and the star schema from the source files."""
    return load.rebuild(
        args.warehouse,
        _open_sources(spark, args),
        args.run_date,
        args.scope,
        **_build_load_options(args),
    )


@command(
    "--stock", "--history", "--warehouse", optional=["scope", "--fallback", "--replace"]
)
def acquire(spark: SparkSession, args: Namespace) -> load.Acquisition:
    """Load the periods in scope into staging."""
    return load.acquire(
        args.warehouse, _open_sources(spark, args), args.scope, replace=args.replace
    )


@command("--warehouse", optional=[*LOAD_ARGUMENTS, "--replace"])
def historise(spark: SparkSession, args: Namespace) -> load.Historisation:
    """Refresh the star schema from staging. Use --replace to complete an interrupted rebuild."""
    return load.historise(
        args.warehouse,
        args.run_date,
        args.scope,
        replace=args.replace,
        **_build_load_options(args),
    )


@command(
    "--stock", "--history", "--updates", "--warehouse", optional=["scope", "--run-date"]
)
def deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply monthly deliveries of updates to the fact table."""
    updater = VersionKeeper(
        args.warehouse, read_stock(spark, args.stock), args.run_date, args.scope
    )
    updater.start_from(read_history(spark, args.history))
    return apply_deliveries(updater, read_source(spark, args.updates, UPDATES_SCHEMA))


@command("--stock", "--history", "--updates", "--output")
def log_revisions(spark: SparkSession, args: Namespace) -> str:
    """Append new deliveries to the revision log, which records when fact table versions were added and removed."""
    log = RevisionLog(spark, args.output)
    updates = read_source(spark, args.updates, UPDATES_SCHEMA)
    record_delivery_loads(
        log, read_stock(spark, args.stock), read_history(spark, args.history), updates
    )
    return f"the last load logged is that of {log.last_load()}"


@command("--warehouse", optional=["--run-date"])
def create(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing star schema tables and extend the calendar to the run date."""
    args.warehouse.create(args.run_date)
    return args.warehouse.sizes()


@command("--warehouse", optional=["--run-date"])
def reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop and recreate the star schema tables."""
    args.warehouse.reset(args.run_date)
    return args.warehouse.sizes()


@command("--warehouse", optional=["--run-date"])
def audit(spark: SparkSession, args: Namespace) -> str:
    """Count integrity violations in the star schema and fail if there are any."""
    refuse_breaches(_audit_warehouse(args))
    return "no rule is broken"


@command("--warehouse", optional=["--run-date"])
def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair the fact table's version histories without reading the source files."""
    maintenance.repair_fact(args.warehouse, args.warehouse.fact.read(), args.run_date)
    return args.warehouse.sizes()


@command("--stock", "--warehouse")
def purge(spark: SparkSession, args: Namespace) -> str:
    """Delete establishments that are no longer publishable and list the folders that still contain their rows."""
    stock = read_stock(spark, args.stock)
    maintenance.purge_restricted(args.warehouse, stock).orderBy(
        "code_departement"
    ).show(args.rows, truncate=False)
    folders = maintenance.find_folders_to_purge(args.warehouse, stock)
    return (
        "\n".join(["to complete the erasure, remove:", *folders])
        if folders
        else "no erased row is left on disk"
    )


@command("--stock", "--history", optional=["scope"])
def feasibility(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the source files before a load."""
    return profile.feasibility(
        read_stock(spark, args.stock), read_history(spark, args.history), args.scope
    )


@command("--stock", "--history", optional=["territories"])
def volumes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report source data volumes for each territory and for the whole country."""
    scopes = [*map(Scope.of, args.territories), NATIONAL_SCOPE]
    return profile.volumes(
        read_stock(spark, args.stock), read_history(spark, args.history), scopes
    )


@command("--stock", "--history", "--output", optional=["--fraction", "--seed"])
def sample(spark: SparkSession, args: Namespace) -> SourcePair:
    """Write a development sample of the stock and history files, with names removed."""
    stock = read_stock(spark, args.stock)
    history = read_history(spark, args.history)
    return extracts.write_sample(stock, history, args.output, args.fraction, args.seed)


@command("--warehouse", "--output", optional=["--past-day"])
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save and print the standard analyses."""
    report_df = _save_and_reload(
        build_analysis_report(args.warehouse.read(), args.past_day), args.output
    )
    return report_df.orderBy(
        ["section", "figure", "item"], ascending=[True, False, True]
    )


@command("question", "--warehouse", optional=["--past-day", "--run-date", "--output"])
def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis or quality check on the star schema. Use --output to save the full result as a table."""
    query_fn, input_names = ANALYTICS_QUERIES[args.question]
    star = args.warehouse.read()
    years = range(PLAUSIBLE_YEARS[0], args.run_date.year + 1)
    inputs = {
        **star,
        "star": star,
        "past_day": args.past_day,
        "run_date": args.run_date,
        "years": years,
    }
    result = _save_and_reload(
        query_fn(star[FACT], *(inputs[name] for name in input_names)), args.output
    )
    return result.orderBy(*result.columns)


@command("siret", "--warehouse")
def timeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print an establishment's version history."""
    return past.timeline(args.warehouse.fact.read(), args.siret)


@command("statement", "--warehouse")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the star schema's tables and views."""
    serving.name_for_session(args.warehouse)
    return spark.sql(args.statement)


@command("namespace", "--warehouse")
def serve(spark: SparkSession, args: Namespace) -> str:
    """Permanently register the star schema's tables and views in the catalog and print the table locations."""
    args.warehouse.serve_as(args.namespace)
    return "\n".join(
        folder for spec in STAR for folder in args.warehouse.served_copy(spec).folders()
    )


@command("--warehouse")
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the star schema to the database at spark.firmline.jdbc.url."""
    return serving.publish_to_database(
        args.warehouse.read(STAR), Database.from_settings(spark)
    )


@command("--warehouse", optional=["--run-date"])
def restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore the star schema from the database at spark.firmline.jdbc.url and report integrity violations."""
    args.warehouse.restore(
        serving.read_from_database(STAR, Database.from_settings(spark))
    )
    _audit_warehouse(args)
    return args.warehouse.sizes()


@command("table", "--output", optional=["--from-database", "--split-on"])
def export(spark: SparkSession, args: Namespace) -> str:
    """Export a table as ZSTD Parquet with camel-case column names, overwriting any previous export."""
    if args.from_database:
        df = Database.from_settings(spark).read(args.table, args.split_on)
    elif not files.list_matching_names(spark, args.table):
        raise FileNotFoundError(f"there is nothing at {args.table}")
    elif f"{files.qualified(spark, args.output)}/".startswith(
        f"{files.qualified(spark, args.table)}/"
    ):
        raise ValueError(f"{args.output} lies within the table that is exported")
    else:
        table = Table(spark, args.table)
        df = table.read() if table.exists() else spark.read.parquet(args.table)
    return f"{extracts.export_table(df, args.output).count()} rows exported"


@command("--stock", "--output", optional=["scope"])
def extract_stock(spark: SparkSession, args: Namespace) -> int:
    """Overwrite a table with the publishable stock rows in scope."""
    return extracts.extract_stock(
        read_stock(spark, args.stock), Table(spark, args.output), args.scope
    )


@command("--stock", "--history", "--output", optional=["scope"])
def extract_history(spark: SparkSession, args: Namespace) -> int:
    """Overwrite a table with the raw periods in scope, unless the extract is empty."""
    stock = read_stock(spark, args.stock)
    history = read_history(spark, args.history)
    return extracts.extract_history(
        stock, history, Table(spark, args.output), args.scope
    )


@command("--warehouse")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables that appends have fragmented across many folders."""
    for table in args.warehouse.tables():
        table.compact()


@command("--warehouse")
def superseded(spark: SparkSession, args: Namespace) -> str:
    """List the folders that the warehouse no longer needs."""
    return "\n".join(
        folder
        for table in args.warehouse.tables()
        for folder in table.superseded_folders()
    )


@command(
    "job",
    "--updates",
    "--output",
    optional=["--stock", "--history", "--lookups", "--run-date", "--every"],
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    job_type, input_names = STREAM_JOBS[args.job]
    schemas = (
        {"lookups": LOOKUPS_SCHEMA} if job_type is monitoring.OutdatedLookups else {}
    )
    schemas["updates"] = UPDATES_SCHEMA
    missing = [
        f"--{name}" for name in (*input_names, *schemas) if getattr(args, name) is None
    ]
    if missing:
        raise ValueError(f"{args.job} needs {' and '.join(missing)}")

    def create_job(run_date: date) -> StreamJob:
        readers = {"stock": read_stock, "history": read_history}
        inputs = (
            readers[name](spark, getattr(args, name)) if name in readers else run_date
            for name in input_names
        )
        return job_type(spark, args.output, *inputs)

    streams = [
        read_parquet_stream(spark, getattr(args, name), schema)
        for name, schema in schemas.items()
    ]
    if args.every:
        run_continuously(create_job, streams, args.every)
    else:
        create_job(args.run_date).catch_up(*streams)


@command()
def queries(spark: SparkSession, args: Namespace) -> str:
    """List the named queries."""
    return "\n".join(
        f"{name:32}{function.__doc__}" for name, function in named_queries().items()
    )


@command("name", "--data", optional=["--output"])
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder. Use --output to save the full result as a table."""
    queries_by_name = named_queries()
    if args.name not in queries_by_name:
        raise ValueError(f"no query is named {args.name!r}")
    return _save_and_reload(queries_by_name[args.name](spark, args.data), args.output)


def _save_and_reload(df: DataFrame, folder: str | None) -> DataFrame:
    """Overwrite the table in `folder` with `df` and read it back. Return `df` unchanged if `folder` is None."""
    if folder is None:
        return df
    table = Table(df.sparkSession, folder)
    table.overwrite(df)
    return table.read()


def _audit_warehouse(args: Namespace) -> Violations:
    star = args.warehouse.read(STAR)
    return report_violations(audit_star(star[FACT], star, args.run_date))


def _open_sources(spark: SparkSession, args: Namespace) -> Sources:
    fallback = [SourcePair("fallback", *args.fallback)] if args.fallback else []
    return open_first_complete(
        spark, [SourcePair("primary", args.stock, args.history), *fallback]
    )


def _build_load_options(args: Namespace) -> dict:
    quality_gate = refuse_breaches if args.strict else None
    return {
        "close_on": CloseOn(args.close_on),
        "gate": quality_gate,
        "max_loss": args.max_loss,
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="firmline",
        description="Build and query a history of business establishments.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function, required, optional in _COMMANDS:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=function)
        for argument in (*required, *optional, "--rows"):
            required_kwargs = (
                {"required": True}
                if argument in required and argument.startswith("--")
                else {}
            )
            subparser.add_argument(argument, **ARGUMENTS[argument], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmline").setLevel(logging.INFO)
    try:
        if "scope" in args:
            args.scope = Scope.of(*args.scope)
        spark = build_session()
        if "warehouse" in args:
            args.warehouse = Warehouse(spark, args.warehouse)
        result = args.run(spark, args)
    except (
        ValueError,
        FileNotFoundError,
        SourceError,
        IntegrityError,
        extracts.EmptyExtract,
    ) as error:
        print(f"firmline: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)
    return 0
