"""Data profiling and volume checks on the raw sources before a load."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.functions.codes import is_public
from firmline.functions.dates import day_literal
from firmline.functions.naming import quoted
from firmline.functions.scope import Scope
from firmline.model.codes import (
    ACTIVE,
    CALENDAR_START,
    LATEST_PLAUSIBLE_END,
    NOT_REPORTED,
    WITHHELD,
)
from firmline.model.register import (
    BAND,
    COMMUNE,
    DIFFUSION,
    END,
    START,
    STATE,
    USUAL_NAME,
)
from firmline.operators.constraints import any_of
from firmline.operators.keyed import count_by

log = logging.getLogger(__name__)

# Spark skips whole-stage codegen for aggregates with more than 100 fields, so wide tables are profiled in batches.
_COLUMNS_PER_SCAN = 20


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Map each column name to its data type, reporting `timestamp_ntz` as `timestamp`."""
    return {name: data_type.removesuffix("_ntz") for name, data_type in df.dtypes}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type and null count, plus blank count, placeholder count and max length for strings.

    Columns are discovered at run time, and each is scanned once.
    """
    batch_dfs = []
    for table_name, df in tables.items():
        stats_exprs = [
            _column_stats_expr(i, *column)
            for i, column in enumerate(get_column_types(df).items(), 1)
        ]
        for offset in range(0, len(stats_exprs), _COLUMNS_PER_SCAN):
            batch_stats = F.array(*stats_exprs[offset : offset + _COLUMNS_PER_SCAN])
            batch_dfs.append(
                df.agg(
                    F.lit(table_name).alias("table_name"), batch_stats.alias("columns")
                )
            )
    profile_df = reduce(DataFrame.unionByName, batch_dfs).select(
        "table_name", F.inline("columns")
    )
    return profile_df.select("*", "figures.*").drop("figures")


def _column_stats_expr(ordinal: int, name: str, data_type: str) -> Column:
    quoted_name = quoted(name)
    string_stats_sql = f"""
        count_if(trim({quoted_name}) = '') AS nb_blank,
        count_if({quoted_name} IN ('{NOT_REPORTED}', '{WITHHELD}')) AS nb_placeholder,
        max(length({quoted_name})) AS max_length"""
    non_string_stats_sql = "bigint(NULL) AS nb_blank, bigint(NULL) AS nb_placeholder, int(NULL) AS max_length"
    stats_sql = string_stats_sql if data_type == "string" else non_string_stats_sql
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(ordinal).alias("ordinal"),
        F.lit(data_type).alias("data_type"),
        F.expr(
            f"struct(count(*) AS nb_rows, count(*) - count({quoted_name}) AS nb_null, {stats_sql}) AS figures"
        ),
    )


def profile_column_variability(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per table and column, all establishments (`nb_sirets`) and those with multiple values (`nb_varying`).

    This shows which columns need history tracking. Null counts as a distinct value. Values are compared by 64-bit
    hash, so the aggregation state is two numbers per establishment and column, regardless of row count or value size.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        names = [name for name in df.columns if name != "siret"]
        hashes = [F.xxhash64(quoted(name)) for name in names]
        varying_flags = F.array(
            *(F.min(hash_col) != F.max(hash_col) for hash_col in hashes)
        )
        establishments = (
            df.dropna(subset=["siret"])
            .groupBy("siret")
            .agg(varying_flags.alias("varies"))
        )
        flags_df = establishments.select(
            F.explode(F.map_from_arrays(F.lit(names), "varies")).alias("name", "varies")
        )
        group_cols = [
            F.lit(table_name).alias("table_name"),
            F.col("name").alias("column_name"),
        ]
        return count_by(
            flags_df,
            group_cols,
            {"nb_sirets": F.lit(True), "nb_varying": F.col("varies")},
        )

    return reduce(
        DataFrame.unionByName, (profile_table(*item) for item in tables.items())
    )


def _out_of_range_date_conditions() -> tuple[Column, Column]:
    """Return two conditions: the period starts before `CALENDAR_START`, and it ends after `LATEST_PLAUSIBLE_END`."""
    return F.col(START) < day_literal(CALENDAR_START), F.col(END) > day_literal(
        LATEST_PLAUSIBLE_END
    )


def find_out_of_range_periods(history: DataFrame) -> DataFrame:
    """Return periods with an out-of-range date, with `fault` set to `start`, `end` or `both`."""
    invalid_start, invalid_end = _out_of_range_date_conditions()
    error_type = (
        F.when(invalid_start & invalid_end, "both")
        .when(invalid_start, "start")
        .otherwise("end")
    )
    invalid_df = history.filter(invalid_start | invalid_end).select(
        "siret", START, END, error_type
    )
    return invalid_df.toDF("siret", "date_debut", "date_fin", "fault")


def feasibility(stock: DataFrame, history: DataFrame, scope: Scope) -> DataFrame:
    """Return one row counting public and active establishments in scope, and source placeholders and invalid dates.

    Active status comes from the stock. The warehouse also counts unknown states, so its total may be slightly higher.
    """
    log.info("stock columns: %s", get_column_types(stock))
    log.info("history columns: %s", get_column_types(history))
    is_loadable = is_public() & scope.contains(COMMUNE)
    stock_metrics = {
        "nb_diffusibles": is_loadable,
        "nb_actifs": is_loadable & (F.col(STATE) == ACTIVE),
        "nb_nn": F.col(BAND) == NOT_REPORTED,
    }
    history_metrics = {
        "nb_nd": F.col(USUAL_NAME) == WITHHELD,
        "nb_dates_aberrantes": any_of(_out_of_range_date_conditions()),
    }
    counts = count_by(stock, [], stock_metrics).unionByName(
        count_by(history, [], history_metrics), allowMissingColumns=True
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))


def volumes(stock: DataFrame, history: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Count stock rows, public stock rows and periods (regardless of diffusion status) for each scope.

    The national scope also includes periods with no stock row. All scopes are computed in one pass over each source.
    """
    period_counts = history.groupBy("siret").agg(F.count("*").alias("periods"))
    sites = stock.select(
        "siret", COMMUNE, DIFFUSION, F.lit(True).alias("in_stock")
    ).join(period_counts, "siret", "full")

    def scope_stats_expr(scope: Scope) -> Column:
        in_scope = scope.contains(COMMUNE)
        return F.struct(
            F.lit(scope.name).alias("scope_name"),
            F.count_if(in_scope & F.col("in_stock")).alias("nb_stock"),
            F.count_if(in_scope & is_public()).alias("nb_diffusibles"),
            F.coalesce(F.sum(F.when(in_scope, F.col("periods"))), F.lit(0)).alias(
                "nb_periods"
            ),
        )

    return sites.agg(F.array(*map(scope_stats_expr, scopes)).alias("scopes")).select(
        F.inline("scopes")
    )
