"""Data quality checks for the costing input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import WAIT_COLUMNS, is_finished, ran_on_warehouse
from costlens.functions.numbers import sum_columns
from costlens.functions.times import HOUR_MS, add_micros, is_on_the_hour
from costlens.operators.joins import union_by_name
from costlens.operators.ranking import deduplicate_wide_rows
from costlens.plans.prices import BALANCE_COLUMNS, PRICE_FIELDS
from costlens.session import scratch_path
from costlens.sources.schemas import ACCOUNT_DAY_KEY, HISTORY, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import (
    DataLocation,
    read_balances,
    read_history,
    read_metering,
    read_rate_sheet,
)


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _is_null_or_negative(column: str) -> Column:
    return F.isnull(column) | (F.col(column) < 0)


def history_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for history rows violating the rule."""
    end_time = F.col("end_time")
    # Use decimals so that waits large enough to overflow a timestamp can still be compared with
    # the elapsed time.
    wait_micros = (
        sum(F.col(name).cast("decimal(19, 0)") for name in WAIT_COLUMNS) * 1000
    )
    elapsed_micros = F.unix_micros(end_time).cast("decimal(19, 0)") - F.unix_micros(
        "start_time"
    )
    return {
        "unfinished": ~is_finished(),
        "ends_before_start": is_finished() & (end_time < F.col("start_time")),
        "null_wait": _any_null(*WAIT_COLUMNS),
        "waits_exceed_run": is_finished() & (wait_micros > elapsed_micros),
        "no_warehouse_id": ran_on_warehouse() & F.isnull("warehouse_id"),
        "bad_cloud_credits": _is_null_or_negative("credits_used_cloud_services"),
    }


def quarantine_history(
    history: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Split the history into deduplicated clean and quarantine tables, and return the latter.

    Quarantined rows keep all columns and add the violated ``rules`` and a ``copies`` count.
    Neither output path may already exist.
    """
    history = HISTORY.conform(history)
    rules = history_validation_rules()
    is_invalid = F.coalesce(reduce(or_, rules.values()), F.lit(False))
    violations = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    rejected = (
        history.filter(is_invalid)
        .groupBy(history.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("rules", violations)
    )
    rejected.write.parquet(quarantine_path)
    deduplicate_wide_rows(history.filter(~is_invalid), QUERY_KEY).write.parquet(
        clean_path
    )
    return history.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)


def history_validation(
    spark: SparkSession, data_dir: DataLocation, target: str | None = None
) -> DataFrame:
    """Split the history into ``clean`` and ``quarantine`` under ``target``; list violations."""
    target = target or scratch_path(spark, "validation")
    history = read_history(spark, data_dir)
    quarantine = quarantine_history(history, f"{target}/clean", f"{target}/quarantine")
    return quarantine.select(*QUERY_KEY, F.explode("rules").alias("rule"), "copies")


def _count_failures(
    df: DataFrame, table: str, keys: Sequence[str], **rules: Column
) -> DataFrame:
    """Count failures in a single pass, with one row per rule and one for duplicate ``keys``."""
    checks = {f"{table}_{name}": F.count_if(rule) for name, rule in rules.items()}
    checks[f"{table}_shared_key"] = F.when(F.count("*") > 1, F.count("*"))
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("rows_checked"),
            *(n.alias(name) for name, n in checks.items()),
        )
        .agg(*sum_columns("rows_checked", *checks))
        .unpivot("rows_checked", list(checks), "check_name", "rows_failed")
        .select("check_name", "rows_checked", "rows_failed")
    )


def check_billing_inputs(
    metering: DataFrame, rate_sheet: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return the checked and failed row counts for each data quality check."""
    spans_one_hour = F.col("end_time") == add_micros("start_time", HOUR_MS * 1000)
    metering_checks = _count_failures(
        metering,
        "metering",
        [*WAREHOUSE_KEY, "start_time"],
        not_hourly=~(is_on_the_hour("start_time") & spans_one_hour),
        no_warehouse=F.isnull("warehouse_id"),
        bad_credits=_is_null_or_negative("credits_used_compute")
        | _is_null_or_negative("credits_used_cloud_services"),
    )
    rate_checks = _count_failures(
        rate_sheet,
        "rate",
        [*ACCOUNT_DAY_KEY, "usage_type"],
        incomplete=_any_null(*PRICE_FIELDS),
    )
    balance_checks = _count_failures(
        balances,
        "balance",
        ["date", "contract_number"],
        incomplete=_any_null("contract_number", *BALANCE_COLUMNS),
    )
    return union_by_name([metering_checks, rate_checks, balance_checks])


def billing_input_checks(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Count the metering, price and balance rows that are incomplete or have duplicate keys."""
    return check_billing_inputs(
        read_metering(spark, data_dir),
        read_rate_sheet(spark, data_dir),
        read_balances(spark, data_dir),
    )
