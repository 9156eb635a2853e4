"""Read the input tables from a directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.times import timestamp_literal
from costlens.operators.joins import union_by_name
from costlens.sources.files import is_file
from costlens.sources.footers import group_files_by_schema, list_files
from costlens.sources.schemas import (
    ACCOUNT,
    BALANCES,
    CATALOG,
    HISTORY,
    METERING,
    QUERY_KEY,
    RATE_SHEET,
    InputTable,
    SchemaError,
)


@dataclass(frozen=True)
class SomeAccounts:
    """An input directory with a filter that restricts scans to the given ``accounts``.

    Every report accepts one in place of a directory path.
    """

    path: str
    accounts: tuple[str, ...]


DataLocation = str | SomeAccounts


def filter_by_accounts(df: DataFrame, accounts: Collection[str] | None) -> DataFrame:
    """Filter ``df`` to ``accounts``. No-op if that is None or ``df`` has no account column."""
    if accounts is None or ACCOUNT not in df.columns:
        return df
    return df.filter(F.col(ACCOUNT).isin(sorted(accounts)))


def has_arrived(cutoff: datetime | None) -> Column:
    """Match rows whose ``available_at`` is null or not after ``cutoff``; all rows if it is None."""
    if cutoff is None:
        return F.lit(True)
    return F.isnull("available_at") | (
        F.col("available_at") <= timestamp_literal(cutoff)
    )


def read_table(
    spark: SparkSession, data_dir: DataLocation, table: InputTable
) -> DataFrame:
    """Read a table into its declared schema from files that may differ in column order and types.

    Raises:
        SchemaError: If a file is corrupt or has missing or incompatible columns. The message
            identifies the file or the columns.
    """
    if isinstance(data_dir, SomeAccounts):
        return filter_by_accounts(
            read_table(spark, data_dir.path, table), data_dir.accounts
        )
    path = table.path_in(data_dir)
    schema_groups = (
        []
        if is_file(spark, path)
        else group_files_by_schema(list_files(spark, [path]), table)
    )
    for group in schema_groups:
        if error := group.problem(table):
            raise SchemaError(f"{error} in {unquote(group.example)}")
    if len(schema_groups) > 1:
        return union_by_name(
            table.conform(group.scan(basePath=path)) for group in schema_groups
        )
    return table.conform(
        spark.read.load(
            path, "parquet", schema_groups[0].schema if schema_groups else None
        )
    )


def read_history(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the query history of all accounts, including duplicate rows."""
    return read_table(spark, data_dir, HISTORY)


def read_metering(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read credits per account, warehouse and hour. Rows for one warehouse-hour are additive."""
    return read_table(spark, data_dir, METERING)


def read_rate_sheet(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read published prices per account, day and usage type, without filling gaps."""
    return read_table(spark, data_dir, RATE_SHEET)


def read_balances(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the organisation's prepaid balance per day and contract."""
    return read_table(spark, data_dir, BALANCES)


def read_catalog(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the database catalog, which includes each account's history database."""
    return read_table(spark, data_dir, CATALOG)


def select_query_columns(
    history: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Select the query key, ``columns`` and ``derived`` columns from ``history``."""
    aliased_columns = (column.alias(name) for name, column in derived.items())
    return history.select(*dict.fromkeys((*QUERY_KEY, *columns)), *aliased_columns)


def deduplicate_queries(
    history: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return one row per query with its key, ``columns`` and ``derived`` columns.

    Rows with the same key are exact duplicates, so they are also equal in any projection.
    Duplicates are combined map-side, and only the selected columns are shuffled.
    """
    return select_query_columns(history, *columns, **derived).distinct()


@dataclass(frozen=True)
class BillingInputs:
    """The four input tables for cost calculation, in their declared schemas."""

    history: DataFrame
    metering: DataFrame
    rate_sheet: DataFrame
    balances: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: DataLocation,
        history: DataFrame | None = None,
    ) -> BillingInputs:
        """Read the tables from ``data_dir``, using the supplied ``history`` if there is one."""
        return cls(
            read_history(spark, data_dir) if history is None else history,
            read_metering(spark, data_dir),
            read_rate_sheet(spark, data_dir),
            read_balances(spark, data_dir),
        )

    @classmethod
    def of(
        cls,
        history: DataFrame,
        metering: DataFrame,
        rate_sheet: DataFrame,
        balances: DataFrame,
    ) -> BillingInputs:
        """Build the inputs from existing DataFrames, validating and casting each one."""
        return cls(
            HISTORY.conform(history),
            METERING.conform(metering),
            RATE_SHEET.conform(rate_sheet),
            BALANCES.conform(balances),
        )

    def only(self, accounts: Collection[str] | None) -> BillingInputs:
        """Filter the inputs to ``accounts``. Their costs do not depend on other accounts."""
        tables = self.history, self.metering, self.rate_sheet, self.balances
        return BillingInputs(*(filter_by_accounts(df, accounts) for df in tables))

    def visible_at(self, cutoff: datetime | None) -> BillingInputs:
        """Exclude rows known to have arrived after ``cutoff``, if one is given."""
        if cutoff is None:
            return self
        is_available = has_arrived(cutoff)
        return replace(
            self,
            history=self.history.filter(is_available),
            metering=self.metering.filter(is_available),
        )

    def metering_for(self, days: Collection[date] = ()) -> DataFrame:
        """Return at least the metering starting on the UTC ``days`` and each account's last hour."""
        return self.metering
