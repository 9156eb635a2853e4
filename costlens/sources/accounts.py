"""Account discovery and readers for each account's query history."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from copy import copy
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.operators.bounded import collect_bounded, small_table
from costlens.operators.joins import union_by_name
from costlens.sources.files import list_file_names
from costlens.sources.footers import (
    SchemaGroup,
    get_error_message,
    group_files_by_schema,
    list_files,
    build_file_listing,
)
from costlens.sources.schemas import ACCOUNT, HISTORY, STRING, InputTable, build_schema
from costlens.sources.tables import (
    BillingInputs,
    DataLocation,
    deduplicate_queries,
    read_catalog,
    read_history,
)

_FOLDER_PREFIX = f"{ACCOUNT}="

# DataFrames that together cover the valid accounts, and an error message per failed account.
OpenedSources = tuple[list[DataFrame], dict[str, str]]


def session_catalog(spark: SparkSession) -> DataFrame:
    """Return the database names visible to the session, uppercased to match account locators."""
    names = [(database.name.upper(),) for database in spark.catalog.listDatabases()]
    return small_table(spark, names, build_schema(database_name=STRING))


def listed_accounts(catalog_df: DataFrame, config: CostingConfig) -> DataFrame:
    """Return the distinct accounts that have a history database in ``catalog_df``."""
    suffix = config.database_suffix
    return (
        catalog_df.filter(F.col("database_name").endswith(suffix))
        .select(F.replace("database_name", F.lit(suffix)).alias(ACCOUNT))
        .filter(F.col(ACCOUNT) != "")
        .distinct()
    )


def _fold_ascii_case(name: str) -> bytes:
    return name.encode().upper()


def select_accounts(selector: str, known_accounts: Collection[str]) -> list[str]:
    """Resolve ``selector``, either ``ALL`` or comma-separated names, to a list of accounts.

    Case, surrounding whitespace and duplicates are ignored. Matches use the spelling in
    ``known_accounts``. Unknown names are returned as given so that they can be reported as failures.
    """
    if _fold_ascii_case(selector.strip()) == b"ALL":
        return sorted(set(known_accounts))
    requested = {
        _fold_ascii_case(name): name
        for name in map(str.strip, selector.split(","))
        if name
    }
    matched = {
        account for account in known_accounts if _fold_ascii_case(account) in requested
    }
    unknown = requested.keys() - map(_fold_ascii_case, matched)
    return sorted([*matched, *(requested[key] for key in unknown)])


def get_account_errors(invalid_listings: Iterable[DataFrame]) -> dict[str, str]:
    """Return one error message per account from file listings with a ``problem`` column."""
    listings = [
        df.select(ACCOUNT, F.struct("uri", "problem").alias("file"))
        for df in invalid_listings
    ]
    first_errors = (
        collect_bounded(union_by_name(listings).groupBy(ACCOUNT).agg(F.min("file")))
        if listings
        else []
    )
    return {
        account: f"{error} in {unquote(uri)}" for account, (uri, error) in first_errors
    }


class HistorySources(ABC):
    """Base class for per-account history sources, conformed to the ``declared`` table schema.

    Attributes:
        regroup: Whether a load should repartition the rows by end date before writing them.
    """

    regroup = True

    def __init__(self, spark: SparkSession, declared: InputTable = HISTORY) -> None:
        self.spark = spark
        self.declared = declared
        self._listed: Collection[str] | None = None

    def limited_to(self, catalog_accounts: Collection[str]) -> Self:
        """Return a copy that reports any account missing from ``catalog_accounts`` as failed."""
        restricted = copy(self)
        restricted._listed = catalog_accounts
        return restricted

    @abstractmethod
    def open(
        self, accounts: Sequence[str], time_window: DataFrame | None
    ) -> OpenedSources:
        """Validate the sources of ``accounts`` and scan the valid ones with their stored schemas."""

    def read(
        self, accounts: Collection[str], time_window: DataFrame | None = None
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return the history of the valid ``accounts`` and an error message per failed account.

        ``time_window`` gives each account's end time range, from ``after`` (exclusive) to
        ``through`` (inclusive). It is a pruning hint: a source may skip rows outside the range.
        """
        unlisted = set() if self._listed is None else set(accounts) - set(self._listed)
        scans, errors = self.open(sorted(set(accounts) - unlisted), time_window)
        scans = scans or [small_table(self.spark, [], HISTORY.schema)]
        history_df = union_by_name(map(self.declared.conform, scans)).filter(
            ~F.col(ACCOUNT).isin(list(errors))
        )
        return history_df, errors | dict.fromkeys(
            unlisted, "the catalog lists no such account"
        )

    def shared_inputs(self, data_dir: DataLocation) -> BillingInputs:
        """Read the tables in ``data_dir`` that all accounts share, with an empty history."""
        return BillingInputs.read(
            self.spark, data_dir, small_table(self.spark, [], HISTORY.schema)
        )

    def sort_files(
        self, files_df: DataFrame
    ) -> tuple[list[SchemaGroup], list[DataFrame]]:
        """Split files into valid schema groups and listings of invalid files with their ``problem``."""
        valid_groups, invalid_listings = [], []
        for group in group_files_by_schema(files_df, self.declared):
            if error := group.problem(self.declared, HISTORY.schema[ACCOUNT]):
                invalid_listings.append(group.files.withColumn("problem", F.lit(error)))
            else:
                valid_groups.append(group)
        return valid_groups, invalid_listings


class HistoryFolders(HistorySources):
    """History stored under ``root``, in one ``account_locator=<name>`` Parquet directory per account.

    The files of all accounts are validated in one pass, and files with the same schema share a scan.
    """

    def __init__(
        self, spark: SparkSession, root: str, declared: InputTable = HISTORY
    ) -> None:
        super().__init__(spark, declared)
        self.root = root
        # Paths come only from the directory listing, so account names are never treated as globs.
        self._folders = {
            unquote(name.removeprefix(_FOLDER_PREFIX)): f"{root}/{name}"
            for name in list_file_names(spark, root, _FOLDER_PREFIX)
        }

    def accounts(self) -> list[str]:
        """Return the accounts that have a history directory."""
        return sorted(self._folders)

    def open(
        self, accounts: Sequence[str], time_window: DataFrame | None
    ) -> OpenedSources:
        missing = accounts - self._folders.keys()
        directories = [
            self._folders[account] for account in accounts if account not in missing
        ]
        scans, errors = (
            self.open_folders(directories, time_window) if directories else ([], {})
        )
        return scans, errors | dict.fromkeys(
            missing, "the account has no history source"
        )

    def open_folders(
        self, directories: list[str], time_window: DataFrame | None
    ) -> OpenedSources:
        """Validate and scan the given account ``directories``. See :meth:`open`."""
        valid_groups, invalid_listings = self.sort_files(self.files_in(directories))
        if len(valid_groups) == 1 and not invalid_listings:
            df = self.spark.read.load(
                directories, "parquet", valid_groups[0].schema, basePath=self.root
            )
            return [df], {}
        return [
            group.scan(basePath=self.root) for group in valid_groups
        ], get_account_errors(invalid_listings)

    def files_in(self, directories: list[str]) -> DataFrame:
        """List the files in ``directories`` and their ``column=value`` partitions, with the account."""
        encoded_account = F.regexp_extract(
            "uri", f".*/{_FOLDER_PREFIX}([^/]+)(/[^/]+=[^/]+)*/[^/]+$", 1
        )
        # The name is percent-encoded in the directory name and again in the URI; + is literal in both.
        account = F.url_decode(
            F.url_decode(F.replace(encoded_account, F.lit("+"), F.lit("%252B")))
        )
        files_df = list_files(self.spark, directories, recursiveFileLookup=True)
        return files_df.filter(encoded_account != "").withColumn(ACCOUNT, account)


class HistoryTables(HistorySources):
    """History stored in a catalog table named ``table`` in each account's history database."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        config: CostingConfig,
        declared: InputTable = HISTORY,
    ) -> None:
        super().__init__(spark, declared)
        self.table = table
        self.suffix = config.database_suffix

    def open(
        self, accounts: Sequence[str], time_window: DataFrame | None
    ) -> OpenedSources:
        scans, listings, errors = [], [], {}
        for account in accounts:
            name_parts = (
                name.replace("`", "``") for name in (account + self.suffix, self.table)
            )
            try:
                df = self.spark.table(".".join(f"`{part}`" for part in name_parts))
                df = df.withColumn(ACCOUNT, F.lit(account))
                self.declared.check(df.schema)
                files = [uri for uri in df.inputFiles() if uri.endswith(".parquet")]
            except Exception as error:
                errors[account] = get_error_message(error)
            else:
                scans.append(df)
                listings.append(
                    build_file_listing(self.spark, files).withColumn(
                        ACCOUNT, F.lit(account)
                    )
                )
        invalid_listings = (
            self.sort_files(union_by_name(listings))[1] if listings else []
        )
        return scans, errors | get_account_errors(invalid_listings)


def discover_accounts(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the accounts that have a history database, with their query count and start time range."""
    stats_df = (
        deduplicate_queries(read_history(spark, data_dir), "start_time")
        .groupBy(ACCOUNT)
        .agg(
            F.count("*").alias("queries"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    accounts_df = listed_accounts(read_catalog(spark, data_dir), config)
    return accounts_df.join(stats_df, ACCOUNT, "left").fillna({"queries": 0})
