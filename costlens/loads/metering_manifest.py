"""A manifest of metering files, so that a load reads only the files relevant to its queries.

Each new file is read once to record the days it covers and each account's last metered hour.
A load then reads the files that determine each account's metering cutoff, plus those that cover a
day on which one of its queries ran. A query that ran for a week therefore still gets all its hours.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from costlens.functions.times import utc_date
from costlens.loads.file_records import FILE_IDENTITY, FileMetadataStore
from costlens.loads.store import CostStore
from costlens.operators.bounded import small_table
from costlens.operators.joins import union_by_name
from costlens.session import stored
from costlens.sources.footers import group_files_by_schema, list_files
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    METERING,
    STRING,
    TIMESTAMP,
    SchemaError,
    build_schema,
)
from costlens.sources.tables import BillingInputs, has_arrived, filter_by_accounts

_COVERAGE_SCHEMA = build_schema(
    account_locator=STRING, end_time=TIMESTAMP, available_at=TIMESTAMP
)


def _measure(scan: DataFrame) -> DataFrame:
    metering_df = METERING.conform(scan).select(
        "*", F.col("_metadata.file_path").alias("uri")
    )
    account_stats_df = metering_df.groupBy("uri", ACCOUNT).agg(
        F.count("*").alias("file_rows"),
        F.collect_set(utc_date("start_time")).alias("days"),
        *(F.max(name).alias(name) for name in ("end_time", "available_at")),
    )
    return account_stats_df.groupBy("uri").agg(
        F.sum("file_rows").alias("file_rows"),
        F.array_distinct(F.flatten(F.collect_set(F.sort_array("days")))).alias("days"),
        F.collect_list(F.struct(*_COVERAGE_SCHEMA.names)).alias("reach"),
    )


class MeteringManifest:
    """A manifest of the metering files under ``root``, kept in ``store``. Create one per load.

    Attributes:
        files: One row per existing file. ``days`` holds the UTC dates on which its hours start,
            and ``reach`` holds each account's latest ``end_time`` and ``available_at``.

    Raises:
        SchemaError: If a new file is corrupt or missing a column; the message names the file.
            Metering is shared, so nothing can be loaded until that file is fixed or removed.
    """

    def __init__(self, store: CostStore, root: str) -> None:
        stats_columns = {"days": ArrayType(DATE), "reach": ArrayType(_COVERAGE_SCHEMA)}
        self._records = FileMetadataStore(
            store, "metering_manifest", root, **stats_columns
        )
        listing_df = stored(list_files(store.spark, [root]))
        schema_groups = group_files_by_schema(
            self._records.unknown(listing_df), METERING
        )
        for group in schema_groups:
            if error := group.problem(METERING):
                raise SchemaError(f"{error} in {unquote(group.example)}")
        for corrupt_df in self._records.record(schema_groups, _measure):
            error, uri = corrupt_df.select("problem", "uri").first()
            raise SchemaError(f"{error} in {unquote(uri)}")
        self.files = stored(
            self._records.table.read().join(listing_df, FILE_IDENTITY, "semi")
        )

    def needed(
        self,
        days: Collection[date],
        accounts: Collection[str] | None,
        seen_at: datetime | None,
    ) -> DataFrame:
        """Return files that cover any of the UTC ``days`` or may hold an account's last visible hour.

        For the latter, of the files fully available by ``seen_at``, each account needs only the one
        with its latest end time.
        """
        coverage_df = filter_by_accounts(
            self.files.select("uri", F.inline("reach")), accounts
        )
        latest_uri = F.max(F.struct("end_time", "uri"))["uri"].alias("uri")
        latest_available_df = (
            coverage_df.filter(has_arrived(seen_at)).groupBy(ACCOUNT).agg(latest_uri)
        )
        file_days_df = self.files.select("uri", F.explode("days").alias("day"))
        selected_dfs = (
            latest_available_df,
            coverage_df.filter(~has_arrived(seen_at)),
            file_days_df.filter(F.col("day").isin(*days)),
        )
        return self.files.join(
            union_by_name(df.select("uri") for df in selected_dfs), "uri", "semi"
        )

    def rows(self, files_df: DataFrame) -> DataFrame:
        """Return a lazy scan of the metering in the given recorded files, without opening them."""
        scans = self._records.scans(stored(files_df.select("uri", "schema_digest")))
        empty_df = small_table(files_df.sparkSession, [], METERING.schema)
        return union_by_name(map(METERING.conform, scans or [empty_df]))


@dataclass(frozen=True)
class ManifestedInputs(BillingInputs):
    """Billing inputs that prune metering files for loads. Other jobs still see all the files."""

    manifest: MeteringManifest
    accounts: frozenset[str] | None = None
    seen_at: datetime | None = None

    @classmethod
    def around(
        cls,
        manifest: MeteringManifest,
        history: DataFrame,
        rate_sheet: DataFrame,
        balances: DataFrame,
    ) -> ManifestedInputs:
        """Build inputs from the metering in ``manifest`` and the other three tables."""
        return cls(
            history, manifest.rows(manifest.files), rate_sheet, balances, manifest
        )

    def only(self, accounts: Collection[str] | None) -> ManifestedInputs:
        if accounts is None:
            return self
        selected_accounts = (
            frozenset(accounts)
            if self.accounts is None
            else self.accounts & set(accounts)
        )
        return replace(self, **vars(super().only(accounts)), accounts=selected_accounts)

    def visible_at(self, seen_at: datetime | None) -> ManifestedInputs:
        if seen_at is None:
            return self
        return replace(
            super().visible_at(seen_at), seen_at=min(seen_at, self.seen_at or seen_at)
        )

    def metering_for(self, days: Collection[date] = ()) -> DataFrame:
        metering_df = self.manifest.rows(
            self.manifest.needed(days, self.accounts, self.seen_at)
        )
        return filter_by_accounts(metering_df, self.accounts).filter(
            has_arrived(self.seen_at)
        )
