"""A manifest of history files, so that the work of a load scales with its new rows.

Each new file is read once to validate it and to record its schema, row count and end time range.
After that, a load reads it only if that range overlaps the load window. Folders are still listed
on every load, but listing opens no files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.history import is_finished
from costlens.loads.accounts import load_sources
from costlens.loads.file_records import FileMetadataStore
from costlens.loads.incremental import LoadRun, load_window
from costlens.loads.metering_manifest import ManifestedInputs, MeteringManifest
from costlens.loads.store import CostStore
from costlens.operators.bounded import small_table
from costlens.operators.joins import union_by_name
from costlens.operators.ranking import first_row_per_group
from costlens.session import stored
from costlens.sources.accounts import HistoryFolders, OpenedSources, get_account_errors
from costlens.sources.files import is_file
from costlens.sources.schemas import (
    ACCOUNT,
    HISTORY,
    LONG,
    METERING,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    InputTable,
)
from costlens.sources.tables import (
    BillingInputs,
    DataLocation,
    SomeAccounts,
    read_balances,
    read_rate_sheet,
)


class ManifestedFolders(HistoryFolders):
    """:class:`HistoryFolders` backed by a file manifest in ``store``. Create one per load.

    A corrupt file is not recorded. It fails its account on every load until it is fixed or removed,
    unless it was recorded while valid and the load does not need the data it held then. If metering
    is a folder of files, it gets a :class:`MeteringManifest` in the same store.
    """

    def __init__(
        self, store: CostStore, root: str, input_table: InputTable = HISTORY
    ) -> None:
        super().__init__(store.spark, root, input_table)
        stats_columns = {ACCOUNT: STRING, "first_end": TIMESTAMP, "last_end": TIMESTAMP}
        self.store = store
        self.records = FileMetadataStore(store, "manifest", root, **stats_columns)
        self._known_through = self.records.table.commit.number

    def shared_inputs(self, data_dir: DataLocation) -> BillingInputs:
        if isinstance(data_dir, SomeAccounts):
            return self.shared_inputs(data_dir.path).only(data_dir.accounts)
        if is_file(self.spark, METERING.path_in(data_dir)):
            return super().shared_inputs(data_dir)
        return ManifestedInputs.around(
            MeteringManifest(self.store, METERING.path_in(data_dir)),
            small_table(self.spark, [], HISTORY.schema),
            read_rate_sheet(self.spark, data_dir),
            read_balances(self.spark, data_dir),
        )

    def files(self, window_df: DataFrame | None) -> DataFrame:
        """Return each file's latest record, with ``is_new`` and ``is_needed`` flags for this load.

        ``first_end`` and ``last_end`` cover finished queries only, and are null if there are none.
        """
        latest_df = first_row_per_group(
            self.records.table.read(), ["uri"], [F.desc("recorded_in")]
        )
        latest_df = latest_df.withColumn(
            "is_new", F.col("recorded_in") > self._known_through
        )
        if window_df is None:
            return latest_df.withColumn("is_needed", F.lit(True))
        overlaps_window = F.expr(
            "last_end > after AND first_end <= through"
        ).eqNullSafe(True)
        joined_df = latest_df.join(window_df, ACCOUNT, "left")
        return joined_df.withColumn("is_needed", overlaps_window).drop(
            "after", "through"
        )

    def open_folders(
        self, folders: list[str], window_df: DataFrame | None
    ) -> OpenedSources:
        listing_df = stored(self.files_in(folders))
        valid_groups, invalid_dfs = self.sort_files(self.records.unknown(listing_df))
        invalid_dfs += self.records.record(valid_groups, self._measure)
        current_files_df = stored(self.files(window_df).join(listing_df, "uri", "semi"))
        # Row validation checks every new file, even if none of its rows can be loaded.
        should_read = F.col("is_needed") | (
            F.col("is_new") & (self.declared is not HISTORY)
        )
        skipped_df = current_files_df.filter(~should_read)
        account_errors = get_account_errors(
            df.join(skipped_df, "uri", "anti") for df in invalid_dfs
        )
        selected_df = current_files_df.filter(
            should_read & ~F.col(ACCOUNT).isin(list(account_errors))
        )
        return self.records.scans(selected_df), account_errors

    def usage(self, window_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
        """Return :meth:`files` with ``rows_loaded``, each file's query count in ``loaded_df``."""
        files_df = stored(self.files(window_df))
        scans = self.records.scans(files_df.filter("is_needed"))
        if not scans:
            return files_df.withColumn("rows_loaded", F.lit(0).cast(LONG))
        query_keys_df = union_by_name(
            self._by_file(scan_df, *QUERY_KEY) for scan_df in scans
        )
        # The join co-locates duplicates of a query, so deduplication needs no extra shuffle.
        matched_df = query_keys_df.join(
            loaded_df.select(*QUERY_KEY).hint("merge"), list(QUERY_KEY)
        ).distinct()
        counts_df = matched_df.groupBy("uri").agg(F.count("*").alias("rows_loaded"))
        return files_df.join(counts_df, "uri", "left").fillna({"rows_loaded": 0})

    def _measure(self, scan_df: DataFrame) -> DataFrame:
        finished_end_time = F.when(is_finished(), F.col("end_time"))
        grouped_by_file = self._by_file(scan_df, "end_time").groupBy("uri")
        return grouped_by_file.agg(
            F.count("*").alias("file_rows"),
            F.min(finished_end_time).alias("first_end"),
            F.max(finished_end_time).alias("last_end"),
        )

    def _by_file(self, scan_df: DataFrame, *columns: str) -> DataFrame:
        return self.declared.conform(scan_df).selectExpr(
            "_metadata.file_path AS uri", *columns
        )


def load_new_files(
    root: str,
    data_dir: DataLocation,
    store: CostStore,
    config: CostingConfig,
    seen_at: datetime | None = None,
) -> DataFrame:
    """Load every account with a folder under ``root`` and return a per-file usage report."""
    sources = ManifestedFolders(store, root)
    load_sources(sources.accounts(), sources, data_dir, store, config, seen_at)
    run = LoadRun.from_note(store.enriched.commit.note["run"])
    window_df = load_window(sources.shared_inputs(data_dir), run, config.time_zone)
    return sources.usage(window_df, store.enriched.last_batch()).withColumn(
        "as_of", F.lit(run.as_of)
    )
