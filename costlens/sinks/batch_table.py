"""Parquet tables that are updated through atomic batch commits.

Plain Parquet has no transactions, so each batch is written to its own directory and becomes visible
only when a small commit file references it. A job that fails midway leaves the table unchanged, and
writes never affect concurrent readers because nothing is overwritten::

    data/batch=<id>/period=<date>/...
    commits/commit-<number>.json

Concurrency is optimistic: a stale writer fails on its next commit, and can then refresh and retry
with the same batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costlens.functions.times import utc_date
from costlens.operators.bounded import (
    collect_bounded,
    collect_distinct_dates,
    small_table,
)
from costlens.operators.joins import lookup
from costlens.operators.shards import ShardingScheme
from costlens.sinks.catalog_name import CatalogViews, BatchPartition
from costlens.sinks.parquet import append_parquet
from costlens.sources.files import (
    qualify_path,
    list_file_names,
    write_text_atomically,
    read_text,
    delete_directory,
)
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)

FILE_BYTES = 128 << 20
# Size range, in multiples of the target file size, of the periods compacted without a shuffle.
# Smaller periods do not justify a separate scan; too many tasks would open a larger period's files.
_LEAST_MERGED, _MOST_MERGED = 1 / 32, 8
_SCANS_PER_JOB = 64

_FOLDER_COLUMNS = build_schema(batch=STRING, period=DATE)
_FILE_COLUMNS = build_schema(file_path=STRING, file_size=LONG)


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state.

    Attributes:
        number: Sequential commit number, starting at 1.
        label: Idempotency key of the write, so that a retry can detect it was already committed.
        batch: ID of the batch added by this commit, if any.
        periods: Maps each period's start date to the batches that contain its rows.
        note: Writer metadata that applies to this commit only.
        lasting: Table properties that later commits inherit until they are overwritten.
        added_in: Maps each active batch to the number of the commit that added it.
    """

    number: int = 0
    label: str | None = None
    batch: str | None = None
    periods: dict[str, list[str]] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)
    lasting: dict[str, Any] = field(default_factory=dict)
    added_in: dict[str, int] = field(default_factory=dict)

    def parts(self) -> list[BatchPartition]:
        """Return the partitions referenced by this commit."""
        partitions = (
            (period, batch)
            for period, batches in self.periods.items()
            for batch in batches
        )
        return [
            BatchPartition(period, batch, self.added_in.get(batch, 0))
            for period, batch in partitions
        ]


def _commit_file_name(number: int) -> str:
    return f"commit-{number:010d}.json"


def _filter_account_range(
    df: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    """Filter to accounts in ``[start, end)``. None means unbounded; null accounts sort first."""
    if start is not None:
        df = df.filter(F.col(ACCOUNT) >= start)
    return df if end is None else df.filter(F.isnull(ACCOUNT) | (F.col(ACCOUNT) < end))


@dataclass
class BatchTable:
    """A table partitioned by day or month. A nonexistent ``path`` is treated as an empty table.

    Attributes:
        dated_by: Non-null date or timestamp column that determines a row's period.
        monthly: Whether to partition by month instead of by day.
        by_account: Whether to subpartition each period by account.
        order: Sort columns within each file. Defaults to account and ``dated_by``.
        name: Optional name of a catalog view that always exposes the committed rows.
        hidden: Columns excluded from the view.
        date_column: Name of the period column in the ``<name>_by_date`` view. Filters on it
            use partition pruning.
        compression: Compression codec for new files. A table may mix codecs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str
    monthly: bool = False
    by_account: bool = False
    order: Sequence[str] = ()
    name: str | None = None
    hidden: Sequence[str] = ()
    date_column: str = "period"
    compression: str = "zstd"
    commit: Commit = field(init=False)
    _own_batches: set[str] = field(init=False, default_factory=set)

    def __post_init__(self) -> None:
        self.refresh()
        self._refresh_view()

    def refresh(self) -> None:
        """Load the latest commit, which may have been written by another job."""
        self.commit = self._latest_commit()

    def holds(self, label: str) -> bool:
        """Return whether the last commit has the given ``label``."""
        return self.commit.label == label

    def periods(self) -> list[date]:
        """Return the start date of each non-empty period."""
        return sorted(map(date.fromisoformat, self.commit.periods))

    def last_periods(self) -> list[date]:
        """Return the start date of each period that the last commit added rows to."""
        batch = self.commit.batch
        batches_by_period = self.commit.periods
        return [
            period
            for period in self.periods()
            if batch in batches_by_period[period.isoformat()]
        ]

    def split_periods(self) -> list[date]:
        """Return the start date of each period that spans multiple batches."""
        return [
            period
            for period in self.periods()
            if len(self.commit.periods[period.isoformat()]) > 1
        ]

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct dates in the ``dated_by`` column of ``df``."""
        return collect_distinct_dates(df, self._day())

    def shards_for(self, df: DataFrame, keys: Sequence[str]) -> ShardingScheme:
        """Return a sharding scheme that lets ``df`` be staged in few files without a rebalance."""
        return ShardingScheme.of(
            df, keys, self._period(), *map(F.col, self._levels()[1:])
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or all rows of each period that contains one of ``days``."""
        return self._scan(self._parts(days))

    def all_stored_rows(self) -> DataFrame:
        """Read all files, including superseded and orphaned ones, with each row's ``file_path``."""
        return self._scan(self._stored_parts(), _FILE_COLUMNS)

    def last_batch(self) -> DataFrame:
        """Read the rows added by the last commit."""
        return self._scan(
            [(self.commit.batch, period.isoformat()) for period in self.last_periods()]
        )

    def staged(self, batch: str) -> DataFrame:
        """Read the rows of ``batch``, whether or not it has been committed."""
        return self._scan([(batch, period) for period in self._periods_in(batch)])

    def append(
        self, df: DataFrame, label: str, regroup: bool = True, **note: Any
    ) -> None:
        """Append ``df``, unless the last commit already has this ``label``."""
        if not self.holds(label):
            self.adopt(self.stage(df, regroup), label, **note)

    def replace(
        self, days: Iterable[date], df: DataFrame, label: str, **note: Any
    ) -> None:
        """Overwrite the periods of ``days`` with ``df``, unless the last commit has ``label``."""
        if not self.holds(label):
            self.adopt(self.stage(df), label, days, **note)

    def upsert(self, keys_df: DataFrame, updates_df: DataFrame, label: str) -> None:
        """Replace the stored rows that match a key in ``keys_df`` with ``updates_df``."""
        days = self.days_of(keys_df)
        unmatched_df = lookup(self.read(days), keys_df, keys_df.columns, "left_anti")
        self.replace(days, unmatched_df.unionByName(updates_df), label)

    def annotate(self, **note: Any) -> None:
        """Write a metadata-only commit with the given ``note``."""
        self.adopt(None, None, **note)

    def adopt(
        self,
        batch: str | None,
        label: str | None,
        overwrite_days: Iterable[date] = (),
        lasting: Mapping[str, Any] | None = None,
        **note: Any,
    ) -> None:
        """Commit a staged ``batch`` (None for no rows), replacing the periods of ``overwrite_days``.

        Raises:
            FileExistsError: if another job has committed since the last :meth:`refresh`.
        """
        number = self.commit.number + 1
        replaced = self._periods_of(overwrite_days)
        periods = {
            period: ids
            for period, ids in self.commit.periods.items()
            if period not in replaced
        }
        for period in self._periods_in(batch) if batch else ():
            periods[period] = [*periods.get(period, ()), batch]
        commit_by_batch = self.commit.added_in | {batch: number}
        added_in = {
            b: commit_by_batch.get(b, 0)
            for batches in periods.values()
            for b in batches
        }
        properties = {**self.commit.lasting, **(lasting or {})}
        self._publish(Commit(number, label, batch, periods, note, properties, added_in))

    def follow(
        self, leader: BatchTable, property_key: str, replace: bool = False
    ) -> None:
        """Commit the staged batch named by the ``leader`` table's ``property_key``, if it is new.

        This updates two tables together: both batches are staged, and the leader's commit is the
        commit point for both. If a job fails between the two commits, the next one to open the
        follower completes the update. With ``replace``, the batch overwrites the periods it covers.
        """
        self.refresh()
        leader.refresh()
        batch = leader.commit.lasting.get(property_key)
        while batch and not self.holds(batch) and batch not in self.commit.added_in:
            days = map(date.fromisoformat, self._periods_in(batch)) if replace else ()
            with suppress(FileExistsError):
                self.adopt(batch, batch, days)
            self.refresh()

    def stage(self, df: DataFrame, regroup: bool = True) -> str:
        """Write ``df`` as an uncommitted batch and return the batch ID.

        With ``regroup``, a rebalance shuffle gives each small period one file and spreads large
        periods across tasks. Without it, every task writes one file for each period in its input.
        """
        batch_df = df.selectExpr(*self.schema.names).withColumn(
            "period", self._period()
        )
        return self._write(
            batch_df.hint("rebalance", *self._levels()) if regroup else batch_df
        )

    def compact(self, days: Iterable[date], file_bytes: int, **note: Any) -> None:
        """Compact the periods of ``days`` that have at least twice their target file count.

        ``file_bytes`` is the target file size. A period that needs several files is split into
        ranges of the table's sort order to keep each account together. Usually, each output task
        reads its accounts directly from the old files. Only very small periods, very large periods
        and periods skewed by a single account are shuffled.
        """
        files_df = self._scan(self._parts(days), _FILE_COLUMNS).withColumn(
            "period", self._period()
        )
        size = F.sum("file_size") / file_bytes
        by_period = (
            files_df.select("period", *_FILE_COLUMNS.names).distinct().groupBy("period")
        )
        sizes_df = by_period.agg(
            size, F.ceil(size).alias("wanted"), F.count("*").alias("found")
        )
        if plan := collect_bounded(sizes_df.filter("found >= 2 * wanted")):
            file_counts = {row["period"]: row["wanted"] for row in plan}
            mergeable = (
                period
                for period, size, *_ in plan
                if _LEAST_MERGED <= size <= _MOST_MERGED
            )
            boundaries = self._cuts_between_accounts(
                {period: file_counts[period] for period in mergeable}
            )
            dfs = self._merged(boundaries)
            if to_shuffle := {
                period: file_counts[period]
                for period in file_counts.keys() - boundaries.keys()
            }:
                dfs.append(self._dealt_by_range(to_shuffle))
            self.adopt(self._write(*dfs), self.commit.label, file_counts, **note)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete while no job uses the table."""
        active_partitions = set(self._parts())
        return [
            self._folder(*part)
            for part in self._stored_parts()
            if part not in active_partitions
        ]

    def remove_own_leftovers(self) -> None:
        """Delete superseded and orphaned files, but only those written by this instance."""
        # A commit that appeared to fail may have succeeded, in which case its files are in use.
        self.refresh()
        active_partitions = set(self._parts())
        for batch in self._own_batches - {batch for batch, _ in active_partitions}:
            delete_directory(self.spark, f"{self.path}/data/batch={batch}")
        for batch, period in set(self._stored_parts()) - active_partitions:
            if batch in self._own_batches:
                delete_directory(self.spark, self._folder(batch, period))

    def _latest_commit(self) -> Commit:
        file_names = list_file_names(self.spark, f"{self.path}/commits", "commit-")
        return self._read_commit(file_names[-1]) if file_names else Commit()

    def _read_commit(self, file_name: str) -> Commit:
        return Commit(
            **json.loads(read_text(self.spark, f"{self.path}/commits/{file_name}"))
        )

    def _with_wanted(self, file_counts: Mapping[date, int]) -> DataFrame:
        counts_df = small_table(
            self.spark, file_counts.items(), build_schema(period=DATE, wanted=LONG)
        )
        df = self.read(file_counts).withColumn("period", self._period())
        return df.join(F.broadcast(counts_df), "period")

    def _cuts_between_accounts(
        self, file_counts: Mapping[date, int]
    ) -> dict[date, list[str]]:
        """Return each period's range boundaries: the starting account of every file but the first.

        Periods in which one account exceeds half a file are omitted, as their files could be skewed.
        """
        boundaries = {period: [] for period, count in file_counts.items() if count == 1}
        multi_file_counts = {
            period: count for period, count in file_counts.items() if count > 1
        }
        if not multi_file_counts or self._order()[0] != ACCOUNT:
            return boundaries
        period_window = Window.partitionBy("period")
        share = F.col("count") * F.col("wanted") / F.sum("count").over(period_window)
        midpoint = (
            F.sum("share").over(period_window.orderBy(ACCOUNT)) - F.col("share") / 2
        )
        boundaries_df = (
            self._with_wanted(multi_file_counts)
            .groupBy("period", "wanted", ACCOUNT)
            .count()
            .withColumn("share", share)
            .withColumn("file", F.floor(midpoint))
            .groupBy("period", "file")
            .agg(F.min(ACCOUNT).alias("cut"), F.max("share").alias("share"))
            .groupBy("period")
            .agg(
                F.sort_array(F.collect_list(F.expr("if(file > 0, cut, NULL)"))),
                F.max("share"),
            )
        )
        return boundaries | {
            period: accounts
            for period, accounts, max_share in collect_bounded(boundaries_df)
            if max_share <= 0.5
        }

    def _merged(self, boundaries: Mapping[date, Sequence[str]]) -> list[DataFrame]:
        """Coalesce each account range to one partition and union them in plans of bounded size."""
        range_dfs = [
            _filter_account_range(self.read([period]), *bounds).coalesce(1)
            for period in sorted(boundaries)
            for bounds in pairwise([None, *boundaries[period], None])
        ]
        chunk_size = max(_SCANS_PER_JOB, self.spark.sparkContext.defaultParallelism)
        chunks = (
            range_dfs[start : start + chunk_size]
            for start in range(0, len(range_dfs), chunk_size)
        )
        unions = (reduce(lambda acc, df: acc.union(df), chunk) for chunk in chunks)
        return [df.withColumn("period", self._period()) for df in unions]

    def _dealt_by_range(self, file_counts: Mapping[date, int]) -> DataFrame:
        range_cols = (
            F.when(F.col("wanted") > 1, F.col(name)) for name in self._order()
        )
        df = self._with_wanted(file_counts)
        num_partitions = sum(file_counts.values())
        return df.repartitionByRange(num_partitions, *self._levels(), *range_cols).drop(
            "wanted"
        )

    def _write(self, *dfs: DataFrame) -> str:
        batch = uuid.uuid4().hex
        partition_cols = self._levels()
        self._own_batches.add(batch)
        sort_cols = dict.fromkeys([*partition_cols, *self._order()])
        path = f"{self.path}/data/batch={batch}"
        for df in dfs:
            sorted_df = df.sortWithinPartitions(*sort_cols)
            append_parquet(
                sorted_df, path, *partition_cols, compression=self.compression
            )
        return batch

    def _periods_in(self, batch: str) -> list[str]:
        return self._listed(f"data/batch={batch}", "period=")

    def _listed(self, directory: str, prefix: str) -> list[str]:
        names = list_file_names(self.spark, f"{self.path}/{directory}", prefix)
        return [name.removeprefix(prefix) for name in names]

    def _parts(self, days: Iterable[date] | None = None) -> list[tuple[str, str]]:
        periods = self.commit.periods
        selected = (
            periods.keys() if days is None else self._periods_of(days) & periods.keys()
        )
        return [
            (batch, period) for period in sorted(selected) for batch in periods[period]
        ]

    def _stored_parts(self) -> list[tuple[str, str]]:
        return [
            (batch, period)
            for batch in self._listed("data", "batch=")
            for period in self._periods_in(batch)
        ]

    def _levels(self) -> list[str]:
        return ["period", ACCOUNT] if self.by_account else ["period"]

    def _order(self) -> Sequence[str]:
        return self.order or (ACCOUNT, self.dated_by)

    def _period(self) -> Column:
        return F.trunc(self._day(), "month") if self.monthly else self._day()

    def _day(self) -> Column:
        is_timestamp = self.schema[self.dated_by].dataType == TIMESTAMP
        return (
            utc_date(self.dated_by) if is_timestamp else F.col(self.dated_by).cast(DATE)
        )

    def _periods_of(self, days: Iterable[date]) -> set[str]:
        return {
            (day.replace(day=1) if self.monthly else day).isoformat() for day in days
        }

    def _folder(self, batch: str, period: str) -> str:
        return f"{self.path}/data/batch={batch}/period={period}"

    def _scan(
        self,
        partitions: list[tuple[str, str]],
        metadata_schema: StructType = StructType(),
    ) -> DataFrame:
        if not partitions:
            return small_table(
                self.spark, [], StructType([*self.schema, *metadata_schema])
            )
        df = self.spark.read.load(
            [self._folder(batch, period) for batch, period in partitions],
            "parquet",
            StructType([*self.schema, *_FOLDER_COLUMNS]),
            basePath=f"{self.path}/data",
        ).selectExpr(
            *self.schema.names, *(f"_metadata.{name}" for name in metadata_schema.names)
        )
        # Partition directory names do not distinguish an empty account name from null.
        return df.fillna({ACCOUNT: ""}) if self.by_account else df

    def _publish(self, commit: Commit) -> None:
        payload = json.dumps(asdict(commit))
        write_text_atomically(
            self.spark,
            f"{self.path}/commits",
            _commit_file_name(commit.number),
            payload,
        )
        self.commit = commit
        self._refresh_view()

    def _refresh_view(self) -> None:
        if not self.name:
            return
        data_path = qualify_path(self.spark, f"{self.path}/data")
        view_version = None
        column_args = self.schema, self.hidden, self.date_column
        views = CatalogViews(self.spark, self.name, data_path, *column_args)
        # Another job may commit concurrently, so repeat until the views reflect the latest commit.
        while (latest := self._latest_commit()).number != view_version:
            view_version = latest.number
            previous = (
                self._read_commit(_commit_file_name(view_version - 1))
                if view_version > 1
                else Commit()
            )
            views.show(view_version, latest.parts(), previous.parts())
