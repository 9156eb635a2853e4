"""Catalog views that expose only the committed partitions of a batch table.

Each directory is registered as a partition of the external table ``<name>_files`` with its own
location, so date filters prune partitions in the catalog before any directory is listed. Adding and
dropping partitions takes several statements, so readers query a view that switches atomically. The
view excludes superseded partitions and those added by later commits.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from costlens.functions.sql import quote_identifier, quote_literal
from costlens.operators.bounded import collect_bounded


class BatchPartition(NamedTuple):
    """The partition for one batch and period, with the number of the commit that added it."""

    period: str
    batch: str
    added_in: int

    def __str__(self) -> str:
        return f"PARTITION (period='{self.period}', batch='{self.batch}', added_in={self.added_in})"


@dataclass(frozen=True)
class CatalogViews:
    """Manages the views ``name`` and ``<name>_by_date`` over the batches under ``folder``.

    Both expose the columns of ``schema`` except those in ``hidden``. The second also exposes each
    row's period as ``date_column``.
    """

    spark: SparkSession
    name: str
    folder: str
    schema: StructType
    hidden: Sequence[str]
    date_column: str

    def show(
        self,
        commit_number: int,
        current: Collection[BatchPartition],
        previous: Collection[BatchPartition],
    ) -> None:
        """Point the views at the ``current`` partitions of ``commit_number``. No files are deleted.

        The ``previous`` commit's partitions stay registered for in-flight readers.
        """
        table, by_date_view, main_view = (
            quote_identifier(self.name + suffix)
            for suffix in ("_files", "_by_date", "")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.schema.toDDL()}) USING parquet "
            "PARTITIONED BY (period DATE, batch STRING, added_in INT) "
            f"LOCATION {quote_literal(self.folder)}"
        )
        registered = self._parts_of(table)
        if added := set(current) - registered:
            partition_specs = (
                f"{part} LOCATION {self._location(part)}" for part in added
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

        replaced = {
            part for part in registered - set(current) if part.added_in <= commit_number
        }
        excluded = "".join(f", '{part.period}/{part.batch}'" for part in replaced)
        columns = ", ".join(
            name for name in self.schema.names if name not in self.hidden
        )
        self._define(
            by_date_view,
            f"SELECT {columns}, period AS {self.date_column} FROM {table} "
            f"WHERE added_in <= {commit_number} AND concat(period, '/', batch) NOT IN (''{excluded})",
        )
        self._define(main_view, f"SELECT {columns} FROM {by_date_view}")
        if expired_specs := ", ".join(map(str, replaced - set(previous))):
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {expired_specs}")

    def _define(self, view: str, query: str) -> None:
        # Replacing a view drops it first, so a concurrent reader could find it missing.
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(view)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{command} {view} AS {query}")

    def _parts_of(self, table: str) -> set[BatchPartition]:
        rows = collect_bounded(self.spark.sql(f"SHOW PARTITIONS {table}"))
        values = (
            [segment.partition("=")[2] for segment in spec.split("/")]
            for (spec,) in rows
        )
        return {
            BatchPartition(period, batch, int(added_in))
            for period, batch, added_in in values
        }

    def _location(self, partition: BatchPartition) -> str:
        return quote_literal(
            f"{self.folder}/batch={partition.batch}/period={partition.period}"
        )
