"""Query history bucketed by query key, so that costing never shuffles its wide rows.

Enrichment needs each query's rows co-located to deduplicate them and join them to their costs. The
rows are shuffled once, on ingestion. Later costing runs, loads and backfills read each bucket in
place and shuffle only the narrow cost rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costlens.functions.sql import quote_identifier, quote_literal
from costlens.functions.times import utc_date, within_dates
from costlens.operators.bounded import collect_bounded
from costlens.operators.ranking import deduplicate_wide_rows
from costlens.session import overridden
from costlens.sources.accounts import HistorySources, OpenedSources
from costlens.sources.files import qualify_path, list_file_names, write_text_atomically
from costlens.sources.schemas import HISTORY, QUERY_KEY
from costlens.sources.tables import filter_by_accounts

_BUCKET_COUNT_PREFIX = "_buckets="


class BucketedHistory(HistorySources):
    """History of all accounts in the bucketed table ``name`` at ``path``, partitioned by end date.

    Args:
        buckets: Bucket count for a new table. Defaults to the number of shuffle partitions.
            Each bucket is read by one task, so use roughly the daily data size divided by 128 MB,
            and at least the cluster's core count. An existing table keeps its bucket count.
    """

    regroup = False

    def __init__(
        self, spark: SparkSession, path: str, name: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark)
        self.path = path
        self.name = quote_identifier(name)
        if not list_file_names(spark, path, _BUCKET_COUNT_PREFIX):
            buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            write_text_atomically(spark, path, f"{_BUCKET_COUNT_PREFIX}{buckets}", "")
        (marker_file,) = list_file_names(spark, path, _BUCKET_COUNT_PREFIX)
        self.buckets = int(marker_file.removeprefix(_BUCKET_COUNT_PREFIX))
        if not spark.catalog.tableExists(self.name):
            self._register()

    def _register(self) -> None:
        data_path = qualify_path(self.spark, f"{self.path}/data")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({HISTORY.schema.toDDL()}, end_date DATE) USING parquet "
            f"PARTITIONED BY (end_date) CLUSTERED BY ({', '.join(QUERY_KEY)}) "
            f"INTO {self.buckets} BUCKETS LOCATION {quote_literal(data_path)}"
        )
        if list_file_names(self.spark, data_path, "end_date="):
            self.spark.catalog.recoverPartitions(self.name)

    def append(self, history_df: DataFrame) -> None:
        """Deduplicate and append ``history_df``, writing one file per bucket and end date.

        Costing ignores duplicates, so an interrupted append is safe to retry. Do not run a load
        before the retry, as it would advance its watermarks past the missing rows.
        """
        deduplicated_df = deduplicate_wide_rows(HISTORY.conform(history_df), QUERY_KEY)
        # The deduplication shuffle uses the same hash as bucketing, so each task gets one bucket.
        with (
            overridden(
                history_df.sparkSession, "spark.sql.shuffle.partitions", self.buckets
            ),
            overridden(history_df.sparkSession, "spark.sql.adaptive.enabled", "false"),
        ):
            deduplicated_df.withColumn(
                "end_date", utc_date("end_time")
            ).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Append all history available in ``stream_df`` since the last checkpoint."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.append(batch_df)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def rows(self) -> DataFrame:
        """Return the full history, a drop-in replacement for unbucketed history in any costing run."""
        return self.spark.table(self.name).drop("end_date")

    def open(
        self, accounts: Sequence[str], time_window: DataFrame | None
    ) -> OpenedSources:
        df = filter_by_accounts(self.spark.table(self.name), accounts)
        if time_window is not None:
            date_ranges_df = time_window.filter("after < through").select(
                utc_date("after"), utc_date("through")
            )
            df = df.filter(
                within_dates("end_date", collect_bounded(date_ranges_df.distinct()))
            )
        return [df], {}
