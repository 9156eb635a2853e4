"""Validate incoming files and convert them to the declared schemas that the streams require.

A file stream has a fixed schema and fails on the first mismatched or corrupt file. The ingestor
reads each new file with its own schema and publishes its rows in the declared one. Invalid data is
recorded without blocking the rest.

Rows are written to a staging directory, then logged, and only then moved to the streams' source
directory. The log commit is the commit point: a run that fails before it has published nothing, and
one that fails after it is completed by the next run. No row is published twice, which would
double-bill metering.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.loads.file_records import FILE_IDENTITY
from costlens.operators.joins import union_by_name
from costlens.operators.ranking import first_row_per_group
from costlens.session import scratch_table, stored
from costlens.sinks.batch_table import BatchTable
from costlens.sources.files import ensure_directory, publish_files
from costlens.sources.footers import SchemaGroup, group_files_by_schema, list_files
from costlens.sources.schemas import (
    DATE,
    INTEGER,
    LONG,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    InputTable,
    build_schema,
)
from costlens.sources.screening import VALIDATION_ERRORS_COLUMN
from costlens.streaming.job import read_parquet_stream

_LOG_SCHEMA = build_schema(
    uri=STRING,
    file_bytes=LONG,
    modified_at=TIMESTAMP,
    rows_passed=LONG,
    rows_rejected=LONG,
    problem=STRING,
    seen_on=DATE,
    seen_in=INTEGER,
)
_REJECT_SCHEMA = build_schema(
    account_locator=STRING,
    query_id=STRING,
    column=STRING,
    raw_value=STRING,
    uri=STRING,
    seen_on=DATE,
)
_COUNT_COLUMNS = ["rows_passed", "rows_rejected"]


class FileIngestor:
    """Ingests each file of ``table`` exactly once, storing its state under ``path``.

    A file that is corrupt or has a missing or incompatible column is rejected entirely, and retried
    once it has been rewritten. An ingested file is never read again, even if it changes. If
    ``table`` has row-level validation, invalid rows are quarantined and the rest of the file is
    published; a corrected row may arrive in any later file.

    Attributes:
        log: One row per file and attempt, with its row counts or its error in ``problem``.
        rejects: One row per invalid value and file, with its query, ``column`` and ``raw_value``.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: InputTable, config: CostingConfig
    ) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        self.config = config
        self.log = BatchTable(
            spark, f"{path}/log", _LOG_SCHEMA, "seen_on", True, order=["uri"]
        )
        self.rejects = BatchTable(
            spark, f"{path}/rejects", _REJECT_SCHEMA, "seen_on", True
        )
        self._outbox = f"{path}/passed"
        ensure_directory(spark, self._outbox)

    def take_in(self, input_dir: str) -> None:
        """Ingest or reject every unprocessed file under ``input_dir``."""
        self._complete()
        new_files_df, metrics = scratch_table(
            self._new_files(input_dir), count=F.count("*")
        )
        if not metrics["count"]:
            return
        valid_groups = []
        status_dfs = []
        staging_id = None
        staged_rejects = None
        for group in group_files_by_schema(new_files_df, self.table):
            if error := group.problem(self.table):
                status_dfs.append(group.files.withColumn("problem", F.lit(error)))
            else:
                valid_groups.append(group)
        audit_columns = {
            "seen_on": F.lit(self.config.as_of),
            "seen_in": F.lit(self.log.commit.number + 1),
        }
        if valid_groups:
            staging_id, staged_df, status_df = self._convert(valid_groups, input_dir)
            status_dfs.append(status_df)
            if VALIDATION_ERRORS_COLUMN in staged_df.columns:
                errors_df = staged_df.filter("NOT is_sound").select(
                    *QUERY_KEY, F.inline(VALIDATION_ERRORS_COLUMN), "uri"
                )
                staged_rejects = self.rejects.stage(
                    errors_df.distinct().withColumns(audit_columns)
                )
        log_df = (
            union_by_name([self.log.read(()), *status_dfs])
            .withColumns(audit_columns)
            .fillna(0, _COUNT_COLUMNS)
        )
        self.log.adopt(
            self.log.stage(log_df), staging_id, lasting={"rejects": staged_rejects}
        )
        self._complete()

    def arrivals(self, **options: str | int) -> DataFrame:
        """Return the published rows as a stream that any number of jobs can consume."""
        return read_parquet_stream(self.spark, self._outbox, self.table, **options)

    def files(self) -> DataFrame:
        """Return the latest log record for each file."""
        return first_row_per_group(self.log.read(), ["uri"], [F.desc("seen_in")])

    def refused(self, input_dir: str) -> DataFrame:
        """Return the ``uri`` and ``problem`` of each rejected file still under ``input_dir``."""
        rejected_df = self.files().dropna(subset="problem").select("uri", "problem")
        return rejected_df.join(list_files(self.spark, [input_dir]), "uri", "semi")

    def _new_files(self, input_dir: str) -> DataFrame:
        log_df = self.log.read()
        return (
            list_files(self.spark, [input_dir])
            .join(log_df.filter(F.isnull("problem")), "uri", "anti")
            .join(log_df, FILE_IDENTITY, "anti")
            .repartition(self.spark.sparkContext.defaultParallelism)
        )

    def _convert(
        self, schema_groups: Sequence[SchemaGroup], input_dir: str
    ) -> tuple[str, DataFrame, DataFrame]:
        """Stage the fully readable files; return the staging ID, staged rows and file statuses."""

        def read_group(group: SchemaGroup) -> DataFrame:
            # Footer row counts reveal partial reads, so with them a corrupt file can be skipped.
            raw_df = group.scan(basePath=input_dir, ignoreCorruptFiles=group.is_counted)
            return self.table.conform(raw_df).selectExpr(
                "*", "_metadata.file_path AS uri"
            )

        df = union_by_name(map(read_group, schema_groups))
        is_valid = (
            F.isnull(VALIDATION_ERRORS_COLUMN)
            if VALIDATION_ERRORS_COLUMN in df.columns
            else F.lit(True)
        )
        staging_id, df = self._draft(df.withColumn("is_sound", is_valid))
        counts_df = df.groupBy("uri").agg(
            F.count_if("is_sound").alias("rows_passed"),
            F.count_if(~F.col("is_sound")).alias("rows_rejected"),
        )
        status_df = union_by_name(group.files for group in schema_groups).join(
            counts_df, "uri", "left"
        )
        is_corrupt = F.expr("rows_passed + rows_rejected != footer_rows")
        status_df = status_df.fillna(0, _COUNT_COLUMNS).withColumn(
            "problem", F.when(is_corrupt, "unreadable rows")
        )
        counts_if_readable = {
            name: F.when(F.isnull("problem"), F.col(name)) for name in _COUNT_COLUMNS
        }
        status_df = stored(status_df.withColumns(counts_if_readable))
        corrupt_files_df = status_df.dropna(subset="problem").select("uri")
        if not corrupt_files_df.isEmpty():
            staging_id, df = self._draft(df.join(corrupt_files_df, "uri", "anti"))
        return staging_id, df, status_df

    def _draft(self, df: DataFrame) -> tuple[str, DataFrame]:
        staging_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/drafts/{staging_id}"
        df.write.partitionBy("is_sound").parquet(staging_dir)
        return staging_id, self.spark.read.schema(df.schema).parquet(staging_dir)

    def _complete(self) -> None:
        """Idempotently publish the rejects and staged files of the latest log commit."""
        self.rejects.follow(self.log, "rejects")
        if staging_id := self.log.commit.label:
            publish_files(
                self.spark,
                f"{self.path}/drafts/{staging_id}/is_sound=true",
                self._outbox,
            )
