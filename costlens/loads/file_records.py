"""Persisted per-file metadata for an input table, used by loads for file pruning."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from costlens.config import today
from costlens.loads.store import CostStore
from costlens.operators.bounded import collect_bounded
from costlens.operators.joins import union_by_name
from costlens.session import scratch_table
from costlens.sources.footers import SchemaGroup, scan_files, collect_uris
from costlens.sources.schemas import (
    DATE,
    INTEGER,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)

# A file overwritten in place differs in at least one of these columns and is treated as new.
FILE_IDENTITY = ["uri", "file_bytes", "modified_at"]


def _schema_digest(schema: StructType) -> str:
    return hashlib.sha256(schema.json().encode()).hexdigest()[:16]


class FileMetadataStore:
    """Stores statistics for each file under ``root`` in the table ``name`` of ``store``.

    Attributes:
        table: One row per valid file version. Schemas are keyed by digest in the metadata that
            persists across commits.
    """

    def __init__(
        self, store: CostStore, name: str, root: str, **stats_columns: DataType
    ) -> None:
        schema = build_schema(
            uri=STRING,
            file_bytes=LONG,
            modified_at=TIMESTAMP,
            schema_digest=STRING,
            file_rows=LONG,
            **stats_columns,
            recorded_on=DATE,
            recorded_in=INTEGER,
        )
        self.spark = store.spark
        self.root = root
        self.table = store.table(
            name, schema, "recorded_on", order=["uri"], monthly=True
        )

    def unknown(self, listing_df: DataFrame) -> DataFrame:
        """Return the files in ``listing_df`` not yet recorded, repartitioned across all cores."""
        new_files_df = listing_df.join(self.table.read(), FILE_IDENTITY, "anti")
        return new_files_df.repartition(self.spark.sparkContext.defaultParallelism)

    def record(
        self,
        schema_groups: Sequence[SchemaGroup],
        compute_stats: Callable[[DataFrame], DataFrame],
    ) -> list[DataFrame]:
        """Record the valid files in ``schema_groups`` and return corrupt ones with a ``problem``.

        ``compute_stats`` aggregates a scan to one row per ``uri``, with ``file_rows`` and the
        statistics columns.
        """

        def build_file_metadata(group: SchemaGroup) -> DataFrame:
            # Footer row counts reveal corrupt files, so when they are known the scan need not fail.
            scan_df = group.scan(
                basePath=self.root, ignoreCorruptFiles=group.is_counted
            )
            files_df = group.files.join(compute_stats(scan_df), "uri", "left").fillna(
                {"file_rows": 0}
            )
            return files_df.withColumn(
                "schema_digest", F.lit(_schema_digest(group.schema))
            )

        if not schema_groups:
            return []
        is_corrupt = F.coalesce(
            F.col("file_rows") != F.col("footer_rows"), F.lit(False)
        )
        files_df, metrics = scratch_table(
            union_by_name(map(build_file_metadata, schema_groups)),
            torn=F.count_if(is_corrupt),
        )

        commit = self.table.commit
        audit_columns = {
            "recorded_on": F.lit(today()),
            "recorded_in": F.lit(commit.number + 1),
        }
        schemas = {
            _schema_digest(group.schema): group.schema.json() for group in schema_groups
        }
        batch_id = self.table.stage(
            files_df.filter(~is_corrupt).withColumns(audit_columns)
        )
        persistent_metadata = {"schemas": commit.lasting.get("schemas", {}) | schemas}
        self.table.adopt(batch_id, uuid.uuid4().hex, lasting=persistent_metadata)
        corrupt_df = files_df.filter(is_corrupt).withColumn(
            "problem", F.lit("unreadable rows")
        )
        return [corrupt_df] if metrics["torn"] else []

    def scans(self, files_df: DataFrame) -> list[DataFrame]:
        """Return one scan per schema for the given recorded files. Planning reads no footers."""
        scans = []
        for (digest,) in collect_bounded(files_df.select("schema_digest").distinct()):
            schema_json = self.table.commit.lasting["schemas"][digest]
            uris = collect_uris(files_df.filter(F.col("schema_digest") == digest))
            schema = StructType.fromJson(json.loads(schema_json))
            scans.append(scan_files(self.spark, uris, schema, basePath=self.root))
        return scans
