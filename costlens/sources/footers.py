"""Group a table's Parquet files by the schema in their footers.

Spark infers a table's schema from a single file. A column missing from another file is read as
null, which would silently produce wrong query costs, and a type mismatch fails the read. Each
:class:`SchemaGroup` is therefore validated, scanned and converted separately.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from costlens.operators.bounded import collect_bounded
from costlens.operators.joins import union_by_name
from costlens.session import stored
from costlens.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    InputTable,
    SchemaError,
    build_schema,
)

# A scan holds its file paths on the driver, like Spark's file index. Exceeding this is an error.
MAX_SCANNED_FILES = 2_000_000

# Per-type SQL literals that never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    STRING: "'\ufdd0 no such column'",
    LONG: "-9223372036854775807L",
    DOUBLE: "-1.7976931348623155E308D",
    DATE: "DATE '9999-12-30'",
    TIMESTAMP: "TIMESTAMP '9999-12-30 01:02:03.456789Z'",
    TimestampNTZType(): "TIMESTAMP_NTZ '9999-12-30 01:02:03.456789'",
}


def _with_default(field: StructField, value: str | None) -> StructField:
    """Return ``field`` with the SQL ``value`` as its default for files that lack the column."""
    return StructField(
        field.name, field.dataType, True, value and {"EXISTS_DEFAULT": value}
    )


def _to_glob_escaped_path(uri: str) -> str:
    return "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in unquote(uri))


def get_error_message(error: Exception) -> str:
    """Return the exception's message without the Java stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message or type(error).__name__


def list_files(
    spark: SparkSession, folders: Sequence[str], **options: bool
) -> DataFrame:
    """List each data file's ``uri``, ``file_bytes`` and ``modified_at`` without opening it."""
    listing_df = spark.read.load(list(folders), "binaryFile", **options).selectExpr(
        "_metadata.file_path AS uri",
        "length AS file_bytes",
        "modificationTime AS modified_at",
    )
    return listing_df.coalesce(spark.sparkContext.defaultParallelism)


def build_file_listing(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Build a file listing DataFrame from known ``uris``."""
    return spark.createDataFrame(
        pa.table({"uri": pa.array([*uris, None], pa.string())})
    ).dropna()


def collect_uris(files: DataFrame) -> list[str]:
    """Collect the ``uri`` column of ``files`` into a sorted list."""
    return sorted(
        uri for (uri,) in collect_bounded(files.select("uri"), MAX_SCANNED_FILES)
    )


def scan_files(
    spark: SparkSession,
    uris: Sequence[str],
    schema: StructType | None,
    **options: str | bool,
) -> DataFrame:
    """Read exactly the given Parquet files, without glob expansion."""
    return spark.read.load(
        list(map(_to_glob_escaped_path, uris)), "parquet", schema, **options
    )


def find_files_missing_columns(
    spark: SparkSession, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the ``file_path`` of each file whose rows are missing a column of ``schema``.

    Works on any storage that Spark can read. Filtering on sentinel defaults lets footer statistics
    prune the valid files. For types without a sentinel, non-null counts are compared with and
    without a default instead.
    """

    def read_with_file_path(fields: Sequence[StructField]) -> DataFrame:
        return scan_files(spark, files, StructType(fields)).select(
            "*", "_metadata.file_path"
        )

    def get_default_sql(field: StructField) -> str:
        return _MISSING_COLUMN_SENTINELS.get(
            field.dataType, f"CAST(0 AS {field.dataType.simpleString()})"
        )

    defaulted_df = read_with_file_path(
        [_with_default(field, get_default_sql(field)) for field in schema]
    )

    def find_missing(sentinel: str | None, column_names: Sequence[str]) -> DataFrame:
        if sentinel:
            return defaulted_df.filter(
                " OR ".join(f"{name} = {sentinel}" for name in column_names)
            )
        count_exprs = list(map(F.count, column_names))
        raw_counts_df = (
            read_with_file_path(schema.fields).groupBy("file_path").agg(*count_exprs)
        )
        return (
            defaulted_df.groupBy("file_path").agg(*count_exprs).subtract(raw_counts_df)
        )

    # Scan each type separately so that one without statistics does not force reading other columns.
    columns_by_sentinel = defaultdict(list)
    for field in schema:
        columns_by_sentinel[_MISSING_COLUMN_SENTINELS.get(field.dataType)].append(
            field.name
        )
    return union_by_name(
        find_missing(*group).select("file_path")
        for group in columns_by_sentinel.items()
    ).distinct()


@dataclass(frozen=True)
class SchemaGroup:
    """Parquet files whose columns have the same names and types.

    Attributes:
        files: The group's file listing, with each footer's row count in ``footer_rows``.
        example: The URI of a representative file.
        schema: The files' columns, plus the table's partition columns found in their paths.
        is_counted: Whether ``footer_rows`` is known.
        damage: The error message if the files cannot be opened.
    """

    files: DataFrame
    example: str
    schema: StructType
    is_counted: bool = False
    damage: str | None = None

    def problem(self, table: InputTable, *extra_fields: StructField) -> str | None:
        """Return any read error or schema mismatch with ``table`` after adding ``extra_fields``."""
        try:
            return self.damage or table.check(StructType([*self.schema, *extra_fields]))
        except SchemaError as error:
            return str(error)

    def scan(self, **options: str | bool) -> DataFrame:
        """Read the files with their source schema."""
        return scan_files(
            self.files.sparkSession, collect_uris(self.files), self.schema, **options
        )


def _with_footers(files: DataFrame) -> DataFrame:
    """Add each file's schema hash (``columns``) and ``footer_rows``; null where Arrow fails."""

    def read_footer(uri: str) -> tuple[str | None, int | None]:
        try:
            filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            footer = pq.read_metadata(path, filesystem=filesystem)
            columns = sorted(
                (field.name, str(field.type))
                for field in footer.schema.to_arrow_schema()
            )
        except (OSError, ValueError, pa.ArrowException):
            return None, None
        partition_columns = re.findall("/([^/=]+)=", path)
        return (
            hashlib.sha256(str(columns + partition_columns).encode()).hexdigest(),
            footer.num_rows,
        )

    def add_footer_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_hashes, row_counts = zip(*map(read_footer, batch["uri"].to_pylist()))
            batch = batch.append_column("columns", pa.array(schema_hashes, pa.string()))
            yield batch.append_column("footer_rows", pa.array(row_counts, pa.int64()))

    schema = StructType(
        [*files.schema, *build_schema(columns=STRING, footer_rows=LONG)]
    )
    return stored(files.mapInArrow(add_footer_columns, schema))


def _with_partition_columns(
    schema: StructType, uri: str, table: InputTable
) -> StructType:
    partition_fields = {
        field.name: field
        for field in table.schema
        if f"/{field.name}=" in unquote(uri).lower()
    }
    return StructType(
        [
            *(field for field in schema if field.name.lower() not in partition_fields),
            *partition_fields.values(),
        ]
    )


def _group_by_inferred_schema(
    spark: SparkSession, uris: Sequence[str], table: InputTable
) -> Iterator[tuple[Sequence[str], StructType, str | None]]:
    """Yield groups of ``uris`` with their schema or read error, on any storage Spark can read.

    Files with matching schemas need two Spark jobs in total. The rest are bisected recursively.
    """
    try:
        schema = scan_files(spark, uris, None, mergeSchema=True).schema
    except (Py4JJavaError, PySparkException) as error:
        unresolved_uris = set(uris) if len(uris) > 1 else set()
        schema, read_error = StructType(), get_error_message(error)
    else:
        declared_schema = StructType(
            [field for field in schema if field.name.lower() in table.schema.names]
        )
        unresolved_uris, read_error = set(), None
        if len(uris) > 1 and declared_schema:
            unresolved_uris = set(
                collect_uris(
                    find_files_missing_columns(spark, uris, declared_schema).toDF("uri")
                )
            )
    if resolved_uris := [uri for uri in uris if uri not in unresolved_uris]:
        yield resolved_uris, schema, read_error
    remaining_uris = sorted(unresolved_uris)
    midpoint = len(unresolved_uris) // 2
    for half in filter(None, (remaining_uris[:midpoint], remaining_uris[midpoint:])):
        yield from _group_by_inferred_schema(spark, half, table)


def group_files_by_schema(files: DataFrame, table: InputTable) -> list[SchemaGroup]:
    """Group the ``files`` of ``table`` by schema, reading all footers in one distributed job."""
    spark = files.sparkSession
    footers_df = _with_footers(files)
    groups = []
    for schema_hash, sample_uri in collect_bounded(
        footers_df.groupBy("columns").agg(F.min("uri"))
    ):
        matching_df = footers_df.filter(F.col("columns").eqNullSafe(schema_hash))
        has_hash = schema_hash is not None
        # One sample per schema hash is enough. Files without a hash all need Spark's inference.
        uris_to_infer = [sample_uri] if has_hash else collect_uris(matching_df)
        for uris, schema, read_error in _group_by_inferred_schema(
            spark, uris_to_infer, table
        ):
            group_df = (
                matching_df
                if has_hash
                else matching_df.join(build_file_listing(spark, uris), "uri", "semi")
            )
            schema = _with_partition_columns(schema, uris[0], table)
            groups.append(SchemaGroup(group_df, uris[0], schema, has_hash, read_error))
    return groups


def with_sentinel_defaults(table: InputTable) -> StructType:
    """Return the table's schema with sentinel defaults for required columns missing from a file."""

    def add_sentinel_default(field: StructField) -> StructField:
        sentinel = (
            None
            if field.name in table.optional
            else _MISSING_COLUMN_SENTINELS.get(field.dataType)
        )
        return _with_default(field, sentinel)

    return StructType(list(map(add_sentinel_default, table.schema)))


def fail_on_sentinels(df: DataFrame, table: InputTable) -> DataFrame:
    """Make columns read using :func:`with_sentinel_defaults` raise when a sentinel is evaluated.

    Intended for streams, whose files are not known in advance. Booleans have no sentinel, so a
    missing boolean column is still read as null; no cost depends on one.
    """

    def guard_column(field: StructField) -> Column:
        if not field.metadata:
            return F.col(field.name)
        message = f'{table.name}: required column "{field.name}" is missing from a file'
        is_sentinel = f"{field.name} = {field.metadata['EXISTS_DEFAULT']}"
        return F.expr(
            f"IF({is_sentinel}, raise_error('{message}'), {field.name}) AS {field.name}"
        )

    return df.select(*map(guard_column, with_sentinel_defaults(table)))
