"""Declared schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from costlens.functions.times import from_utc_ntz

ACCOUNT = "account_locator"
QUERY_KEY = (ACCOUNT, "query_id")
WAREHOUSE_KEY = (ACCOUNT, "warehouse_id")
ACCOUNT_DAY_KEY = (ACCOUNT, "date")
# History rows that share this key tend to have the same values in most other columns.
WORKLOAD_KEY = (*WAREHOUSE_KEY, "user_name", "query_type")

STRING = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """An input is missing a required column or has a column with an incompatible type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _convert(source_field: StructField, target_field: StructField) -> Column:
    column = F.col(source_field.name)
    if isinstance(source_field.dataType, TimestampNTZType):
        return from_utc_ntz(column)
    return column.cast(target_field.dataType)


@dataclass(frozen=True)
class InputTable:
    """The name and schema of an input. Every column is required unless it is ``optional``."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, either a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def accepts(self, source_type: DataType, target_type: DataType) -> bool:
        """Return whether ``source_type`` is compatible with ``target_type``."""
        if source_type == target_type or isinstance(source_type, NullType):
            return True
        if target_type == LONG:
            is_integral_decimal = (
                isinstance(source_type, DecimalType) and source_type.scale == 0
            )
            return isinstance(source_type, IntegralType) or is_integral_decimal
        if target_type == DOUBLE:
            return isinstance(source_type, NumericType)
        return target_type == TIMESTAMP and isinstance(source_type, TimestampNTZType)

    def check(self, schema: StructType) -> None:
        """Validate ``schema`` against this table's declared schema.

        Exports differ in harmless ways, so names are case-insensitive, compatible numeric types
        are accepted, and timestamps without a time zone are treated as UTC.

        Raises:
            SchemaError: If any columns are missing or incompatible. The message lists them all.
        """
        source_types = {field.name.lower(): field.dataType for field in schema}
        errors = []
        for target_field in self.schema:
            source_type = source_types.get(target_field.name)
            if source_type is None and target_field.name not in self.optional:
                errors.append(f'required column "{target_field.name}" is missing')
            elif source_type is not None and not self.accepts(
                source_type, target_field.dataType
            ):
                errors.append(
                    f'column "{target_field.name}" is {source_type.simpleString()}, '
                    f"not {target_field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and cast it to the declared schema. Missing optional columns are null."""
        if df.schema == self.schema:
            return df
        self.check(df.schema)
        source_fields = {field.name.lower(): field for field in df.schema}
        conversions = {}
        for target_field in self.schema:
            field = source_fields.get(target_field.name)
            if field is None:
                conversions[target_field.name] = F.lit(None).cast(target_field.dataType)
            elif (field.name, field.dataType) != (
                target_field.name,
                target_field.dataType,
            ):
                conversions[target_field.name] = _convert(field, target_field)
        return (df.withColumns(conversions) if conversions else df).selectExpr(
            *self.schema.names
        )


HISTORY = InputTable(
    "query_history",
    build_schema(
        query_id=STRING,
        account_locator=STRING,
        query_text=STRING,
        database_id=LONG,
        database_name=STRING,
        schema_id=LONG,
        schema_name=STRING,
        query_type=STRING,
        session_id=LONG,
        user_name=STRING,
        role_name=STRING,
        warehouse_id=LONG,
        warehouse_name=STRING,
        warehouse_size=STRING,
        warehouse_type=STRING,
        cluster_number=LONG,
        query_tag=STRING,
        execution_status=STRING,
        error_code=STRING,
        error_message=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        total_elapsed_time=LONG,
        bytes_scanned=LONG,
        percentage_scanned_from_cache=DOUBLE,
        bytes_written=LONG,
        bytes_written_to_result=LONG,
        bytes_read_from_result=LONG,
        rows_produced=LONG,
        rows_inserted=LONG,
        rows_updated=LONG,
        rows_deleted=LONG,
        rows_unloaded=LONG,
        bytes_deleted=LONG,
        partitions_scanned=LONG,
        partitions_total=LONG,
        bytes_spilled_to_local_storage=LONG,
        bytes_spilled_to_remote_storage=LONG,
        bytes_sent_over_the_network=LONG,
        outbound_data_transfer_cloud=STRING,
        outbound_data_transfer_region=STRING,
        outbound_data_transfer_bytes=LONG,
        inbound_data_transfer_cloud=STRING,
        inbound_data_transfer_region=STRING,
        inbound_data_transfer_bytes=LONG,
        credits_used_cloud_services=DOUBLE,
        release_version=STRING,
        external_function_total_invocations=LONG,
        external_function_total_sent_rows=LONG,
        external_function_total_received_rows=LONG,
        external_function_total_sent_bytes=LONG,
        external_function_total_received_bytes=LONG,
        query_load_percent=DOUBLE,
        is_client_generated_statement=BOOLEAN,
        query_acceleration_bytes_scanned=LONG,
        query_acceleration_partitions_scanned=LONG,
        query_acceleration_upper_limit_scale_factor=LONG,
        compilation_time=LONG,
        queued_provisioning_time=LONG,
        queued_repair_time=LONG,
        queued_overload_time=LONG,
        list_external_files_time=LONG,
        transaction_blocked_time=LONG,
        execution_time=LONG,
        available_at=TIMESTAMP,
    ),
    optional=("available_at",),
)

METERING = InputTable(
    "warehouse_metering",
    build_schema(
        account_locator=STRING,
        warehouse_id=LONG,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        credits_used_compute=DOUBLE,
        credits_used_cloud_services=DOUBLE,
        available_at=TIMESTAMP,
    ),
    optional=("available_at",),
)

RATE_SHEET = InputTable(
    "rate_sheet",
    build_schema(
        account_locator=STRING,
        date=DATE,
        usage_type=STRING,
        service_type=STRING,
        currency=STRING,
        effective_rate=DOUBLE,
    ),
)

BALANCES = InputTable(
    "remaining_balance",
    build_schema(
        date=DATE,
        contract_number=LONG,
        organization_name=STRING,
        currency=STRING,
        free_usage_balance=DOUBLE,
        capacity_balance=DOUBLE,
        on_demand_consumption_balance=DOUBLE,
        rollover_balance=DOUBLE,
    ),
)

CATALOG = InputTable(
    "database_catalog",
    build_schema(database_name=STRING, created_on=TIMESTAMP, owner_role=STRING),
    optional=("created_on", "owner_role"),
)
