"""Row-level validation for query history files with schema drift.

A strict read rejects a file that stores numbers as strings. A validating read casts each value and
records the failures per row, so that a load can quarantine the affected query.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, FractionalType, TimestampNTZType

from costlens.functions.history import WAIT_COLUMNS
from costlens.functions.times import from_utc_ntz
from costlens.sources.schemas import HISTORY, LONG, STRING, TIMESTAMP, InputTable

VALIDATION_ERRORS_COLUMN = "faults"

_YEAR_10000_MS = 253_402_300_800_000
_TIME_WITH_ZONE_PATTERN = r":[\d.]++\s*+[-+A-Za-z]"


def _try_cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``column`` to ``target_type``, returning null for values it cannot represent."""
    converted = column.try_cast(target_type)
    if target_type == LONG and isinstance(source_type, FractionalType):
        return F.when(converted == column, converted)
    if target_type == TIMESTAMP and isinstance(source_type, TimestampNTZType):
        return from_utc_ntz(column)
    if target_type == TIMESTAMP and source_type == STRING:
        utc_timestamp = from_utc_ntz(column.try_cast("timestamp_ntz"))
        return F.when(column.rlike(_TIME_WITH_ZONE_PATTERN), converted).otherwise(
            utc_timestamp
        )
    return converted


class _ValidatedHistoryTable(InputTable):
    def accepts(self, source_type: DataType, target_type: DataType) -> bool:
        """Also accept string to any type, any atomic type to string, and fractional to long."""
        return (
            super().accepts(source_type, target_type)
            or (
                STRING in (source_type, target_type)
                and isinstance(source_type, AtomicType)
            )
            or (target_type == LONG and isinstance(source_type, FractionalType))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` and list each invalid value's ``column`` and ``raw_value`` in ``faults``.

        A value is invalid if it cannot be cast to its declared type (it becomes null), or if it is
        a wait time that alone pushes the start past the year 9999. ``faults`` is null for valid
        rows. Validation reads only the wait columns and the columns whose types have drifted.
        """
        self.check(df.schema)
        source_types = {field.name.lower(): field.dataType for field in df.schema}
        column_exprs, is_invalid = {}, {}
        for target_field in self.schema:
            name, target_type = target_field.name, target_field.dataType
            if name not in source_types:
                column_exprs[name] = F.lit(None).cast(target_type)
            elif source_types[name] != target_type:
                column_exprs[name] = _try_cast(
                    F.col(name), source_types[name], target_type
                )
                is_invalid[name] = F.isnotnull(name) & column_exprs[name].isNull()
        wait_limit_ms = _YEAR_10000_MS - F.unix_millis(
            column_exprs.get("start_time", "start_time")
        )
        for name in WAIT_COLUMNS:
            is_invalid[name] = (
                column_exprs.get(name, F.col(name)) >= wait_limit_ms
            ) | is_invalid.get(name, False)

        def build_error_array(name: str) -> Column:
            raw_value = F.col(name).cast(STRING).alias("raw_value")
            error_array = F.array(F.struct(F.lit(name).alias("column"), raw_value))
            return F.when(is_invalid[name], error_array).otherwise(F.array())

        column_exprs[VALIDATION_ERRORS_COLUMN] = F.when(
            reduce(or_, is_invalid.values()),
            F.concat(*map(build_error_array, is_invalid)),
        )
        select_exprs = (f"{name} AS {name}" for name in self.schema.names)
        return df.withColumns(column_exprs).selectExpr(
            *select_exprs, VALIDATION_ERRORS_COLUMN
        )


SCREENED_HISTORY = _ValidatedHistoryTable(
    HISTORY.name, HISTORY.schema, HISTORY.optional
)
