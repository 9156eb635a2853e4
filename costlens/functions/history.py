"""Column expressions derived from a single query history row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.functions.times import EPOCH, add_micros, timestamp_literal

QUEUE_COLUMNS = (
    "queued_overload_time",
    "queued_provisioning_time",
    "queued_repair_time",
)
# Wait times between submission and execution. Time blocked on a lock counts as execution time.
WAIT_COLUMNS = (*QUEUE_COLUMNS, "compilation_time", "list_external_files_time")
FAILED_STATUSES = ("FAIL", "INCIDENT")
# An X-Small cluster consumes one credit per hour, and the rate doubles with each size.
WAREHOUSE_SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    "2X-Large",
    "3X-Large",
    "4X-Large",
    "5X-Large",
    "6X-Large",
)


def wait_ms() -> Column:
    """Return milliseconds from submission to execution; null on overflow or if any wait is null."""
    return reduce(F.try_add, map(F.col, WAIT_COLUMNS))


def execution_start() -> Column:
    """Return the timestamp at which the query started executing."""
    return add_micros("start_time", F.try_multiply(wait_ms(), F.lit(1000)))


def earliest_cost_timestamp() -> Column:
    """Return the earlier of submission and execution start, since wait times can be negative."""
    return F.least("start_time", execution_start())


def ran_on_warehouse() -> Column:
    """Check whether the query ran on a warehouse. Uses the size, as the id is set either way."""
    return F.col("warehouse_size").isNotNull()


def ran_on_known_warehouse() -> Column:
    """Check whether the query ran on a warehouse and has a non-null warehouse id."""
    return ran_on_warehouse() & F.col("warehouse_id").isNotNull()


def is_finished() -> Column:
    """Check whether the query had ended at extraction; a null or epoch end time means running."""
    return F.col("end_time").isNotNull() & (
        F.col("end_time") > timestamp_literal(EPOCH)
    )


def has_succeeded() -> Column:
    """Check whether the query succeeded; false for an unknown status."""
    return F.col("execution_status").eqNullSafe("SUCCESS")


def has_failed() -> Column:
    """Check whether the query failed; false for an unknown status."""
    return F.coalesce(F.col("execution_status").isin(*FAILED_STATUSES), F.lit(False))


def spill_kind() -> Column:
    """Classify the query by its most severe spill: ``remote``, ``local`` or ``none``."""
    return (
        F.when(F.col("bytes_spilled_to_remote_storage") > 0, "remote")
        .when(F.col("bytes_spilled_to_local_storage") > 0, "local")
        .otherwise("none")
    )


def size_step(size: Column | str) -> Column:
    """Return the zero-based index of ``size`` in ``WAREHOUSE_SIZES``, or null if unknown."""
    size_names = F.lit([name.lower() for name in WAREHOUSE_SIZES])
    return (F.nullifzero(F.array_position(size_names, F.lower(F.trim(size)))) - 1).cast(
        "int"
    )


def size_name(size_index: Column) -> Column:
    """Return the warehouse size at ``size_index``; the inverse of :func:`size_step`."""
    return F.get(F.lit(list(WAREHOUSE_SIZES)), size_index)
