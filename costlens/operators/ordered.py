"""Window functions over groups that are too large for one task.

``Window.partitionBy(key)`` sends a whole group to one task. These operators first range-partition
the rows evenly by ``(key, order)``, spreading a large group over many chunks. The window runs within
each chunk, and the state it needs from other chunks (the carry) is supplied as one summary row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costlens.operators.joins import lookup, with_reusable_shuffle, union_by_name
from costlens.session import checkpoint

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class ChunkedFunction:
    """A window function evaluated in three phases.

    Attributes:
        summarise: Aggregates one chunk of a group, given the rows' sort key.
        carry: Computes a chunk's carry from the other chunks' summaries, over a window of chunks.
        apply: Computes a row's value from its chunk's carry, over a window within that chunk.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    apply: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> ChunkedFunction:
    """Return the cumulative sum of ``value`` through the current row, ignoring nulls."""
    return ChunkedFunction(
        summarise=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, -1)
        ),
        apply=lambda carry, window: F.coalesce(
            F.sum(value).over(window.rowsBetween(_START, 0)) + F.zeroifnull(carry),
            carry,
        ),
    )


def preceding_max(value: Column) -> ChunkedFunction:
    """Return the maximum ``value`` over the rows before the current row."""
    return ChunkedFunction(
        summarise=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(
            window.rowsBetween(_START, -1)
        ),
        apply=lambda carry, window: F.greatest(
            carry, F.max(value).over(window.rowsBetween(_START, -1))
        ),
    )


def group_sum(value: Column) -> ChunkedFunction:
    """Return the sum of ``value`` over the whole group."""
    return ChunkedFunction(
        summarise=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        apply=lambda carry, window: F.coalesce(
            carry, F.sum(value).over(window.rowsBetween(_START, _END))
        ),
    )


def chunked_row_number() -> ChunkedFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> ChunkedFunction:
    """Return the number of rows in the group."""
    return group_sum(F.lit(1))


def chunked_lag(value: Column) -> ChunkedFunction:
    """Return ``value`` from the previous row, or null for the group's first row."""
    return _chunked_offset(value, F.max_by, F.lag)


def chunked_lead(value: Column) -> ChunkedFunction:
    """Return ``value`` from the next row, or null for the group's last row."""
    return _chunked_offset(value, F.min_by, F.lead)


def _chunked_offset(
    value: Column, boundary_fn: Callable[..., Column], offset_fn: Callable[..., Column]
) -> ChunkedFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from a missing row.
    wrapped = F.struct(value.alias("value"))
    return ChunkedFunction(
        summarise=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        apply=lambda carry, window: F.coalesce(offset_fn(wrapped).over(window), carry)[
            "value"
        ],
    )


def _compute_chunk_carries(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, ChunkedFunction],
) -> DataFrame:
    """Return one row of carry values per chunk, for groups that span multiple chunks."""
    carries = {f"_carry_{name}": function for name, function in functions.items()}
    window = Window.partitionBy(*keys).orderBy("_chunk")
    return (
        chunked.groupBy(*keys, "_chunk")
        .agg(
            *(f.summarise(F.struct(*order)).alias(name) for name, f in carries.items())
        )
        .withColumns(
            {name: f.carry(F.col(name), window) for name, f in carries.items()}
        )
        .withColumn("_chunks", F.count("*").over(window.rowsBetween(_START, _END)))
        .filter(F.col("_chunks") > 1)
    )


def _apply_chunked_functions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, ChunkedFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    values = {
        name: f.apply(F.col(f"_carry_{name}"), window) for name, f in functions.items()
    }
    return df.withColumns(values).drop(
        "_chunk", "_chunks", *map("_carry_{}".format, functions)
    )


def with_ordered_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: ChunkedFunction,
) -> DataFrame:
    """Add one column per function, evaluated over each group of ``keys`` in ascending ``order``.

    ``order`` should be unique within a group, because tied rows stay in the same chunk.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same chunks.
    chunked = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_chunk", F.spark_partition_id()
        )
    )
    # Only a chunk's first and last groups can span chunks, so this has at most two rows per partition.
    carries = F.broadcast(_compute_chunk_carries(chunked, keys, order, functions))
    return _apply_chunked_functions(
        lookup(chunked, carries, [*keys, "_chunk"]), keys, order, functions
    )


def with_stepped_columns(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    chunk_width: int,
    **functions: ChunkedFunction,
) -> DataFrame:
    """Add columns like :func:`with_ordered_columns`, using fixed chunks of ``chunk_width`` steps.

    Each group must have at most one row per value of the integer ``step_col``. Chunk sizes are then
    bounded without inspecting the data, so no sampling or checkpointing is needed.
    """
    chunked = with_reusable_shuffle(df).withColumn(
        "_chunk", F.floor(F.col(step_col) / chunk_width)
    )
    # The carry row has a null step, so it sorts first within its chunk.
    window = (
        Window.partitionBy(*keys, "_chunk").orderBy(step_col).rowsBetween(_START, 0)
    )
    carry_cols = {
        name: F.first(name).over(window) for name in map("_carry_{}".format, functions)
    }
    combined = union_by_name(
        [chunked, _compute_chunk_carries(chunked, keys, [step_col], functions)]
    ).withColumns(carry_cols)
    return _apply_chunked_functions(
        combined.filter(F.isnull("_chunks")), keys, [step_col], functions
    )
