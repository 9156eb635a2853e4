"""Top-N selection and deduplication within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows per
    group, however large the group is. By default this applies to limits up to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", row_number).filter(F.col("position") <= count)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(rows, keys, order, 1).drop("position")


def deduplicate_wide_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows by ``keys``, assuming rows with the same key are identical.

    Non-key columns are shuffled as a single struct, whereas ``dropDuplicates`` would aggregate each
    one separately. The output is partitioned and sorted by ``keys``, ready for a join.
    """
    packed = F.expr(f"struct(* EXCEPT ({', '.join(keys)}))").alias("packed")
    return first_row_per_group(rows.select(*keys, packed), keys, keys[-1:]).selectExpr(
        *(name if name in keys else f"packed.{name}" for name in rows.columns)
    )
