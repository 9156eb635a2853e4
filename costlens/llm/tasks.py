"""Explicit partitioning of rows by task id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData


def group_by_task(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    """Partition and group ``df`` by ``task_id``.

    The id is used directly because hash partitioning would assign several groups to some tasks.
    """
    keyed_df = df.withColumn("task", task_id.cast("int"))
    return keyed_df.repartitionById(n_tasks, "task").groupBy("task")
