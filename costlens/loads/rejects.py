"""Quarantine queries with invalid values so that their accounts can still load.

Rejected queries are excluded from hourly cost allocation. Once the source data is corrected,
:mod:`costlens.loads.readmit` reprocesses them.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.loads.store import CostStore
from costlens.operators.joins import broadcast_if_small, union_by_name
from costlens.session import scratch_table
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import DATE, QUERY_KEY, STRING, build_schema
from costlens.sources.screening import VALIDATION_ERRORS_COLUMN
from costlens.sources.tables import BillingInputs

_REJECT_SCHEMA = build_schema(
    account_locator=STRING,
    query_id=STRING,
    column=STRING,
    raw_value=STRING,
    rejected_on=DATE,
)


def rejects_table(store: CostStore) -> BatchTable:
    """Return the table of invalid values: query key, ``column``, ``raw_value`` and date first seen."""
    return store.table("rejects", _REJECT_SCHEMA, "rejected_on", monthly=True)


def quarantine_invalid_queries(
    inputs: BillingInputs, store: CostStore, as_of: date
) -> BillingInputs:
    """Record each validation error once and drop the affected queries from the history.

    One invalid row rejects a query, even if it has valid duplicates. Inputs that have not been
    validated are returned unchanged.
    """
    if VALIDATION_ERRORS_COLUMN not in inputs.history.columns:
        return inputs
    errors = inputs.history.select(
        *QUERY_KEY, F.inline(VALIDATION_ERRORS_COLUMN)
    ).distinct()
    errors, metrics = scratch_table(errors, count=F.count("*"))
    history = inputs.history.drop(VALIDATION_ERRORS_COLUMN)
    if metrics["count"]:
        rejects = rejects_table(store)
        new_errors = errors.join(rejects.read(), errors.columns, "anti")
        rejects.append(
            new_errors.withColumn("rejected_on", F.lit(as_of)), uuid.uuid4().hex
        )
        rejected_keys = broadcast_if_small(errors.select(*QUERY_KEY).distinct())
        history = history.join(rejected_keys, list(QUERY_KEY), "anti")
    return replace(inputs, history=history)


def load_outcomes(store: CostStore, *columns: str) -> DataFrame:
    """Return each query's ``status``: loaded, with ``columns``, or rejected, with ``bad_columns``.

    A rejected query that has since been stored counts as loaded. The rejected keys are broadcast
    to find those, so the loaded queries are shuffled only if there are too many keys to broadcast.
    """
    loaded = store.read().select(*QUERY_KEY, F.lit("loaded").alias("status"), *columns)
    bad_columns = F.array_join(F.array_sort(F.collect_set("column")), ",").alias(
        "bad_columns"
    )
    rejected = rejects_table(store).read().groupBy(*QUERY_KEY).agg(bad_columns)
    corrected = loaded.join(
        broadcast_if_small(rejected.select(*QUERY_KEY)), list(QUERY_KEY), "semi"
    )
    still_rejected = rejected.join(corrected, list(QUERY_KEY), "anti")
    outcomes = union_by_name(
        [loaded, still_rejected.withColumn("status", F.lit("rejected"))]
    )
    return outcomes.select(*QUERY_KEY, "status", "bad_columns", *columns)
