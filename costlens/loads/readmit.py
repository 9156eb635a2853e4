"""Reprocess rejected queries after their source data has been corrected.

Once an account's watermark advances past a rejected query, incremental loads skip it permanently
and its cost stays allocated to the other queries in the same hours. Readmitting it recomputes costs
for the days containing those hours. Accounts without a corrected query are unchanged.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.history import WAIT_COLUMNS
from costlens.functions.times import timestamp_literal
from costlens.loads.incremental import (
    get_distinct_accounts,
    read_watermarks,
    require_no_unfinished_load,
)
from costlens.loads.rejects import rejects_table
from costlens.loads.restate import Restatement
from costlens.loads.store import CostStore
from costlens.operators.bounded import small_table
from costlens.operators.joins import broadcast_if_small
from costlens.plans.allocation import cutoff_timestamp
from costlens.plans.costing import Costing, ended_spans
from costlens.plans.spans import DaySpans
from costlens.session import stored
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.sources.screening import VALIDATION_ERRORS_COLUMN
from costlens.sources.tables import BillingInputs, filter_by_accounts

_READMITTED_SCHEMA = build_schema(
    account_locator=STRING, query_id=STRING, readmitted_on=DATE
)
_WATERMARK_SCHEMA = build_schema(account_locator=STRING, mark=TIMESTAMP)


def readmissions_table(store: CostStore) -> BatchTable:
    """Return the table with one row per readmitted query and its readmission date."""
    return store.table("readmitted", _READMITTED_SCHEMA, "readmitted_on", monthly=True)


def _day_spans_since(costing: Costing, days: set[date]) -> DaySpans:
    """Return the day spans of queries that ended on or after the earliest of ``days``."""
    first_day = min(days, default=costing.config.as_of)
    return costing.among(F.col("end_time") >= timestamp_literal(first_day)).spans()


def readmit(
    inputs: BillingInputs, store: CostStore, config: CostingConfig
) -> DataFrame:
    """Compute costs for rejected queries that now have a valid row in the history.

    The row may come from a rewritten file or a redelivery, and the history may be validated or not.
    Every end date whose queries share a day with a corrected query is recomputed, as in a backfill.
    Watermarks do not advance: queries past their account's watermark are left to incremental loads.
    An interrupted run is safe to retry. Returns the change counts per end date.

    Raises:
        ValueError: if ``config`` is dated before the last load, whose rows it would remove.
    """
    require_no_unfinished_load(store)
    watermarks = read_watermarks(store)
    readmissions = readmissions_table(store)
    join_keys = list(QUERY_KEY)
    watermarks_df = small_table(store.spark, watermarks.items(), _WATERMARK_SCHEMA)
    if not watermarks_df.filter(F.col("mark") >= cutoff_timestamp(config)).isEmpty():
        raise ValueError(
            f"{store.path} holds queries that had not ended by {config.as_of}"
        )
    valid = inputs.history
    if VALIDATION_ERRORS_COLUMN in valid.columns:
        valid = valid.filter(F.isnull(VALIDATION_ERRORS_COLUMN)).drop(
            VALIDATION_ERRORS_COLUMN
        )
    loadable = (
        valid.join(F.broadcast(watermarks_df), ACCOUNT)
        .filter("end_time <= mark")
        .drop("mark")
    )

    rejected_keys = rejects_table(store).read().select(*join_keys).distinct()
    pending = broadcast_if_small(
        rejected_keys.join(readmissions.read(), join_keys, "anti")
    )
    timings = loadable.select(*join_keys, "start_time", "end_time", *WAIT_COLUMNS)
    corrected = stored(
        filter_by_accounts(timings, get_distinct_accounts(pending)).join(
            pending, join_keys, "semi"
        )
    )
    accounts = get_distinct_accounts(corrected)
    corrected_spans = ended_spans(corrected, config)

    costing = Costing.of(replace(inputs, history=loadable).only(accounts), config)
    covered_days = corrected_spans.days_covered(corrected_spans.first_days)
    candidate_spans = _day_spans_since(costing, covered_days)
    affected_days = candidate_spans.end_days(covered_days)
    # Queries ending on the affected days may start earlier, so include the queries they overlap.
    spans = _day_spans_since(costing, candidate_spans.days_covered(affected_days))
    restatement = Restatement.of(costing, spans, affected_days, accounts, store)
    if accounts:
        restatement.apply(marks=watermarks)
        readmitted = (
            corrected.select(*join_keys)
            .distinct()
            .withColumn("readmitted_on", F.lit(config.as_of))
        )
        readmissions.append(readmitted, uuid.uuid4().hex)
    return restatement.summary()
