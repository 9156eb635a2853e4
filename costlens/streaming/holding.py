"""Keyed state that buffers queries until their account's metering arrives.

This module is pickled by value and runs on Python workers, so it imports nothing from costlens.
Times are epoch microseconds. A row with a null ``query_id`` carries the metering watermark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUFFERED_COLUMNS = ["query_id", "end_us", "received_in"]
RELEASE_SCHEMA = "account_locator string, query_id string, end_us long, received_in int"
STATE_SCHEMA = (
    "horizon long, query_id array<string>, end_us array<long>, received_in array<int>"
)


def latest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to the max ``end_us`` per query and account's metering before the shuffle."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["account_locator", "query_id"])
        latest = grouped.aggregate([("end_us", "max")]).rename_columns(
            {"end_us_max": "end_us"}
        )
        yield from latest.select(batch.schema.names).to_batches()


def buffer_until_metered(
    account: str,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    delivery_number: int,
) -> Iterator[pd.DataFrame]:
    """Emit a shard's queries that end at or before its metering watermark, and buffer the rest.

    Incoming queries that the watermark already covers are emitted immediately.
    """
    watermark, *state_columns = state.getOption or (0, [], [], [])
    pending_pdfs = (
        [pd.DataFrame(dict(zip(BUFFERED_COLUMNS, state_columns)))]
        if state_columns[0]
        else []
    )
    for batch_pdf in batches:
        is_metering = batch_pdf["query_id"].isna()
        watermark = int(
            batch_pdf["end_us"][is_metering].to_numpy().max(initial=watermark)
        )
        queries_pdf = batch_pdf[~is_metering].assign(received_in=delivery_number)[
            BUFFERED_COLUMNS
        ]
        is_covered = queries_pdf["end_us"] <= watermark
        if is_covered.any():
            yield queries_pdf[is_covered].assign(account_locator=account)
        pending_pdfs.append(queries_pdf[~is_covered])

    queries_pdf = pd.concat(pending_pdfs).drop_duplicates("query_id")
    is_covered = queries_pdf["end_us"] <= watermark
    state.update(
        (
            watermark,
            *(queries_pdf[name][~is_covered].tolist() for name in BUFFERED_COLUMNS),
        )
    )
    if is_covered.any():
        yield queries_pdf[is_covered].assign(account_locator=account)
