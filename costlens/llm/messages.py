"""Batch many small records into a few rows for shuffling.

A message is one row holding all the records that one task sends to one destination. Each record
field is stored as an array or, for fixed-width byte records, as a single binary value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlens.llm.arrays import run_offsets
from costlens.llm.texts import binary_array, to_byte_buffer


def pack_messages(
    destination_col: str, destinations: np.ndarray, **fields: np.ndarray | int
) -> pa.Table:
    """Pack records into one message per destination. Scalar fields are copied to every message."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(destinations[order])

    def pack_field(field: np.ndarray | int) -> pa.Array:
        if isinstance(field, int):
            return pa.repeat(field, len(offsets) - 1)
        if field.ndim == 2:
            return binary_array(field[order].ravel(), offsets * field.shape[1]).cast(
                pa.binary()
            )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), field[order])

    columns = {destination_col: destinations[order[offsets[:-1]]].astype(np.int64)}
    return pa.table(
        columns | {name: pack_field(field) for name, field in fields.items()}
    )


def values(messages: pa.Table, field: str) -> np.ndarray:
    """Return an array field flattened across all ``messages``."""
    return pc.list_flatten(messages[field]).to_numpy()


def get_payload(messages: pa.Table, field: str) -> np.ndarray:
    """Return the bytes of a binary field concatenated across all ``messages``."""
    return to_byte_buffer(messages[field].combine_chunks())[0]


def repeat_per_record(messages: pa.Table, column: str, field: str) -> np.ndarray:
    """Repeat each message's scalar ``column`` value once for each of its records in ``field``."""
    return np.repeat(messages[column].to_numpy(), pc.list_value_length(messages[field]))
