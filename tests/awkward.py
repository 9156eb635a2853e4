"""Synthetic accounts whose rows cover the reports' boundary conditions.

Values are sampled from short lists, so ties, back-to-back runs and duplicate statements are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from costlens.functions.times import EPOCH
from costlens.sources.schemas import BALANCES, CATALOG, HISTORY, METERING, RATE_SHEET
from tests.building import (
    to_instant,
    make_balance,
    make_metering_row,
    make_price,
    make_query,
    write,
)

ACCOUNTS = ("007", "o'dd */[a]")
# The start of the lookback window, the load dates, and the end of the costing period.
_BOUNDARY_MIDNIGHTS = (
    datetime(2022, 3, 3, tzinfo=UTC),
    *(
        to_instant(f"{day} 00:00")
        for day in ("01-31", "02-01", "02-05", "02-15", "03-01")
    ),
)
_MINUTE_MS = 60_000
_STATEMENTS = (
    *[("SELECT", "select 1")] * 4,
    ("SELECT", "SELECT 'it''s -- no comment', 1e5, x1 IN (1 ,2,\t3) /* it's */ É"),
    ("SELECT", "select 'unclosed"),
    ("SELECT", ""),
    (None, None),
    ("INSERT", "insert into d.s.a select * from d.s.b join D.S.C on 1"),
    ("MERGE", "merge into d.s.b using d.s.a on 1 -- from d.s.z"),
    ("INSERT", "insert into d.s.c select * from d.s.c join d.s.raw"),
    ("CREATE_TABLE_AS_SELECT", "create table d.s.e(x) as select * from d.s.a"),
)
_COLUMN_CHOICES = {
    "warehouse_id": (1, 1, 1, 2, 3, None),
    "warehouse_size": ("Small", "Small", "Small", "Large", "", None),
    "warehouse_name": ("W", "W", "W", None),
    "session_id": (1, 1, 1, 2, None),
    "user_name": ("u", "U", "", None),
    "role_name": ("r", "r ", None),
    "database_name": ("d", None),
    "schema_name": ("s", None),
    "execution_status": (
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
        "FAIL",
        "INCIDENT",
        "fail",
        None,
    ),
    "error_code": ("001", "1", None),
    "error_message": ("first", "second", None),
    "release_version": ("9.0", "10.0", None),
    "query_tag": (
        '{"team": " É "}',
        '{"team": "é"}',
        '{"team": 7}',
        '{"team": "x"',
        "",
        None,
    ),
    "credits_used_cloud_services": (0.0, 0.25, 0.5, -0.125, None),
    "compilation_time": (*[0] * 12, 1, -15 * _MINUTE_MS, None),
    "queued_overload_time": (0, 0, 0, 1, 15 * _MINUTE_MS, 90 * _MINUTE_MS),
    "execution_time": (0, 10, 10, 500, -5, None),
    "bytes_scanned": (0, 2**20, 2**30, None),
    "percentage_scanned_from_cache": (0.0, 0.5, None),
    "bytes_spilled_to_local_storage": (0, 2**29, -1, None),
    "bytes_spilled_to_remote_storage": (0, 0, 2**29, None),
    "partitions_scanned": (0, 1, 5, None),
    "partitions_total": (0, 1, 4, 5, None),
    "outbound_data_transfer_bytes": (0, 7, None),
    "outbound_data_transfer_cloud": ("c", None),
    "external_function_total_received_bytes": (0, 7, -7),
}
_DURATIONS = (
    *(
        timedelta(minutes=minutes)
        for minutes in (0, 0, 15, 15, 15, 30, 45, 60, 150, -15)
    ),
    timedelta(microseconds=1),
    timedelta(microseconds=1500),
)
_ARRIVAL_DELAYS = tuple(timedelta(hours=hours) for hours in (0, 0, 0, 1, 2, 30, 400))


def _generate_history(rng: random.Random, account: str) -> list[dict]:
    rows = []
    for i in range(400):
        start = rng.choice(_BOUNDARY_MIDNIGHTS) + timedelta(
            minutes=15 * rng.randint(-16, 16)
        )
        start += timedelta(microseconds=rng.choice((0, 0, 0, 0, 1, 999, -1)))
        end_times = [start + duration for duration in _DURATIONS]
        end = rng.choice([*end_times * 6, None, EPOCH, start + timedelta(hours=27)])
        query_type, text = rng.choice(_STATEMENTS)
        row = make_query(
            f"q{i}",
            start,
            end,
            account_locator=account,
            query_type=query_type,
            query_text=text,
            available_at=start + rng.choice(_ARRIVAL_DELAYS),
            **{
                column: rng.choice(values) for column, values in _COLUMN_CHOICES.items()
            },
        )
        rows += [row] * rng.choice((1, 1, 1, 1, 2, 3))
    return rows


def _generate_metering(rng: random.Random, account: str) -> list[dict]:
    rows = []
    for _ in range(130):
        start = rng.choice(_BOUNDARY_MIDNIGHTS) + timedelta(hours=rng.randint(-5, 5))
        start += timedelta(minutes=rng.choice((*[0] * 9, 30)))
        row = make_metering_row(
            start,
            rng.choice((1.0, 2.5, 4.0, 70.0, 0.0, -2.0, None)),
            rng.choice((0.0, 0.5, 20.0, None)),
            account_locator=account,
            warehouse_id=rng.choice(_COLUMN_CHOICES["warehouse_id"]),
            available_at=start + rng.choice(_ARRIVAL_DELAYS),
        )
        rows += [row] * rng.choice((1, 1, 1, 2))
    return rows


def _generate_prices(rng: random.Random, account: str) -> list[dict]:
    rows = []
    for _ in range(60):
        prefix = rng.choice(("", "", "overage-", "overage-", "overage-overage-"))
        row = make_price(
            "01-01",
            prefix + rng.choice(("compute", "cloud services")),
            rng.choice((2.0, 2.0, 3.5, 0.0, None)),
            account_locator=account,
            date=rng.choice(_BOUNDARY_MIDNIGHTS).date()
            + timedelta(days=rng.randint(-2, 1)),
            currency=rng.choice(("USD", "USD", "EUR", None)),
        )
        rows.append(
            row
            | rng.choice([*[{}] * 10, {"service_type": None}, {"service_type": "X"}])
        )
    return rows


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 1) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir``, appending the edge-case accounts."""
    rng = random.Random(seed)
    edge_case_tables = (
        (
            HISTORY,
            [row for account in ACCOUNTS for row in _generate_history(rng, account)],
        ),
        (
            METERING,
            [
                row
                for account in (*ACCOUNTS, "idle")
                for row in _generate_metering(rng, account)
            ],
        ),
        (
            RATE_SHEET,
            [row for account in ACCOUNTS for row in _generate_prices(rng, account)],
        ),
        (
            BALANCES,
            [make_balance("01-31", -1, None), make_balance("02-01", None, None)],
        ),
        (CATALOG, [{"database_name": f"{account}_OPSDBA"} for account in ACCOUNTS]),
    )
    for table, rows in edge_case_tables:
        sample_rows = pq.read_table(table.path_in(sample_dir)).to_pylist()
        write(table.path_in(str(output_dir)), table, [*sample_rows, *rows])
