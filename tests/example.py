"""A hand-calculated costing example: one warehouse, two days, and a balance that runs out."""

from __future__ import annotations

from pathlib import Path

from costlens import CostingConfig
from costlens.sources.schemas import BALANCES, CATALOG, HISTORY, METERING, RATE_SHEET
from tests.building import (
    make_balance,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
    write,
)

CONFIG = CostingConfig(as_of=day("01-03"))


def _make_example_query(
    query_id: str, start: str, end: str, cloud_credits: float, **columns
) -> dict:
    return make_query(
        query_id, start, end, credits_used_cloud_services=cloud_credits, **columns
    )


QUERIES = [
    _make_example_query("q1", "01-01 10:00", "01-01 10:30", 0.2),
    _make_example_query(
        "q2", "01-01 10:49", "01-01 11:30", 0.4, compilation_time=60_000
    ),
    _make_example_query("q3", "01-01 11:00", "01-01 11:01", 0.2, warehouse_size=None),
    _make_example_query("q4", "01-01 23:00", "01-01 23:30", 0.0),
    _make_example_query("q5", "01-01 23:30", "01-02 00:15", 0.6),
    _make_example_query("q6", "01-02 00:15", "01-02 01:00", 0.05),
    _make_example_query("q7", "01-01 14:00", "01-01 14:10", 0.1),
    _make_example_query("q8", "01-02 01:10", "01-02 01:20", 0.1),
]
METERING_ROWS = [
    make_metering_row("01-01 10:00", 4, 0.5),
    make_metering_row("01-01 11:00", 2, 0.5),
    make_metering_row("01-01 12:00", 2, 0),
    make_metering_row("01-01 23:00", 2, 1),
    make_metering_row("01-02 00:00", 1, 0.05),
]
PRICES = [
    *make_flat_prices(),
    make_price("01-02", "overage-compute", 3),
    make_price("01-02", "overage-cloud services", 4),
]
DAILY_BALANCES = [
    make_balance("01-01", -5, 1),
    make_balance("01-01", 100, 2),
    make_balance("01-02", -10, 2),
]
TABLES = (QUERIES, METERING_ROWS, PRICES, DAILY_BALANCES)

# Query ID, followed by (cost, credits) for compute, cloud services and their total.
EXPECTED_COSTS = [
    ("q1", 6.0, 3.0, 0.2, 0.1, 6.2, 3.1),
    ("q2", 6.0, 3.0, 0.4, 0.2, 6.4, 3.2),
    ("q3", 0.0, 0.0, 0.2, 0.1, 0.2, 0.1),
    ("q4", 2.0, 1.0, 0.0, 0.0, 2.0, 1.0),
    ("q5", 2.5, 1.25, 0.6, 0.3, 3.1, 1.55),
    ("q6", 2.25, 0.75, 0.0, 0.0, 2.25, 0.75),
]


def write_tables(output_dir: Path, accounts: str = "A") -> str:
    """Write the example to ``output_dir``, once per single-letter account in ``accounts``."""
    for table, rows in (
        (HISTORY, QUERIES),
        (METERING, METERING_ROWS),
        (RATE_SHEET, PRICES),
    ):
        account_rows = [
            row | {"account_locator": account} for account in accounts for row in rows
        ]
        write(f"{table.path_in(str(output_dir))}/rows.parquet", table, account_rows)
    write(BALANCES.path_in(str(output_dir)), BALANCES, DAILY_BALANCES)
    databases = [{"database_name": f"{account}_OPSDBA"} for account in accounts]
    write(CATALOG.path_in(str(output_dir)), CATALOG, databases)
    return str(output_dir)
