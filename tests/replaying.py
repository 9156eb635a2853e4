"""Naive DuckDB reference implementation that replays the default load schedule from the SQL definitions."""

from __future__ import annotations

import duckdb

from costlens.config import DEFAULT_CONFIG
from costlens.definitions import get_sql_definition
from costlens.loads.replay import Schedule, ScheduledLoad
from costlens.plans.enriched import BILLED_COLUMNS
from tests.building import to_instant, day

BILLED_COLUMNS_SQL = ", ".join(BILLED_COLUMNS)
SCHEDULE = (
    ScheduledLoad(day("02-01"), to_instant("02-01 02:00")),
    ScheduledLoad(day("02-15"), to_instant("02-15 02:00")),
    ScheduledLoad(day("03-01")),
)


def _insert_into(conn: duckdb.DuckDBPyConnection, table: str, statement: str) -> None:
    conn.sql(f"CREATE TABLE IF NOT EXISTS {table} AS FROM ({statement}) LIMIT 0")
    conn.sql(f"INSERT INTO {table} {statement}")


def _build_as_of_query(load: ScheduledLoad, definition: str) -> str:
    statement = get_sql_definition(definition).replace(
        str(DEFAULT_CONFIG.as_of), str(load.as_of)
    )
    return f"SELECT DATE '{load.as_of}' AS as_of, * FROM ({statement})"


def replay_in_sql(
    data_dir: str, schedule: Schedule = SCHEDULE
) -> duckdb.DuckDBPyConnection:
    """Replay the schedule and return a DuckDB connection with the results for each load's ``as_of``.

    ``marks`` holds the watermarks each load used, ``appended`` the costs it added and ``charged``
    its metered slices. ``afresh`` holds costs recomputed from all available rows, ignoring watermarks.
    """
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for view, name in (
        ("all_history", "query_history"),
        ("all_metering", "warehouse_metering"),
        ("rate_sheet", "rate_sheet"),
        ("remaining_balance", "remaining_balance"),
    ):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(view)
    epoch_sql = (
        "SELECT account_locator, TIMESTAMP '1970-01-01' AS end_time FROM all_history"
    )
    for load_index, load in enumerate(schedule):
        available_filter = (
            f"available_at <= '{load.seen_at}'" if load.seen_at else "true"
        )
        conn.sql(
            f"CREATE OR REPLACE VIEW warehouse_metering AS FROM all_metering WHERE {available_filter}"
        )
        conn.sql(
            f"CREATE OR REPLACE TABLE query_history AS FROM all_history WHERE {available_filter}"
        )
        _insert_into(conn, "afresh", _build_as_of_query(load, "cost_per_query"))

        loaded_sql = (
            " UNION ALL SELECT account_locator, end_time FROM appended"
            if load_index
            else ""
        )
        watermarks_sql = f"SELECT account_locator, max(end_time) AS mark FROM ({epoch_sql}{loaded_sql}) GROUP BY 1"
        _insert_into(
            conn,
            "marks",
            f"SELECT DATE '{load.as_of}' AS as_of, * FROM ({watermarks_sql})",
        )
        conn.sql(
            "DELETE FROM query_history q USING marks m "
            "WHERE m.account_locator = q.account_locator AND q.end_time <= m.mark"
        )
        _insert_into(conn, "appended", _build_as_of_query(load, "cost_per_query"))
        _insert_into(conn, "charged", _build_as_of_query(load, "metered_slices"))
    return conn
