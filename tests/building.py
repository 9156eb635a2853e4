"""Row and table builders for test inputs. Timestamps are ``"MM-DD HH:MM"`` in 2024, UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from costlens import BillingInputs
from costlens.functions.history import WAIT_COLUMNS
from costlens.plans.prices import BALANCE_COLUMNS
from costlens.sources.schemas import BALANCES, HISTORY, METERING, RATE_SHEET, InputTable


def to_instant(timestamp: str | datetime | None) -> datetime | None:
    """Parse a timestamp string as a UTC datetime; return other values unchanged."""
    if isinstance(timestamp, str):
        return datetime.fromisoformat(f"2024-{timestamp}").replace(tzinfo=UTC)
    return timestamp


def to_naive_utc(timestamp: str) -> datetime:
    """Parse ``timestamp`` as a naive UTC datetime, the form the comparison helpers use."""
    return to_instant(timestamp).replace(tzinfo=None)


def day(month_day: str) -> date:
    """Parse ``"MM-DD"`` as a date in 2024."""
    return date.fromisoformat(f"2024-{month_day}")


def make_query(query_id: str, start, end, **columns) -> dict:
    """Build a history row for a successful query with no wait time on warehouse 1 of account A."""
    return {
        "account_locator": "A",
        "query_id": query_id,
        "warehouse_id": 1,
        "warehouse_size": "Small",
        "execution_status": "SUCCESS",
        "start_time": to_instant(start),
        "end_time": to_instant(end),
        "available_at": to_instant(end or start),
        "credits_used_cloud_services": 0.0,
        **dict.fromkeys(WAIT_COLUMNS, 0),
        **columns,
    }


def make_metering_row(
    start, compute_credits: float | None, cloud_credits: float | None = 0.0, **columns
) -> dict:
    """Build an hourly metering row for warehouse 1 of account A."""
    end = to_instant(start) + timedelta(hours=1)
    return {
        "account_locator": "A",
        "warehouse_id": 1,
        "start_time": to_instant(start),
        "end_time": end,
        "credits_used_compute": compute_credits,
        "credits_used_cloud_services": cloud_credits,
        "available_at": end,
        **columns,
    }


def make_price(rate_date: str, usage_type: str, rate: float | None, **columns) -> dict:
    """Build a rate sheet row for account A in USD."""
    return {
        "account_locator": "A",
        "date": day(rate_date),
        "usage_type": usage_type,
        "service_type": (
            "WAREHOUSE_METERING" if "compute" in usage_type else "CLOUD_SERVICES"
        ),
        "currency": "USD",
        "effective_rate": rate,
        **columns,
    }


def make_flat_prices(account: str = "A", start_date: str = "01-01") -> list[dict]:
    """Build rate sheet rows that price compute and cloud services at 2 USD per credit."""
    services = ("compute", "cloud services")
    return [
        make_price(start_date, service, 2, account_locator=account)
        for service in services
    ]


def make_balance(
    balance_date: str, total: float | None, contract: int | None = 1
) -> dict:
    """Build a daily balance row for one contract."""
    balances = dict.fromkeys(BALANCE_COLUMNS, 0.0) | {"capacity_balance": total}
    return {
        "date": day(balance_date),
        "contract_number": contract,
        "currency": "USD",
        **balances,
    }


def make_arrow_table(table: InputTable, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: InputTable, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write(path: Path | str, table: InputTable, rows: Iterable[dict]) -> None:
    """Write ``rows`` to a single Parquet file with the table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def tear(path: Path) -> None:
    """Corrupt a Parquet file's row data, leaving its footer and statistics intact."""
    content = path.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        b"PAR1" + b"\xff" * (len(content) - footer_size - 4) + content[-footer_size:]
    )


def make_billing_inputs(
    spark: SparkSession, history, metering, prices, balances=()
) -> BillingInputs:
    """Build the four input tables for a costing run."""
    return BillingInputs.of(
        make_dataframe(spark, HISTORY, history),
        make_dataframe(spark, METERING, metering),
        make_dataframe(spark, RATE_SHEET, prices),
        make_dataframe(spark, BALANCES, balances),
    )
