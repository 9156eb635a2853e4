"""Loads that choose their files from a manifest. All damage to files is made up for the test."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from costlens import CostStore
from costlens.functions.times import EPOCH
from costlens.loads import accounts
from costlens.loads.manifest import load_new_files
from costlens.sources import footers
from costlens.sources.accounts import HistoryFolders
from costlens.sources.schemas import ACCOUNT, HISTORY
from tests import example
from tests.building import make_arrow_table, to_naive_utc, day, make_query, tear, write
from tests.comparing import assert_rows, records, to_sorted_tuples

FIRST_DAY_CONFIG = example.CONFIG.on(day("01-02"))


@pytest.fixture
def data_dir(tmp_path):
    return example.write_tables(tmp_path / "tables", "ABCD")


@pytest.fixture
def deliver(tmp_path):
    def write_source_file(account, file_name, rows):
        path = tmp_path / "sources" / f"{ACCOUNT}={account}" / file_name
        write(path, HISTORY, rows)
        return path

    return write_source_file


def index_by_file_name(report, *columns):
    return {
        uri.rpartition("/")[2]: tuple(values)
        for uri, *values in to_sorted_tuples(report, "uri", *columns)
    }


@pytest.mark.parametrize("storage", ["local", "mounted"])
def test_incremental_load_reads_only_new_and_overlapping_files(
    spark, store, data_dir, deliver, tmp_path, mounted, storage
):
    root = f"{mounted if storage == 'mounted' else tmp_path}/sources"
    running_queries = [
        make_query("r1", "01-01 09:00", None),
        make_query("r2", "01-01 09:00", EPOCH),
    ]
    morning_file = deliver(
        "A", "morning", [*example.QUERIES[:3], example.QUERIES[0], *running_queries]
    )
    unfinished_file = deliver("A", "unfinished", running_queries)
    deliver("A", "night", example.QUERIES[3:5])
    first_report = load_new_files(root, data_dir, store, FIRST_DAY_CONFIG)
    assert index_by_file_name(
        first_report, "file_rows", "first_end", "last_end", "is_needed", "rows_loaded"
    ) == {
        "morning": (
            6,
            to_naive_utc("01-01 10:30"),
            to_naive_utc("01-01 11:30"),
            True,
            3,
        ),
        "unfinished": (2, None, None, False, 0),
        "night": (2, to_naive_utc("01-01 23:30"), to_naive_utc("01-02 00:15"), True, 1),
    }

    # Silently corrupt one old file and overwrite another. Neither needs to be read again.
    original_stat = morning_file.stat()
    morning_file.write_bytes(bytes(original_stat.st_size))
    os.utime(morning_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    unfinished_file.write_bytes(b"not Parquet")
    deliver("A", "next", example.QUERIES[5:])
    store = CostStore(spark, store.path)
    second_report = load_new_files(root, data_dir, store, example.CONFIG)
    assert index_by_file_name(second_report, "is_new", "is_needed", "rows_loaded") == {
        "morning": (False, False, 0),
        "unfinished": (False, False, 0),
        "night": (False, True, 1),
        "next": (True, True, 1),
    }
    assert store.failures.read().isEmpty()
    assert_rows(store.read(), [(f"q{number}",) for number in range(1, 7)], "query_id")


def test_corrupt_new_file_fails_only_its_account_until_replaced(
    store, data_dir, deliver, tmp_path
):
    root, files = str(tmp_path / "sources"), {}
    for account in "ABCD":
        deliver(account, "sound", example.QUERIES[:2])
        files[account] = deliver(account, "other", example.QUERIES[2:])
    files["B"].write_bytes(b"not Parquet")
    pq.write_table(
        make_arrow_table(HISTORY, example.QUERIES).drop_columns("end_time"), files["C"]
    )
    tear(files["D"])

    with patch.object(
        accounts, "_culprits", side_effect=AssertionError("no halving is needed")
    ):
        load_new_files(root, data_dir, store, example.CONFIG)
    assert_rows(store.read().groupBy(ACCOUNT).count(), [("A", 6)])
    failures = {row[ACCOUNT]: row["message"] for row in records(store.failures.read())}
    assert all(failures.pop(account).endswith(f"={account}/other") for account in "BCD")
    assert not failures

    deliver("B", "other", example.QUERIES[2:])
    report = load_new_files(root, data_dir, store, example.CONFIG)
    assert_rows(report.filter("is_new"), [("B", 4)], ACCOUNT, "rows_loaded")
    assert_rows(store.read().groupBy(ACCOUNT).count(), [("A", 6), ("B", 6)])


def test_footers_of_all_accounts_are_read_in_one_pass(spark, deliver, tmp_path):
    account_names = ["A", "B", "a+b", "é"]
    for account in account_names:
        for file_name in ("one", "two"):
            deliver(account, file_name, example.QUERIES[:1])
    deliver("B", "part=3/three", example.QUERIES[:1])
    with patch.object(
        footers, "_with_footers", wraps=footers._with_footers
    ) as footer_spy:
        sources = HistoryFolders(spark, str(tmp_path / "sources"))
        history_df, errors = sources.read(account_names)
    assert footer_spy.call_count == 1 and not errors
    expected = [(account, 3 if account == "B" else 2) for account in account_names]
    assert_rows(history_df.groupBy(ACCOUNT).count(), expected)
    assert_rows(sources.files_in([sources.root]).groupBy(ACCOUNT).count(), expected)
