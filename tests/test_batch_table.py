"""Tests for ``BatchTable``, which commits each batch atomically."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from unittest.mock import patch

import pytest

from costlens.operators.bounded import small_table
from costlens.sinks.batch_table import BatchTable
from costlens.sources.files import write_text_atomically, read_text
from costlens.sources.schemas import DATE, LONG, STRING, build_schema
from tests.building import day
from tests.comparing import assert_rows, physical_plan, to_sorted_tuples

SCHEMA = build_schema(account_locator=STRING, date=DATE, value=LONG)
FIRST = ("A", day("01-01"), 1)
SECOND = ("B", day("01-02"), 2)
THIRD = ("A", day("02-01"), 3)


@pytest.fixture
def open_table(spark, tmp_path):
    return partial(BatchTable, spark, str(tmp_path / "table"), SCHEMA, "date")


@pytest.fixture
def rows(spark):
    return lambda *values: small_table(spark, values, SCHEMA)


def test_missing_table_reads_as_empty(open_table):
    assert open_table().read().schema == SCHEMA
    assert open_table().read().isEmpty()


def test_append_is_idempotent_for_replayed_batch(open_table, rows):
    open_table().append(rows(FIRST), "one")
    open_table().append(rows(FIRST, SECOND), "two", remark="kept")
    open_table().append(rows(FIRST, SECOND), "two")
    assert_rows(open_table().read(), [FIRST, FIRST, SECOND])
    assert_rows(open_table().last_batch(), [FIRST, SECOND])
    assert open_table().commit.note == {"remark": "kept"}


def test_replace_can_empty_partitions_and_preserves_reader_snapshots(open_table, rows):
    table = open_table()
    table.append(rows(FIRST, SECOND, THIRD), "one")
    snapshot = table.read()
    updated_row = ("C", day("01-01"), 9)
    table.replace([day("01-01"), day("01-02")], rows(updated_row), "two")
    assert_rows(table.read(), [updated_row, THIRD])
    assert_rows(snapshot, [FIRST, SECOND, THIRD])
    assert len(table.unused_folders()) == 2


def test_uncommitted_rows_are_not_visible(open_table, rows):
    table = open_table()
    table.append(rows(FIRST), "one")
    uncommitted_batch = table.stage(rows(SECOND))
    assert_rows(open_table().read(), [FIRST])
    assert [uncommitted_batch in folder for folder in table.unused_folders()] == [True]


def test_upsert_preserves_other_rows_in_monthly_partition(open_table, rows):
    table = open_table(monthly=True, by_account=True)
    blank_account_row = ("", day("01-09"), 4)
    table.append(rows(FIRST, SECOND, THIRD, blank_account_row), "one")
    updates = rows(("B", day("01-02"), 9))
    table.upsert(updates.drop("value"), updates, "two")
    assert_rows(
        table.read([day("01-31")]), [FIRST, ("B", day("01-02"), 9), blank_account_row]
    )
    assert_rows(table.read([day("02-01"), day("03-01")]), [THIRD])


def test_stale_writer_fails_to_commit(open_table, rows):
    stale_writer = open_table()
    open_table().append(rows(FIRST), "one")
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(SECOND), "other")
    assert_rows(open_table().read(), [FIRST])


def test_catalog_table_exposes_only_committed_rows_to_other_sessions(
    spark, open_table, rows
):
    def read_in_new_session():
        return spark.newSession().sql("SELECT * FROM named_rows")

    table = open_table(name="default.named_rows", hidden=["date"])
    assert read_in_new_session().dtypes == [
        ("account_locator", "string"),
        ("value", "bigint"),
    ]
    assert read_in_new_session().isEmpty()
    table.append(rows(FIRST, SECOND), "one")
    table.stage(rows(FIRST))
    assert_rows(read_in_new_session(), [("A", 1), ("B", 2)])
    table.replace([day("01-02")], rows(THIRD), "two")
    assert_rows(read_in_new_session(), [("A", 1), ("A", 3)])


def test_compaction_merges_files_and_cleanup_removes_only_current_job_files(
    open_table, rows
):
    open_table().append(rows(FIRST, THIRD), "one")
    table = open_table()
    previous_batch = table.commit.batch
    table.append(rows(FIRST, SECOND, THIRD), "two")
    all_rows = [FIRST, FIRST, SECOND, THIRD, THIRD]
    january_dates = [day("01-01"), day("01-02")]
    with patch.object(table, "_publish", side_effect=OSError), pytest.raises(OSError):
        table.compact(january_dates, 2**20)
    assert_rows(open_table().read(), all_rows)

    table.compact(january_dates, 2**20)
    table.remove_own_leftovers()
    assert_rows(open_table().read(), all_rows)
    assert [len(table.read([period]).inputFiles()) for period in table.periods()] == [
        1,
        1,
        2,
    ]
    assert table.unused_folders() == [
        f"{table.path}/data/batch={previous_batch}/period=2024-01-01"
    ]
    compacted_commit = table.commit
    table.compact(january_dates, 2**20)
    table.compact([day("02-01")], 100)
    assert table.commit == compacted_commit


def test_cleanup_preserves_files_of_unacknowledged_commit(open_table, rows):
    table = open_table()
    previous_commit = table.commit
    table.append(rows(FIRST), "one")
    table.commit = previous_commit
    table.remove_own_leftovers()
    assert_rows(open_table().read(), [FIRST])


def test_date_filter_on_catalog_table_prunes_partitions(
    spark, open_table, rows, tmp_path
):
    table = open_table(name="dated_rows", date_column="day")
    reader = spark.newSession()
    table.append(rows(FIRST, SECOND), "one")
    assert reader.table("dated_rows_by_date").count() == 2
    table.append(rows(SECOND, THIRD), "two")
    # Deliberately corrupt the partitions that the filter should prune.
    for path in tmp_path.glob("table/data/*/period=2024-0?-01/*.parquet"):
        path.write_bytes(b"not Parquet")
    result = reader.sql("SELECT * FROM dated_rows_by_date WHERE day = '2024-01-02'")
    assert re.search(
        r"PartitionFilters: .*period#\d+ = 2024-01-02", physical_plan(result)
    )
    assert_rows(result, [(*SECOND, day("01-02"))] * 2)


def test_catalog_table_updates_atomically_and_drops_replaced_partitions(
    spark, open_table, rows
):
    table = open_table(name="swapped_rows")
    reader = spark.newSession()
    snapshots = set()
    table.append(rows(FIRST), "one")
    original_sql = spark.sql

    def run_and_record_snapshot(statement):
        result = original_sql(statement)
        snapshots.add(tuple(to_sorted_tuples(reader.table("swapped_rows"), "value")))
        return result

    with patch.object(spark, "sql", run_and_record_snapshot):
        for value in (7, 8, 9):
            table.replace([day("01-01")], rows(("A", day("01-01"), value)), str(value))
    assert snapshots == {((value,),) for value in (1, 7, 8, 9)}
    assert spark.sql("SHOW PARTITIONS swapped_rows_files").count() == 2
    assert len(table.unused_folders()) == 3


def test_compaction_splits_large_partition_by_account_range(open_table, rows):
    table = open_table()
    values = [(f"account {n % 40:02}", day("01-01"), n * 7919) for n in range(400)]
    for label in "abcdef":
        table.append(rows(*values), label)
    total_size_df = (
        table.all_stored_rows()
        .select("file_path", "file_size")
        .distinct()
        .groupBy()
        .sum()
    )
    table.compact([day("01-01")], total_size_df.first()[0] // 2 + 1)
    account_files = (
        table.read().selectExpr("account_locator", "input_file_name()").distinct()
    )
    assert len(table.read().inputFiles()) == 2 and account_files.count() == 40


@pytest.mark.parametrize(("accounts", "is_shuffled"), [(40, False), (1, True)])
def test_compaction_shuffles_only_to_split_an_account_across_files(
    open_table, rows, accounts, is_shuffled
):
    table = open_table(order=("account_locator", "value"))
    large_partition = [
        (f"account {n % accounts:02}", day("01-01"), n**5) for n in range(2000)
    ]
    values = [*large_partition, (None, day("01-01"), 5), SECOND]
    for label in "abcd":
        table.append(rows(*values).coalesce(1), label, regroup=False)
    files = (
        table.all_stored_rows()
        .filter("date = '2024-01-01'")
        .select("file_path", "file_size")
    )
    total_bytes = files.distinct().groupBy().sum().first()[0]
    with patch.object(table, "_write", wraps=table._write) as write_spy:
        table.compact(table.periods(), total_bytes // 2 + 1)
    plans = "".join(map(physical_plan, write_spy.call_args.args))
    assert ("Exchange" in plans) == is_shuffled
    assert [len(table.read([period]).inputFiles()) for period in table.periods()] == [
        2,
        1,
    ]
    assert len({path.rpartition("/")[2] for path in table.read().inputFiles()}) == 3
    assert Counter(map(tuple, table.read().collect())) == Counter(values * 4)


def test_only_one_concurrent_write_to_same_path_succeeds(spark, tmp_path):
    def publish(writer_id):
        with suppress(FileExistsError):
            write_text_atomically(
                spark, str(tmp_path), f"name-{writer_id // 8}", str(writer_id)
            )
            return writer_id

    with ThreadPoolExecutor(8) as pool:
        successful_writers = [
            writer_id
            for writer_id in pool.map(publish, range(80))
            if writer_id is not None
        ]
    assert successful_writers == [
        int(read_text(spark, f"{tmp_path}/name-{i}")) for i in range(10)
    ]
