"""Parquet writer tuned for wide rows, regardless of the session configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from costlens.session import overridden

# A history row is about 12x larger in memory than on disk. A task can sort this much input without
# spilling, but not Spark's default split size of 128 MB.
SCAN_BYTES = 16 << 20
_FILES_PER_SCAN = 32
# Row groups cannot be split across tasks, so Parquet's default of 128 MB would defeat that limit.
# The block size allows for each column's open page, which Parquet counts uncompressed.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 * SCAN_BYTES,
    "parquet.block.row.count.limit": 100_000,
}

_WRITE_SETTINGS = {
    # The default, INT96, is encoded as bytes: it is slower, larger and has no statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile longer methods, so avoid generating them for wide rows.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # Keep separate tasks for each union branch, and let equivalent branches reuse generated code.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

_lock = Lock()
_writers: Counter[SparkSession] = Counter()
_overrides: dict[SparkSession, ExitStack] = {}


@contextmanager
def _override_write_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to a session that may be shared between threads.

    The override is reference-counted: the first writer applies it and the last one reverts it.
    """
    with _lock:
        if not _writers[spark]:
            with ExitStack() as stack:
                for key, value in settings.items():
                    stack.enter_context(overridden(spark, key, value))
                _overrides[spark] = stack.pop_all()
        _writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writers[spark] -= 1
            if not _writers[spark]:
                del _writers[spark]
                _overrides.pop(spark).close()


def _scan_limits(spark: SparkSession, scan_bytes: int) -> dict[str, int]:
    """Return settings that cap input splits at ``scan_bytes``, keeping any lower session values."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": scan_bytes,
        "spark.sql.files.openCostInBytes": scan_bytes // _FILES_PER_SCAN,
    }
    return {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in limits.items()
    }


def append_parquet(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    compression: str = "zstd",
    scan_bytes: int = SCAN_BYTES,
) -> None:
    """Append ``df`` to the Parquet dataset at ``path``, partitioned by ``partition_cols``.

    Only string columns are dictionary-encoded. Timestamps and metrics rarely repeat, so encoding
    them costs a lookup per value and saves nothing beyond compression. The input of ``df`` is read
    in splits of ``scan_bytes`` where its row groups allow. Output files use small row groups so that
    later scans can be split the same way, regardless of how much one task wrote.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": dtype == "string"
        for name, dtype in df.dtypes
    }
    spark = df.sparkSession
    writer = df.write.options(**dictionary_options, **_ROW_GROUP_OPTIONS).partitionBy(
        list(partition_cols)
    )
    with _override_write_settings(
        spark, _WRITE_SETTINGS | _scan_limits(spark, scan_bytes)
    ):
        writer.parquet(path, mode="append", compression=compression)
