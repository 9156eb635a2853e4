"""Stateful buffering of incoming queries until their account's metering covers them.

Queries are released by rows from the metering stream, not by elapsed time, so there is no watermark
(which would drop late rows) and no state timeout. Each account's queries are hashed across shards,
and metering updates are replicated to every shard. This avoids skewed state partitions, even for an
account that is never metered.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from costlens.config import CostingConfig
from costlens.functions.history import is_finished
from costlens.operators.joins import union_by_name
from costlens.session import stored
from costlens.sources.files import list_file_names
from costlens.sources.schemas import (
    ACCOUNT,
    INTEGER,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.streaming.holding import (
    BUFFERED_COLUMNS,
    RELEASE_SCHEMA,
    STATE_SCHEMA,
    buffer_until_metered,
    latest_ends,
)
from costlens.streaming.job import StreamJob, append_new_queries

_RELEASED_SCHEMA = build_schema(
    account_locator=STRING,
    query_id=STRING,
    end_time=TIMESTAMP,
    received_in=INTEGER,
    released_in=INTEGER,
)


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    by_query = arrivals.groupBy(
        *QUERY_KEY, F.timestamp_micros("end_us").alias("end_time")
    )
    return by_query.agg(F.min("received_in").alias("received_in"))


class MeteredQueryJob(StreamJob):
    """Releases each finished query exactly once, when its account's metering covers it.

    Released queries are evicted from state. Late duplicates are dropped using the result table.

    Args:
        shards: Number of state keys per account; defaults to the number of shuffle partitions.
            The value is fixed when the job first starts, because the state depends on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: CostingConfig,
        shards: int | None = None,
    ) -> None:
        super().__init__(spark, path, config)
        self.result = self.table("released", _RELEASED_SCHEMA, "end_time")
        self._shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @property
    def delivery(self) -> int:
        """The current delivery number, starting at 1 and incremented by each completed catch-up."""
        return self.result.commit.lasting.get("deliveries", 0) + 1

    def start(self, *arrivals: DataFrame, **trigger_options: Any) -> StreamingQuery:
        if "shards" not in self.result.commit.lasting:
            self._remember(shards=self._shards)
        return super().start(*arrivals, **trigger_options)

    def catch_up(self, *arrivals: DataFrame, compact: bool = False) -> None:
        super().catch_up(*arrivals, compact=compact)
        self._remember(deliveries=self.delivery)

    def prepare(self, history: DataFrame, metering: DataFrame) -> DataFrame:
        end_us = F.unix_micros("end_time").alias("end_us")
        queries = history.where(is_finished()).select(*QUERY_KEY, end_us)
        events = union_by_name([queries, metering.select(ACCOUNT, end_us).dropna()])
        num_shards = self.result.commit.lasting["shards"]
        delivery = self.delivery
        query_shard = F.pmod(F.hash("query_id"), num_shards)
        all_shards = F.sequence(F.lit(0), F.lit(num_shards - 1))
        shard = F.explode(
            F.when(F.isnull("query_id"), all_shards).otherwise(F.array(query_shard))
        )
        return (
            events.mapInArrow(latest_ends, events.schema)
            .withColumn("shard", shard)
            .groupBy(ACCOUNT, "shard")
            .applyInPandasWithState(
                lambda key, pdf_iter, state: buffer_until_metered(
                    key[0], pdf_iter, state, delivery
                ),
                RELEASE_SCHEMA,
                STATE_SCHEMA,
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        # State is only saved when the batch is evaluated, so materialize it once, even on replay.
        released = stored(_deduplicate_arrivals(batch_df)).withColumn(
            "released_in", F.lit(self.delivery)
        )
        append_new_queries(self.result, released, label)

    def held(self) -> DataFrame:
        """Read the buffered queries from the state store as of the last committed micro-batch."""
        checkpoint_path = f"{self.path}/progress"
        if not any(
            map(
                str.isdigit,
                list_file_names(self.spark, f"{checkpoint_path}/commits", ""),
            )
        ):
            return self.result.read(()).drop("released_in")
        state_df = self.spark.read.load(checkpoint_path, "statestore").select(
            "key.*", "value.groupState.*"
        )
        return _deduplicate_arrivals(
            state_df.select(ACCOUNT, F.inline(F.arrays_zip(*BUFFERED_COLUMNS)))
        )

    def statuses(self) -> DataFrame:
        """Return every finished query received, with a ``status`` of ``released`` or ``held``."""
        status = (
            F.when(F.isnull("released_in"), "held")
            .otherwise("released")
            .alias("status")
        )
        return union_by_name([self.read(), self.held()]).select(
            *QUERY_KEY, "end_time", status, "received_in", "released_in"
        )

    def _remember(self, **metadata: int) -> None:
        self.result.adopt(None, self.result.commit.label, lasting=metadata)
