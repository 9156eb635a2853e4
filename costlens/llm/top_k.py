"""Exact top-k search by integer inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning"
(2024). Each vector component is a term. A block stores a range of vectors as a forward index, along
with the minimum and maximum weight of each term, which give an upper bound on their scores.

The index is partitioned into shards and the queries into batches, both of bounded size, and each
task searches one shard for one batch. Shards are searched in waves of increasing size. Each wave
uses the k-th best hits so far as thresholds, so it prunes from its first block and returns only
hits that improve on them.

Pruning is effective for sparse, clustered or heavily duplicated vectors. For dense, unstructured
vectors almost no blocks are pruned, and scoring runs at the speed of matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.block_search import (
    NO_ID,
    NO_SCORE,
    TopKHits,
    Shard,
    partition_by_similarity,
)
from costlens.llm.tasks import group_by_task
from costlens.operators.ranking import top_rows
from costlens.session import scratch_table, stored

_BLOCK_SCHEMA = (
    "shard long, first_id long, vec_ids array<long>, forward array<long>, "
    "highest array<long>, lowest array<long>"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 16
_SHARDS_PER_CORE = 2
_QUERY_BATCH_SIZE = 1024


def quantize_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` as integer ``weights``, floor(``scale`` * x).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    doubles = F.col("embedding").cast("array<double>")
    return embeddings.filter(F.forall(doubles, lambda x: F.abs(x) < math.inf)).select(
        "vec_id", F.transform(doubles, lambda x: F.floor(x * scale)).alias("weights")
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    weights = F.col("weights").cast("array<long>")
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall(weights, F.isnotnull)
    )
    by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(weights).alias("weights"))


def _pad_lists(lists: pa.ChunkedArray, width: int, fill_value: int = 0) -> np.ndarray:
    padded = np.full((len(lists), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    padded[has_value] = pc.list_flatten(lists).to_numpy()
    return padded


def _build_blocks(shard: pa.Table, terms: int, block_rows: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _pad_lists(shard["weights"], terms)
    blocks = partition_by_similarity(vectors, block_rows)
    return pa.table(
        {
            "shard": shard["shard"][: len(blocks)],
            "first_id": [ids[rows].min() for rows in blocks],
            "vec_ids": [ids[rows] for rows in blocks],
            "forward": [vectors[rows].ravel() for rows in blocks],
            "highest": [vectors[rows].max(axis=0) for rows in blocks],
            "lowest": [vectors[rows].min(axis=0) for rows in blocks],
        }
    )


def open_shard(blocks: pa.Table) -> Shard:
    """Build a searchable shard from its stored ``blocks``."""
    blocks = blocks.sort_by("first_id")
    sizes = pc.list_value_length(blocks["vec_ids"]).to_numpy()
    terms = len(blocks["highest"][0])
    return Shard(
        _pad_lists(blocks["vec_ids"], sizes.max(), NO_ID),
        sizes,
        _pad_lists(blocks["forward"], sizes.max() * terms).reshape(
            len(sizes), -1, terms
        ),
        _pad_lists(blocks["highest"], terms),
        _pad_lists(blocks["lowest"], terms),
    )


def _search_shard(
    shard: Shard, batch: pa.Table, k: int, skip_own: bool
) -> Iterator[pa.Table]:
    for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
        chunk = batch.slice(start, _QUERY_BATCH_SIZE)
        query_ids = chunk["query_id"].to_numpy()
        queries = _pad_lists(chunk["weights"], shard.lowest.shape[1])
        thresholds = TopKHits(
            chunk["kth_score"].to_numpy()[:, None], chunk["kth_id"].to_numpy()[:, None]
        )
        query_idx, scores, vec_ids = shard.search(
            queries, query_ids if skip_own else None, thresholds, k
        )
        yield pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        )


def _plan_waves(shards: int) -> list[range]:
    bounds = [shards]
    while bounds[0]:
        bounds.insert(0, bounds[0] // _WAVE_GROWTH)
    return [range(start, stop) for start, stop in pairwise(bounds)]


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]).cast("long"), F.lit(numbers[-1])))


@dataclass(frozen=True)
class BlockMaxIndex:
    """An index of rows with a ``vec_id`` and integer ``weights``; other columns are ignored.

    Indexed rows and queries with a null id, vector or weight are dropped, and both are deduplicated
    by id, keeping the lexicographically smallest vector. Short or empty vectors are zero-padded.
    Scores are exact, but are clamped to the range of a long. An empty index or an empty set of
    queries returns no hits.

    Attributes:
        blocks: One row per block, with its ``shard``, its ``vec_ids``, their flattened weights as
            the ``forward`` index, and the ``highest`` and ``lowest`` weight of each term.
        shards: The number of shards.
        terms: The length to which all vectors are padded.
        task_rows: Approximate maximum number of vectors per shard or query batch.
    """

    blocks: DataFrame
    shards: int
    terms: int
    task_rows: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        block_rows: int = 32,
        task_weights: int = 1 << 21,
        terms: int = 1,
    ) -> BlockMaxIndex:
        """Build an index of ``vectors``. The settings affect runtime and memory, not results.

        Args:
            block_rows: Vectors per block. Smaller blocks prune better but have more bounds to sum.
            task_weights: Approximate maximum number of weights per shard or query batch.
            terms: Minimum padded vector length, so that longer vectors can be added later.
        """
        aggregates = {"count": F.count("*"), "terms": F.max(F.size("weights"))}
        vectors, stats = scratch_table(_deduplicate_by_id(vectors), **aggregates)
        terms = max(stats["terms"] or 1, terms)
        task_rows = max(block_rows, task_weights // terms)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        shards = max(math.ceil(stats["count"] / task_rows), _SHARDS_PER_CORE * cores)
        sharded_df = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shards))
        blocks = group_by_task(sharded_df, F.col("shard"), shards).applyInArrow(
            lambda shard: _build_blocks(shard, terms, block_rows), _BLOCK_SCHEMA
        )
        return cls(stored(blocks), shards, terms, task_rows)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BlockMaxIndex:
        """Load an index written to ``path`` by :meth:`save`."""
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
        return cls(blocks, **spark.read.parquet(f"{path}/shape").first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be opened."""
        self.blocks.write.parquet(f"{path}/blocks")
        shape = {
            "shards": self.shards,
            "terms": self.terms,
            "task_rows": self.task_rows,
        }
        shape_cols = (F.lit(size).alias(name) for name, size in shape.items())
        self.blocks.sparkSession.range(1).select(*shape_cols).write.parquet(
            f"{path}/shape"
        )

    def extended(self, vectors: DataFrame, block_rows: int = 32) -> BlockMaxIndex:
        """Return an index with extra shards for the ``vectors`` whose ids are not yet indexed.

        Existing blocks are not rebuilt, and only their ids are read.

        Raises:
            ValueError: if a new vector has more than ``terms`` weights.
        """
        existing_ids_df = self.blocks.select(F.explode("vec_ids").alias("vec_id"))
        new_df = _deduplicate_by_id(vectors).join(existing_ids_df, "vec_id", "anti")
        new_index = self.of(new_df, block_rows, self.task_rows * self.terms, self.terms)
        if new_index.terms > self.terms:
            raise ValueError(
                f"this index holds vectors of at most {self.terms} weights"
            )
        blocks = new_index.blocks.withColumn("shard", F.col("shard") + self.shards)
        return replace(
            self,
            blocks=self.blocks.union(blocks),
            shards=self.shards + new_index.shards,
        )

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Find up to ``k`` highest-scoring vectors per query, breaking ties by the smaller id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.

        Args:
            queries: Rows with the schema of the indexed vectors; ``vec_id`` becomes ``query_id``.
            skip_own: Whether to exclude the indexed vector with the same id as the query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduped_df = _deduplicate_by_id(queries).select(
            F.col("vec_id").alias("query_id"),
            F.slice("weights", 1, self.terms).alias("weights"),
        )
        deduped_df, stats = scratch_table(deduped_df, count=F.count("*"))
        batches = range(stats["count"] // self.task_rows + 1)
        top_k_df = deduped_df.sparkSession.createDataFrame(
            [], f"{_HIT_SCHEMA}, position int"
        ).limit(0)
        for wave in _plan_waves(self.shards):
            kth_hits_df = top_k_df.filter(F.col("position") == k).drop("position")
            wave_queries_df = deduped_df.join(kth_hits_df, "query_id", "left").select(
                *deduped_df.columns,
                F.coalesce("score", F.lit(NO_SCORE)).alias("kth_score"),
                F.coalesce("vec_id", F.lit(NO_ID)).alias("kth_id"),
            )
            hits_df = self._search_wave(
                wave, wave_queries_df, batches, k, skip_own
            ).union(top_k_df.drop("position"))
            top_k_df = stored(
                top_rows(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
        return top_k_df.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def _search_wave(
        self, wave: range, queries: DataFrame, batches: range, k: int, skip_own: bool
    ) -> DataFrame:
        def search(blocks: pa.Table, batch: pa.Table) -> pa.Table:
            if not blocks or not batch:
                empty = pa.array([], pa.int64())
                return pa.table({"query_id": empty, "vec_id": empty, "score": empty})
            return pa.concat_tables(
                _search_shard(open_shard(blocks), batch, k, skip_own)
            )

        blocks = self.blocks.filter(F.col("shard").between(wave[0], wave[-1]))
        queries = queries.withColumn(
            "batch", F.pmod(F.xxhash64("query_id"), len(batches))
        )
        replicated_dfs = (
            blocks.withColumn("batch", _explode_range(batches)),
            queries.withColumn("shard", _explode_range(wave)),
        )
        n_tasks = len(wave) * len(batches)
        task_id = (F.col("shard") - wave[0]) * len(batches) + F.col("batch")
        grouped_blocks, grouped_queries = (
            group_by_task(df, task_id, n_tasks) for df in replicated_dfs
        )
        return grouped_blocks.cogroup(grouped_queries).applyInArrow(search, _HIT_SCHEMA)
