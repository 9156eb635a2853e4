"""Predict a query's runtime from its workload and warehouse size.

Runtime is roughly multiplicative in its factors, so log runtime is fitted by ridge regression on
log-transformed data volumes. Fitting takes a single pass over the data, regardless of row count.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import has_succeeded, ran_on_warehouse, size_step
from costlens.functions.numbers import clamp, safe_log1p
from costlens.functions.times import DAY_MS, timestamp_literal
from costlens.session import checkpoint
from costlens.sources.schemas import QUERY_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history

_VOLUME_COLUMNS = (
    "bytes_scanned",
    "bytes_written",
    "bytes_spilled_to_local_storage",
    "bytes_spilled_to_remote_storage",
    "bytes_sent_over_the_network",
    "rows_produced",
    "partitions_scanned",
    "partitions_total",
)
# Categorical features are hashed, so values unseen in training need no special handling.
_CATEGORICAL_COLUMNS = ("query_type", "warehouse_size")
_NUM_HASH_FEATURES = 256
# Keeps predictions finite when volumes are far outside the training range.
_MAX_LOG_MS = math.log1p(365 * DAY_MS)


def _numeric_features() -> dict[str, Column]:
    log_volumes = {f"log_{name}": safe_log1p(name) for name in _VOLUME_COLUMNS}
    cache_ratio = clamp(F.col("percentage_scanned_from_cache"), 0.0, 1.0)
    size_index = F.zeroifnull(size_step("warehouse_size"))
    return {
        **log_volumes,
        **{
            f"squared_{name}": log_volume * log_volume
            for name, log_volume in log_volumes.items()
        },
        "cached": cache_ratio,
        "step": size_index,
        # Interaction terms: caching and a larger warehouse help more on larger scans.
        "cached_scan": cache_ratio * log_volumes["log_bytes_scanned"],
        "step_scan": size_index * log_volumes["log_bytes_scanned"],
    }


def _build_examples(history: DataFrame) -> DataFrame:
    """Return ``features`` and ``execution_time`` for each successful warehouse query."""
    successful = history.filter(
        has_succeeded() & ran_on_warehouse() & (F.col("execution_time") >= 0)
    )
    queries = deduplicate_queries(
        successful,
        "execution_time",
        "percentage_scanned_from_cache",
        *_CATEGORICAL_COLUMNS,
        *_VOLUME_COLUMNS,
    )
    numeric_features = _numeric_features()
    encoder = PipelineModel(
        [
            FeatureHasher(
                numFeatures=_NUM_HASH_FEATURES,
                inputCols=list(_CATEGORICAL_COLUMNS),
                outputCol="labels",
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "labels"], outputCol="features"
            ),
        ]
    )
    encoded = encoder.transform(queries.withColumns(numeric_features))
    return encoded.select(*QUERY_KEY, "execution_time", "features")


def predict_runtimes(history: DataFrame, training_end: date) -> DataFrame:
    """Train on queries started before ``training_end`` and predict ``expected_ms`` for the rest."""
    in_training_period = F.col("start_time") < timestamp_literal(training_end)
    label = F.log1p("execution_time").alias("label")
    training_set = checkpoint(
        _build_examples(history.filter(in_training_period)).select("features", label)
    )
    scoring_set = _build_examples(history.filter(~in_training_period))
    if training_set.isEmpty():
        predictions = scoring_set.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training_set)
            .transform(scoring_set)
        )
    expected_ms = F.expm1(clamp(F.col("prediction"), 0.0, _MAX_LOG_MS))
    return predictions.select(
        *QUERY_KEY, "execution_time", expected_ms.alias("expected_ms")
    )


def runtime_model(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the runtime of recent queries from their workload to identify unusually slow ones."""
    return predict_runtimes(read_history(spark, data_dir), config.training_end)
