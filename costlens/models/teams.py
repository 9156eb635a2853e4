"""Predict a query's team from its account, user, role, database and warehouse.

The model is a decision list (Yarowsky, 1994). A feature key (the ``clue`` column) is a combination
of column values, such as a user and role. Training records each key's most frequent team and a
reliability score, and a query is assigned the team of its most reliable key. Only aggregations and
joins are needed, so the model is a table that scales with the organisation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.text import tagged_team
from costlens.functions.times import timestamp_literal
from costlens.operators.joins import lookup
from costlens.session import checkpoint
from costlens.sources.schemas import ACCOUNT, QUERY_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history

CONTEXT_COLUMNS = (ACCOUNT, "user_name", "role_name", "database_name", "warehouse_id")
_FEATURE_SETS = (
    (ACCOUNT, "user_name", "role_name"),
    (ACCOUNT, "user_name"),
    (ACCOUNT, "database_name", "role_name"),
    (ACCOUNT, "database_name"),
    (ACCOUNT, "warehouse_id"),
    (ACCOUNT, "role_name"),
    ("role_name",),
    (ACCOUNT,),
)
# Every query has this key, which provides a fallback prediction when no other key matches.
_EMPTY_FEATURE_KEY = "{}"
# Pseudocount of errors added to each feature key so that rare keys score lower.
_RELIABILITY_SMOOTHING = 0.5


def _explode_feature_keys(contexts: DataFrame) -> DataFrame:
    """Explode each context into one row per distinct feature key.

    JSON serialisation omits nulls, so a key with a null field falls back to a less specific key.
    """
    feature_keys = F.array(
        F.lit(_EMPTY_FEATURE_KEY),
        *(F.to_json(F.struct(*columns)) for columns in _FEATURE_SETS),
    )
    return contexts.withColumn("clue", F.explode(F.array_distinct(feature_keys)))


def learn_rules(tagged_queries: DataFrame) -> DataFrame:
    """Return the most frequent ``team`` and its ``reliability`` for each feature key."""
    team_counts = (
        _explode_feature_keys(
            tagged_queries.groupBy(*CONTEXT_COLUMNS, "tagged_team").count()
        )
        .groupBy("clue", "tagged_team")
        .agg(F.sum("count").alias("votes"))
    )
    return team_counts.groupBy("clue").agg(
        F.max(F.struct("votes", "tagged_team"))["tagged_team"].alias("team"),
        (F.max("votes") / (F.sum("votes") + _RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )


def with_predicted_team(queries: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_team``, computed once per distinct context rather than once per query."""
    predictions = (
        lookup(
            _explode_feature_keys(queries.select(*CONTEXT_COLUMNS).distinct()),
            rules,
            ["clue"],
            "inner",
        )
        .groupBy(*CONTEXT_COLUMNS)
        .agg(F.max(F.struct("reliability", "team"))["team"].alias("predicted_team"))
    )
    return lookup(queries, predictions, CONTEXT_COLUMNS)


def predict_teams(history: DataFrame, training_end: date) -> DataFrame:
    """Train on tagged queries started before ``training_end`` and predict teams for the rest."""
    in_training_period = F.col("start_time") < timestamp_literal(training_end)
    queries = checkpoint(
        deduplicate_queries(
            history, *CONTEXT_COLUMNS, "query_tag", is_past=in_training_period
        )
        .withColumn("tagged_team", tagged_team("query_tag"))
        .drop("query_tag")
    )
    is_training_example = F.col("is_past") & F.col("tagged_team").isNotNull()
    rules = learn_rules(queries.filter(is_training_example))
    predictions = with_predicted_team(queries.filter(~is_training_example), rules)
    return predictions.select(*QUERY_KEY, "tagged_team", "predicted_team")


def untagged_team_prediction(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict a team for untagged queries so that their cost can be charged back.

    Tagged queries after the training period are also scored, as a holdout set to measure accuracy.
    """
    return predict_teams(read_history(spark, data_dir), config.training_end)
