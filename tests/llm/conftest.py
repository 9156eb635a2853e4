"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture(autouse=True)
def production_plans(configure):
    """Enable adaptive query execution and whole-stage codegen to match production."""
    configure(
        {"spark.sql.adaptive.enabled": "true", "spark.sql.codegen.wholeStage": "true"}
    )


@pytest.fixture
def without_python_workers(monkeypatch):
    """Fail if any step, including materialized ones, creates a Python UDF or converts to an RDD."""

    def fail_on_call(*_, **__):
        pytest.fail("only built-in functions may be used")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_call)
    monkeypatch.setattr(DataFrame, "rdd", property(fail_on_call))
