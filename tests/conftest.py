"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
import uuid
from functools import cache

import pytest

from costlens import Costing, CostStore, build_session
from costlens.config import TODAY_ENV_VAR
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def last_day_of_the_samples():
    """Pin the default report date to the end date of the sample tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_ENV_VAR, "2024-03-01")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a deliberately non-UTC session that keeps small inputs in multiple partitions."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
            # The remaining settings only speed up tests on small inputs.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to sample tables that are large enough for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to sample tables with more than 100 warehouses."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the smallest sample tables plus accounts with ties, nulls and boundary cases."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(f"{os.environ['TEST_DATA_DIR']}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def reuse_prices():
    """Cache ``Costing.read`` per test module, so reports on the same directory share its result."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Costing, "read", cache(Costing.read))
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the temporary directory at a ViewFs URI that only Hadoop file systems can resolve."""
    mount_name = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_name}.link./data"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_name}/data"
    hadoop_conf.unset(link_key)


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty ``CostStore`` to use as a load target."""
    return CostStore(spark, str(tmp_path / "costs"))
