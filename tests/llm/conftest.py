import pytest
from pyspark.sql.udf import UserDefinedFunction

from botwatch.storage.folders import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, since these tests run many stages over very few rows."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def no_python(monkeypatch):
    """Fail the test if it creates a Python UDF."""

    def fail_on_udf(*_, **__):
        raise AssertionError("only built-in functions may run")

    monkeypatch.setattr(UserDefinedFunction, "__init__", fail_on_udf)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
