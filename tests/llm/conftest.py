import pytest

from fleetlake.session import session_settings


@pytest.fixture
def many_partitions(spark):
    """Split small shuffles across many tasks and Arrow batches to mimic large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
