import pytest


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and shrink Arrow batches so small inputs behave like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
