import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since extra tasks only add overhead on these tiny corpora."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, 3)
    yield
    spark.conf.set(config_key, original_value)


@pytest.fixture
def separate_partitions(spark):
    """Disable AQE partition coalescing so small partitions stay separate, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
