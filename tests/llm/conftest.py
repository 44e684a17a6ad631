import pytest


@pytest.fixture(scope="module", autouse=True)
def lean_jobs(settings, tiny_jobs):
    """Minimize planning overhead for small inputs while still using multiple shuffle partitions."""
    with settings({"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="session")
def supplied(data_root: str) -> str:
    return f"{data_root}/sf0.01"
