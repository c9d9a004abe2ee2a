import pytest

from kirana.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "kirana-llm-tests", {
        "spark.sql.shuffle.partitions": "6",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()
