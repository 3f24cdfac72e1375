import pytest
from pyspark import TaskContext

from kerbside.llm.columns import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY
from kerbside.runtime import session_settings
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Apply the batch size that the LLM operators would set, for this test package only."""
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: str(BATCH_BYTES)}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, very long and duplicate documents, plus columns with conflicting names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def losing_first_attempts(spark, monkeypatch):
    """Fail each `mapInArrow` task once after its work completes, and return a retry accumulator."""
    df_class = type(spark.range(0))
    retries = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            retries.add(1)

        return original_map_in_arrow(df, fail_once, schema)

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    return retries


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    """Path to a dataset with ten thousand documents, enough to learn rare words."""
    return str(data_dir / "sf0.1")
