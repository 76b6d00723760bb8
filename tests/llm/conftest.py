import pytest
from pyspark.sql import DataFrame

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(data_folder) -> str:
    """Return a directory of corpus tables with enough labels for model training."""
    return str(data_folder / "sf0.01")


@pytest.fixture
def odd_documents(spark) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
