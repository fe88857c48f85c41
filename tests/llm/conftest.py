import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark: SparkSession):
    """Builds a documents table from (doc_id, text) pairs; the texts in these tests are made up."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, "made-up", None) for i, t in rows], SCHEMA)
    return build
