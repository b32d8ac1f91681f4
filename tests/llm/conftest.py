from pathlib import Path

import pytest

TEXTS = "doc_id long, text string"


@pytest.fixture
def docs(spark):
    """Builds a small ``documents`` table from (doc_id, text) rows."""
    return lambda rows: spark.createDataFrame(rows, TEXTS).repartition(3)


@pytest.fixture(scope="session")
def small(data_root):
    return str(Path(data_root) / "sf0.01")
