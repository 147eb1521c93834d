"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from barloom.llm.tables import read_table
from barloom.session import scoped_defaults


@pytest.fixture(scope="session")
def sample_docs(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture
def scattered(spark):
    """Simulate large inputs by disabling partition coalescing and auto-broadcast, and using small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with scoped_defaults(spark, settings):
        yield
