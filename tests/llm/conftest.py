"""Shared document fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return documents covering edge cases.

    Includes nulls in every column, empty and very long texts, duplicate ids and rows, and column name collisions.
    """
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])
