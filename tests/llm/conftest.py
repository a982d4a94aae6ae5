"""Python workers find the package wherever the tests are started from."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def workers_find_the_package(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture()
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and equal texts, a long one, and clashing column names."""
    rows = [(1, None, 9, "a"), (2, "", 9, None), (3, "one two\tthree", 9, "b"), (4, "one two\tthree", None, "b"), (None, "no id", 9, "c"),
            (5, "long " * 60_000, 9, "d"), (6, "x" * 100_000, 9, "e"), (7, " \n \n", 9, "f")]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id long, score string")
