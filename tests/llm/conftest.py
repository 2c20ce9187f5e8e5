from __future__ import annotations

import os

import pytest

# Spark's Python workers import the library from the repository.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a documents table of (doc_id, text) rows with other columns whose
    names clash with those the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1, "s") for i, t in rows],
                                     "doc_id long, text string, id string, block int, source string")
    return make
