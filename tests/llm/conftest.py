"""Fixtures for the language-model operators; the Spark session comes from the folder above."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, with columns that clash with results."""

    def make(texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
        rows = [(i, t, "en", -1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")

    return make
