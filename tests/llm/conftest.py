from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows, with columns of clashing names."""

    def build(rows):
        rows = [(row[0], row[1], row[2] if len(row) > 2 else "s", 1, "x", 2.0) for row in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, size int, text_hash string, count double"
        ).repartition(3)

    return build
