import pytest


@pytest.fixture
def make_documents(spark):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``.

    Extra columns are named after internal working columns to expose name collisions.
    """

    def make(rows):
        padded_rows = [(*row, "web")[:3] + ("kept",) * 5 for row in rows]
        extra_columns = (
            "key string, row string, node string, copies string, `a.b` string"
        )
        return spark.createDataFrame(
            padded_rows, f"doc_id long, text string, source string, {extra_columns}"
        )

    return make


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
