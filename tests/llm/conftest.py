"""LLM test fixtures. Inputs are a few hundred rows, so three partitions cover as much as eight."""

import pytest

from opsflow.llm import prefixes


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def gram_rows(monkeypatch):
    """Record the number of n-gram rows produced by each pass of the prefix filter."""
    counts = []

    def record_row_count(extract_grams):
        def wrapper(*args, **kwargs):
            grams_df = extract_grams(*args, **kwargs)
            counts.append(grams_df.count())
            return grams_df

        return wrapper

    for name in ("_grams", "_unquoted"):
        monkeypatch.setattr(prefixes, name, record_row_count(getattr(prefixes, name)))
    return counts
