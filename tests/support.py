"""Helpers for comparing DataFrames with reference SQL and building test tables."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsflow.sources.tables import SCHEMAS


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return f"{value:.9g}" if isinstance(value, float) else value


def assert_rows(df, expected):
    """Assert that `df` contains exactly the `expected` rows, in any order."""
    columns = df.columns

    def normalize_row(row):
        fields = zip(columns, row, strict=True)
        return _normalize_value(
            [json.loads(v) if name.endswith("_json") else v for name, v in fields]
        )

    actual_counts = Counter(map(normalize_row, df.collect()))
    expected_counts = Counter(map(normalize_row, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` matches the SQL result, ignoring any free-text `detail` column."""
    columns, expected = run_sql(data_dir, sql)
    df = df.drop("detail")
    assert df.columns == columns
    assert_rows(df, expected)
    return len(expected)


def _arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_frame(spark, table, rows):
    """Create a DataFrame from dicts using the schema of `table`. Missing keys become null."""
    return spark.createDataFrame(_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir, **tables):
    """Write every table to `data_dir` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir, table):
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
