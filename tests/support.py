"""Helpers for building small test tables and comparing results. All rows are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenwatch.schema import TABLE_SCHEMAS

CITED_ACTION = "Violations were cited."


def make_record(
    row_id: int, inspection_date: str | None = "2022-01-10", **values
) -> dict:
    """Build an inspection record with valid defaults, overridden by ``values``."""
    return {
        "row_id": row_id,
        "camis": "100",
        "dba": "ALPHA",
        "boro": "North",
        "zipcode": "00101",
        "cuisine_description": "Pizza",
        "inspection_date": inspection_date and f"{inspection_date}T00:00:00.000",
        "action": CITED_ACTION,
        "violation_code": "04L",
        "critical_flag": "Critical",
        "score": "12",
        "grade": "A",
        **values,
    }


def update(update_id: int, row_id: int, hour: int | None, **values) -> dict:
    changed_at = None if hour is None else datetime(2025, 1, 1, hour)
    return make_record(row_id, update_id=update_id, changed_at=changed_at, **values)


def make_fetch(
    fetch_id: int, pull_id: int, offset: int, body, status: int | None = 200
) -> dict:
    """Build a response row with a page limit of two. A list ``body`` is serialized as JSON records."""
    return {
        "fetch_id": fetch_id,
        "pull_id": pull_id,
        "page_offset": offset,
        "page_limit": 2,
        "fetched_at": datetime(2025, 1, 1),
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_request(request_id: int, name: str | None) -> dict:
    return {
        "request_id": request_id,
        "name": name,
        "requested_at": datetime(2025, 1, 1),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing doubles to nine digits."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = (
        actual.sort_by(sort_keys).to_pydict(),
        expected.sort_by(sort_keys).to_pydict(),
    )
    for name, values in expected.items():
        assert actual[name] == [
            (
                pytest.approx(value, rel=1e-9, abs=1e-11)
                if isinstance(value, float)
                else value
            )
            for value in values
        ], name


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
