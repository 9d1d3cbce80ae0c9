"""Compare every query that has a SQL equivalent with DuckDB on dirty, heavily skewed tables."""

import pyarrow as pa
import pytest

from kitchenwatch.plans.variants import DEPLOYED
from kitchenwatch.queries.catalog import QUERIES
from kitchenwatch.queries.statements import load_statement, list_statement_names
from tests.support import assert_same_table, run_duckdb_query, write_tables

QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_same_table(result, run_duckdb_query(data_dir, load_statement(query)))


@pytest.mark.parametrize("query", ["refresh_feature_changes"])
def test_feature_changes_match_diff_of_full_rebuilds(result, data_dir, tmp_path):
    records = run_duckdb_query(data_dir, load_statement("merge_updates")).to_pylist()
    merged_dir = write_tables(tmp_path, inspections=records)
    old_rows, new_rows = (
        {
            row["row_id"]: row
            for row in run_duckdb_query(
                input_dir, load_statement("deployed_features")
            ).to_pylist()
        }
        for input_dir in (data_dir, merged_dir)
    )
    compared_columns = {*DEPLOYED.features, "critical_flag"} - {"violation_code_freq"}
    expected = {
        (key, "added", new_rows[key]["dba"], None)
        for key in new_rows.keys() - old_rows.keys()
    }
    expected |= {
        (key, "removed", old_rows[key]["dba"], None)
        for key in old_rows.keys() - new_rows.keys()
    }
    for key in old_rows.keys() & new_rows.keys():
        if changed_count := sum(
            old_rows[key][column] != new_rows[key][column]
            for column in compared_columns
        ):
            expected.add((key, "changed", new_rows[key]["dba"], changed_count))

    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)
