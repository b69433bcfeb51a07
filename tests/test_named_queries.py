"""Every named query with a reference SQL file must match that SQL's result."""

import pytest

from quayside.registry import discover_queries, discover_sql_files
from tests.records import write_input_tables
from tests.support import assert_matches_sql, values

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in discover_sql_files()]
QUERIES_REQUIRING_SNAPSHOTS = (
    "refresh_silver",
    "full_refresh",
    "publish_to_named_databases",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_skewed_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_SNAPSHOTS]
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    data_dir = write_input_tables(tmp_path)
    result_df = QUERIES[name](spark, data_dir)
    if name == "raw_column_profile":
        assert (
            values(result_df, "row_count", "top_value", "top_count")
            == [(0, None, 0)] * 35
        )
    elif name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, data_dir)
    else:
        assert result_df.isEmpty()
