"""Every query that has reference SQL matches its result on both clean and messy data."""

import pytest

from tests.compare import assert_matches_sql
from tests.plans import assert_scalable_plan, stored_frames
from tillroll.catalog import expected_sql, discover_queries

QUERIES = {
    name: query for name, query in discover_queries().items() if expected_sql(query)
}


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    with stored_frames() as intermediate_dfs:
        result_df = query(spark, data_dir)
    for df in *intermediate_dfs, result_df:
        assert_scalable_plan(df)
    assert_matches_sql(result_df, data_dir, expected_sql(query))
