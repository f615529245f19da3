"""Compare each plan with its reference SQL query, where one exists."""

from pathlib import Path

import pytest

from eventlake.plans.catalog import get_all_plans
from tests import awkward_tables
from tests.comparing import assert_same_table, expected_sql, query

PLANS_WITH_SQL = {
    name: plan for name, plan in get_all_plans().items() if expected_sql(plan)
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(folder)
    return folder


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_case_tables(spark, awkward, name):
    expected = query(awkward, expected_sql(PLANS_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_table(PLANS_WITH_SQL[name](spark, str(awkward)), expected)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_tables(spark, data_root, name):
    sample = data_root / "sf0.01"
    assert_same_table(
        PLANS_WITH_SQL[name](spark, str(sample)),
        query(sample, expected_sql(PLANS_WITH_SQL[name])),
    )
