"""Test every plan that has reference SQL against it, on both the sample and the edge-case tables."""

import pytest

from heliovane.plans import list_plans_with_sql
from heliovane.plans.catalog import PLANS
from tests.support import assert_matches_reference_sql, sample_folder, started_ahead


@pytest.fixture(scope="module")
def folders(odd_folder):
    return {"sample": sample_folder("sf0.01"), "odd": odd_folder}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    with started_ahead(
        request, lambda plan, tables: PLANS[plan](spark, folders[tables]).toArrow()
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("plan", list_plans_with_sql())
def test_plan_matches_reference_sql(result_of, folders, plan, tables):
    assert_matches_reference_sql(
        result_of(plan=plan, tables=tables), plan, folders[tables]
    )
