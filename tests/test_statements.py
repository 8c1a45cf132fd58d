"""Compare each query with its equivalent SQL statement, where one exists, on sample, dirty and empty tables."""

import pytest

from areastat.plans.registry import get_all_queries
from areastat.plans.statements import load_statements
from tests.support.compare import assert_same_rows, run_statement

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def started(request, results):
    """Start the queries for all selected test cases and return the shared results."""
    for item in request.session.items:
        if item.module is request.module:
            results.start(
                request.getfixturevalue(item.callspec.params["folder"]),
                [item.callspec.params["name"]],
            )
    return results


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name in STATEMENTS]
)
@pytest.mark.parametrize("folder", ["sample_dir", "dirty_dir", "empty_dir"])
def test_query_matches_reference_sql(request, started, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        started.table(data_dir, name), run_statement(STATEMENTS[name], data_dir)
    )
