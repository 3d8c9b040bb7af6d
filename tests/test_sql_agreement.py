"""Every query with reference SQL returns the same rows and column types as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.cli import get_commands
from tests.helpers import LOW_MEMORY_CONF, assert_matches_sql, settings


def find_queries_with_sql():
    for name, query in get_commands().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if sql := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                yield name, (query, sql)


QUERIES = dict(find_queries_with_sql())
SCENARIOS = {
    "sample": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_beyond_memory": ("awkward_dir", LOW_MEMORY_CONF),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark):
    """Check the selected queries concurrently, as one query on small tables leaves cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]

    def check_query(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    with settings(spark, conf), ThreadPoolExecutor(max_workers=6) as pool:
        names = {item.callspec.params["name"] for item in selected_tests}
        return {
            name: pool.submit(check_query, *QUERIES[name]) for name in sorted(names)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
