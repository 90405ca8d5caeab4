"""Every query with exact reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotline.catalog import QUERIES
from lotline.expected import load_expected_sql, has_expected_sql
from lotline.session import configured
from tests.comparing import assert_matches_sql
from tests.conftest import EDGE_CASE_SETTINGS

SESSIONS = {"medium_data": {}, "odd_folder": EDGE_CASE_SETTINGS}


@pytest.fixture(scope="module", params=SESSIONS)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since Spark is mostly idle on small tables."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        session = spark.newSession()
        with configured(session, SESSIONS[request.param]):
            assert_matches_sql(
                QUERIES[name](session, data_dir), load_expected_sql(name), data_dir
            )

    with ThreadPoolExecutor(4) as pool:
        names = [
            params["name"]
            for params in selected_params
            if params["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
