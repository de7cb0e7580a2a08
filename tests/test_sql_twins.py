"""Compare each query's result with that of its plain SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook.catalog import QUERIES
from closebook.sql_twins import has_sql_equivalent, get_sql_equivalent
from tests.awkward_inputs import generate_edge_case_tables
from tests.builders import write_inputs
from tests.comparison import assert_same_rows, run_in_duckdb

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_equivalent(name)]

# Together, these queries cover every code path that depends on whether a table is broadcast.
JOIN_QUERIES = [
    "history_ingest",
    "history_restatements",
    "history_listing_interval_join",
    "quarantine_report",
    "monthly_liquidity",
    "site_display_audit",
    "portfolio_positions",
    "portfolio_value_daily",
    "missing_price_value_impact",
    "late_split_lot_impact",
    "stream_portfolio_value",
]

CASES = [
    *(
        (case, name)
        for case in ("sample", "awkward", "empty")
        for name in QUERIES_WITH_SQL
    ),
    *(("shuffled", name) for name in JOIN_QUERIES),
]


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    return {
        "sample": str(sample_data / "sf0.01"),
        "awkward": edge_case_dir,
        "shuffled": edge_case_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, spark_without_broadcasts, folders):
    """Submit the selected queries concurrently, since each is mostly idle on small inputs."""

    def run_query(case: str, name: str):
        session = spark_without_broadcasts if case == "shuffled" else spark.newSession()
        return QUERIES[name](session, folders[case]).toArrow()

    selected_cases = [
        (item.callspec.params["case"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {key: pool.submit(run_query, *key) for key in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "name"), CASES)
def test_query_matches_sql_equivalent(results, folders, case, name):
    expected = run_in_duckdb(get_sql_equivalent(name), folders[case])
    assert_same_rows(results[case, name].result(), expected)
