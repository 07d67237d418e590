"""Parity tests: each job with a reference SQL query must return the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hashmark.plans import all_jobs, load_job_sql
from tests.builders import write_feeds
from tests.chaos import generate_fuzzed_feeds
from tests.compare import assert_same_rows, run_sql

JOBS = {name: job for name, job in all_jobs().items() if load_job_sql(name)}
# The fuzzed feeds have too few games to fit a regression, so the backtest would place no bets.
EDGE_CASE_JOBS = [name for name in JOBS if name != "spread_backtest"]
REALISTIC_DATA_JOBS = [
    "team_profiles",
    "upsert_plays",
    "pregame_matchups",
    "spread_backtest",
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, medium_data):
    fuzzed_dir = write_feeds(
        tmp_path_factory.mktemp("chaos"), **generate_fuzzed_feeds(seed=1)
    )
    return {"awkward": fuzzed_dir, "realistic": medium_data}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Jobs run concurrently, as one small job leaves most cores idle."""

    def run_job(name, dataset):
        return JOBS[name](spark, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["rows"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        *((name, "awkward") for name in EDGE_CASE_JOBS),
        *((name, "realistic") for name in REALISTIC_DATA_JOBS),
    ],
)
def test_job_matches_reference_sql(folders, results, name, rows):
    expected = run_sql(load_job_sql(name), folders[rows])
    assert expected.num_rows > 0
    assert_same_rows(results[name, rows].result(), expected)
