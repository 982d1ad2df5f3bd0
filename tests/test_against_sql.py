"""Test that each job with a DuckDB reference query returns exactly its columns, types and rows."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.jobs import get_jobs_by_name
from orderloom.session import settings
from orderloom.streaming import results_sql
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    NON_DEFAULT_CONF,
    assert_matches_sql,
    get_physical_plan,
)

CONF_BY_DATASET = {
    "shop": {},
    "odd": CLUSTER_LIKE_CONF,
    "faulty": NON_DEFAULT_CONF,
    "empty": {},
}
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(job):
    module = sys.modules.get(f"{job.__module__}_sql", results_sql)
    return getattr(module, job.__name__.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons in a thread pool, each in its own Spark session."""

    def compare(job, data):
        session = spark.newSession()
        with settings(session, CONF_BY_DATASET[data]):
            result_df = job(session, data_dirs[data])
            assert_matches_sql(result_df, get_reference_sql(job), data_dirs[data])
            assert not [
                node
                for node in UNSCALABLE_PLAN_NODES
                if node in get_physical_plan(result_df)
            ]

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in get_jobs_by_name().values() if get_reference_sql(job)]
)
@pytest.mark.parametrize("data", CONF_BY_DATASET)
def test_job_matches_reference_sql(request, comparisons, job, data):
    comparisons[request.node].result()
