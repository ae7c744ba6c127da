"""Check that every job expressible in SQL returns exactly the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crmflow.jobs import JOBS
from crmflow.plain_sql import jobs_with_plain_sql, load_plain_sql
from crmflow.settings import (
    BROADCAST_KEYS_SETTING,
    BUCKET_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
)
from tests.comparison import assert_same_rows, query_inputs
from tests.plans import checked_plans

# Session config for each input fixture. The edge-case dataset's settings force the large-input
# code paths and use a time zone whose UTC offset shifts both the date and the minutes.
SETTINGS = {
    "sample_dir": {},
    "empty_dir": {},
    "awkward_dir": {
        HOT_KEY_ROWS_SETTING: 4,
        BROADCAST_KEYS_SETTING: 4,
        BUCKET_ROWS_SETTING: 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Compare the selected jobs concurrently to save time; return completed futures by job name."""
    input_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting, value in SETTINGS[request.param].items():
        session.conf.set(setting, value)

    def assert_matches_sql(name):
        assert_same_rows(
            JOBS[name](session, input_dir),
            query_inputs(input_dir, load_plain_sql(name)),
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    job_names = sorted(
        {test.callspec.params["name"] for test in selected_tests}, reverse=True
    )
    with checked_plans(), ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(assert_matches_sql, name) for name in job_names}


@pytest.mark.parametrize("name", jobs_with_plain_sql())
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
