"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from feedtide.catalog import JOBS
from feedtide.definitions import definition_files
from tests.comparison import assert_matches_definition

DEFINED_JOBS = [name for name in JOBS if name in definition_files()]

# Together, these jobs cover every operator that switches strategy at a size threshold.
SIZE_SENSITIVE_JOBS = [
    "all_alerts",
    "capped_digests",
    "issue_turnaround",
    "member_churn",
    "member_intervals",
    "member_totals",
    "new_login_causes",
    "new_members",
    "poll_health",
    "poll_pairs",
    "star_bursts",
    "stream_new_members",
]

# Each case is (session fixture name, data directory fixture name, job name).
CASES = [
    *product(["spark"], ["messy_dir", "sample_dir", "empty_dir"], DEFINED_JOBS),
    *product(["strained"], ["messy_dir"], SIZE_SENSITIVE_JOBS),
]


def check(session, data_dir: str, name: str) -> None:
    assert_matches_definition(JOBS[name](session, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    fixtures = {
        name: request.getfixturevalue(name)
        for case in selected_cases
        for name in case[:2]
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(check, fixtures[case[0]], fixtures[case[1]], case[2])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(checks, case):
    checks[case].result()
