"""Tests that every job runs on empty event and catalog tables."""

import pytest

from aislewise.cli import find_jobs
from tests.support import write_tables

JOBS = [job for job in find_jobs().values() if ".steps." not in job.__module__]

# These jobs report on a fixed set of items, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "browse_study_run": 3,
    "catalog_profile": 6,
    "named_results_publish": 6,
    "similar_words": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    vectors = [
        {"word": "aceite", "vector": [3.0, 4.0]},
        {"word": "oliva", "vector": [4.0, 3.0]},
    ]
    return write_tables(tmp_path_factory.mktemp("empty"), word_vectors=vectors)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_runs_on_empty_tables(spark, empty_dir, job, side_by_side):
    rows = side_by_side(lambda job: job(spark, empty_dir).collect())
    assert len(rows) == FIXED_ROW_COUNTS.get(job.__name__, 0)
