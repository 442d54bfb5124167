"""Check that every job with a DuckDB reference query returns the same schema and rows as that query."""

import importlib
import importlib.util

import pytest

from oddsloom.cli import find_jobs
from tests.support import assert_matches_sql, prefetch_test_results

JOBS = find_jobs()


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(JOBS[name])
        )

    yield from prefetch_test_results(request, compare)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
