"""Check that every job handles empty tables and that its physical plan has no operators that scale poorly."""

import re

import pyarrow.parquet as pq
import pytest

from oddsloom.cli import find_jobs
from oddsloom.schemas import HISTORY_FILE_TYPES, LOG_FILE_TYPES, TABLE_SCHEMAS
from tests.support import get_physical_plan, prefetch_test_results

JOBS = find_jobs()

# These jobs compute a global aggregate, so the final step runs in a single partition on one row per upstream task.
GLOBAL_AGGREGATE_JOBS = {"newest_log_day"}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{odd_dir}/{name}.parquet").slice(0, 0),
            f"{input_dir}/{name}.parquet",
        )
    for name, header in (
        ("forecast_history", HISTORY_FILE_TYPES),
        ("forecast_log", LOG_FILE_TYPES),
    ):
        (input_dir / f"{name}.csv").write_text(",".join(header))
    return str(input_dir)


@pytest.fixture(scope="module")
def runs(request, spark, empty_dir):
    """Provide each job's physical plan and rows, computed with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_job(name):
        result = JOBS[name](session, empty_dir)
        return get_physical_plan(result), result.collect()

    yield from prefetch_test_results(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables_and_has_scalable_plan(runs, name):
    plan, rows = runs[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython", plan
    )
    assert "SinglePartition" not in plan or name in GLOBAL_AGGREGATE_JOBS
    assert len(rows) == (6 if name == "master_unit_list" else 0)
