"""Check that every job with a reference SQL statement returns the same result as that statement."""

import importlib
import importlib.util

from panelwright.cli import find_jobs
from tests.support import assert_matches_sql, parametrize_runs


def statement_of(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = find_jobs()


@parametrize_runs(*filter(statement_of, JOBS.values()))
def test_job_matches_reference_sql(run):
    assert len(run.result)
    assert_matches_sql(run.result, run.folder, statement_of(JOBS[run.name]))
