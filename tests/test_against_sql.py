"""Check that every job with a reference SQL query returns the same rows as that query."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from staylens.cli import jobs
from tests.support import assert_same_rows, get_physical_plan, run_sql

JOBS = jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, awkward_dir, name):
    df = JOBS[name](spark, awkward_dir)
    assert_same_rows(df.toArrow(), run_sql(get_reference_sql(name), awkward_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "missing_value_report",
        "incomplete_row_summary",
        "data_quality_report",
        "density_curves",
        "dashboard_kpis",
        "target_distributions",
        "list_form_options",
        "request_client_risk",
    ],
)
def test_job_matches_reference_sql_with_empty_bookings(spark, make_dir, name):
    data_dir = make_dir(bookings=[])
    assert_same_rows(
        JOBS[name](spark, data_dir).toArrow(),
        run_sql(get_reference_sql(name), data_dir),
    )
