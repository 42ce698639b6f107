"""Plan shape: everything stays in the JVM, no pair-forming joins, filters and columns pushed to
the Parquet scan."""

from __future__ import annotations

import pytest

from paleoframe.plans import reporting

from .test_against_sql import CASES

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_python_and_no_pair_forming_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    plan = _plan(reporting.clean_occurrences(spark, small_dir))
    assert "PushedFilters: [IsNotNull(max_ma), GreaterThanOrEqual(max_ma,66.0), LessThanOrEqual(max_ma,252.0)" in plan
    assert "IsNotNull(cc)" in plan


def test_reports_read_only_their_columns(spark, small_dir):
    plan = _plan(reporting.genus_diversity(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert "geogcomments" not in read and "identified_name" not in read
