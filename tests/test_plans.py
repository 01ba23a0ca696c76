"""Physical-plan properties of the batch jobs."""

from __future__ import annotations

import pytest

from churnlab.plans import commits, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(commits.file_contributors(spark, sf001))
    assert "IsNotNull(commit.committer.name)" in plan
