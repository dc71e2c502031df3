"""Stress tests and tuning with the caller's own model, learner and metric, and what jobs of one context share."""

from __future__ import annotations

import pytest
from errorscope.plans.context import AuditContext

EXPERIMENTS = 20


@pytest.fixture(scope="module")
def ctx(spark, small_dir):
    return AuditContext(spark, small_dir)


def test_jobs_of_one_context_share_what_is_made_once(spark, small_dir):
    made = []
    one, other = AuditContext.of(spark, small_dir), AuditContext.of(spark, small_dir)
    for ctx in (one, AuditContext.of(spark, one), other):
        ctx.once("model", lambda: made.append(1))
    assert len(made) == 2
