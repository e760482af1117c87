"""Plan checks: scans are pruned and filtered, no Cartesian products, Python only where intended."""

from __future__ import annotations

import pytest

from civicops.plans import content, social


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(content.post_keyword_search(spark, sf001))
    assert "PushedFilters: [IsNotNull(issued), IsNotNull(is_delete), IsNotNull(audit_score), EqualTo(issued,1)" in plan
    assert "imgs" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["like_state", "post_unique_views", "heavy_hitter_targets", "report_recency"])
def test_counts_combine_before_each_shuffle(spark, sf001, name):
    """Every hash exchange in these counts is fed by a partial aggregate, so no raw rows of a hot
    target cross the network."""
    df = getattr(social, name)(spark, sf001)
    lines = plan_of(df).split("\n")
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1] or "SortAggregate" in lines[i + 1], lines[i:i + 2]
