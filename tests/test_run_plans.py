"""Refine runs planned together read the feed once."""

import pytest

from reelstate.plans import refine, relational


@pytest.mark.parametrize("report", [refine.refined_entities, refine.credit_diffs, refine.incoming_against_stored, relational.movie_rows])
def test_one_feed_scan_per_report(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
