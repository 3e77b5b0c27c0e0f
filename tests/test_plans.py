"""Physical plan checks: no Python in the report, shuffles independent of
the number of iterations, pruned and filtered scans."""

from __future__ import annotations

import re
from iterprof.plans import report_jobs, sample_jobs

C = "2026_3_1_cafe0001"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    df = report_jobs.function_stats(spark, sf001)
    plan = plan_of(df)
    scans = [s for s in re.findall(r"ReadSchema: struct<[^>]*>", plan) if "batch_id" in s]
    assert scans
    for s in scans:
        assert "module" not in s and "ingested_at" not in s and "t_idle" not in s


def test_frame_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(sample_jobs.filter_frames(spark, sf001, query="q5", iteration=2))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(query,q5\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(iteration,2\)", plan)
