"""The shuffle paths taken when nothing may be broadcast give the same
results as the broadcast paths."""

from __future__ import annotations

import math
from contextlib import contextmanager

from iterprof.plans import analysis_jobs, report_jobs, sample_jobs


@contextmanager
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _value(x):
    if isinstance(x, float):
        return "NaN" if math.isnan(x) else round(x, 9)
    return x


def _rows(df):
    return sorted((tuple(_value(x) for x in r) for r in df.collect()), key=repr)


def test_same_results_without_broadcast(spark, sf0001):
    jobs = [report_jobs.function_stats, sample_jobs.module_breakdown, analysis_jobs.top_functions]
    with_bc = [_rows(j(spark, sf0001)) for j in jobs]
    with no_broadcast(spark):
        plan = report_jobs.function_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "BroadcastExchange" not in plan
        without = [_rows(j(spark, sf0001)) for j in jobs]
    assert with_bc == without
