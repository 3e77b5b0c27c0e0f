"""Jobs over the sf0.01 tables against the SQL kept beside them, and
brute-force checks of the jobs SQL cannot state."""

from __future__ import annotations

import math

import numpy as np
import pytest

from iterprof.plans import analysis_jobs, sample_jobs
from sqlcheck import connect


@pytest.fixture(scope="module")
def con(sf001):
    return connect(sf001)


def _current_function_sums(con, select: str, group: str) -> list:
    sql = f"""
    WITH cur AS (SELECT s.* FROM hotspot_samples s JOIN (SELECT path, max(batch_id) b FROM hotspot_samples GROUP BY path) l
                 ON s.path = l.path AND s.batch_id = l.b)
    SELECT {select} FROM cur GROUP BY {group}
    """
    return con.sql(sql).fetchall()


def test_distinct_functions_within_bound(spark, sf001, con):
    exact = dict(
        ((c, q), n)
        for c, q, n in _current_function_sums(con, "campaign, query, count(DISTINCT function_full)", "campaign, query")
    )
    got = {(r.campaign, r.query): r.functions for r in sample_jobs.approx_distinct_functions(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_quantiles_are_values_of_the_right_rank(spark, sf001, con):
    values = {}
    rows = con.sql(
        """WITH cur AS (SELECT s.* FROM hotspot_samples s JOIN (SELECT path, max(batch_id) b FROM hotspot_samples GROUP BY path) l
                        ON s.path = l.path AND s.batch_id = l.b)
           SELECT query, sum(cpu_time) v FROM cur GROUP BY campaign, query, test_id, iteration, function_full
           HAVING sum(cpu_time) IS NOT NULL"""
    ).fetchall()
    for q, v in rows:
        values.setdefault(q, []).append(v)
    for r in sample_jobs.approx_cpu_quantiles(spark, sf001).collect():
        vs = sorted(values[r.query])
        n = len(vs)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - got) <= 1e-9]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_functions_shares(spark, sf001, con):
    rows = _current_function_sums(con, "query, function_full, sum(cpu_time)", "query, function_full")
    totals, shares = {}, {}
    for q, f, s in rows:
        totals[q] = totals.get(q, 0.0) + (s or 0.0)
    for q, f, s in rows:
        if f is not None and s is not None and totals[q]:
            shares[(q, f)] = s / totals[q]
    got = {(r.query, r.function_full): r.share for r in sample_jobs.approx_heavy_functions(spark, sf001).collect()}
    for k, s in shares.items():
        if s >= 0.01:
            assert k in got and abs(got[k] - s) <= 0.001
    for k, s in got.items():
        assert shares[k] >= 0.009


def test_cluster_labels_follow_rules(spark, sf001):
    rows = analysis_jobs.cluster_function_series(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.first_to_rest is None:
            assert r.shape == "warmup"
        elif abs(r.first_to_rest - 1.5) > 1e-9:
            assert (r.shape == "warmup") == (r.first_to_rest > 1.5)
        assert 0 <= r.cluster < 4


def test_compare_tests_baseline(spark, sf001):
    df = analysis_jobs.compare_tests(spark, sf001)
    for r in df.limit(200).collect():
        assert r.test_id != r.base_test_id
        assert math.isclose(r.diff_cpu_time, r.avg_cpu_time - r.base_avg_cpu_time, abs_tol=1e-12)
