"""Audit, overlaps, families, lasting changes and rank tests against plain
recomputations over the same tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from iterprof.functions.change_points import change_points
from iterprof.functions.rank_test import rank_test
from iterprof.operators.overlaps import frame_overlaps
from iterprof.plans import comparison_jobs

FILE = re.compile(r"^/[a-z]+/([^/]+)/(q[0-9]+)/(?:test([0-9]+)/)?it([1-9][0-9]*)\.csv$")


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def tables(root: str, kind: tuple[str, str]) -> tuple[dict, list[dict]]:
    """Iterations of each complete group, and the current records."""
    its = defaultdict(set)
    for r in rows(root, kind[0]):
        if m := FILE.match(r["path"]):
            its[m[1], m[2], int(m[3] or 0)].add(int(m[4]))
    samples, newest = rows(root, kind[1]), {}
    for r in samples:
        newest[r["path"]] = max(newest.get(r["path"], 0), r["batch_id"])
    return {g: max(i) for g, i in its.items() if len(i) == max(i)}, [r for r in samples if r["batch_id"] == newest[r["path"]]]


def group(r: dict) -> tuple:
    return r["campaign"], r["query"], r["test_id"]


def same(found: dict, want: dict) -> None:
    assert found.keys() == want.keys()
    for k, v in want.items():
        assert found[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("cell", [3600, 500])
def test_overlaps_equal_a_check_of_all_pairs(spark, cell):
    rng, start = random.Random(2), dt.datetime(2026, 3, 29, 0, 30)
    runs, frames, timed = [], [], []
    for run in range(50):
        runs.append((run, host := rng.choice(["a", "b", "A", None])))
        at = rng.randrange(20_000)
        for frame in range(1, rng.randint(2, 9)):
            took = rng.choice([0.5, 10.0, 100.0, 3000.0, None, 0.0, 50.0])
            at += rng.choice([0, 0, 5, -30])
            frames.append((run, frame, start + dt.timedelta(seconds=at), took))
            if host and took:
                timed.append((run, frame, host, at, at + took))
            at += took or 0
    want = {}
    for run, frame, host, a, b in timed:
        met = sorted((max(a, c), min(b, d)) for r, _, h, c, d in timed if r != run and h == host and min(b, d) > max(a, c))
        shared, upto = 0.0, a
        for c, d in met:
            shared, upto = shared + max(0, d - max(c, upto)), max(upto, d)
        want[run, frame] = (len(met), shared)
    frames += [*frames[:9], (999, 1, start, 5.0)]
    found = frame_overlaps(
        spark.createDataFrame(runs + runs[:5], "run_id long, host string"),
        spark.createDataFrame(frames, "run_id long, frame int, frame_start timestamp_ntz, duration_s double"), cell,
    )
    same({(r.run_id, r.frame): (r.others, r.shared_s) for r in found.collect()}, want)
    assert sum(n for n, _ in want.values()) > 100


def test_families_join_generated_names_only(spark):
    names = ["A$B12.next(int)", "A$B7.next(int)", "A.f(Int32)", "x$1$2y3z$Q4", "$9_", "a$b$c1"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    found = [r[0] for r in df.select(comparison_jobs.function_family("n")).collect()]
    assert found == ["A$B#.next(int)", "A$B#.next(int)", "A.f(Int32)", "x$#$2y3z$Q#", "$9_", "a$b$c#"]


def test_families_equal_a_plain_sum(spark, sf001):
    sizes, current = tables(sf001, ("nightly_files", "nightly_samples"))
    number = re.compile(r"(\$[A-Za-z0-9_]*?)[0-9]+(?![A-Za-z0-9_])")
    members, cost, runs = defaultdict(set), Counter(), Counter()
    for (campaign, query, _), n in sizes.items():
        runs[campaign, query] += n
    for r in current:
        if group(r) in sizes and r["function_full"] is not None:
            key = (r["campaign"], r["query"], number.sub(r"\1#", r["function_full"]))
            members[key].add(r["function_full"])
            cost[key] += r["cpu_time"] or 0
    found = comparison_jobs.function_families(spark, sf001).collect()
    same({tuple(r)[:3]: tuple(r)[3:] for r in found}, {k: (len(m), cost[k] / runs[k[:2]]) for k, m in members.items()})


def best_cuts(y: list[float]) -> list[int]:
    """All ways to cut ``y``, judged one by one."""
    n = len(y)
    if n < 3 or max(y) - min(y) <= 1e-12 * max(map(abs, y)):
        return []
    price = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(y, y[1:])) / (2 * (n - 1))
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [y[i:j] for i, j in zip((0, *cuts), (*cuts, n))]
            ways.append((sum((v - sum(p) / len(p)) ** 2 for p in parts for v in p) + price * k, k, cuts))
    least = min(w[0] for w in ways)
    return list(min(w[1:] for w in ways if w[0] <= least * (1 + 1e-9))[1])


def test_change_points_are_the_best_of_all():
    rng = random.Random(6)
    for n in (1, 2, 3, 6, 9):
        series = [[rng.choice([0.0, 1.0, 5.0]) + rng.choice([0, rng.random() / 9]) for _ in range(n)] for _ in range(60)]
        series += [[1.0] * n, [0.0] * (n // 2) + [3.0] * (n - n // 2), [0.1 + 0.2] * (n - 1) + [0.3]]
        assert change_points(np.array(series)) == [best_cuts(y) for y in series]
    steps = [1.0, 1.1] * 5 + [4.0, 4.1] * 5 + [2.0, 2.1] * 5
    assert change_points(np.array([steps])) == [[10, 20]]


def test_change_points_of_long_series_need_little_memory():
    series = np.random.default_rng(3).random((2000, 120))
    tracemalloc.start()
    found = change_points(series)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(series) and peak < 64e6
    assert found[-9:] == change_points(series[-9:])


def test_campaign_changes_equal_all_cuts_tried(spark, sf001):
    sizes, current = tables(sf001, ("nightly_files", "nightly_samples"))
    runs, cost = defaultdict(Counter), defaultdict(Counter)
    for (campaign, query, _), n in sizes.items():
        runs[query][campaign] += n
    for r in current:
        if group(r) in sizes and r["function_full"] is not None:
            cost[r["query"], r["function_full"]][r["campaign"]] += r["cpu_time"] or 0
    want = {}
    for (query, name), costs in sorted(cost.items())[::7]:
        order = sorted(runs[query], key=lambda c: ([int(x) for x in c.split("_")[:3]], c))
        y = [costs[c] / runs[query][c] for c in order]
        edges = [0, *best_cuts(y), len(y)]
        means = [sum(y[i:j]) / (j - i) for i, j in zip(edges, edges[1:])]
        want |= {(query, name, order[p]): (a, b) for p, a, b in zip(edges[1:-1], means, means[1:])}
    checked = set(sorted(cost)[::7])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in comparison_jobs.campaign_change_points(spark, sf001).collect()}
    same({k: v for k, v in found.items() if k[:2] in checked}, want)


def test_rank_test_by_hand():
    # 3 beats two of (1, 2, 4), 5 all three; no ties.
    u, p = rank_test(np.array([3.0, 5.0]), np.array([1.0, 2.0, 4.0]))
    assert u == 5 and p == pytest.approx(math.erfc(2 / math.sqrt(3) / math.sqrt(2)))
    assert rank_test(np.zeros(3), np.zeros(4)) == (6.0, 1.0)


def test_significance_equals_all_pairs(spark, data_root):
    root = f"{data_root}/sf0.01"
    sizes, current = tables(root, ("report_files", "hotspot_samples"))
    cost, names = Counter(), defaultdict(set)
    for r in current:
        if r["function_full"] is not None and r["iteration"] <= sizes.get(group(r), 0):
            cost[(*group(r), r["function_full"], r["iteration"])] += r["cpu_time"] or 0
            names[group(r)].add(r["function_full"])
    want = {}
    for g, n in sizes.items():
        base = min(x for x in sizes if x[:2] == g[:2])
        for name in (names[g] | names[base]) if base != g else ():
            x, y = ([round(cost[(*k, name, i + 1)], 6) for i in range(sizes[k])] for k in (g, base))
            u, k = sum((p > q) + (p == q) / 2 for p in x for q in y), len(x) + len(y)
            ties = sum(t**3 - t for t in Counter(x + y).values())
            spread = len(x) * len(y) / 12 * (k + 1 - ties / (k * (k - 1)))
            p = math.erfc(abs(u - len(x) * len(y) / 2) / math.sqrt(2 * spread)) if len(set(x + y)) > 1 else 1.0
            want[(*g, name)] = (base[2], u, p)
    same({tuple(r)[:4]: tuple(r)[4:] for r in comparison_jobs.test_significance(spark, root).collect()}, want)
    assert want
