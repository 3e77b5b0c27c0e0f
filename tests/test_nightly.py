"""The nightly review and overdue reports on made-up campaigns."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from iterprof.streaming import overdue_reports as OR

OLD, NEW, LAST = "2026_9_4_b0", "2026_10_1_a0", "2026_10_2_c0"


@given(st.dictionaries(st.integers(1, 12), st.integers(0, 60), min_size=1), st.integers(0, 20))
def test_overdue_ranges_equal_the_definition(arrivals, grace):
    want = {}
    for k in range(1, max(arrivals)):
        due = min(t for i, t in arrivals.items() if i > k) + grace
        if k not in arrivals or arrivals[k] > due:
            want[k] = due
    its = sorted(arrivals)
    ranges = OR.overdue_ranges(np.array(its), np.array([arrivals[i] for i in its]), grace)
    assert {k: due for a, b, due in ranges for k in range(a, b + 1)} == want
    assert sum(b - a + 1 for a, b, _ in ranges) == len(want)
