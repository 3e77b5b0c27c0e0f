"""Series mean and sample skewness against exact rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iterprof.functions.stats import series_mean, series_skewness

# (series, mean, skewness); None stands for NaN.
VECTORS = [
    ([], None, None),
    ([5.0], 5.0, None),
    ([1.0, 2.0], 1.5, None),
    ([1.0, 2.0, 3.0], 2.0, 0.0),
    ([0.1, 0.1, 0.1], 0.1, None),
    ([9.0, 0.0, 0.0], 3.0, 1.7320508075688772),
    ([1.0, 2.0, 3.0, 10.0], 4.0, 1.7636326148038877),
    ([0.0, 5.0, 5.0, 5.0, 5.0, 5.0], 4.166666666666667, -2.4494897427831783),
    # Large values close together: the exact value, not a library's rounding.
    ([1e9 + 1, 1e9 + 2, 1e9 + 10], 1000000004.3333334, 1.6523167403329896),
    # Constant up to rounding: no meaningful skewness.
    ([0.1 + 0.2, 0.3, 0.3], 0.3, None),
]


def exact_skewness(xs: list[float]) -> float:
    """Bias-corrected sample skewness in exact arithmetic, then rounded."""
    n = len(xs)
    fx = [Fraction(x) for x in xs]
    if n < 3 or max(xs) - min(xs) <= 1e-12 * max(abs(x) for x in xs):
        return math.nan
    m = sum(fx) / n
    m2 = sum((x - m) ** 2 for x in fx)
    m3 = sum((x - m) ** 3 for x in fx)
    var = m2 / (n - 1)
    return float(Fraction(n, (n - 1) * (n - 2)) * m3) / float(var) ** 1.5


def _eval(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<double>")
    rows = df.select("i", series_mean("a").alias("m"), series_skewness("a").alias("s")).collect()
    return {r.i: (r.m, r.s) for r in rows}


def _same(got, want, rel=1e-9):
    if want is None:
        return got is not None and math.isnan(got)
    return got is not None and abs(got - want) <= rel * max(1.0, abs(want))


def test_fixed_vectors(spark):
    got = _eval(spark, [v for v, _, _ in VECTORS])
    for i, (v, mean, skew) in enumerate(VECTORS):
        m, s = got[i]
        assert _same(m, mean), (v, m)
        assert _same(s, skew), (v, s)


def test_null_array_gives_null(spark):
    df = spark.createDataFrame([(None,)], "a array<double>")
    r = df.select(series_mean("a").alias("m"), series_skewness("a").alias("s")).first()
    assert r.m is None and r.s is None


def test_zero_filled_series_counts_zeros(spark):
    # A function seen once at 9 s in three iterations averages 3, not 9.
    m, s = _eval(spark, [[9.0, 0.0, 0.0]])[0]
    assert m == 3.0 and abs(s - math.sqrt(3)) < 1e-12


finite = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False).map(lambda x: round(x, 3))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(finite, min_size=0, max_size=12), min_size=1, max_size=8))
def test_matches_exact_arithmetic_and_order(spark, arrays):
    got = _eval(spark, arrays + [list(reversed(a)) for a in arrays])
    k = len(arrays)
    for i, a in enumerate(arrays):
        m, s = got[i]
        if a:
            assert m == pytest.approx(float(sum(Fraction(x) for x in a) / len(a)), rel=1e-12, abs=1e-9)
        want = exact_skewness(a) if a else math.nan
        if math.isnan(want):
            assert math.isnan(s)
        else:
            assert s == pytest.approx(want, rel=1e-7, abs=1e-7)
        # Permuting the iterations keeps both statistics.
        m2, s2 = got[k + i]
        assert (math.isnan(s) and math.isnan(s2)) or s == pytest.approx(s2, rel=1e-9, abs=1e-12)
        assert (m is None and m2 is None) or (math.isnan(m) and math.isnan(m2)) or m == pytest.approx(m2)
