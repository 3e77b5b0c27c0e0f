"""Mean and sample skewness of short numeric series held as arrays.

A series is one metric of one function over the iterations of a run, stored
as ``ARRAY<DOUBLE>`` with position ``i - 1`` holding iteration ``i``.  Both
statistics are plain Spark column expressions built from higher-order
functions, so they run inside the JVM next to the data and need no Python
worker.

Skewness is the bias-corrected sample estimator (the one spreadsheet tools
and most statistics libraries report as "sample skewness")::

    G1 = n / ((n - 1)(n - 2)) * sum((x - mean)^3) / s^3,
    s^2 = sum((x - mean)^2) / (n - 1)

It is NaN when fewer than three values exist or when the series is constant
up to rounding, that is ``max - min <= 1e-12 * max(|x|)``.  Spark's built-in
``skewness`` aggregate is the population estimator ``g1`` and gives other
numbers; the two are related by ``G1 = g1 * sqrt(n(n-1)) / (n-2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative spread at or below which a series counts as constant.
CONSTANT_TOLERANCE = 1e-12


def _nan() -> Column:
    return F.lit(float("nan"))


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _add(z: Column, x: Column) -> Column:
    return z + x


def series_mean(series: Column | str) -> Column:
    """Arithmetic mean of an ``ARRAY<DOUBLE>``; NaN for an empty array,
    NULL for a NULL array.

    A correction pass over the deviations from the first estimate keeps the
    last bits right when values are large and close together.
    """
    a = _as_col(series)
    n = F.size(a).cast("double")

    def finish(total: Column) -> Column:
        rough = total / n
        return rough + F.aggregate(a, F.lit(0.0), lambda z, x: z + (x - rough)) / n

    return (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(F.size(a) == 0, _nan())
        .otherwise(F.aggregate(a, F.lit(0.0), _add, finish))
    )


def series_skewness(series: Column | str) -> Column:
    """Bias-corrected sample skewness of an ``ARRAY<DOUBLE>``.

    NaN when the array has fewer than three elements or is constant up to
    ``CONSTANT_TOLERANCE``; NULL for a NULL array.  Two passes: the first
    finds the mean, the second sums powers of the deviations from it (with
    the mean's rounding error folded back in), so no large sums of powers
    are subtracted from each other.
    """
    a = _as_col(series)
    n = F.size(a).cast("double")
    hi = F.array_max(a)
    lo = F.array_min(a)
    biggest = F.aggregate(a, F.lit(0.0), lambda z, x: F.greatest(z, F.abs(x)))

    def moments(total: Column) -> Column:
        m0 = total / n
        zero = F.struct(F.lit(0.0).alias("d1"), F.lit(0.0).alias("d2"), F.lit(0.0).alias("d3"))

        def step(z: Column, x: Column) -> Column:
            d = x - m0
            return F.struct(
                (z["d1"] + d).alias("d1"),
                (z["d2"] + d * d).alias("d2"),
                (z["d3"] + d * d * d).alias("d3"),
            )

        def result(z: Column) -> Column:
            c = z["d1"] / n
            m2 = z["d2"] - n * c * c
            m3 = z["d3"] - F.lit(3.0) * c * z["d2"] + F.lit(2.0) * n * c * c * c
            variance = m2 / (n - 1)
            return (n / ((n - 1) * (n - 2))) * m3 / F.pow(variance, 1.5)

        return F.aggregate(a, zero, step, result)

    return (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(F.size(a) < 3, _nan())
        .when(hi - lo <= F.lit(CONSTANT_TOLERANCE) * biggest, _nan())
        .otherwise(F.aggregate(a, F.lit(0.0), _add, moments))
    )


def zero_filled(series: Column | str) -> Column:
    """Replace NULL and NaN elements of an array by 0."""
    a = _as_col(series)
    return F.transform(a, lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0)))


# Series kept long: one row per iteration where the function is present.
#
# A series of length n has values on k <= n iterations and zeros on the
# others.  With the padded mean m = sum(x) / n known on every present row
# (a window sum over the function's rows), the exact central sums are the
# sums over the present rows plus the zeros' share:
#
#   M2 = sum((x - m)^2) + (n - k) m^2
#   M3 = sum((x - m)^3) - (n - k) m^3


def deviation_sums(x: Column, mean: Column, prefix: str) -> list[Column]:
    """Aggregates over the present values ``x`` of a series whose padded
    mean ``mean`` is known on every row, named ``prefix*``; with
    :func:`padded_mean` and :func:`padded_skewness` they give the
    statistics of the series padded with zeros."""
    d = x - mean
    return [
        F.max(mean).alias(prefix + "mean"),
        F.sum(d * d).alias(prefix + "d2"),
        F.sum(d * d * d).alias(prefix + "d3"),
        F.max(x).alias(prefix + "max"),
        F.min(x).alias(prefix + "min"),
        F.max(F.abs(x)).alias(prefix + "absmax"),
    ]


def padded_mean(prefix: str, n: Column) -> Column:
    """Mean of the series of length ``n``; NaN when ``n`` is 0."""
    return F.when(n == 0, _nan()).otherwise(F.col(prefix + "mean"))


def padded_skewness(prefix: str, n: Column, present: Column) -> Column:
    """Sample skewness of the series of length ``n`` with ``present``
    values and zeros elsewhere, with the same NaN rules as
    :func:`series_skewness`."""
    n = n.cast("double")
    zeros = n - present.cast("double")
    m = F.col(prefix + "mean")
    m2 = F.col(prefix + "d2") + zeros * m * m
    m3 = F.col(prefix + "d3") - zeros * m * m * m
    g1 = (n / ((n - 1) * (n - 2))) * m3 / F.pow(m2 / (n - 1), 1.5)
    hi = F.when(zeros > 0, F.greatest(F.col(prefix + "max"), F.lit(0.0))).otherwise(F.col(prefix + "max"))
    lo = F.when(zeros > 0, F.least(F.col(prefix + "min"), F.lit(0.0))).otherwise(F.col(prefix + "min"))
    return (
        F.when(n < 3, _nan())
        .when(present == 0, _nan())
        .when(hi - lo <= F.lit(CONSTANT_TOLERANCE) * F.col(prefix + "absmax"), _nan())
        .otherwise(g1)
    )
