"""Per-function series over the iterations of a group.

A group ``(campaign, query, test_id)`` has ``n`` iterations.  Every function
seen in it gets one series per metric: ``n`` values in iteration order.  An
iteration where the function is absent, or whose total is NULL or NaN,
counts as zero; zeros are part of the mean and of the skewness.

Records without a function name never match each other across iterations:
the nameless records of iteration ``j`` form a function of their own, keyed
by ``function_full = NULL`` and ``nameless_iteration = j``.

Series are built with one grouped ``collect_list`` per function.  Its size is
bounded by the group's ``n`` (iterations outside ``1..n`` are dropped first),
so no group of rows larger than one function's iterations is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iterprof.functions.stats import (
    deviation_sums,
    padded_mean,
    padded_skewness,
    series_mean,
    series_skewness,
)
from iterprof.names import GROUP_COLUMNS
from iterprof.operators.joins import join_small

G = list(GROUP_COLUMNS)
KEY = ["function_full", "nameless_iteration"]


def nameless_iteration():
    """Iteration of a nameless record, NULL for named ones."""
    return F.when(F.col("function_full").isNull(), F.col("iteration"))


def sized_totals(totals: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per-iteration totals of the groups in ``sizes`` with their ``n``,
    iterations outside ``1..n`` dropped and the function key completed."""
    return (
        join_small(totals, sizes, G)
        .where((F.col("iteration") >= 1) & (F.col("iteration") <= F.col("n")))
        .withColumn("nameless_iteration", nameless_iteration())
    )


def _by_function(sized: DataFrame) -> DataFrame:
    """Deal rows out by function.  A join with the group sizes may leave all
    rows of a group in one task, and later steps would keep them there."""
    return sized.repartition(*G, *KEY)


def function_series(
    totals: DataFrame,
    sizes: DataFrame,
    metrics: Sequence[str],
    fill: bool = True,
) -> DataFrame:
    """One row per group and function with an ``ARRAY<DOUBLE>`` of ``n``
    values for every metric.

    ``totals`` holds one row per ``(campaign, query, test_id, iteration,
    function_full)`` with the metric columns; ``sizes`` one row per group
    with its ``n``.  With ``fill`` absent iterations and NULL or NaN totals
    become 0, otherwise they stay NULL.
    """
    grouped = _by_function(sized_totals(totals, sizes)).groupBy(*G, *KEY, "n").agg(_packed_iterations(metrics))
    return _dense_arrays(grouped, metrics, fill).select(*G, *KEY, "n", *metrics)


def _packed_iterations(metrics: Sequence[str]):
    entries = F.struct(*[F.col(m) for m in metrics])
    return F.map_from_entries(F.collect_list(F.struct(F.col("iteration"), entries))).alias(
        "_by_iteration"
    )


def _dense_arrays(grouped: DataFrame, metrics: Sequence[str], fill: bool) -> DataFrame:
    """Unpack ``_by_iteration`` into one array per metric: one map lookup per
    iteration for all metrics, then a field pick per metric."""
    dense = grouped.withColumn(
        "_dense",
        F.transform(
            F.sequence(F.lit(1), F.col("n")),
            lambda i: F.try_element_at(F.col("_by_iteration"), i),
        ),
    ).drop("_by_iteration")

    def pick(m: str):
        if fill:
            return lambda e: F.coalesce(F.nanvl(e[m], F.lit(0.0)), F.lit(0.0))
        return lambda e: e[m]

    return dense.withColumns({m: F.transform("_dense", pick(m)) for m in metrics}).drop("_dense")


def function_summary(
    totals: DataFrame,
    sizes: DataFrame,
    metrics: Sequence[str],
    series: bool = False,
    dealt: bool = False,
) -> DataFrame:
    """One row per group and function with ``avg_<m>`` and ``skew_<m>`` of
    every metric over the zero-filled iterations ``1..n``, and with
    ``series`` also the arrays themselves (as :func:`function_series`).

    Exact two-pass statistics in one shuffle: the rows of a function (at
    most ``n``) are brought together once; a window sum over them gives the
    padded mean on every row, and one aggregation over the same partitions
    sums the deviations (and packs the arrays), with the absent iterations'
    zeros added in closed form.  ``totals`` that are ``dealt`` out by group and
    function already are not shuffled again.
    """
    sized = sized_totals(totals, sizes)
    sized = sized if dealt else _by_function(sized)
    xs = {m: F.coalesce(F.nanvl(F.col(m), F.lit(0.0)), F.lit(0.0)) for m in metrics}
    # In iteration order, so that equal inputs give equal sums to the last bit.
    w = Window.partitionBy(*G, *KEY).orderBy("iteration")
    w = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_mean = sized.withColumns(
        {f"_mean_{m}": F.sum(x).over(w) / F.col("n") for m, x in xs.items()}
    )
    aggs = [F.count(F.lit(1)).alias("_present")]
    for m, x in xs.items():
        aggs += deviation_sums(x, F.col(f"_mean_{m}"), f"_{m}_")
    if series:
        aggs.append(_packed_iterations(metrics))
    grouped = with_mean.groupBy(*G, *KEY, "n").agg(*aggs)
    if series:
        grouped = _dense_arrays(grouped, metrics, fill=True)
    cols = list(metrics) if series else []
    for m in metrics:
        cols.append(padded_mean(f"_{m}_", F.col("n")).alias(f"avg_{m}"))
    for m in metrics:
        cols.append(padded_skewness(f"_{m}_", F.col("n"), F.col("_present")).alias(f"skew_{m}"))
    return grouped.select(*G, *KEY, "n", *cols)


def summarize(series: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add ``avg_<m>`` and ``skew_<m>`` (sample skewness) for every metric
    series."""
    return series.withColumns(
        {
            **{f"avg_{m}": series_mean(m) for m in metrics},
            **{f"skew_{m}": series_skewness(m) for m in metrics},
        }
    )


def align_iterations(
    totals: DataFrame, sizes: DataFrame, metrics: Sequence[str], fill: bool = False
) -> DataFrame:
    """One row per group, function and iteration ``1..n``.

    Without ``fill`` an absent function leaves its metrics NULL (the gap of
    an outer join); with ``fill`` they are 0.
    """
    series = function_series(totals, sizes, metrics, fill=fill)
    return series.select(
        *G,
        *KEY,
        F.posexplode(F.col(metrics[0])).alias("_pos", "_first"),
        *metrics[1:],
    ).select(
        *G,
        *KEY,
        (F.col("_pos") + 1).cast("int").alias("iteration"),
        F.col("_first").alias(metrics[0]),
        *[F.element_at(F.col(m), F.col("_pos") + 1).alias(m) for m in metrics[1:]],
    )
