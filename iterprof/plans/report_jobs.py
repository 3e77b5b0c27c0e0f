"""Table jobs built on the per-function iteration series.

Shared rules, stated once: *current records* are the rows of each path's
highest ``batch_id``.  A *group* is ``(campaign, query, test_id)`` and its
``n`` is the highest canonical ``it<i>.csv`` in its export folder; groups
with a missing iteration file below ``n`` are left out.  Per function and
iteration a metric is the sum over the function's records (NULLs skipped),
absent or NULL counting as 0.  Nameless records of iteration ``j`` form a
function of their own (``nameless_iteration = j``).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.names import DEFAULT_WALL_DIVISORS, METRIC_COLUMNS, TIER_COLUMNS, WIDE_METRIC
from iterprof.operators.catalog import group_sizes, record_catalog_problems
from iterprof.operators.runs import query_list
from iterprof.operators.samples import (
    check_wall_inputs,
    approx_wall_time,
    current_totals,
)
from iterprof.operators.series import align_iterations as _align
from iterprof.operators.series import function_series, function_summary
from iterprof.plans import common
from iterprof.plans.common import PREAMBLE_SQL, skew_sql
from iterprof.plans.report import profile_report as build_report
from iterprof.plans.report import query_filter, report_metrics, widest_group
from iterprof.plans.report_files import read_all_groups, write_all_groups
from iterprof.sources.report_writer import materialize, scratch_dir

log = logging.getLogger(__name__)

G = ["campaign", "query", "test_id"]
KEY = G + ["function_full", "nameless_iteration"]

# Table of export-tree problems written beside every report.
PROBLEMS = "_problems"

# Output names of the tier metrics in the report's array columns.
EFFECTIVE = {c: "effective_" + c[2:] for c in TIER_COLUMNS}


def _report_inputs(spark: SparkSession, root: str):
    return common.samples(spark, root), common.files(spark, root)


def _check_catalog(files: DataFrame, out: str) -> int:
    """Record the export tree's problems in ``out/_problems`` and log how
    many there are."""
    count = record_catalog_problems(files, f"{out}/{PROBLEMS}")
    if count:
        log.warning("export tree has %d problems, listed in %s/%s", count, out, PROBLEMS)
    return count


def written_report(
    spark: SparkSession,
    root: str,
    out: str,
    wall_time: bool = False,
    drop_tiers: bool = False,
    include: Sequence[str] = (),
    every_key: bool = False,
) -> DataFrame:
    """Compute the report with the given options, write its files below
    ``out`` and return its rows, read back from the files.  These do not tell the
    iteration of nameless rows; with ``every_key`` the rows are stored once more,
    with all their keys.  A complete group without records gets a file
    with the header alone.

    Fails before any job if wall time is asked for and a tier column is
    missing.  Checks the file catalogue next and records every gap, repeated
    iteration and bad name in ``out/_problems``.
    """
    if wall_time:
        check_wall_inputs(common.stored_columns(spark, root, "hotspot_samples"), DEFAULT_WALL_DIVISORS)
    samples, files = _report_inputs(spark, root)
    _check_catalog(files, out)
    groups = group_sizes(files)
    if include:
        groups = groups.where(query_filter(include))
    groups = materialize(groups, "report_groups")
    metrics, width = report_metrics(METRIC_COLUMNS, wall_time, drop_tiers), widest_group(groups)
    options = {"wall_time": wall_time, "drop_tiers": drop_tiers, "include": include, "sizes": groups}
    report = build_report(samples, files, METRIC_COLUMNS, whole_groups=not every_key, **options)
    if every_key:
        report = materialize(report, "report_rows")
    write_all_groups(report, groups, metrics, out, width)
    return report if every_key else read_all_groups(spark, groups, metrics, out, width)


def profile_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The main job: per group, one row per function with CPU time and its
    five tiers per iteration (arrays), their means and sample skewness.
    Writes one headed ``|||``-delimited wide file per group below ``out`` (a
    fresh folder under the session's checkpoint directory by default),
    replacing only those groups' earlier output."""
    report = written_report(spark, root, out or scratch_dir(spark, "profile_report"))
    return report.select(
        *G,
        "function_full",
        "cpu_time",
        *[F.col(c).alias(EFFECTIVE[c]) for c in TIER_COLUMNS],
        "avg_cpu_time",
        *[F.col(f"avg_{c}").alias(f"avg_{EFFECTIVE[c]}") for c in TIER_COLUMNS],
        "skew_cpu_time",
        *[F.col(f"skew_{c}").alias(f"skew_{EFFECTIVE[c]}") for c in TIER_COLUMNS],
    )


def profile_report_wall(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """CPU time and the wall-time estimate per iteration, means and skewness,
    tier columns dropped; written like :func:`profile_report`."""
    out = out or scratch_dir(spark, "profile_report_wall")
    report = written_report(spark, root, out, wall_time=True, drop_tiers=True)
    return report.select(
        *G,
        "function_full",
        "cpu_time",
        F.col("wall_time").alias("wall_time_approx"),
        "avg_cpu_time",
        F.col("avg_wall_time").alias("avg_wall_time_approx"),
        "skew_cpu_time",
        F.col("skew_wall_time").alias("skew_wall_time_approx"),
    )


def configured_report(
    spark: SparkSession,
    root: str,
    include: str | None = "nightly",
    wall_time: bool = True,
    drop_tiers: bool = False,
    dry_run: bool = False,
    out: str | None = None,
) -> DataFrame:
    """The report with options: the queries of the named list ``include``
    (every query without a name or with an empty list), wall time, dropped
    tiers.  One row per function and metric.  A dry run prints the schema,
    returns the rows of the first 20 functions and writes no report."""
    named = query_list(common.query_filters(spark, root), include, "include")
    # A list names queries, a few dozen at most.
    labels = [r.query for r in named.where("query is not null").collect()]
    metrics = report_metrics(METRIC_COLUMNS, wall_time, drop_tiers)
    options = {"wall_time": wall_time, "drop_tiers": drop_tiers, "include": labels}
    if dry_run:
        if wall_time:
            check_wall_inputs(common.stored_columns(spark, root, "hotspot_samples"), DEFAULT_WALL_DIVISORS)
        report = build_report(*_report_inputs(spark, root), METRIC_COLUMNS, **options)
        report = report.orderBy(*[F.col(c).asc_nulls_first() for c in KEY]).limit(20)
        report.printSchema()
    else:
        report = written_report(spark, root, out or scratch_dir(spark, "configured_report"), every_key=True, **options)
    rows = [
        F.struct(
            F.lit(WIDE_METRIC[m]).alias("metric"),
            F.col(m).alias("series"),
            F.col(f"avg_{m}").alias("average"),
            F.col(f"skew_{m}").alias("skewness"),
        )
        for m in metrics
    ]
    return report.select(*KEY, F.inline(F.array(*rows)))


def cpu_report(
    spark: SparkSession, root: str, min_cpu: float | None = None, series: bool = True
) -> DataFrame:
    """CPU-only report rows: series, mean and skewness, with the function key
    (``nameless_iteration`` included) and ``n``."""
    samples, files = _report_inputs(spark, root)
    return build_report(samples, files, ["cpu_time"], min_cpu=min_cpu, series=series)


def preview_report(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """Dry run of the main report: prints the schema and returns the first
    ``rows`` rows in a fixed order (group, then name by code point with
    nameless rows first, by their iteration).  Writes nothing."""
    report = cpu_report(spark, root)
    ordered = report.orderBy(
        *G,
        F.col("function_full").asc_nulls_first(),
        F.col("nameless_iteration").asc_nulls_first(),
    ).limit(rows)
    out = ordered.select(*G, "function_full", "cpu_time", "avg_cpu_time", "skew_cpu_time")
    out.printSchema()
    return out


def profile_report_min_cpu(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """The CPU summary with records of ``threshold`` CPU seconds or less
    dropped before summing; ``n`` is unchanged by the filter and only
    functions with a kept record appear."""
    return cpu_report(spark, root, min_cpu=threshold, series=False).select(
        *KEY, "avg_cpu_time", "skew_cpu_time"
    )


def _series(spark: SparkSession, root: str, wall: bool, tiers: bool = False, fill: bool = True):
    samples, files = _report_inputs(spark, root)
    metrics = ["cpu_time", *TIER_COLUMNS] if (wall or tiers) else ["cpu_time"]
    totals = current_totals(samples, metrics)
    out = ["cpu_time"]
    if tiers:
        out += list(TIER_COLUMNS)
    if wall:
        totals = approx_wall_time(totals)
        out.append("wall_time")
    return totals, group_sizes(files), out


def metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Each function's per-iteration CPU time and wall-time estimate as
    arrays in iteration order, absent iterations as zero."""
    totals, sizes, out = _series(spark, root, wall=True)
    s = function_series(totals, sizes, out)
    return s.select(
        *KEY, F.col("cpu_time").alias("cpu_series"), F.col("wall_time").alias("wall_series")
    )


def array_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each function's zero-filled CPU-time series: zeros count, so
    a function seen once at 9 in three iterations has mean 3."""
    totals, sizes, out = _series(spark, root, wall=False)
    return function_summary(totals, sizes, out).select(*KEY, "avg_cpu_time")


def array_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Sample skewness of each function's zero-filled CPU-time series."""
    totals, sizes, out = _series(spark, root, wall=False)
    return function_summary(totals, sizes, out).select(*KEY, "skew_cpu_time")


def summarize_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample skewness of every metric series of every function:
    CPU time, the five tiers and the wall-time estimate."""
    totals, sizes, out = _series(spark, root, wall=True, tiers=True)
    s = function_summary(totals, sizes, out)
    cols = []
    for m in out:
        cols += [f"avg_{m}", f"skew_{m}"]
    return s.select(*KEY, *cols)


def function_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per function of each group: mean and sample skewness of CPU time and
    of the wall-time estimate over the iterations."""
    totals, sizes, out = _series(spark, root, wall=True)
    s = function_summary(totals, sizes, out)
    return s.select(*KEY, "avg_cpu_time", "skew_cpu_time", "avg_wall_time", "skew_wall_time")


def align_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Every function of a group on every iteration ``1..n``; CPU time is
    NULL where the function is absent (the gap an outer join leaves)."""
    samples, files = _report_inputs(spark, root)
    totals = current_totals(samples, ["cpu_time"])
    return _align(totals, group_sizes(files), ["cpu_time"], fill=False).select(
        *KEY, "iteration", "cpu_time"
    )


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """The aligned table with absent functions and empty metrics counted as
    zero, CPU and wall time alike."""
    totals, sizes, out = _series(spark, root, wall=True)
    return _align(totals, sizes, out, fill=True).select(*KEY, "iteration", "cpu_time", "wall_time")


FUNCTION_STATS_SQL = (
    PREAMBLE_SQL
    + f"""
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration,
  avg(c) AS avg_cpu_time, {skew_sql('c')} AS skew_cpu_time,
  avg(w) AS avg_wall_time, {skew_sql('w')} AS skew_wall_time
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)

ARRAY_MEAN_SQL = (
    PREAMBLE_SQL
    + """
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration, avg(c) AS avg_cpu_time
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)

ARRAY_SKEWNESS_SQL = (
    PREAMBLE_SQL
    + f"""
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration, {skew_sql('c')} AS skew_cpu_time
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)

SUMMARIZE_METRICS_SQL = (
    PREAMBLE_SQL
    + "\nSELECT campaign, query, test_id, function_full, ni AS nameless_iteration, "
    + ", ".join(
        f"avg({x}) AS avg_{m}, {skew_sql(x)} AS skew_{m}"
        for x, m in [
            ("c", "cpu_time"),
            ("ti", "t_idle"),
            ("tp", "t_poor"),
            ("tk", "t_ok"),
            ("td", "t_ideal"),
            ("tv", "t_over"),
            ("w", "wall_time"),
        ]
    )
    + "\nFROM dense GROUP BY campaign, query, test_id, function_full, ni\n"
)

ALIGN_ITERATIONS_SQL = (
    PREAMBLE_SQL
    + """
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration, iteration, c AS cpu_time
FROM aligned
"""
)

FILL_MISSING_SQL = (
    PREAMBLE_SQL
    + """
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration, iteration,
  c AS cpu_time, w AS wall_time
FROM dense
"""
)

METRIC_SERIES_SQL = (
    PREAMBLE_SQL
    + """
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration,
  list(c ORDER BY iteration) AS cpu_series, list(w ORDER BY iteration) AS wall_series
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)

PROFILE_REPORT_SQL = (
    PREAMBLE_SQL
    + "\nSELECT campaign, query, test_id, function_full, "
    + ", ".join(
        f"list({x} ORDER BY iteration) AS {m}"
        for x, m in [
            ("c", "cpu_time"),
            ("ti", "effective_idle"),
            ("tp", "effective_poor"),
            ("tk", "effective_ok"),
            ("td", "effective_ideal"),
            ("tv", "effective_over"),
        ]
    )
    + ", "
    + ", ".join(
        f"avg({x}) AS avg_{m}"
        for x, m in [
            ("c", "cpu_time"),
            ("ti", "effective_idle"),
            ("tp", "effective_poor"),
            ("tk", "effective_ok"),
            ("td", "effective_ideal"),
            ("tv", "effective_over"),
        ]
    )
    + ", "
    + ", ".join(
        f"{skew_sql(x)} AS skew_{m}"
        for x, m in [
            ("c", "cpu_time"),
            ("ti", "effective_idle"),
            ("tp", "effective_poor"),
            ("tk", "effective_ok"),
            ("td", "effective_ideal"),
            ("tv", "effective_over"),
        ]
    )
    + "\nFROM dense GROUP BY campaign, query, test_id, function_full, ni\n"
)

PROFILE_REPORT_WALL_SQL = (
    PREAMBLE_SQL
    + f"""
SELECT campaign, query, test_id, function_full,
  list(c ORDER BY iteration) AS cpu_time, list(w ORDER BY iteration) AS wall_time_approx,
  avg(c) AS avg_cpu_time, avg(w) AS avg_wall_time_approx,
  {skew_sql('c')} AS skew_cpu_time, {skew_sql('w')} AS skew_wall_time_approx
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)

# Rows of the chosen queries, one per function and metric.
CONFIGURED_REPORT_SQL = (
    PREAMBLE_SQL
    + ",\nlong AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT campaign, query, test_id, function_full, ni, iteration, '{WIDE_METRIC[m]}' AS metric, {x} AS v FROM dense"
        for x, m in zip(("c", "ti", "tp", "tk", "td", "tv", "w"), (*METRIC_COLUMNS, "wall_time"))
    )
    + f"""
)
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration, metric,
  list(v ORDER BY iteration) AS series, avg(v) AS average, {skew_sql('v')} AS skewness
FROM long
WHERE query IN (SELECT query FROM query_filters WHERE list_name = 'nightly' AND mode = 'include')
GROUP BY campaign, query, test_id, function_full, ni, metric
"""
)

PREVIEW_REPORT_SQL = (
    PREAMBLE_SQL
    + f"""
SELECT campaign, query, test_id, function_full, list(c ORDER BY iteration) AS cpu_time,
  avg(c) AS avg_cpu_time, {skew_sql('c')} AS skew_cpu_time
FROM dense GROUP BY campaign, query, test_id, function_full, ni
ORDER BY campaign, query, test_id, function_full NULLS FIRST, ni NULLS FIRST
LIMIT 20
"""
)

# The report over records above 0.05 CPU seconds, n still from the catalogue.
PROFILE_REPORT_MIN_CPU_SQL = (
    "WITH"
    + common.CURRENT_SQL
    + ","
    + common.SIZES_SQL
    + ","
    + common.TOTALS_SQL.replace("FROM cur GROUP BY", "FROM cur WHERE cpu_time > 0.05 GROUP BY")
    + ","
    + common.DENSE_SQL
    + f"""
SELECT campaign, query, test_id, function_full, ni AS nameless_iteration,
  avg(c) AS avg_cpu_time, {skew_sql('c')} AS skew_cpu_time
FROM dense GROUP BY campaign, query, test_id, function_full, ni
"""
)
