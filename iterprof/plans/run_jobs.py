"""Table jobs over the run catalogue, its frames and the export plan.

Default parameters: the collection-date pattern ``2026_6_6``, the include
list ``nightly`` and the exclude list ``all_but_slow`` of ``query_filters``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from iterprof.operators import overlaps
from iterprof.operators import runs as R
from iterprof.operators.catalog import group_sizes
from iterprof.plans import common
from iterprof.sources.report_writer import scratch_dir

log = logging.getLogger(__name__)

DEFAULT_PATTERN = "2026_6_6"
DEFAULT_INCLUDE = "nightly"
DEFAULT_EXCLUDE = "all_but_slow"


def select_runs(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Catalogued runs whose directory name matches ``pattern``."""
    return R.select_runs(common.runs(spark, root), pattern).select(
        "run_id", "run_name", "campaign", "host", "threads", "collected_at", "result_dir"
    )


def parse_run_names(spark: SparkSession, root: str) -> DataFrame:
    """Query, iteration count and test id of every run name."""
    return R.parse_run_names(common.runs(spark, root))


def frame_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Measured frames with the frames of other runs that ran on the same host
    at the same time, and for how long; their durations are not to be trusted."""
    return overlaps.frame_overlaps(common.runs(spark, root), common.frames(spark, root))


def filter_queries(
    spark: SparkSession,
    root: str,
    include: str | None = DEFAULT_INCLUDE,
    exclude: str | None = DEFAULT_EXCLUDE,
) -> DataFrame:
    """Report groups of the samples restricted to named query lists."""
    return R.filter_queries(
        common.samples(spark, root), common.query_filters(spark, root), include, exclude
    ).select("campaign", "query", "test_id")


def expand_iterations(spark: SparkSession, root: str) -> DataFrame:
    """One export target per parsed run and frame."""
    return R.expand_iterations(common.runs(spark, root))


def export_plan(
    spark: SparkSession,
    root: str,
    pattern: str = DEFAULT_PATTERN,
    include: str | None = DEFAULT_INCLUDE,
    exclude: str | None = DEFAULT_EXCLUDE,
    out: str | None = None,
) -> DataFrame:
    """Export targets of the runs chosen by pattern and query lists.

    Runs skipped for an unparsable name and target paths planned by two runs
    are written as the tables ``out/skipped_runs`` and
    ``out/shared_targets`` (``out`` defaults to a fresh folder under the
    checkpoint directory) and their counts logged.
    """
    plan = R.export_plan(
        common.runs(spark, root), common.query_filters(spark, root), pattern, include, exclude
    )
    out = out or scratch_dir(spark, "export_plan")
    for name, df in (("skipped_runs", plan.skipped), ("shared_targets", plan.shared_targets)):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        count = spark.read.parquet(f"{out}/{name}").count()
        if count:
            log.warning("export plan: %d %s, listed in %s/%s", count, name, out, name)
    return plan.targets


def export_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Folders two or more runs would export to."""
    return R.export_collisions(common.runs(spark, root))


def run_export_status(spark: SparkSession, root: str) -> DataFrame:
    """Expected and found iteration reports of every parsed run."""
    return R.run_export_status(common.runs(spark, root), common.files(spark, root))


def frame_time_summary(spark: SparkSession, root: str) -> DataFrame:
    """Frames and duration statistics per run."""
    return R.frame_time_summary(common.frames(spark, root))


def frame_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Planned against recorded frames per parsed run."""
    return R.frame_coverage(common.runs(spark, root), common.frames(spark, root))


def wall_time_vs_frames(spark: SparkSession, root: str) -> DataFrame:
    """Estimated against measured time per run and frame."""
    return R.wall_time_vs_frames(
        common.runs(spark, root), common.frames(spark, root), common.samples(spark, root)
    )


def fit_wall_weights(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares tier weights per thread count."""
    return R.fit_wall_weights(
        common.runs(spark, root), common.frames(spark, root), common.samples(spark, root)
    )


def thread_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Functions' CPU time per iteration at every thread count, to find code
    that costs more when run in parallel."""
    sizes = group_sizes(common.files(spark, root))
    return R.thread_scaling(common.runs(spark, root), sizes, common.samples(spark, root))


# Run-name fields as SQL: first marker followed by digits and a non-digit.
_PARSED_SQL = """
parsed AS (
  SELECT DISTINCT r.*,
    CASE WHEN regexp_extract(run_name, '_Q([0-9]+)[^0-9]', 1) <> ''
         THEN 'q' || regexp_extract(run_name, '_Q([0-9]+)[^0-9]', 1) END AS q,
    TRY_CAST(NULLIF(regexp_extract(run_name, '_IT([0-9]+)[^0-9]', 1), '') AS INT) AS it,
    TRY_CAST(NULLIF(regexp_extract(run_name, '_TEST([0-9]+)[^0-9]', 1), '') AS INT) AS t
  FROM profile_runs r
)"""

SELECT_RUNS_SQL = f"""
SELECT DISTINCT run_id, run_name, campaign, host, threads, collected_at, result_dir
FROM profile_runs WHERE regexp_matches(run_name, '{DEFAULT_PATTERN}')
"""

PARSE_RUN_NAMES_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT run_id, run_name, q AS query, it AS iterations, t AS test_id,
  (q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL) AS valid
FROM parsed
"""
)

EXPAND_ITERATIONS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT run_id, q AS query, t AS test_id, frame,
  '/exports/' || campaign || '/' || q || '/test' || CAST(t AS VARCHAR) || '/it' || CAST(frame AS VARCHAR) || '.csv' AS target_path
FROM (SELECT *, unnest(generate_series(1, it)) AS frame FROM parsed
      WHERE q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL AND it >= 1)
"""
)

FILTER_QUERIES_SQL = f"""
WITH inc AS (SELECT DISTINCT query FROM query_filters WHERE list_name = '{DEFAULT_INCLUDE}' AND mode = 'include'),
exc AS (SELECT DISTINCT query FROM query_filters WHERE list_name = '{DEFAULT_EXCLUDE}' AND mode = 'exclude')
SELECT DISTINCT campaign, query, test_id FROM hotspot_samples
WHERE ((SELECT count(*) FROM inc) = 0 OR query IN (SELECT query FROM inc))
  AND query NOT IN (SELECT query FROM exc)
"""

EXPORT_PLAN_SQL = (
    "WITH"
    + _PARSED_SQL
    + f""",
inc AS (SELECT DISTINCT query FROM query_filters WHERE list_name = '{DEFAULT_INCLUDE}' AND mode = 'include'),
exc AS (SELECT DISTINCT query FROM query_filters WHERE list_name = '{DEFAULT_EXCLUDE}' AND mode = 'exclude'),
kept AS (
  SELECT * FROM parsed
  WHERE regexp_matches(run_name, '{DEFAULT_PATTERN}')
    AND q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL AND it >= 1
    AND ((SELECT count(*) FROM inc) = 0 OR q IN (SELECT query FROM inc))
    AND q NOT IN (SELECT query FROM exc)
)
SELECT run_id, q AS query, t AS test_id, frame,
  '/exports/' || campaign || '/' || q || '/test' || CAST(t AS VARCHAR) || '/it' || CAST(frame AS VARCHAR) || '.csv' AS target_path
FROM (SELECT *, unnest(generate_series(1, it)) AS frame FROM kept)
"""
)

EXPORT_COLLISIONS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """
SELECT campaign, q AS query, t AS test_id, count(*) AS runs,
  list(run_id ORDER BY run_id) AS run_ids,
  arg_max(run_id, (collected_at, run_id)) AS latest_run_id
FROM parsed WHERE q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL
GROUP BY campaign, q, t HAVING count(*) >= 2
"""
)

FRAME_TIME_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM frame_times)
SELECT run_id, CAST(count(DISTINCT frame) AS INT) AS frames, sum(duration_s) AS total_s,
  avg(duration_s) AS mean_s,
  CASE WHEN count(duration_s) >= 3
        AND max(duration_s) - min(duration_s) > 1e-12 * max(abs(duration_s))
       THEN skewness(duration_s) ELSE CAST('NaN' AS DOUBLE) END AS skew_s
FROM f GROUP BY run_id
"""

FRAME_COVERAGE_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
f AS (SELECT DISTINCT run_id, frame FROM frame_times),
v AS (SELECT run_id, it AS expected FROM parsed WHERE q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL)
SELECT v.run_id, v.expected,
  CAST((SELECT count(*) FROM f WHERE f.run_id = v.run_id) AS INT) AS recorded,
  coalesce((SELECT list(k ORDER BY k) FROM (SELECT unnest(generate_series(1, v.expected)) AS k) g
            WHERE v.expected >= 1 AND k NOT IN (SELECT frame FROM f WHERE f.run_id = v.run_id)), []) AS missing,
  CAST((SELECT count(*) FROM f WHERE f.run_id = v.run_id AND (f.frame < 1 OR f.frame > v.expected)) AS INT) AS extra
FROM v
"""
)

RUN_EXPORT_STATUS_SQL = (
    "WITH"
    + _PARSED_SQL
    + """,
v AS (SELECT run_id, campaign, q, t, it FROM parsed WHERE q IS NOT NULL AND it IS NOT NULL AND t IS NOT NULL),
vf AS (
  SELECT run_id, it,
    CASE WHEN EXISTS (SELECT 1 FROM report_files f
                      WHERE starts_with(f.path, '/exports/' || v.campaign || '/' || v.q || '/test' || CAST(v.t AS VARCHAR) || '/'))
         THEN '/exports/' || v.campaign || '/' || v.q || '/test' || CAST(v.t AS VARCHAR) || '/'
         ELSE '/exports/' || v.campaign || '/' || v.q || '/' END AS folder
  FROM v
),
rf AS (
  SELECT regexp_extract(path, '^(.*/)[^/]*$', 1) AS folder,
    CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^it([1-9][0-9]*)[.]csv$', 1) AS INT) AS i, length
  FROM report_files WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^it([1-9][0-9]*)[.]csv$')
),
c AS (
  SELECT vf.run_id, vf.it AS expected,
    CAST(count(rf.i) AS INT) AS found, CAST(count(CASE WHEN rf.length = 0 THEN 1 END) AS INT) AS empty
  FROM vf LEFT JOIN rf ON rf.folder = vf.folder AND rf.i BETWEEN 1 AND vf.it
  GROUP BY vf.run_id, vf.it
)
SELECT run_id, expected, found, empty,
  CASE WHEN found = expected THEN 'complete' WHEN found = 0 THEN 'none' ELSE 'partial' END AS status
FROM c
"""
)

WALL_TIME_VS_FRAMES_SQL = (
    "WITH"
    + common.CURRENT_SQL
    + ","
    + _PARSED_SQL
    + """,
fn AS (
  SELECT campaign, query, test_id, iteration, function_full,
    sum(t_poor) / 2 + sum(t_ok) / 6 + sum(t_ideal) / 10 + sum(t_over) / 20 AS w
  FROM cur GROUP BY campaign, query, test_id, iteration, function_full
),
per_it AS (
  SELECT campaign, query, test_id, iteration, sum(coalesce(w, 0)) AS wall_time
  FROM fn GROUP BY campaign, query, test_id, iteration
),
grp AS (SELECT DISTINCT campaign, query, test_id FROM per_it),
m AS (
  SELECT p.run_id, p.campaign, p.q AS query,
    CASE WHEN EXISTS (SELECT 1 FROM grp g WHERE g.campaign = p.campaign AND g.query = p.q AND g.test_id = p.t) THEN p.t
         WHEN EXISTS (SELECT 1 FROM grp g WHERE g.campaign = p.campaign AND g.query = p.q AND g.test_id = 0) THEN 0
    END AS test_id
  FROM parsed p WHERE p.q IS NOT NULL AND p.it IS NOT NULL AND p.t IS NOT NULL
),
m1 AS (SELECT * FROM m WHERE test_id IS NOT NULL),
m2 AS (
  SELECT * FROM m1 WHERE (SELECT count(*) FROM m1 x
    WHERE x.campaign = m1.campaign AND x.query = m1.query AND x.test_id = m1.test_id) = 1
),
f AS (SELECT DISTINCT run_id, frame, duration_s FROM frame_times)
SELECT f.run_id, f.frame, w.wall_time, f.duration_s,
  CASE WHEN f.duration_s IS NOT NULL AND f.duration_s <> 0 THEN w.wall_time / f.duration_s END AS ratio
FROM f JOIN m2 USING (run_id)
JOIN per_it w ON w.campaign = m2.campaign AND w.query = m2.query AND w.test_id = m2.test_id AND w.iteration = f.frame
"""
)

THREAD_SCALING_SQL = (
    "WITH"
    + common.CURRENT_SQL
    + ","
    + common.SIZES_SQL
    + ","
    + _PARSED_SQL
    + """,
m AS (
  SELECT p.threads, p.campaign, p.q AS query,
    CASE WHEN EXISTS (SELECT 1 FROM sizes g WHERE g.campaign = p.campaign AND g.query = p.q AND g.test_id = p.t) THEN p.t
         WHEN EXISTS (SELECT 1 FROM sizes g WHERE g.campaign = p.campaign AND g.query = p.q AND g.test_id = 0) THEN 0
    END AS test_id
  FROM parsed p WHERE p.q IS NOT NULL AND p.it IS NOT NULL AND p.t IS NOT NULL
),
g AS (
  SELECT campaign, query, test_id, max(threads) AS threads FROM m WHERE test_id IS NOT NULL
  GROUP BY campaign, query, test_id HAVING count(*) = 1 AND max(threads) IS NOT NULL
),
gs AS (SELECT g.*, s.n FROM g JOIN sizes s USING (campaign, query, test_id)),
its AS (SELECT query, threads, sum(n) AS iterations FROM gs GROUP BY query, threads),
f AS (
  SELECT c.query, gs.threads, c.function_full, sum(c.cpu_time) AS cpu
  FROM cur c JOIN gs ON gs.campaign = c.campaign AND gs.query = c.query AND gs.test_id = c.test_id
  WHERE c.function_full IS NOT NULL AND c.iteration BETWEEN 1 AND gs.n
  GROUP BY c.query, gs.threads, c.function_full
),
a AS (
  SELECT k.query, i.threads, k.function_full, i.iterations, coalesce(f.cpu, 0) / i.iterations AS avg_cpu_time
  FROM (SELECT DISTINCT query, function_full FROM f) k JOIN its i ON i.query = k.query
  LEFT JOIN f ON f.query = k.query AND f.threads = i.threads AND f.function_full = k.function_full
)
SELECT query, threads, function_full, iterations, avg_cpu_time,
  avg_cpu_time / NULLIF(first_value(avg_cpu_time) OVER (PARTITION BY query, function_full ORDER BY threads), 0) AS ratio
FROM a
"""
)
