"""Helpers shared by the table jobs: loading inputs and SQL building blocks.

Every table job takes ``(spark, root)`` where ``root`` is a folder of
Parquet tables, plus keyword parameters with the defaults documented on the
job.  Jobs return lazy DataFrames; nothing is collected to the driver except
where a job says so (the widest iteration count, a failed validation).

The SQL constants here are DuckDB/Spark-compatible text for independent
checks of the jobs: each job module keeps, beside the job, the SQL that
states the same result over the same tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.sources.tables import read_table, table_path

SAMPLE_COLUMNS = (
    "path",
    "batch_id",
    "ingested_at",
    "campaign",
    "query",
    "test_id",
    "iteration",
    "function",
    "function_full",
    "module",
    "cpu_time",
    "t_idle",
    "t_poor",
    "t_ok",
    "t_ideal",
    "t_over",
)


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotspot_samples")


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Columns the table's files really have.  :func:`read_table` declares
    its schema, so a column missing there reads as NULL."""
    return spark.read.parquet(table_path(root, name)).columns


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")


def nightly_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "nightly_samples")


def nightly_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the nightly export tree, its paths below ``/exports`` like
    those of any other tree."""
    files = read_table(spark, root, "nightly_files")
    return files.withColumn("path", F.regexp_replace("path", "^/nightly/", "/exports/"))


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_runs")


def frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_times")


def query_filters(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_filters")


# Pattern of a file directly in a query or test folder (see
# iterprof.functions.paths); groups: campaign, query, test digits, file name.
PATH_RE = r"^/exports/([^/]+)/(q[0-9]+)/(?:test([0-9]+)/)?([^/]+)$"

# Current records: each path's rows of its highest batch_id.
CURRENT_SQL = """
cur AS (
  SELECT s.* FROM hotspot_samples s
  JOIN (SELECT path, max(batch_id) AS b FROM hotspot_samples GROUP BY path) l
    ON s.path = l.path AND s.batch_id = l.b
)"""

# Canonical iteration files of group folders.
GROUP_FILES_SQL = f"""
gfiles AS (
  SELECT path, length, modified_at,
    regexp_extract(path, '{PATH_RE}', 1) AS campaign,
    regexp_extract(path, '{PATH_RE}', 2) AS query,
    CASE WHEN regexp_extract(path, '{PATH_RE}', 3) = '' THEN 0
         ELSE CAST(regexp_extract(path, '{PATH_RE}', 3) AS INT) END AS test_id,
    CAST(regexp_extract(regexp_extract(path, '{PATH_RE}', 4), '^it([1-9][0-9]*)[.]csv$', 1) AS INT) AS it
  FROM report_files
  WHERE regexp_matches(path, '{PATH_RE}')
    AND regexp_matches(regexp_extract(path, '{PATH_RE}', 4), '^it([1-9][0-9]*)[.]csv$')
)"""

# Gap-free groups and their iteration count n.
SIZES_SQL = (
    GROUP_FILES_SQL
    + """,
sizes AS (
  SELECT campaign, query, test_id, max(it) AS n FROM gfiles
  GROUP BY campaign, query, test_id HAVING max(it) = count(DISTINCT it)
)"""
)

# Per-function, per-iteration sums of the current records.
TOTALS_SQL = """
totals AS (
  SELECT campaign, query, test_id, iteration, function_full,
    sum(cpu_time) AS c, sum(t_idle) AS ti, sum(t_poor) AS tp, sum(t_ok) AS tk,
    sum(t_ideal) AS td, sum(t_over) AS tv
  FROM cur GROUP BY campaign, query, test_id, iteration, function_full
)"""

# Every function key of a reported group crossed with iterations 1..n, its
# sums attached (NULL where absent): the aligned table before filling.
DENSE_SQL = """
fkeys AS (
  SELECT DISTINCT t.campaign, t.query, t.test_id, t.function_full,
    CASE WHEN t.function_full IS NULL THEN t.iteration END AS ni, s.n
  FROM totals t JOIN sizes s USING (campaign, query, test_id)
  WHERE t.iteration BETWEEN 1 AND s.n
),
grid AS (
  SELECT campaign, query, test_id, function_full, ni, n, unnest(generate_series(1, n)) AS iteration
  FROM fkeys
),
aligned AS (
  SELECT g.campaign, g.query, g.test_id, g.function_full, g.ni, g.n, g.iteration,
    t.c, t.ti, t.tp, t.tk, t.td, t.tv,
    t.tp / 2 + t.tk / 6 + t.td / 10 + t.tv / 20 AS w
  FROM grid g LEFT JOIN totals t
    ON t.campaign = g.campaign AND t.query = g.query AND t.test_id = g.test_id
   AND t.iteration = g.iteration
   AND t.function_full IS NOT DISTINCT FROM g.function_full
   AND (g.ni IS NULL OR g.ni = t.iteration)
),
dense AS (
  SELECT campaign, query, test_id, function_full, ni, n, iteration,
    coalesce(c, 0) AS c, coalesce(ti, 0) AS ti, coalesce(tp, 0) AS tp, coalesce(tk, 0) AS tk,
    coalesce(td, 0) AS td, coalesce(tv, 0) AS tv, coalesce(w, 0) AS w
  FROM aligned
)"""

PREAMBLE_SQL = "WITH" + CURRENT_SQL + "," + SIZES_SQL + "," + TOTALS_SQL + "," + DENSE_SQL


def skew_sql(x: str) -> str:
    """Sample skewness of a grouped column with the constant-series guard."""
    return (
        f"CASE WHEN count(*) >= 3 AND max({x}) - min({x}) > 1e-12 * max(abs({x})) "
        f"THEN skewness({x}) ELSE CAST('NaN' AS DOUBLE) END"
    )
