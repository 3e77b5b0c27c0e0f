"""Table jobs over the sample records: current content, filters, sums and
cheap approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterprof.names import METRIC_COLUMNS
from iterprof.operators import samples as S
from iterprof.operators.joins import join_small
from iterprof.plans import common
from iterprof.plans.common import CURRENT_SQL
from iterprof.sources.report_writer import materialize

G = ["campaign", "query", "test_id"]

# Defaults of the frame filter: one query label and one iteration.
DEFAULT_FRAME_QUERY = "q1"
DEFAULT_FRAME_ITERATION = 1


def upsert_samples_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The samples table after every reload: each path's newest batch
    replaces all of its earlier rows."""
    return S.current_records(common.samples(spark, root)).select(*common.SAMPLE_COLUMNS)


def filter_min_cpu(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Current records above a CPU-time threshold, each judged alone."""
    cur = S.current_records(common.samples(spark, root))
    return S.filter_min_cpu(cur, threshold).select(
        "path", *G, "iteration", "function_full", "cpu_time"
    )


def filter_frames(
    spark: SparkSession,
    root: str,
    query: str = DEFAULT_FRAME_QUERY,
    iteration: int = DEFAULT_FRAME_ITERATION,
) -> DataFrame:
    """Current records of one query and iteration from JIT-compiled and
    generated code."""
    samples = common.samples(spark, root).where(
        (F.col("query") == query) & (F.col("iteration") == iteration)
    )
    return S.filter_frames(S.current_records(samples), query, iteration).select(
        "path", "campaign", "test_id", "function", "function_full", "module", "cpu_time"
    )


def sum_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Each metric summed per function within one iteration of a group."""
    return S.current_totals(common.samples(spark, root), METRIC_COLUMNS).select(
        *G, "iteration", "function_full", *METRIC_COLUMNS
    )


def approx_wall_time(spark: SparkSession, root: str) -> DataFrame:
    """Tier-weighted wall-time estimate per function and iteration.  Fails
    before any job if the table lacks a tier column."""
    S.check_wall_inputs(common.stored_columns(spark, root, "hotspot_samples"), S.DEFAULT_WALL_DIVISORS)
    totals = S.current_totals(common.samples(spark, root), ["t_poor", "t_ok", "t_ideal", "t_over"])
    return S.approx_wall_time(totals).select(*G, "iteration", "function_full", "wall_time")


def module_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """CPU time and record count per module of every iteration."""
    return S.current_totals(
        common.samples(spark, root),
        ["cpu_time"],
        keys=[*G, "iteration", "module"],
        count_records=True,
    ).select(*G, "iteration", "module", "cpu_time", "records")


def late_loads(spark: SparkSession, root: str, days: float = 7) -> DataFrame:
    """Report files whose current content was loaded more than ``days``
    after the file was written, with the delay in hours."""
    newest = S.newest_loads(common.samples(spark, root))
    j = join_small(newest, common.files(spark, root).select("path", "modified_at"), "path")
    delay = F.expr("timestampdiff(MICROSECOND, modified_at, ingested_at)") / F.lit(3_600_000_000.0)
    return j.select(
        "path", "campaign", "query", "modified_at", "ingested_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > F.lit(24.0 * days))


# Sketch size of the distinct-function estimate: 2^14 registers, a relative
# standard error near 0.8%, exact in its list mode for small counts.
HLL_LG_K = 14


def approx_distinct_functions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct functions per campaign and query from mergeable
    HyperLogLog sketches, built partially on every map task.  They take in each
    name once per file, not once per record."""
    samples = common.samples(spark, root)
    names = samples.select("path", "batch_id", "campaign", "query", "function_full").distinct()
    current = names.join(S.latest_batches(samples), ["path", "batch_id"], "left_semi")
    return current.groupBy("campaign", "query").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("function_full", HLL_LG_K)).alias("functions")
    )


# Rank accuracy of the quantile sketch: error at most n / 1000 ranks.
QUANTILE_ACCURACY = 1000


def approx_cpu_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of per-iteration function CPU
    totals per query, with the exact number of totals."""
    totals = S.current_totals(common.samples(spark, root), ["cpu_time"]).where(
        F.col("cpu_time").isNotNull()
    )
    q = F.percentile_approx("cpu_time", [0.5, 0.99], QUANTILE_ACCURACY)
    return totals.groupBy("query").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "query", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def approx_heavy_functions(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Functions taking at least ``min_share`` of a query's CPU time.

    Sums per (query, function) are partial aggregates, so this stays one
    cheap shuffle; the shares it reports are exact, well inside the allowed
    error.
    """
    per_fn = S.current_totals(
        common.samples(spark, root), ["cpu_time"], keys=["query", "function_full"]
    )
    per_fn = materialize(per_fn, "function_sums")
    per_query = per_fn.groupBy("query").agg(F.sum("cpu_time").alias("total"))
    j = join_small(per_fn.where(F.col("function_full").isNotNull()), per_query, "query")
    share = F.when(F.col("total") != 0, F.col("cpu_time") / F.col("total"))
    return j.select("query", "function_full", share.alias("share")).where(
        # A share of exactly the limit may fall just below it as a double.
        F.col("share") >= F.lit(min_share * (1 - 1e-12))
    )


UPSERT_SAMPLES_BY_FILE_SQL = "WITH" + CURRENT_SQL + "\nSELECT * FROM cur\n"

FILTER_MIN_CPU_SQL = (
    "WITH"
    + CURRENT_SQL
    + """
SELECT path, campaign, query, test_id, iteration, function_full, cpu_time FROM cur WHERE cpu_time > 0.05
"""
)

FILTER_FRAMES_SQL = (
    "WITH"
    + CURRENT_SQL
    + f"""
SELECT path, campaign, test_id, function, function_full, module, cpu_time FROM cur
WHERE query = '{DEFAULT_FRAME_QUERY}' AND iteration = {DEFAULT_FRAME_ITERATION}
  AND module IN ('[Compiled Java code]', '[Dynamic code]')
"""
)

SUM_BY_FUNCTION_SQL = (
    "WITH"
    + CURRENT_SQL
    + """
SELECT campaign, query, test_id, iteration, function_full, sum(cpu_time) AS cpu_time,
  sum(t_idle) AS t_idle, sum(t_poor) AS t_poor, sum(t_ok) AS t_ok, sum(t_ideal) AS t_ideal, sum(t_over) AS t_over
FROM cur GROUP BY campaign, query, test_id, iteration, function_full
"""
)

APPROX_WALL_TIME_SQL = (
    "WITH"
    + CURRENT_SQL
    + """
SELECT campaign, query, test_id, iteration, function_full,
  sum(t_poor) / 2 + sum(t_ok) / 6 + sum(t_ideal) / 10 + sum(t_over) / 20 AS wall_time
FROM cur GROUP BY campaign, query, test_id, iteration, function_full
"""
)

MODULE_BREAKDOWN_SQL = (
    "WITH"
    + CURRENT_SQL
    + """
SELECT campaign, query, test_id, iteration, module, sum(cpu_time) AS cpu_time, count(*) AS records
FROM cur GROUP BY campaign, query, test_id, iteration, module
"""
)

LATE_LOADS_SQL = (
    "WITH"
    + CURRENT_SQL
    + """,
newest AS (SELECT DISTINCT path, campaign, query, ingested_at FROM cur)
SELECT n.path, n.campaign, n.query, f.modified_at, n.ingested_at,
  (epoch_us(n.ingested_at) - epoch_us(f.modified_at)) / 3600000000.0 AS delay_hours
FROM newest n JOIN report_files f USING (path)
WHERE (epoch_us(n.ingested_at) - epoch_us(f.modified_at)) / 3600000000.0 > 24 * 7
"""
)

APPROX_HEAVY_FUNCTIONS_SQL = (
    "WITH"
    + CURRENT_SQL
    + """,
f AS (SELECT query, function_full, sum(cpu_time) AS s FROM cur GROUP BY query, function_full),
t AS (SELECT query, sum(s) AS total FROM f GROUP BY query)
SELECT f.query, f.function_full, CASE WHEN t.total <> 0 THEN f.s / t.total END AS share
FROM f JOIN t USING (query)
WHERE f.function_full IS NOT NULL AND t.total <> 0 AND f.s / t.total >= 0.01 * (1 - 1e-12)
"""
)
