"""The job after each night's campaign: check its files, report every test,
compare each query with its previous campaign and name the function that grew
most.

Results lie below one folder, and a repeated run of a campaign replaces them::

    _problems/                  gaps, repeated iterations, badly named files
    reports/campaign=<c>/...    one headed, |||-delimited file per analysed test
    functions/campaign=<c>/     every function next to the previous campaign
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iterprof.operators.catalog import canonical_group_files, record_catalog_problems
from iterprof.operators.joins import join_small
from iterprof.operators.samples import current_totals
from iterprof.plans import common
from iterprof.plans.comparison_jobs import campaign_date
from iterprof.plans.report import profile_report
from iterprof.plans.report_files import write_all_groups
from iterprof.sources.report_writer import materialize, scratch_dir

log = logging.getLogger(__name__)

G = ["campaign", "query", "test_id"]
NIGHT = ["campaign", "query"]

# CPU seconds are added up as decimals, so that a function that stayed the
# same never seems to grow by a rounding error.
SECONDS = "decimal(27,9)"


def _test_folders(files: DataFrame) -> DataFrame:
    """Every test folder with its highest iteration ``n`` and whether all lower
    ones have a file."""
    tests = canonical_group_files(files.where(F.col("path").rlike(r"/test[0-9]+/[^/]+$")))
    n = F.max("iteration")
    return tests.groupBy(*G).agg(n.alias("n"), (n == F.count_distinct("iteration")).alias("complete"))


def _nights(folders: DataFrame) -> DataFrame:
    """Per campaign and query: complete and incomplete tests, iterations of the
    complete ones, and the last earlier campaign that has any."""
    nights = folders.groupBy(*NIGHT).agg(
        F.count_if("complete").alias("tests"),
        F.count_if(~F.col("complete")).alias("incomplete"),
        F.sum(F.when(F.col("complete"), F.col("n"))).cast("int").alias("iterations"),
    )
    earlier = Window.partitionBy("query").orderBy(*campaign_date(), "campaign").rowsBetween(Window.unboundedPreceding, -1)
    analysed = F.when(F.col("tests") > 0, F.struct("campaign", "iterations"))
    return nights.withColumn("p", F.last(analysed, ignorenulls=True).over(earlier)).select(
        *NIGHT, "tests", "incomplete", "iterations", F.col("p.campaign").alias("previous_campaign"), F.col("p.iterations").alias("previous_iterations")
    )


def _compared(costs: DataFrame, nights: DataFrame) -> DataFrame:
    """Each function's CPU seconds in a night and in the previous one, 0 where
    absent.  ``growth`` orders a night's functions by the change per iteration
    without dividing: it is that change times both numbers of iterations."""
    none = F.lit(0).cast(SECONDS)
    keys = [*NIGHT, "previous_campaign", "iterations", "previous_iterations"]
    here = join_small(costs, nights.select(*keys), NIGHT).select(*keys, "function_full", F.col("seconds").alias("now"), none.alias("before"))
    past = join_small(costs.withColumnRenamed("campaign", "previous_campaign"), nights.select(*keys), ["previous_campaign", "query"])
    past = past.select(*keys, "function_full", none.alias("now"), F.col("seconds").alias("before"))
    both = here.unionByName(past).groupBy(*keys, "function_full").agg(
        F.sum("now").cast(SECONDS).alias("now"), F.sum("before").cast(SECONDS).alias("before")
    )
    growth = F.col("now") * F.col("previous_iterations") - F.col("before") * F.col("iterations")
    return both.withColumn("growth", growth)


def review_nights(samples: DataFrame, files: DataFrame, out: str, campaign: str | None = None) -> DataFrame:
    """Review ``campaign``, or every campaign, and write the results to ``out``.

    Returns one row per campaign and query with a test folder.  Incomplete
    tests are counted but not analysed.  A query without an analysed test has
    no average, and one without an earlier campaign nothing to compare with.
    """
    problems = record_catalog_problems(files, f"{out}/_problems")
    if problems:
        log.warning("the export tree has %d problems, listed in %s/_problems", problems, out)
    folders = materialize(_test_folders(files), "test_folders")
    nights, reviewed = _nights(folders), None
    if campaign is not None:
        nights, reviewed = nights.where(F.col("campaign") == campaign), F.col("campaign") == campaign
    nights = materialize(nights, "nights")
    needed = None
    if campaign is not None:
        # At most one earlier campaign for each query of the night.
        earlier = [r[0] for r in nights.select("previous_campaign").distinct().collect() if r[0]]
        needed = F.col("campaign").isin([campaign, *earlier])

    complete = folders.where("complete").select(*G, "n")
    reported = complete if reviewed is None else complete.where(reviewed)
    report = profile_report(samples, files, ["cpu_time"], sizes=reported, group_filter=reviewed)
    write_all_groups(materialize(report, "night_reports"), reported, ["cpu_time"], f"{out}/reports")

    exact = samples.withColumn("cpu_time", F.col("cpu_time").try_cast(SECONDS))
    totals = current_totals(exact, ["cpu_time"], keys=[*G, "function_full"], path_filter=needed)
    costs = join_small(totals, complete.select(*G), G, "left_semi").groupBy(*NIGHT, "function_full")
    costs = materialize(costs.agg(F.coalesce(F.sum("cpu_time"), F.lit(0)).cast(SECONDS).alias("seconds")), "night_costs")
    compared = materialize(_compared(costs, nights), "compared_functions")

    average = lambda seconds, iterations: F.col(seconds).cast("double") / F.col(iterations)
    stored = compared.select(
        *NIGHT, "function_full", average("now", "iterations").alias("avg_cpu_time"), "previous_campaign",
        average("before", "previous_iterations").alias("previous_avg_cpu_time"),
    )
    by_campaign = stored.repartition(*NIGHT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_campaign.partitionBy("campaign").parquet(f"{out}/functions")

    grew = F.when((F.col("growth") > 0) & F.col("function_full").isNotNull(), F.struct(-F.col("growth"), "function_full"))
    sums = compared.groupBy(*NIGHT).agg(F.sum("now").alias("now"), F.sum("before").alias("before"), F.min(grew)["function_full"].alias("top_function"))
    total = lambda seconds, iterations: F.coalesce(F.col(seconds).cast("double"), F.lit(0.0)) / F.col(iterations)
    return join_small(nights, sums, NIGHT, "left").select(
        *NIGHT, "tests", "incomplete", total("now", "iterations").alias("avg_cpu_time"), "previous_campaign",
        total("before", "previous_iterations").alias("previous_avg_cpu_time"), "top_function",
    )


def nightly_review(spark: SparkSession, root: str, campaign: str | None = None, out: str | None = None) -> DataFrame:
    """:func:`review_nights` on the nightly tables, by default all campaigns."""
    samples, files = common.nightly_samples(spark, root), common.nightly_files(spark, root)
    return review_nights(samples, files, out or scratch_dir(spark, "nightly_review"), campaign)


NIGHTLY_REVIEW_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '^/nightly/([^/]+)/(q[0-9]+)/test([0-9]+)/it([1-9][0-9]*)[.]csv$', ['campaign', 'query', 't', 'i']) AS p
  FROM nightly_files
),
folders AS (
  SELECT p.campaign AS campaign, p.query AS query, CAST(p.t AS INT) AS test_id, max(CAST(p.i AS INT)) AS n,
    max(CAST(p.i AS INT)) = count(DISTINCT p.i) AS complete
  FROM f WHERE p.i <> '' GROUP BY ALL
),
nights AS (
  SELECT campaign, query, count(*) FILTER (complete) AS tests, count(*) FILTER (NOT complete) AS incomplete,
    sum(n) FILTER (complete) AS iterations,
    make_date(CAST(split_part(campaign, '_', 1) AS INT), CAST(split_part(campaign, '_', 2) AS INT), CAST(split_part(campaign, '_', 3) AS INT)) AS d
  FROM folders GROUP BY campaign, query
),
pairs AS (
  SELECT a.*, (SELECT max_by(b.campaign, (b.d, b.campaign)) FROM nights b
    WHERE b.query = a.query AND b.tests > 0 AND (b.d, b.campaign) < (a.d, a.campaign)) AS prev
  FROM nights a
),
costs AS (
  SELECT s.campaign, s.query, s.function_full, sum(CAST(s.cpu_time AS DECIMAL(27, 9))) AS c
  FROM nightly_samples s
  JOIN (SELECT path, max(batch_id) AS b FROM nightly_samples GROUP BY path) l ON s.path = l.path AND s.batch_id = l.b
  JOIN folders g ON g.campaign = s.campaign AND g.query = s.query AND g.test_id = s.test_id AND g.complete
  GROUP BY ALL
),
totals AS (
  SELECT n.campaign, n.query, coalesce(sum(c), 0) / any_value(n.iterations) AS a
  FROM nights n LEFT JOIN costs USING (campaign, query) WHERE n.tests > 0 GROUP BY ALL
),
growth AS (
  SELECT p.campaign, p.query, here.function_full,
    coalesce(here.c, 0) * q.iterations - coalesce(past.c, 0) * p.iterations AS g
  FROM pairs p JOIN nights q ON q.query = p.query AND q.campaign = p.prev
  JOIN costs here ON here.campaign = p.campaign AND here.query = p.query
  LEFT JOIN costs past ON past.campaign = p.prev AND past.query = p.query AND past.function_full = here.function_full
  WHERE here.function_full IS NOT NULL
),
top AS (SELECT campaign, query, arg_min(function_full, (-g, function_full)) AS top_function FROM growth WHERE g > 0 GROUP BY ALL)
SELECT p.campaign, p.query, p.tests, p.incomplete, now.a AS avg_cpu_time, p.prev AS previous_campaign,
  past.a AS previous_avg_cpu_time, top.top_function
FROM pairs p LEFT JOIN totals now ON now.campaign = p.campaign AND now.query = p.query
LEFT JOIN totals past ON past.campaign = p.prev AND past.query = p.query
LEFT JOIN top ON top.campaign = p.campaign AND top.query = p.query
"""
