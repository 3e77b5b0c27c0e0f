"""Analysis jobs on top of the per-function series: rankings, per-iteration
totals, presence, trends over campaigns, warm-up and test comparison.

Groups, ``n`` and current records follow the rules of
:mod:`iterprof.plans.report_jobs`.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from iterprof.functions.stats import series_mean, series_skewness
from iterprof.operators.catalog import group_sizes
from iterprof.operators.joins import join_small
from iterprof.operators.ranking import top_k
from iterprof.operators.samples import current_totals, wall_time_expr
from iterprof.operators.series import function_series, function_summary, sized_totals
from iterprof.plans import common
from iterprof.plans.common import PREAMBLE_SQL, skew_sql
from iterprof.sources.report_writer import materialize

G = ["campaign", "query", "test_id"]

# Rankings compare values rounded to this many decimals, so that results
# equal up to floating-point noise count as ties and fall back to the name.
RANK_DECIMALS = 9

# Relative error that summing may leave in an average.
NOISE = 1e-13


def _cpu_series(spark: SparkSession, root: str):
    samples, files = common.samples(spark, root), common.files(spark, root)
    totals = current_totals(samples, ["cpu_time"])
    sizes = group_sizes(files)
    return totals, sizes


def top_functions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` named functions with the highest mean CPU time per group,
    with their share of the group's CPU time."""
    totals, sizes = _cpu_series(spark, root)
    sums = sized_totals(totals, sizes).groupBy(*G, "function_full", "n").agg(F.sum("cpu_time").alias("_sum"))
    sums = materialize(sums, "function_sums")
    group_total = sums.groupBy(*G).agg(F.sum("_sum").alias("_total"))
    j = join_small(sums.where(F.col("function_full").isNotNull()), group_total, G).select(
        *G,
        "function_full",
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("n")).alias("avg_cpu_time"),
        F.when(F.col("_total") != 0, F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_total")).alias("share"),
    )
    ranked = top_k(
        j, G, [F.round("avg_cpu_time", RANK_DECIMALS).desc(), F.col("function_full").asc()], k
    )
    return ranked.select(*G, "rank", "function_full", "avg_cpu_time", "share")


def skewed_functions(
    spark: SparkSession, root: str, k: int = 10, min_avg_cpu: float = 0.05
) -> DataFrame:
    """Per group, the ``k`` named functions with the largest CPU-time
    skewness over the iterations, among those averaging more than
    ``min_avg_cpu`` seconds whose skewness is defined."""
    totals, sizes = _cpu_series(spark, root)
    s = function_summary(totals.where(F.col("function_full").isNotNull()), sizes, ["cpu_time"])
    cand = s.where(
        (F.col("avg_cpu_time") > F.lit(min_avg_cpu * (1 + NOISE))) & ~F.isnan("skew_cpu_time")
    )
    ranked = top_k(
        cand, G, [F.round("skew_cpu_time", RANK_DECIMALS).desc(), F.col("function_full").asc()], k
    )
    return ranked.select(*G, "rank", "function_full", "avg_cpu_time", "skew_cpu_time")


def _iteration_grid(sizes: DataFrame) -> DataFrame:
    return sizes.select(*G, "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("iteration"))


def iteration_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total CPU time, wall-time estimate and distinct named functions of
    every iteration ``1..n`` of every group, zero for iterations without
    records."""
    samples, files = common.samples(spark, root), common.files(spark, root)
    totals = current_totals(samples, ["cpu_time", "t_poor", "t_ok", "t_ideal", "t_over"])
    per_it = totals.groupBy(*G, "iteration").agg(
        F.sum("cpu_time").alias("cpu_time"),
        F.sum(F.coalesce(wall_time_expr(), F.lit(0.0))).alias("wall_time"),
        F.count("function_full").alias("functions"),
    )
    grid = _iteration_grid(group_sizes(files))
    j = join_small(grid, per_it, [*G, "iteration"], "left")
    return j.select(
        *G,
        "iteration",
        F.coalesce("cpu_time", F.lit(0.0)).alias("cpu_time"),
        F.coalesce("wall_time", F.lit(0.0)).alias("wall_time"),
        F.coalesce("functions", F.lit(0)).cast("bigint").alias("functions"),
    )


def function_presence(spark: SparkSession, root: str) -> DataFrame:
    """In how many iterations ``1..n`` of its group each named function has
    at least one record."""
    totals, sizes = _cpu_series(spark, root)
    sized = sized_totals(totals.where(F.col("function_full").isNotNull()), sizes)
    return (
        sized.groupBy(*G, "function_full", "n")
        .agg(F.count_distinct("iteration").cast("int").alias("present"))
        .select(
            *G,
            "function_full",
            "present",
            F.col("n").alias("n"),
            (F.col("present") / F.col("n")).alias("ratio"),
        )
    )


def _group_iteration_cpu(spark: SparkSession, root: str) -> DataFrame:
    """CPU total of every iteration ``1..n`` of every reported group."""
    samples, files = common.samples(spark, root), common.files(spark, root)
    per_it = current_totals(samples, ["cpu_time"], keys=[*G, "iteration"])
    grid = _iteration_grid(group_sizes(files))
    return join_small(grid, per_it, [*G, "iteration"], "left").select(
        *G, "n", "iteration", F.coalesce("cpu_time", F.lit(0.0)).alias("cpu")
    )


def campaign_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU time per iteration of every query in every campaign, with
    the campaign's date, to follow a query across the year."""
    it = _group_iteration_cpu(spark, root)
    date = F.regexp_extract("campaign", r"^([0-9]+)_([0-9]+)_([0-9]+)", 0)
    parts = F.split(date, "_")
    return it.groupBy("query", "campaign").agg(
        F.count("*").alias("iterations"), F.avg("cpu").alias("avg_iteration_cpu")
    ).select(
        "query",
        "campaign",
        F.try_make_timestamp_ntz(
            parts[0].try_cast("int"), parts[1].try_cast("int"), parts[2].try_cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date").alias("campaign_date"),
        "iterations",
        "avg_iteration_cpu",
    )


def warmup_ratio(spark: SparkSession, root: str) -> DataFrame:
    """CPU time of iteration 1 against the mean of iterations ``2..n`` per
    group with at least two iterations."""
    it = _group_iteration_cpu(spark, root).where(F.col("n") >= 2)
    agg = it.groupBy(*G, "n").agg(
        F.sum(F.when(F.col("iteration") == 1, F.col("cpu"))).alias("first_cpu"),
        F.avg(F.when(F.col("iteration") >= 2, F.col("cpu"))).alias("rest_avg_cpu"),
    )
    return agg.select(
        *G,
        F.col("n").cast("int").alias("n"),
        "first_cpu",
        "rest_avg_cpu",
        F.when(F.col("rest_avg_cpu") != 0, F.col("first_cpu") / F.col("rest_avg_cpu")).alias(
            "ratio"
        ),
    )


def compare_tests(spark: SparkSession, root: str) -> DataFrame:
    """Per-function profiles of the tests of one query in one campaign,
    each test set against the query's lowest-numbered test (the baseline).

    One row per (campaign, query, test, function) for queries with two or
    more reported tests: mean CPU time in this test and in the baseline (0
    where the function is absent from one of them), the difference, their
    ratio and the difference in sample skewness.  Each test meets only its
    baseline, so the output grows linearly with the tests.
    """
    totals, sizes = _cpu_series(spark, root)
    sizes = materialize(sizes, "report_groups")
    rep = function_summary(
        totals.where(F.col("function_full").isNotNull()), sizes, ["cpu_time"]
    ).select(*G, "function_full", "avg_cpu_time", "skew_cpu_time")
    rep = materialize(rep, "function_profiles")
    tests = sizes.groupBy("campaign", "query").agg(
        F.min("test_id").alias("base_test_id"), F.count("*").alias("tests")
    ).where(F.col("tests") >= 2)
    rep = join_small(rep, tests.drop("tests"), ["campaign", "query"])
    base = rep.where(F.col("test_id") == F.col("base_test_id")).select(
        "campaign",
        "query",
        "function_full",
        F.col("avg_cpu_time").alias("base_avg_cpu_time"),
        F.col("skew_cpu_time").alias("base_skew_cpu_time"),
    )
    others = rep.where(F.col("test_id") != F.col("base_test_id"))
    # Functions of the baseline missing from a test count as 0 there.
    test_ids = sizes.join(tests.select("campaign", "query", "base_test_id"), ["campaign", "query"]).where(
        F.col("test_id") != F.col("base_test_id")
    ).select("campaign", "query", "test_id", "base_test_id")
    keys = base.join(test_ids, ["campaign", "query"]).select(
        "campaign", "query", "test_id", "base_test_id", "function_full"
    ).unionByName(others.select("campaign", "query", "test_id", "base_test_id", "function_full")).distinct()
    j = keys.join(others.drop("base_test_id"), [*G, "function_full"], "left").join(
        base, ["campaign", "query", "function_full"], "left"
    )
    a = F.coalesce("avg_cpu_time", F.lit(0.0))
    b = F.coalesce("base_avg_cpu_time", F.lit(0.0))
    return j.select(
        *G,
        "base_test_id",
        "function_full",
        a.alias("avg_cpu_time"),
        b.alias("base_avg_cpu_time"),
        (a - b).alias("diff_cpu_time"),
        F.when(b != 0, a / b).alias("ratio"),
        (F.col("skew_cpu_time") - F.col("base_skew_cpu_time")).alias("diff_skew_cpu_time"),
    )


def series_shape_features(series: DataFrame) -> DataFrame:
    """Scale-free features of each CPU series: coefficient of variation,
    first iteration over the mean of the rest (NULL if that is zero), first
    iteration as a share of itself and that mean, sample skewness and the
    share of iterations where the function is present."""
    x = F.col("cpu_time")
    mean = series_mean(x)
    sd = F.sqrt(
        F.aggregate(x, F.lit(0.0), lambda z, v: z + (v - mean) * (v - mean))
        / F.greatest(F.size(x) - 1, F.lit(1))
    )
    rest = F.slice(x, 2, F.greatest(F.size(x) - 1, F.lit(1)))
    rest_mean = series_mean(rest)
    return series.select(
        *G,
        "function_full",
        "nameless_iteration",
        mean.alias("avg_cpu_time"),
        F.when(mean != 0, sd / mean).otherwise(0.0).alias("cv"),
        F.when(rest_mean != 0, F.element_at(x, 1) / rest_mean).alias("first_to_rest"),
        F.when(F.element_at(x, 1) + rest_mean != 0, F.element_at(x, 1) / (F.element_at(x, 1) + rest_mean))
        .otherwise(0.5)
        .alias("first_share"),
        F.nanvl(series_skewness(x), F.lit(0.0)).alias("skew"),
        (F.size(F.filter(x, lambda v: v != 0)) / F.size(x)).alias("presence"),
    )


def cluster_function_series(
    spark: SparkSession, root: str, k: int = 4, min_avg_cpu: float = 0.05, seed: int = 7
) -> DataFrame:
    """Group functions by the shape of their CPU series over iterations.

    Every function averaging more than ``min_avg_cpu`` seconds gets shape
    features (see :func:`series_shape_features`), a rule-based label --
    ``warmup`` when the first iteration costs more than 1.5 times the mean
    of the others, ``steady`` when the coefficient of variation is at most
    0.1, ``erratic`` above 0.5, else ``variable`` -- and a k-means cluster
    over the features, fitted with Spark ML on the executors.
    """
    totals, sizes = _cpu_series(spark, root)
    series = function_series(totals, sizes, ["cpu_time"]).where(F.col("n") >= 2)
    feats = series_shape_features(series).where(F.col("avg_cpu_time") > F.lit(min_avg_cpu))
    label = (
        F.when(F.col("first_share") > 0.6, "warmup")
        .when(F.col("cv") <= 0.1, "steady")
        .when(F.col("cv") > 0.5, "erratic")
        .otherwise("variable")
    )
    feats = feats.withColumn("shape", label)
    cols = ["cv", "first_share", "skew", "presence"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    vec = materialize(vec, "series_features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        *G,
        "function_full",
        "nameless_iteration",
        "avg_cpu_time",
        "cv",
        "first_to_rest",
        "skew",
        "presence",
        "shape",
        F.col("cluster").cast("int").alias("cluster"),
    )


TOP_FUNCTIONS_SQL = (
    PREAMBLE_SQL
    + """,
gt AS (
  SELECT t.campaign, t.query, t.test_id, sum(t.c) AS total FROM totals t JOIN sizes s USING (campaign, query, test_id)
  WHERE t.iteration BETWEEN 1 AND s.n GROUP BY ALL
),
f AS (
  SELECT campaign, query, test_id, function_full, avg(c) AS avg_cpu_time, sum(c) AS s
  FROM dense WHERE function_full IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT f.*, CASE WHEN gt.total <> 0 THEN f.s / gt.total END AS share,
    row_number() OVER (PARTITION BY f.campaign, f.query, f.test_id ORDER BY round(f.avg_cpu_time, 9) DESC, f.function_full) AS rank
  FROM f JOIN gt USING (campaign, query, test_id)
)
SELECT campaign, query, test_id, CAST(rank AS INT) AS rank, function_full, avg_cpu_time, share FROM r WHERE rank <= 20
"""
)

SKEWED_FUNCTIONS_SQL = (
    PREAMBLE_SQL
    + f""",
f AS (
  SELECT campaign, query, test_id, function_full, avg(c) AS avg_cpu_time, {skew_sql('c')} AS skew_cpu_time
  FROM dense WHERE function_full IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, query, test_id ORDER BY round(skew_cpu_time, 9) DESC, function_full) AS rank
  FROM f WHERE avg_cpu_time > 0.05 * (1 + 1e-13) AND NOT isnan(skew_cpu_time)
)
SELECT campaign, query, test_id, CAST(rank AS INT) AS rank, function_full, avg_cpu_time, skew_cpu_time FROM r WHERE rank <= 10
"""
)

ITERATION_TOTALS_SQL = (
    PREAMBLE_SQL
    + """,
g AS (SELECT campaign, query, test_id, unnest(generate_series(1, n)) AS iteration FROM sizes),
it AS (
  SELECT campaign, query, test_id, iteration, sum(c) AS c,
    sum(coalesce(tp / 2 + tk / 6 + td / 10 + tv / 20, 0)) AS w, count(function_full) AS fns
  FROM totals GROUP BY ALL
)
SELECT g.campaign, g.query, g.test_id, g.iteration, coalesce(it.c, 0) AS cpu_time,
  coalesce(it.w, 0) AS wall_time, coalesce(it.fns, 0) AS functions
FROM g LEFT JOIN it USING (campaign, query, test_id, iteration)
"""
)

FUNCTION_PRESENCE_SQL = (
    PREAMBLE_SQL
    + """
SELECT t.campaign, t.query, t.test_id, t.function_full, CAST(count(DISTINCT t.iteration) AS INT) AS present,
  s.n, count(DISTINCT t.iteration) / s.n AS ratio
FROM totals t JOIN sizes s USING (campaign, query, test_id)
WHERE t.function_full IS NOT NULL AND t.iteration BETWEEN 1 AND s.n
GROUP BY t.campaign, t.query, t.test_id, t.function_full, s.n
"""
)

_GROUP_ITERATIONS_SQL = (
    PREAMBLE_SQL
    + """,
g AS (SELECT campaign, query, test_id, n, unnest(generate_series(1, n)) AS iteration FROM sizes),
it AS (SELECT campaign, query, test_id, iteration, sum(cpu_time) AS c FROM cur GROUP BY ALL),
gi AS (
  SELECT g.campaign, g.query, g.test_id, g.n, g.iteration, coalesce(it.c, 0) AS cpu
  FROM g LEFT JOIN it USING (campaign, query, test_id, iteration)
)"""
)

CAMPAIGN_TREND_SQL = (
    _GROUP_ITERATIONS_SQL
    + """
SELECT query, campaign,
  make_date(CAST(split_part(campaign, '_', 1) AS INT), CAST(split_part(campaign, '_', 2) AS INT),
            CAST(split_part(campaign, '_', 3) AS INT)) AS campaign_date,
  count(*) AS iterations, avg(cpu) AS avg_iteration_cpu
FROM gi GROUP BY query, campaign
"""
)

WARMUP_RATIO_SQL = (
    _GROUP_ITERATIONS_SQL
    + """,
w AS (
  SELECT campaign, query, test_id, n, sum(CASE WHEN iteration = 1 THEN cpu END) AS first_cpu,
    avg(CASE WHEN iteration >= 2 THEN cpu END) AS rest_avg_cpu
  FROM gi WHERE n >= 2 GROUP BY ALL
)
SELECT campaign, query, test_id, CAST(n AS INT) AS n, first_cpu, rest_avg_cpu,
  CASE WHEN rest_avg_cpu <> 0 THEN first_cpu / rest_avg_cpu END AS ratio
FROM w
"""
)


def _campaign_date(col: str = "campaign"):
    parts = F.split(F.regexp_extract(col, r"^([0-9]+)_([0-9]+)_([0-9]+)", 0), "_")
    return F.try_make_timestamp_ntz(
        parts[0].try_cast("int"), parts[1].try_cast("int"), parts[2].try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def campaign_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Each named function's mean CPU time per iteration in a campaign next
    to the previous campaign that ran the same query.

    A campaign's value for a query is the function's CPU time over all
    iterations of its reported groups (tests) divided by their number of
    iterations.  Campaigns are ordered by the date in their name, then by
    name; the first campaign of a query has nothing to compare with.  A
    function present in only one of the two campaigns counts 0 in the
    other.  Each campaign meets only its predecessor, so the output grows
    linearly with campaigns and functions.
    """
    totals, sizes = _cpu_series(spark, root)
    sizes = materialize(sizes, "report_groups")
    sized = sized_totals(totals.where(F.col("function_full").isNotNull()), sizes)
    runs = sizes.groupBy("campaign", "query").agg(F.sum("n").alias("iterations"))
    order = Window.partitionBy("query").orderBy("campaign_date", "campaign")
    runs = runs.withColumn("campaign_date", _campaign_date()).withColumn(
        "previous_campaign", F.lag("campaign").over(order)
    )
    per_fn = sized.groupBy("campaign", "query", "function_full").agg(F.sum("cpu_time").alias("_cpu"))
    avg = join_small(per_fn, runs.select("campaign", "query", "iterations"), ["campaign", "query"]).select(
        "campaign", "query", "function_full", (F.col("_cpu") / F.col("iterations")).alias("avg")
    )
    avg = materialize(avg, "campaign_averages")
    pairs = runs.where(F.col("previous_campaign").isNotNull()).select(
        "query", "campaign", "campaign_date", "previous_campaign"
    )
    here = join_small(avg, pairs, ["campaign", "query"]).select(
        "query", "campaign", "campaign_date", "previous_campaign", "function_full"
    )
    before = join_small(
        avg.withColumnRenamed("campaign", "previous_campaign"), pairs, ["previous_campaign", "query"]
    ).select("query", "campaign", "campaign_date", "previous_campaign", "function_full")
    keys = here.unionByName(before).distinct()
    cur = avg.withColumnRenamed("avg", "avg_cpu_time")
    prev = avg.select(
        F.col("campaign").alias("previous_campaign"),
        "query",
        "function_full",
        F.col("avg").alias("previous_avg_cpu_time"),
    )
    j = keys.join(cur, ["campaign", "query", "function_full"], "left").join(
        prev, ["previous_campaign", "query", "function_full"], "left"
    )
    a = F.coalesce("avg_cpu_time", F.lit(0.0))
    b = F.coalesce("previous_avg_cpu_time", F.lit(0.0))
    return j.select(
        "query",
        "function_full",
        "campaign",
        "campaign_date",
        "previous_campaign",
        a.alias("avg_cpu_time"),
        b.alias("previous_avg_cpu_time"),
        (a - b).alias("change"),
        F.when(b != 0, a / b).alias("ratio"),
    )


CAMPAIGN_REGRESSIONS_SQL = (
    PREAMBLE_SQL
    + """,
runs AS (
  SELECT campaign, query, sum(n) AS iterations,
    make_date(CAST(split_part(campaign, '_', 1) AS INT), CAST(split_part(campaign, '_', 2) AS INT),
              CAST(split_part(campaign, '_', 3) AS INT)) AS d
  FROM sizes GROUP BY campaign, query
),
ordered AS (
  SELECT *, lag(campaign) OVER (PARTITION BY query ORDER BY d, campaign) AS prev FROM runs
),
fa AS (
  SELECT t.campaign, t.query, t.function_full, sum(t.c) / max(o.iterations) AS a
  FROM totals t JOIN sizes s USING (campaign, query, test_id) JOIN ordered o USING (campaign, query)
  WHERE t.iteration BETWEEN 1 AND s.n AND t.function_full IS NOT NULL
  GROUP BY t.campaign, t.query, t.function_full
),
keys AS (
  SELECT DISTINCT o.query, o.campaign, o.d, o.prev, x.function_full
  FROM ordered o JOIN fa x ON x.query = o.query AND (x.campaign = o.campaign OR x.campaign = o.prev)
  WHERE o.prev IS NOT NULL
)
SELECT k.query, k.function_full, k.campaign, k.d AS campaign_date, k.prev AS previous_campaign,
  coalesce(cur.a, 0) AS avg_cpu_time, coalesce(pr.a, 0) AS previous_avg_cpu_time,
  coalesce(cur.a, 0) - coalesce(pr.a, 0) AS change,
  CASE WHEN coalesce(pr.a, 0) <> 0 THEN coalesce(cur.a, 0) / pr.a END AS ratio
FROM keys k
LEFT JOIN fa cur ON cur.query = k.query AND cur.campaign = k.campaign AND cur.function_full = k.function_full
LEFT JOIN fa pr ON pr.query = k.query AND pr.campaign = k.prev AND pr.function_full = k.function_full
"""
)

COMPARE_TESTS_SQL = (
    PREAMBLE_SQL
    + f""",
rep AS (
  SELECT campaign, query, test_id, function_full, avg(c) AS a, {skew_sql('c')} AS s
  FROM dense WHERE function_full IS NOT NULL GROUP BY campaign, query, test_id, function_full
),
tests AS (
  SELECT campaign, query, min(test_id) AS base FROM sizes GROUP BY campaign, query HAVING count(*) >= 2
),
others AS (
  SELECT s.campaign, s.query, s.test_id, t.base FROM sizes s JOIN tests t USING (campaign, query)
  WHERE s.test_id <> t.base
),
keys AS (
  SELECT o.campaign, o.query, o.test_id, o.base, r.function_full
  FROM others o JOIN rep r ON r.campaign = o.campaign AND r.query = o.query AND r.test_id = o.base
  UNION
  SELECT o.campaign, o.query, o.test_id, o.base, r.function_full
  FROM others o JOIN rep r ON r.campaign = o.campaign AND r.query = o.query AND r.test_id = o.test_id
)
SELECT k.campaign, k.query, k.test_id, k.base AS base_test_id, k.function_full,
  coalesce(cur.a, 0) AS avg_cpu_time, coalesce(b.a, 0) AS base_avg_cpu_time,
  coalesce(cur.a, 0) - coalesce(b.a, 0) AS diff_cpu_time,
  CASE WHEN coalesce(b.a, 0) <> 0 THEN coalesce(cur.a, 0) / b.a END AS ratio,
  cur.s - b.s AS diff_skew_cpu_time
FROM keys k
LEFT JOIN rep cur ON cur.campaign = k.campaign AND cur.query = k.query AND cur.test_id = k.test_id
  AND cur.function_full = k.function_full
LEFT JOIN rep b ON b.campaign = k.campaign AND b.query = k.query AND b.test_id = k.base
  AND b.function_full = k.function_full
"""
)
