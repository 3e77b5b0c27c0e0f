"""Comparing profiles with one another: function families and lasting changes
over the nightly campaigns, and tests of a query against its baseline.

Groups, ``n`` and current records follow the rules of
:mod:`iterprof.plans.report_jobs`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from iterprof.functions.change_points import change_points
from iterprof.functions.rank_test import rank_test
from iterprof.operators.catalog import group_sizes
from iterprof.operators.joins import join_small
from iterprof.operators.samples import current_totals
from iterprof.operators.series import function_series
from iterprof.plans import common
from iterprof.sources.report_writer import materialize

G = ["campaign", "query", "test_id"]

# The last digits of a word that directly follows a $, as in Stage$Code17.next().
RUNNING_NUMBER = r"\$([A-Za-z0-9_]*?)[0-9]+(?![A-Za-z0-9_])"


def function_family(name: Column | str) -> Column:
    """Function name with the running numbers of generated code as ``#``."""
    return F.regexp_replace(name, RUNNING_NUMBER, r"\$$1#")


def campaign_date() -> list[Column]:
    """Year, month and day that a campaign's name starts with, to order by."""
    return [F.try_element_at(F.split("campaign", "_"), F.lit(i)).try_cast("int") for i in (1, 2, 3)]


def _campaign_costs(samples: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CPU seconds of each named function in each complete group, and the
    iterations of each campaign and query (``runs``)."""
    sizes = materialize(group_sizes(files), "campaign_groups")
    totals = current_totals(samples, ["cpu_time"], keys=[*G, "function_full"])
    kept = join_small(totals.where(F.col("function_full").isNotNull()), sizes.select(*G), G, "left_semi")
    return kept, sizes.groupBy("campaign", "query").agg(F.sum("n").alias("runs"))


def function_families(spark: SparkSession, root: str) -> DataFrame:
    """CPU time per iteration of each function family in each nightly campaign
    and query.  Generated functions whose names differ only in a running number
    are one family, so campaigns stay comparable; ``members`` counts them."""
    costs, runs = _campaign_costs(common.nightly_samples(spark, root), common.nightly_files(spark, root))
    # Few rows per function are left, so counting distinct names is cheap.
    families = costs.groupBy("campaign", "query", function_family("function_full").alias("family")).agg(
        F.count_distinct("function_full").alias("members"), F.coalesce(F.sum("cpu_time"), F.lit(0.0)).alias("cpu_time")
    )
    return join_small(families, runs, ["campaign", "query"]).select(
        "campaign", "query", "family", "members", (F.col("cpu_time") / F.col("runs")).alias("avg_cpu_time")
    )


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def _level_changes(series: pd.Series) -> pd.Series:
    """[place, level before, level after] of every lasting change."""
    out = pd.Series([[]] * len(series), index=series.index, dtype=object)
    for n, alike in series.groupby(series.map(len)):
        values = np.stack(alike.to_list())
        for at, row, places in zip(alike.index, values, change_points(values)):
            edges = [0, *places, n]
            levels = [row[i:j].mean() for i, j in zip(edges, edges[1:])]
            out[at] = [[float(p), a, b] for p, a, b in zip(places, levels, levels[1:])]
    return out


def campaign_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The nightly campaigns at which a function's CPU time per iteration moved
    to a lasting new level, with the levels before and after.

    A function's series covers every campaign that ran the query, zero where
    the function is absent; its length is the number of campaigns.
    """
    costs, runs = _campaign_costs(common.nightly_samples(spark, root), common.nightly_files(spark, root))
    by_date = Window.partitionBy("query").orderBy(*campaign_date(), "campaign")
    runs = runs.withColumn("at", F.row_number().over(by_date) - 1).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("query")))
    runs = materialize(runs, "campaign_order")
    per_campaign = costs.groupBy("query", "campaign", "function_full").agg(F.coalesce(F.sum("cpu_time"), F.lit(0.0)).alias("cpu_time"))
    placed = join_small(per_campaign, runs, ["query", "campaign"])
    values = F.map_from_entries(F.collect_list(F.struct("at", F.col("cpu_time") / F.col("runs"))))
    series = placed.groupBy("query", "function_full", "n").agg(values.alias("known"))
    filled = F.transform(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), lambda i: F.coalesce(F.try_element_at("known", i), F.lit(0.0)))
    changes = series.select("query", "function_full", F.explode(_level_changes(filled)).alias("c"))
    changes = changes.select("query", "function_full", F.col("c")[0].cast("int").alias("at"), F.col("c")[1].alias("before"), F.col("c")[2].alias("after"))
    return join_small(changes, runs, ["query", "at"]).select("query", "function_full", "campaign", "before", "after")


@F.pandas_udf(StructType().add("u", DoubleType()).add("p_value", DoubleType()))
def _ranked(values: pd.Series, baseline: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([rank_test(a, b) for a, b in zip(values, baseline)], columns=["u", "p_value"])


def test_significance(spark: SparkSession, root: str) -> DataFrame:
    """Which functions' CPU times differ between a test of a query and its
    baseline, the campaign's lowest complete test, by more than the scatter of
    their iterations: a rank test of the two series, absent functions as zero."""
    sizes = materialize(group_sizes(common.files(spark, root)), "tested_groups")
    totals = current_totals(common.samples(spark, root), ["cpu_time"]).where(F.col("function_full").isNotNull())
    values = F.transform("cpu_time", lambda x: F.round(x, 6)).alias("values")
    series = materialize(function_series(totals, sizes, ["cpu_time"]).select(*G, "function_full", values), "tested_series")

    lowest = Window.partitionBy("campaign", "query").orderBy("test_id")
    first = lambda c: F.first(c).over(lowest)
    pairs = sizes.select(*G, "n", first("test_id").alias("baseline_test_id"), first("n").alias("baseline_n"))
    pairs = materialize(pairs.where("test_id != baseline_test_id"), "tested_pairs")
    # Functions of the baseline are compared in every other test.
    tested = join_small(series, pairs.select(*G), G, "left_semi").withColumn("baseline", F.lit(None).cast("array<double>"))
    known = series.withColumnsRenamed({"test_id": "baseline_test_id", "values": "baseline"})
    known = join_small(known, pairs, ["campaign", "query", "baseline_test_id"])
    rows = tested.unionByName(known.select(*G, "function_full", F.lit(None).cast("array<double>").alias("values"), "baseline"))
    both = rows.groupBy(*G, "function_full").agg(F.max("values").alias("values"), F.max("baseline").alias("baseline"))
    filled = lambda c, n: F.coalesce(c, F.array_repeat(F.lit(0.0), F.col(n)))
    ranked = join_small(both, pairs, G).withColumn("r", _ranked(filled("values", "n"), filled("baseline", "baseline_n")))
    return ranked.select(*G, "function_full", "baseline_test_id", "r.u", "r.p_value")
