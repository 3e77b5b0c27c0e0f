"""Operators on long sample records (one row per report record).

A report file may be loaded several times; each load is a ``batch_id``.  The
*current* content of a path is its highest batch, which replaces every
earlier batch of that path as a whole.  All sums skip NULL values and are
NULL only when every value is NULL, as SQL ``SUM`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iterprof.names import DEFAULT_WALL_DIVISORS, GROUP_COLUMNS, JIT_MODULES, METRIC_COLUMNS
from iterprof.operators.joins import join_small
from iterprof.sources.report_writer import materialize

# Keys of a per-function, per-iteration total.
TOTAL_KEYS = ("campaign", "query", "test_id", "iteration", "function_full")


class MissingColumnError(ValueError):
    """A column the requested computation needs is absent."""


def latest_batches(samples: DataFrame) -> DataFrame:
    """``(path, batch_id)`` of the newest load of every path.  A partial
    aggregate, so only one row per path and map task crosses the shuffle."""
    return samples.groupBy("path").agg(F.max("batch_id").alias("batch_id"))


def newest_loads(samples: DataFrame) -> DataFrame:
    """The newest load of every path: ``path, batch_id``, its group and
    ``ingested_at``.  Records become one row per load on the map side, so the
    choice of the newest works on few rows."""
    group = list(GROUP_COLUMNS)
    loads = samples.groupBy("path", "batch_id", *group).agg(F.max("ingested_at").alias("ingested_at"))
    newest = F.max_by(F.struct("batch_id", *group, "ingested_at"), "batch_id").alias("load")
    return loads.groupBy("path").agg(newest).select("path", "load.*")


def current_records(samples: DataFrame) -> DataFrame:
    """Rows of each path's newest batch, every column unchanged.

    Identical rows inside the winning batch are all kept: they are separate
    lines of the file.  Older batches disappear as a whole, including
    records the newer load no longer has.
    """
    return samples.join(superseded_loads(samples), ["path", "batch_id"], "left_anti")


def superseded_loads(samples: DataFrame) -> DataFrame:
    """``(path, batch_id)`` of every load that a newer one replaced.  They are
    few; they are written to a table first, so that its true size decides how
    Spark leaves their rows out."""
    loads = samples.select("path", "batch_id").distinct()
    newest = latest_batches(samples).withColumnRenamed("batch_id", "newest")
    old = loads.join(newest, "path").where("batch_id < newest").select("path", "batch_id")
    return materialize(old, "superseded_loads")


def filter_min_cpu(samples: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Records whose own CPU time is strictly above ``threshold``; NULL CPU
    time is dropped.  Applied before any summing, so two records of 0.03 for
    one function both go, although they add up to 0.06."""
    return samples.where(F.col("cpu_time") > F.lit(threshold))


def filter_frames(
    samples: DataFrame,
    query: str,
    iteration: int,
    modules: Sequence[str] = JIT_MODULES,
) -> DataFrame:
    """Records of one query label and iteration from the given modules (by
    default JIT-compiled and generated code); the module filters form a
    union.  Matching is exact and case-sensitive."""
    return samples.where(
        (F.col("query") == F.lit(query))
        & (F.col("iteration") == F.lit(iteration))
        & F.col("module").isin(list(modules))
    )


def sum_by_function(
    records: DataFrame,
    metrics: Sequence[str] = METRIC_COLUMNS,
    keys: Sequence[str] = TOTAL_KEYS,
    count_records: bool = False,
) -> DataFrame:
    """Total each metric per ``keys`` (by default per function within one
    iteration of a query and test).

    NULL ``function_full`` is one group per iteration; names compare
    exactly, so records of different modules or short names with the same
    full name merge.  The aggregate runs partially before the shuffle, so a
    function holding a tenth of all records costs one row per map task.
    """
    missing = [m for m in metrics if m not in records.columns]
    if missing:
        raise MissingColumnError(f"columns not in the records: {missing}")
    aggs = [F.sum(m).alias(m) for m in metrics]
    if count_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return records.groupBy(*keys).agg(*aggs)


def current_totals(
    samples: DataFrame,
    metrics: Sequence[str] = METRIC_COLUMNS,
    keys: Sequence[str] = TOTAL_KEYS,
    count_records: bool = False,
    path_filter: Column | None = None,
    record_filter: Column | None = None,
    groups: DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """:func:`sum_by_function` over the current records of ``samples``.

    ``path_filter`` may only test columns that are the same for every record
    of a path (campaign, query, test id, iteration); it is applied before the
    newest batch is chosen and reaches the scan.  ``record_filter`` judges
    each record alone and is applied after, so that dropping records never
    changes which batch of a path is current.  So are ``groups``: with them only
    records of these (campaign, query, test_id) are summed and shuffled.

    The records are first summed per ``(path, batch_id, keys)`` -- a partial
    aggregate that shrinks hot functions to one row per file -- and only those
    sums are joined with the newest batches and summed again, so raw records
    are never shuffled.

    With ``deal_by``, some of the ``keys``, the current records themselves are
    shuffled once by these columns.  Later steps that bring rows together by
    them need no further shuffle, which moves less than sums shuffled for every
    step.  Samples without a ``batch_id`` column have one load of every path.
    """
    if path_filter is not None:
        samples = samples.where(path_filter)
    records = samples if record_filter is None else samples.where(record_filter)
    if groups is not None:
        records = join_small(records, groups.select(*GROUP_COLUMNS), GROUP_COLUMNS, "left_semi")
    loaded = "batch_id" in samples.columns
    if deal_by and loaded:
        records = records.dropna(subset=["path", "batch_id"]).join(superseded_loads(samples), ["path", "batch_id"], "left_anti")
    if deal_by:
        # Names are most of a record's bytes; side by side, equal ones compress.
        alike = sorted(keys, key=lambda k: k != "function_full")
        records = records.select(*keys, *metrics).sortWithinPartitions(*alike).repartition(*deal_by)
    if deal_by or not loaded:
        return sum_by_function(records, metrics, keys, count_records)
    latest = latest_batches(samples)
    pre = sum_by_function(records, metrics, ["path", "batch_id", *keys], count_records)
    cur = pre.join(latest, ["path", "batch_id"], "left_semi")
    aggs = [F.sum(m).alias(m) for m in metrics]
    if count_records:
        aggs.append(F.sum("records").alias("records"))
    return cur.groupBy(*keys).agg(*aggs)


def check_wall_inputs(columns: Sequence[str], divisors: Mapping[str, float]) -> None:
    """Fail before any job runs if a tier needed for wall time is missing or
    a divisor is zero."""
    needed = set(DEFAULT_WALL_DIVISORS)
    if set(divisors) != needed:
        raise MissingColumnError(f"wall time needs divisors for exactly {sorted(needed)}")
    absent = [c for c in divisors if c not in columns]
    if absent:
        raise MissingColumnError(f"wall time needs tier columns {absent}")
    zero = [c for c, d in divisors.items() if not d]
    if zero:
        raise ValueError(f"wall-time divisors must be non-zero: {zero}")


def wall_time_expr(divisors: Mapping[str, float] = DEFAULT_WALL_DIVISORS) -> Column:
    """``t_poor/2 + t_ok/6 + t_ideal/10 + t_over/20`` over tier totals; NULL
    when any of the four is NULL.  Idle time plays no part."""
    terms = [F.col(c) / F.lit(float(d)) for c, d in divisors.items()]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def approx_wall_time(
    totals: DataFrame, divisors: Mapping[str, float] = DEFAULT_WALL_DIVISORS
) -> DataFrame:
    """Add ``wall_time`` to per-function tier totals.  The tiers are summed
    first and weighted afterwards, so one all-NULL tier makes the estimate
    NULL rather than the sum of the other terms."""
    check_wall_inputs(totals.columns, divisors)
    return totals.withColumn("wall_time", wall_time_expr(divisors))


def upsert_by_file(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge reloaded files into a samples table: every path's newest batch
    replaces all its earlier rows.

    Re-applying a batch changes nothing (its earlier copy is replaced, not
    added to), and an older batch arriving late never replaces a newer one.
    """
    arriving = incoming.select("path", "batch_id").distinct()
    kept = existing.join(arriving, ["path", "batch_id"], "left_anti")
    return current_records(kept.unionByName(incoming))
