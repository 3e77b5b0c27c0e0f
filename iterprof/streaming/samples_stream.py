"""Keeping sample-derived tables current while report loads stream in.

Loads arrive as a stream of sample rows; an older batch of a path may arrive
after a newer one, and the rows of one batch may be spread over several
micro-batches.  Every micro-batch is handled by ``foreachBatch`` against two
tables in a state folder:

* ``log/campaign=<c>/query=<q>/epoch=<id>/``: what the micro-batch brought
  for that query (raw rows, or partial sums per path, batch and function).
  Written with dynamic partition overwrite keyed by the micro-batch id, so
  a micro-batch replayed after a restart replaces its own earlier copy
  instead of adding to it; refreshing one query's results reads only that
  query's folders.
* ``latest/epoch=<id>/``: the newest ``batch_id`` per path that the
  micro-batch brought, replaced alike on a replay.  A path's newest batch is
  the highest of all epochs, so a late older batch never wins.

The current view is the log restricted to each path's newest batch: a semi
join, computed whenever it is read.  Restarts resume from
the stream checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from iterprof.names import METRIC_COLUMNS
from iterprof.operators.joins import join_small
from iterprof.operators.samples import TOTAL_KEYS

def _overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], dealt: bool = False) -> None:
    """Replace the folders of ``df``, one file in each: if every task wrote to
    every folder, files would grow with tasks times folders.  Rows ``dealt`` out by
    folder already are not shuffled again."""
    (
        (df if dealt else df.repartition(*by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """A state table, with folder-name columns typed as written: campaign
    and query labels stay text whatever they look like."""
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException:
        return None
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name in ("campaign", "query") else f
        for f in found.fields
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def record_loads(batch: DataFrame, state: str, epoch: int) -> None:
    """Note which loads the micro-batch brought."""
    loads = batch.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    _overwrite_partitions(loads.withColumn("epoch", F.lit(epoch).cast("bigint")), f"{state}/latest", ["epoch"])


def current_view(spark: SparkSession, state: str, where: Column | None = None) -> DataFrame | None:
    """The log restricted to every path's newest batch, and to ``where`` (a
    condition on the log's folder columns, so only those folders are read)."""
    log = _read(spark, f"{state}/log")
    latest = _read(spark, f"{state}/latest")
    if log is None or latest is None:
        return None
    if where is not None:
        log = log.where(where)
    keys = latest.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return join_small(log, keys, ["path", "batch_id"], "left_semi")


def _logged(batch: DataFrame, shape: Callable[[DataFrame], DataFrame], epoch: int) -> DataFrame:
    """What the log gets of a micro-batch.  Rows are shuffled once, by folder;
    sums by file and function need no more."""
    return shape(batch.repartition("campaign", "query")).withColumn("epoch", F.lit(epoch).cast("bigint"))


def _sink(state: str, shape: Callable[[DataFrame], DataFrame], after=None):
    def handle(batch: DataFrame, epoch: int) -> None:
        # Each step reads the few columns it needs, which costs less than
        # keeping the whole micro-batch.
        if batch.isEmpty():
            return
        _overwrite_partitions(_logged(batch, shape, epoch), f"{state}/log", ["campaign", "query", "epoch"], dealt=True)
        record_loads(batch, state, epoch)
        if after is not None:
            after(batch, epoch)

    return handle


def start(
    stream: DataFrame,
    state: str,
    checkpoint: str,
    shape: Callable[[DataFrame], DataFrame],
    after=None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(_sink(state, shape, after)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_samples(stream: DataFrame, state: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the raw samples table current: the log stores the rows as they
    arrive; :func:`current_samples` reads each path's newest batch."""
    return start(stream, state, checkpoint, lambda b: b, **kw)


def current_samples(spark: SparkSession, state: str, columns: Sequence[str]) -> DataFrame:
    view = current_view(spark, state)
    return view.select(*columns)


def _partial_sums(batch: DataFrame) -> DataFrame:
    return batch.groupBy("path", "batch_id", *TOTAL_KEYS).agg(
        *[F.sum(m).alias(m) for m in METRIC_COLUMNS], F.count(F.lit(1)).alias("records")
    )


def maintain_function_totals(stream: DataFrame, state: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep per-iteration function totals current: the log stores partial
    sums per path, batch and function, computed inside each micro-batch, so
    a reloaded file's earlier contribution drops out of the view."""
    return start(stream, state, checkpoint, _partial_sums, **kw)


def function_totals(spark: SparkSession, state: str, where: Column | None = None) -> DataFrame:
    """Current per-function, per-iteration metric sums (of the log folders
    selected by ``where``, all by default)."""
    view = current_view(spark, state, where)
    return view.groupBy(*TOTAL_KEYS).agg(*[F.sum(m).alias(m) for m in METRIC_COLUMNS])


def _folders_of(batch: DataFrame) -> Column:
    """A condition on the log's folders that holds for every campaign and
    query a micro-batch touched.  Their names, at most one pair per arrived
    file, are listed on the driver and become a partition filter of the log
    scan."""
    pairs = batch.select("campaign", "query").distinct().collect()
    campaigns, queries = ({p[i] for p in pairs} for i in (0, 1))
    return F.col("campaign").isin(campaigns) & F.col("query").isin(queries)


def maintain_profile_report(
    stream: DataFrame, files: DataFrame, state: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Keep the per-function CPU mean and skewness current.  After each
    micro-batch only the groups it touched are recomputed from the current
    partial sums and their report partitions replaced."""
    from iterprof.operators.catalog import group_sizes
    from iterprof.operators.series import function_summary

    def refresh(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        touched = batch.select("campaign", "query", "test_id").distinct()
        totals = join_small(
            function_totals(spark, state, _folders_of(batch)),
            touched,
            ["campaign", "query", "test_id"],
            "left_semi",
        )
        sizes = join_small(group_sizes(files), touched, ["campaign", "query", "test_id"], "left_semi")
        rep = function_summary(totals, sizes, ["cpu_time"]).select(
            "campaign", "query", "test_id", "function_full", "nameless_iteration",
            "avg_cpu_time", "skew_cpu_time",
        )
        _overwrite_partitions(rep, f"{state}/report", ["campaign", "query", "test_id"])

    return start(stream, state, checkpoint, _partial_sums, after=refresh, **kw)


def profile_report(spark: SparkSession, state: str) -> DataFrame:
    """The streamed report as it stands: mean and skewness per function."""
    return _read(spark, f"{state}/report").select(
        "campaign",
        "query",
        F.col("test_id").cast("int").alias("test_id"),
        "function_full",
        "nameless_iteration",
        "avg_cpu_time",
        "skew_cpu_time",
    )
