"""Announcing reports that are overdue while report files arrive.

Iterations of a test are exported one after another, so a report should exist
soon after that of a later iteration.  Iteration ``k`` of a test folder is due
``grace`` after the first file with a higher number landed there.  If it has
not arrived by then, it is announced once.  Nothing is due after a folder's
highest iteration.

The listing is read as a stream; ``modified_at`` is the time a file arrived.
Stream time passes with every listed file, whatever its name, so a quiet
folder is judged as long as files land anywhere in the tree.  The state of a
folder is the arrival time of each of its iterations.  Announcements are
appended by Spark's file sink, which with the checkpoint neither loses nor
repeats any after a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from iterprof.operators.catalog import canonical_group_files
from iterprof.operators.joins import join_small
from iterprof.operators.ranges import explode_range

KEY = ["campaign", "query", "test_id"]
RANGES = "campaign string, query string, test_id int, first int, last int, due bigint"
STATE = "iterations array<int>, arrivals array<bigint>, judged bigint"
IN_TEST_FOLDER = r"/test[0-9]+/[^/]+$"


def _clock_micros(time: str) -> Column:
    """Microseconds of a time without zone since 1970, whatever the session's
    time zone."""
    days = F.unix_date(F.to_date(time)).cast("long")
    minutes = (days * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def overdue_ranges(iterations: np.ndarray, arrivals: np.ndarray, grace: int) -> list[tuple[int, int, int]]:
    """``(first, last, due)`` of every range of iterations that never arrived,
    or arrived after they were due.  ``iterations`` ascend without repeats."""
    later = np.minimum.accumulate(arrivals[::-1])[::-1] + grace
    before = np.concatenate([[0], iterations[:-1]])
    absent = [(int(a) + 1, int(b) - 1, int(d)) for a, b, d in zip(before, iterations, later) if b - a > 1]
    late = arrivals[:-1] > later[1:]
    return absent + [(int(i), int(i), int(d)) for i, d in zip(iterations[:-1][late], later[1:][late])]


def _judge(grace: int):
    """The step of one folder: take in new files, announce what fell due since
    the folder was last judged, and wake up when the next report is due."""

    def step(key: tuple, files: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, times, judged = state.get if state.exists else ([], [], -1)
        # A folder woken by its timer has no new files.
        new = [] if state.hasTimedOut else list(files)
        arrived = pd.concat([pd.DataFrame({"iteration": known, "at": times}, dtype="int64"), *[f[["iteration", "at"]] for f in new]])
        first = arrived.groupby("iteration")["at"].min().sort_index()
        now = state.getCurrentWatermarkMs() * 1000
        ranges = overdue_ranges(first.index.to_numpy("int64"), first.to_numpy("int64"), grace)
        # Files up to `now` are all known, so what is due by then is final.
        fallen = [(*key, *r) for r in ranges if judged < r[2] <= now]
        pending = [due for _, _, due in ranges if due > now]
        state.update(([int(i) for i in first.index], [int(t) for t in first], max(judged, now)))
        if pending:
            state.setTimeoutTimestamp(-(-min(pending) // 1000))
        yield pd.DataFrame(fallen, columns=[*KEY, "first", "last", "due"])

    return step


def announce_overdue(
    listing_stream: DataFrame,
    out: str,
    checkpoint: str,
    grace_hours: float = 24,
    disorder: str = "0 seconds",
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``campaign, query, test_id, iteration, due_at`` to ``out`` for
    every report that falls due without having arrived.  ``disorder`` is how
    much later than a newer file an older one may be listed."""
    timed = listing_stream.withColumn("at", _clock_micros("modified_at"))
    timed = timed.withColumn("arrival", F.timestamp_micros("at")).withWatermark("arrival", disorder)
    # Conditions on the path alone would be moved before the watermark, and
    # other files would no longer move the time on.
    timed = timed.withColumn("path", F.when(F.col("arrival").isNotNull(), F.col("path")))
    tests = canonical_group_files(timed.where(F.col("path").rlike(IN_TEST_FOLDER)), "at", "arrival")
    grace = int(grace_hours * 3_600_000_000)
    ranges = tests.select(*KEY, "iteration", "at", "arrival").groupBy(*KEY).applyInPandasWithState(
        _judge(grace), RANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    due_at = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, due / 1000000BD)")
    notices = explode_range(ranges, "first", "last", "iteration").select(*KEY, "iteration", due_at.alias("due_at"))
    writer = notices.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_reports(spark: SparkSession, out: str, files: DataFrame) -> DataFrame:
    """The announcements in ``out`` with the time each report arrived after
    all, by the current listing ``files``; NULL if it never came."""
    tests = canonical_group_files(files.where(F.col("path").rlike(IN_TEST_FOLDER)))
    arrived = tests.groupBy(*KEY, "iteration").agg(F.min("modified_at").alias("arrived_at"))
    return join_small(spark.read.parquet(out), arrived, [*KEY, "iteration"], "left").select(
        *KEY, "iteration", "due_at", "arrived_at"
    )
