"""Frames of different runs that were measured on one host at the same time.

No frames are paired.  Each host's timeline is cut into cells, so that one busy
host is shared out among tasks, and one ordered pass over a cell's starts and
ends counts and measures:

* Frames that overlap ``[s, e)`` are those that start before ``e``, less those that
  end by ``s``.  Counting once for the host and once for the own run leaves
  the frames of other runs.
* While a run's frame lasts, another run disturbs it exactly when two or more
  runs are active.  The time for which that holds is added up along the
  timeline, and a frame takes the difference between its end and its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iterprof.operators.joins import join_small
from iterprof.operators.ranges import explode_range

CELL_SECONDS = 3600
# Microseconds since 1970 of a time without zone.
MICROS = """datediff(cast(frame_start as date), date'1970-01-01') * 86400000000L
    + hour(frame_start) * 3600000000L + minute(frame_start) * 60000000L
    + cast(extract(second from frame_start) * 1000000 as bigint)"""


def host_frames(runs: DataFrame, frames: DataFrame) -> DataFrame:
    """Measured frames with their host: ``run_id, frame, host, start, stop`` in
    microseconds.  Repeated rows count once; frames without a positive
    duration or a known host are left out."""
    hosts = runs.where(F.col("host").isNotNull()).select("run_id", "host").distinct()
    timed = frames.where("duration_s > 0").select("run_id", "frame", F.expr(MICROS).alias("start"), "duration_s").distinct()
    length = F.round(F.col("duration_s") * 1_000_000).cast("long")
    return join_small(timed, hosts, "run_id").select("run_id", "frame", "host", "start", (F.col("start") + length).alias("stop"))


def frame_overlaps(runs: DataFrame, frames: DataFrame, cell_seconds: int = CELL_SECONDS) -> DataFrame:
    """Per measured frame: ``others``, the frames of other runs on its host
    that share time with it, and ``shared_s``, the seconds for which at least
    one of them ran.  Frames that only touch share nothing."""
    timed = host_frames(runs, frames)
    cell = cell_seconds * 1_000_000
    pieces = explode_range(timed.where("stop > start"), F.expr(f"start div {cell}"), F.expr(f"(stop - 1) div {cell}"), "cell")
    # A piece of a frame that began in an earlier cell.
    later = F.col("start") < F.col("cell") * cell
    edge = lambda kind, time: F.struct(F.lit(kind).alias("opens"), time.alias("time"))
    edges = F.array(edge(1, F.greatest("start", F.col("cell") * cell)), edge(0, F.least("stop", (F.col("cell") + 1) * cell)))
    events = pieces.select("run_id", "frame", "host", "cell", later.cast("int").alias("later"), F.inline(edges))

    # At one time ends come before starts, so touching frames do not meet.
    place, order = ["host", "cell"], ["time", "opens"]
    events = events.repartition(*place)
    upto = lambda keys: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = lambda keys: Window.partitionBy(*keys)
    run, host = [*place, "run_id"], place
    counted = events.withColumns({
        f"{c}_{name}": F.sum(v).over(upto(keys))
        for name, keys in (("run", run), ("host", host)) for c, v in (("opened", F.col("opens")), ("closed", 1 - F.col("opens")))
    }).withColumns({f"later_{name}": F.sum(F.col("later") * F.col("opens")).over(whole(keys)) for name, keys in (("run", run), ("host", host))})
    active = F.col("opened_run") - F.col("closed_run")
    change = F.when((F.col("opens") == 1) & (active == 1), 1).when((F.col("opens") == 0) & (active == 0), -1).otherwise(0)
    along = Window.partitionBy(*place).orderBy(*order, "opened_host", "closed_host")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs_active = counted.withColumn("active_runs", F.sum(change).over(so_far)).withColumn("next", F.lead("time").over(along))
    busy = F.when(F.col("active_runs") >= 2, F.col("next") - F.col("time")).otherwise(0)
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    measured = runs_active.withColumn("busy", F.coalesce(F.sum(busy).over(before), F.lit(0)))

    # Frames of others that start before this one's end, less those that end by
    # its start.  Two frames that both began earlier met in an earlier cell.
    others = lambda c: F.col(f"{c}_host") - F.col(f"{c}_run")
    met = F.when(F.col("opens") == 0, others("opened")).otherwise(-others("closed") - F.col("later") * others("later"))
    shared = F.when(F.col("opens") == 0, F.col("busy")).otherwise(-F.col("busy"))
    rows = measured.select("run_id", "frame", "host", met.alias("others"), shared.alias("shared"))
    none = timed.select("run_id", "frame", "host", F.lit(0).alias("others"), F.lit(0).alias("shared"))
    sums = rows.unionByName(none).groupBy("run_id", "frame", "host").agg(F.sum("others").alias("others"), F.sum("shared").alias("shared"))
    return sums.select("run_id", "frame", "host", F.col("others").cast("long").alias("others"), (F.col("shared") / 1_000_000).alias("shared_s"))
