"""Tracking report files as they land in the export tree.

A stream of listing rows (``path, length, modified_at``) is reduced to one
row per group folder: how many canonical iteration files have arrived, the
highest iteration and the latest modification time.  A path seen again is
deduplicated by the stream's state store, and the aggregate state is kept in
the checkpoint, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iterprof.operators.catalog import canonical_group_files

G = ["campaign", "query", "test_id"]


def file_arrivals(listing: DataFrame) -> DataFrame:
    """The streaming aggregate: every report file with the latest time it was
    written, ``campaign, query, test_id, path, iteration, modified_at``."""
    files = canonical_group_files(listing)
    return files.groupBy(*G, "path", "iteration").agg(F.max("modified_at").alias("modified_at"))


def track_file_arrivals(
    listing_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run :func:`file_arrivals` and add what each micro-batch changed to
    ``out``, in a folder of its own that a repeated micro-batch replaces."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    writer = (
        file_arrivals(listing_stream)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Per group folder: how many files have arrived, the highest iteration
    and when the last file was written."""
    # A file written again appears once for each micro-batch that brought it.
    files = spark.read.parquet(out).groupBy(*G, "path", "iteration").agg(F.max("modified_at").alias("modified_at"))
    return files.groupBy(*G).agg(
        F.count("*").alias("files"),
        F.max("iteration").cast("int").alias("max_iteration"),
        F.max("modified_at").alias("last_modified"),
    )
