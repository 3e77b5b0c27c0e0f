"""The samples table on storage: appending loads as new batches.

The table is a Parquet folder with the columns of ``hotspot_samples``.  Every
load of report files is appended as one batch with its own ``batch_id`` and
``ingested_at``; readers take each path's newest batch as its current
content (:func:`iterprof.operators.samples.current_records`), so a reload
replaces a file's rows without rewriting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SAMPLE_TABLE_COLUMNS = (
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


def next_batch_id(table: str, spark) -> int:
    """One above the highest ``batch_id`` in the table; 1 for a new table.
    Parquet footers hold the column's maximum, so this reads no rows."""
    try:
        row = spark.read.parquet(table).agg(F.max("batch_id").alias("b")).first()
    except AnalysisException:
        return 1
    return int(row["b"] or 0) + 1


def append_batch(records: DataFrame, table: str, batch_id: int | None = None) -> int:
    """Append parsed records to the samples table as one new batch and
    return its id.  The append is one job: it commits whole or not at all."""
    spark = records.sparkSession
    bid = next_batch_id(table, spark) if batch_id is None else batch_id
    out = records.withColumns(
        {"batch_id": F.lit(bid).cast("bigint"), "ingested_at": F.localtimestamp()}
    ).select(*SAMPLE_TABLE_COLUMNS)
    out.write.mode("append").parquet(table)
    return bid
