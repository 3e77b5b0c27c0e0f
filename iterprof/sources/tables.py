"""Reading the profile tables from a folder of Parquet files.

A table folder holds ``<name>.parquet`` for ``profile_runs``,
``report_files``, ``report_lines``, ``hotspot_samples``, ``frame_times`` and
``query_filters``.  Parquet keeps the reads columnar: Catalyst prunes
columns and pushes filters into the scan of every query built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "profile_runs",
    "report_files",
    "report_lines",
    "hotspot_samples",
    "frame_times",
    "query_filters",
)


# Declared schemas: reading with them skips the schema-inference pass over
# file footers.
TABLE_SCHEMAS = {
    "profile_runs": "run_id BIGINT, run_name STRING, campaign STRING, host STRING, threads INT, "
    "collected_at TIMESTAMP_NTZ, result_dir STRING",
    "report_files": "path STRING, length BIGINT, modified_at TIMESTAMP_NTZ",
    "report_lines": "path STRING, line_no INT, line STRING",
    "hotspot_samples": "path STRING, batch_id BIGINT, ingested_at TIMESTAMP_NTZ, campaign STRING, "
    "query STRING, test_id INT, iteration INT, function STRING, function_full STRING, "
    "module STRING, cpu_time DOUBLE, t_idle DOUBLE, t_poor DOUBLE, t_ok DOUBLE, t_ideal DOUBLE, "
    "t_over DOUBLE",
    "frame_times": "run_id BIGINT, frame INT, domain STRING, frame_start TIMESTAMP_NTZ, "
    "duration_s DOUBLE",
    "query_filters": "list_name STRING, query STRING, mode STRING",
}
TABLE_SCHEMAS["nightly_files"] = TABLE_SCHEMAS["report_files"]
TABLE_SCHEMAS["nightly_samples"] = TABLE_SCHEMAS["hotspot_samples"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``, read with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str) -> None:
    """Register every table of ``root`` as a temporary view of its name, for
    SQL over the same data."""
    for name in TABLE_NAMES:
        read_table(spark, root, name).createOrReplaceTempView(name)
