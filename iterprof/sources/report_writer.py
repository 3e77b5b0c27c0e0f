"""Writing reports as headed, ``|||``-delimited text, one file per group.

Output is laid out as ``<out>/campaign=<c>/query=<q>/test_id=<t>/part-*.csv``.
Rows are hash-partitioned by group before the write, so each group is
written by exactly one task into exactly one file, and groups are written
in parallel.  Dynamic partition overwrite replaces the folders of the groups
being written and leaves every other group's output alone.

Names are quoted, so a function name that contains or ends with the
delimiter, or has line breaks, reads back unchanged; NaN is written as ``NaN``
and nothing is rounded.  NULL is an empty field; an empty name is written as
``\\E`` (:func:`written_name`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from iterprof.names import GROUP_COLUMNS, REPORT_DELIMITER

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.  Jobs that need
    scratch space put it below this folder, never on a machine-local disk."""
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return f"{shared_root(spark)}/iterprof/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the
    shared checkpoint folder and return it read back.

    Later actions read the table instead of recomputing ``df``, and its
    lineage is cut; unlike ``checkpoint()`` the plan runs only once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def csv_options(sep: str = REPORT_DELIMITER) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "quoteAll": "true",
        "nanValue": "NaN",
        "escape": "\\",
        # Names differing only in blanks are different functions.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Names may hold line breaks; without a fixed line end, reading would
        # guess one.
        "multiLine": "true",
        "lineSep": "\n",
    }


# Stands for an empty name.  A name that reads like it gets one more backslash.
EMPTY_NAME = "\\E"
LIKE_EMPTY = r"^\\+E$"


def written_name(name: Column) -> Column:
    """``name`` as a report file holds it: empty names differ from NULL."""
    return F.when(name == "", F.lit(EMPTY_NAME)).when(name.rlike(LIKE_EMPTY), F.concat(F.lit("\\"), name)).otherwise(name)


def read_name(written: Column) -> Column:
    """The inverse of :func:`written_name`."""
    return F.when(written == EMPTY_NAME, F.lit("")).when(written.rlike(LIKE_EMPTY), F.substr(written, F.lit(2))).otherwise(written)


def write_group_files(
    report: DataFrame,
    out: str,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    sep: str = REPORT_DELIMITER,
) -> None:
    """Write one headed, delimited file per group below ``out``, replacing
    only the groups present in ``report``."""
    cols = list(group_cols)
    (
        report.repartition(*cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**csv_options(sep))
        .partitionBy(*cols)
        .csv(out)
    )


def write_group_text(rows: DataFrame, out: str, group_cols: Sequence[str] = GROUP_COLUMNS) -> None:
    """Write ready lines (column ``value``) into the folders that
    :func:`write_group_files` uses, replacing only the groups in ``rows``.  The rows
    of a group must lie in one task, in the order of its file."""
    cols = list(group_cols)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .text(out)
    )


def read_group_files(
    spark: SparkSession,
    out: str,
    schema: StructType | str,
    sep: str = REPORT_DELIMITER,
) -> DataFrame:
    """Read reports written by :func:`write_group_files` back, with the group
    columns recovered from the folder names.  ``schema`` names the file
    columns followed by the group columns."""
    return (
        spark.read.options(**csv_options(sep))
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(out)
    )
