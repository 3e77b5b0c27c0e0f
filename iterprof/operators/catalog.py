"""The export tree catalogue: which report files exist, which iteration each
one holds, and which group folders are complete.

Input is a file listing with ``path``, ``length`` and ``modified_at`` (the
``report_files`` table, or :func:`iterprof.sources.export_tree.list_export_tree`
over a real directory).  A *group* is one folder ``(campaign, query,
test_id)``; its iteration count ``n`` is the highest ``it<i>.csv`` it holds.
Everything here is a grouped aggregate over the listing, so it scales with
the number of files and never touches sample records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iterprof.functions.paths import (
    canonical_iteration_of,
    in_group_folder,
    iteration_of,
    path_parts,
)
from iterprof.names import GROUP_COLUMNS
from iterprof.operators.ranges import explode_range

G = list(GROUP_COLUMNS)


class CatalogError(ValueError):
    """The export tree has files that a strict run refuses."""


def list_reports(files: DataFrame) -> DataFrame:
    """Files directly in a query or test folder, with the folder's campaign,
    query and test id (0 for the flat layout).  Older outputs below
    ``result.csv/`` and campaign-level files are left out."""
    parts = path_parts("path")
    return files.where(in_group_folder("path")).select(
        "path",
        parts["campaign"].alias("campaign"),
        parts["query"].alias("query"),
        parts["test_id"].alias("test_id"),
        parts["file_name"].alias("file_name"),
        "length",
    )


def parse_report_paths(files: DataFrame, strict: bool = False) -> DataFrame:
    """Iteration number of every listed report file; ``valid`` marks names
    that fully match ``it<digits>.csv``.

    With ``strict=True`` the call fails, naming every invalid file, before
    any later work is planned.
    """
    listed = list_reports(files)
    out = listed.select(
        "path",
        *G,
        iteration_of("file_name").alias("iteration"),
        F.col("file_name").rlike(r"^it[0-9]+\.csv$").alias("valid"),
    )
    if strict:
        bad = [r.path for r in out.where(~F.col("valid")).select("path").orderBy("path").collect()]
        if bad:
            raise CatalogError("files that are not iteration reports: " + ", ".join(bad))
    return out


def iteration_counts(files: DataFrame) -> DataFrame:
    """Per group: the number of iterations ``n`` (numeric maximum of the
    ``it<digits>.csv`` names, so 12 beats 9), how many such files exist,
    which iterations in ``1..n`` have no file, and whether the folder is
    complete: nothing missing, no iteration named twice and no other file
    names except ``it0.csv``."""
    listed = list_reports(files).withColumn("it", iteration_of("file_name"))
    per_group = listed.groupBy(*G).agg(
        F.max(F.when(F.col("it") >= 1, F.col("it"))).alias("n"),
        F.count(F.when(F.col("it") >= 1, True)).alias("files"),
        F.count_distinct(F.when(F.col("it") >= 1, F.col("it"))).alias("distinct_its"),
        F.collect_set(F.when(F.col("it") >= 1, F.col("it"))).alias("seen"),
        F.count(F.when(F.col("it").isNull(), True)).alias("others"),
    )
    missing = F.array_sort(F.array_except(F.sequence(F.lit(1), F.col("n")), F.col("seen")))
    return per_group.where(F.col("n").isNotNull()).select(
        *G,
        F.col("n").cast("int").alias("n"),
        F.col("files").cast("bigint").alias("files"),
        missing.alias("missing"),
        (
            (F.size(missing) == 0)
            & (F.col("distinct_its") == F.col("files"))
            & (F.col("others") == 0)
        ).alias("complete"),
    )


def group_sizes(files: DataFrame) -> DataFrame:
    """Groups a report can be built for: ``(campaign, query, test_id, n)``
    where ``n`` is the highest canonical ``it<i>.csv`` (``i >= 1``, no
    leading zero) and every ``it<k>.csv`` below it exists.

    Files are unique paths, so a group is gap-free exactly when it holds
    ``n`` canonical names.  One row per group; this is the table that fixes
    each group's series length.
    """
    listed = list_reports(files).withColumn("it", canonical_iteration_of("file_name"))
    return (
        listed.where(F.col("it").isNotNull())
        .groupBy(*G)
        .agg(F.max("it").alias("n"), F.count_distinct("it").alias("k"))
        .where(F.col("n") == F.col("k"))
        .select(*G, F.col("n").cast("int").alias("n"))
    )


def canonical_group_files(files: DataFrame, *more: str) -> DataFrame:
    """Canonical iteration files of every group folder, complete or not:
    ``path, campaign, query, test_id, iteration, length, modified_at`` and any
    ``more`` columns of the listing."""
    parts = path_parts("path")
    return (
        files.where(in_group_folder("path"))
        .select(
            "path",
            parts["campaign"].alias("campaign"),
            parts["query"].alias("query"),
            parts["test_id"].alias("test_id"),
            canonical_iteration_of(parts["file_name"]).alias("iteration"),
            "length",
            "modified_at",
            *more,
        )
        .where(F.col("iteration").isNotNull())
    )


def validate_catalog(files: DataFrame) -> DataFrame:
    """Every problem of every group folder, one row each.

    ``bad_name``: a file whose name does not fully match ``it<digits>.csv``
    (detail: the name).  ``duplicate``: an iteration named twice, as by
    ``it1.csv`` and ``it01.csv`` (detail: the number).  ``gap``: an iteration
    below the highest one without a file (detail: the number).  Iteration 0
    is ignored and zero-byte files are not problems.
    """
    listed = list_reports(files).withColumn("it", iteration_of("file_name"))
    bad = listed.where(F.col("it").isNull()).select(
        *G, F.lit("bad_name").alias("problem"), F.col("file_name").alias("detail")
    )
    numbered = listed.where(F.col("it") >= 1)
    dup = (
        numbered.groupBy(*G, "it")
        .count()
        .where(F.col("count") > 1)
        .select(*G, F.lit("duplicate").alias("problem"), F.col("it").cast("string").alias("detail"))
    )
    # Gaps lie between consecutive iterations present in a folder; the
    # window runs over one folder's distinct iteration numbers.
    present = numbered.select(*G, "it").distinct()
    previous = F.lag("it", 1, 0).over(Window.partitionBy(*G).orderBy("it"))
    ranges = present.select(*G, (previous + 1).alias("lo"), (F.col("it") - 1).alias("hi"))
    gaps = explode_range(ranges, "lo", "hi", "k").select(
        *G, F.lit("gap").alias("problem"), F.col("k").cast("string").alias("detail")
    )
    return bad.unionByName(dup).unionByName(gaps)


def record_catalog_problems(files: DataFrame, out: str) -> int:
    """Write every problem of :func:`validate_catalog` as a Parquet table at
    ``out`` and return how many there are.  Report jobs run this before any
    other work; groups with a gap are then left out by :func:`group_sizes`.
    The problems go to storage, not to the driver, however many there are."""
    validate_catalog(files).write.mode("overwrite").parquet(out)
    return files.sparkSession.read.parquet(out).count()
