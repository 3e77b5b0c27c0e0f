"""Top-k rows per group that hold up when one group is huge.

``row_number() over (partitionBy(group).orderBy(...)) <= k`` is planned by
Spark as a partial group limit on every map task before the shuffle and a
final one after it (``WindowGroupLimit``), so the per-group sort never sees
more than ``k`` rows per map task, however large the group is.  The filter
must sit directly on the ranking for Spark to plan it that way, which is
what :func:`top_k` writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of every group in ``order`` (a total order, ties
    broken inside it), numbered ``1..k`` in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )
