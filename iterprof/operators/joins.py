"""Joins against a side that is usually small.

Catalogue tables (one row per file, per folder or per run) and per-group
aggregates are small next to the sample records, but they grow with the
data too.  A side is broadcast only when its size is bounded:

1. before the job, by Spark's plan statistics, which derive from the input
   files' sizes and do not grow through filters, projections or aggregates
   -- the bound Spark's own automatic broadcast uses -- when they fall under
   ``spark.sql.autoBroadcastJoinThreshold``;
2. during the job, by adaptive execution, which measures the side once its
   shuffle stage has run and switches to a broadcast join only under
   ``spark.sql.adaptive.autoBroadcastJoinThreshold``.

Beyond these bounds a join stays a shuffle join, where adaptive execution
can still split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """``big.join(small, on, how)`` for a ``small`` side that is usually
    small: Spark broadcasts it when bound 1 or 2 of the module doc holds and
    shuffles both sides otherwise.  No hint and no extra job."""
    return big.join(small, on if isinstance(on, str) else list(on), how)
