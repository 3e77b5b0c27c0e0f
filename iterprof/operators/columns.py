"""Column-level operators on wide report frames.

Report headers become column names by replacing blanks with underscores;
metric columns of one iteration carry an ``_<i>`` suffix, the function-name
columns (the row key) do not.  The wide report lists its columns sorted by
name, and can drop the utilisation-tier columns, including their statistics,
while keeping CPU time and the wall-time estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from iterprof.names import TIERS, WIDE_METRIC, is_suffixed, wide_name

# Wide names of the tier metrics, whose columns drop_tier_columns removes.
TIER_WIDE_NAMES = tuple(WIDE_METRIC["t_" + t.lower()] for t in TIERS)


def normalize_columns(df: DataFrame, iteration: int | None = None) -> DataFrame:
    """Rename columns named after report headers to report column names:
    blanks become ``_``, and with ``iteration`` every column except the
    function names gets the suffix ``_<iteration>``."""
    names = []
    for c in df.columns:
        name = wide_name(c)
        if iteration is not None and is_suffixed(c):
            name = f"{name}_{iteration}"
        names.append(name)
    return df.toDF(*names)


def sort_columns(df: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """Columns in code-point order of their names (``CPU_Time:...`` before
    ``CPU_Time_1``, ``CPU_Time_10`` before ``CPU_Time_2``), after the
    ``leading`` columns kept in place."""
    rest = sorted(c for c in df.columns if c not in leading)
    return df.select(*[f"`{c}`" for c in [*leading, *rest]])


def _metric_of(column: str) -> str:
    """The wide metric a report column belongs to."""
    for prefix in ("Average_of_", "Skewness_of_"):
        if column.startswith(prefix):
            return column[len(prefix) :]
    base, _, suffix = column.rpartition("_")
    return base if suffix.isdigit() else column


def drop_tier_columns(df: DataFrame) -> DataFrame:
    """Drop every column of the Idle, Poor, Ok, Ideal and Over tiers --
    per-iteration values and their statistics -- by metric identity, so a
    metric merely containing one of those words is kept."""
    keep = [c for c in df.columns if _metric_of(c) not in TIER_WIDE_NAMES]
    return df.select(*[f"`{c}`" for c in keep])
