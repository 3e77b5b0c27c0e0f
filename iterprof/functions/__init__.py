"""Column expressions: series statistics, path and run-name parsing."""

from iterprof.functions.paths import (
    canonical_iteration_of,
    group_folder,
    in_group_folder,
    iteration_of,
    path_parts,
)
from iterprof.functions.stats import series_mean, series_skewness, zero_filled

__all__ = [
    "canonical_iteration_of",
    "group_folder",
    "in_group_folder",
    "iteration_of",
    "path_parts",
    "series_mean",
    "series_skewness",
    "zero_filled",
]
