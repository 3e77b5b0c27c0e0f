"""Spark jobs that compare function-level CPU profiles across repeated
iterations of a workload: catalogue exported hotspot reports, read them into
long records, total CPU time per function and iteration, estimate wall time
from utilisation tiers, and report per-iteration values with their mean and
sample skewness for every campaign, query and test in one plan."""

__version__ = "0.1.0"
