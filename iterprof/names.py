"""Names shared by every stage: report headers, long column names and the
wall-time weights.

Hotspot reports are delimited text with one header line.  The library keeps
records *long* (one row per report record, with ``campaign``, ``query``,
``test_id`` and ``iteration`` as columns) and only turns wide when a report is
written for people to read.
"""

from __future__ import annotations

# Field delimiter of exported hotspot reports: three pipe characters.
REPORT_DELIMITER = "|||"

# Report header names and the long column each one feeds.
HEADER_FUNCTION = "Function"
HEADER_FUNCTION_FULL = "Function (Full)"
HEADER_MODULE = "Module"
HEADER_CPU_TIME = "CPU Time"
HEADER_TIER_PREFIX = "CPU Time:Effective Time:"

# The five utilisation tiers of CPU time, in report order.
TIERS = ("Idle", "Poor", "Ok", "Ideal", "Over")

# Long sample columns of the tier metrics, in the order of TIERS.
TIER_COLUMNS = ("t_idle", "t_poor", "t_ok", "t_ideal", "t_over")

# Every metric of a record: CPU time, then the tiers.
METRIC_COLUMNS = ("cpu_time",) + TIER_COLUMNS

# Header name -> long column, for the columns a report must or may carry.
HEADER_TO_COLUMN = {
    HEADER_FUNCTION: "function",
    HEADER_FUNCTION_FULL: "function_full",
    HEADER_MODULE: "module",
    HEADER_CPU_TIME: "cpu_time",
    **{HEADER_TIER_PREFIX + t: c for t, c in zip(TIERS, TIER_COLUMNS)},
}

# Headers without which a report cannot be summarised, in the order used
# when listing what a file lacks.
REQUIRED_HEADERS = (HEADER_FUNCTION_FULL, HEADER_CPU_TIME) + tuple(
    HEADER_TIER_PREFIX + t for t in TIERS
)

# Wall time is estimated from four tiers as sum(tier_total / divisor).
# Idle time plays no part.  The divisors are the project's defaults.
DEFAULT_WALL_DIVISORS = {"t_poor": 2.0, "t_ok": 6.0, "t_ideal": 10.0, "t_over": 20.0}

# Modules kept by the frame filter: JIT-compiled and generated code.
JIT_MODULES = ("[Compiled Java code]", "[Dynamic code]")

# Group of one report: one folder of the export tree.
GROUP_COLUMNS = ("campaign", "query", "test_id")

# Function key: the full name, plus the iteration for nameless records,
# because nameless records of different iterations never match each other.
FUNCTION_KEY = ("function_full", "nameless_iteration")

# Wide report naming: header names with blanks replaced by underscores.
WIDE_KEY = "Function_(Full)"
WIDE_WALL = "Wall_Time_Approx"


def wide_name(header: str) -> str:
    """Column name of a report header in the wide report: blanks become ``_``."""
    return header.replace(" ", "_")


def is_suffixed(header: str) -> bool:
    """Whether a header's wide columns get an ``_<iteration>`` suffix.

    Function-name columns are the row key and carry no suffix.
    """
    return "Function" not in header


# Wide metric name of each long metric column.
WIDE_METRIC = {
    "cpu_time": wide_name(HEADER_CPU_TIME),
    **{c: wide_name(HEADER_TIER_PREFIX + t) for t, c in zip(TIERS, TIER_COLUMNS)},
    "wall_time": WIDE_WALL,
}
