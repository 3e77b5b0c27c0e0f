"""Column expressions that read the export tree's layout out of file paths.

Reports are exported as::

    /exports/<campaign>/<query>/it<i>.csv             (flat layout, test 0)
    /exports/<campaign>/<query>/test<t>/it<i>.csv     (nested layout)

where ``query`` is ``q`` followed by digits.  Anything deeper (old outputs
under ``result.csv/``) or higher (campaign-level logs) is not a report file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file directly in a query folder or in a test folder below it.
GROUP_FILE_PATTERN = r"^/exports/([^/]+)/(q[0-9]+)/(?:test([0-9]+)/)?([^/]+)$"

# Any iteration report name, zero padding allowed (it01.csv, it0.csv).
ITERATION_NAME_PATTERN = r"^it([0-9]+)\.csv$"

# Canonical iteration report name: iteration >= 1 without leading zero.
CANONICAL_NAME_PATTERN = r"^it([1-9][0-9]*)\.csv$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(path: Column, idx: int) -> Column:
    return F.regexp_extract(path, GROUP_FILE_PATTERN, idx)


def in_group_folder(path: Column | str) -> Column:
    """True for files that sit directly in a query or test folder."""
    return _as_col(path).rlike(GROUP_FILE_PATTERN)


def path_parts(path: Column | str = "path") -> dict[str, Column]:
    """campaign, query, test_id (0 for the flat layout) and file_name of a
    group-folder path.  Only meaningful where :func:`in_group_folder` holds."""
    p = _as_col(path)
    test = _group(p, 3)
    return {
        "campaign": _group(p, 1),
        "query": _group(p, 2),
        "test_id": F.when(test == "", F.lit(0)).otherwise(test.try_cast("int")),
        "file_name": _group(p, 4),
    }


def iteration_of(file_name: Column | str) -> Column:
    """Iteration number of any ``it<digits>.csv`` name (``it01.csv`` gives 1,
    ``it0.csv`` gives 0); NULL for other names."""
    f = _as_col(file_name)
    digits = F.regexp_extract(f, ITERATION_NAME_PATTERN, 1)
    return F.when(f.rlike(ITERATION_NAME_PATTERN), digits.try_cast("int"))


def canonical_iteration_of(file_name: Column | str) -> Column:
    """Iteration of a canonical report name ``it<i>.csv`` with ``i >= 1`` and
    no leading zero; NULL for every other name."""
    f = _as_col(file_name)
    digits = F.regexp_extract(f, CANONICAL_NAME_PATTERN, 1)
    return F.when(f.rlike(CANONICAL_NAME_PATTERN), digits.try_cast("int"))


def group_folder(campaign: Column | str, query: Column | str, test_id: Column | str) -> Column:
    """Export folder of a group, with a trailing slash."""
    c, q, t = _as_col(campaign), _as_col(query), _as_col(test_id)
    return F.when(
        t == 0, F.format_string("/exports/%s/%s/", c, q)
    ).otherwise(F.format_string("/exports/%s/%s/test%d/", c, q, t))
