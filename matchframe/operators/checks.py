"""Data checks as DataFrames of violations, with an opt-in strict mode.

Spark is lazy, so a check that only adds an assertion column would be
pruned away when nobody reads that column.  Each check therefore returns
the offending rows; ``fail_if_any`` runs one bounded action on them and
raises, which is what strict mode does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class LeakageError(AssertionError):
    """A feature may have used information from its own match or later."""


def fail_if_any(violations: DataFrame, message: str, error: type[Exception] = ValueError,
                sample: int = 5) -> None:
    """Raise ``error`` when ``violations`` is not empty, quoting a few rows."""
    rows = violations.limit(sample + 1).collect()
    if rows:
        total = violations.count()
        shown = "; ".join(str(tuple(r)) for r in rows[:sample])
        raise error(f"{message}: {total} row(s), e.g. {shown}")
