"""Aggregate helpers with the overflow rule of the project: fail, never wrap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_sum(col: Column | str, name: str | None = None) -> Column:
    """64-bit sum that raises if the result leaves the 64-bit range, whatever the session's ANSI setting.

    The sum is taken in wide decimals, so partial sums may leave the range in
    any order of rows; only the total is checked. It keeps its partial
    (map-side) phase.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "sum")
    total = F.sum(c.cast("decimal(20,0)"))
    wrong = F.raise_error(F.lit(f"64-bit overflow in sum of {label}"))
    out = F.when(total.between(F.lit(-(2**63)), F.lit(2**63 - 1)) | total.isNull(), total.cast("bigint")).otherwise(wrong)
    return out.cast("bigint").alias(label)
