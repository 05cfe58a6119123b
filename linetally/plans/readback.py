"""Reading written text outputs back as typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_last_tab(
    lines: DataFrame, key: str, value: str, value_type: str = "bigint", keep: Sequence[str] = ()
) -> DataFrame:
    """``key<TAB>value`` lines split at the last TAB, so a key may itself hold tabs."""
    v = F.substring_index(F.col("line"), "\t", -1)
    k = F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)")
    return lines.select(*keep, k.alias(key), v.cast(value_type).alias(value))


def split_fields(lines: DataFrame, names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Positional TAB-separated fields with the given names and types."""
    parts = F.split(F.col("line"), "\t", -1)
    extra = [c for c in lines.columns if c != "line"]
    return lines.select(
        *[F.get(parts, F.lit(i)).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))], *extra
    )
