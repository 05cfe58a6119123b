"""Helpers shared by the operators: whole rows carried as one column and document keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wrapped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row as a struct ``row`` beside a 128-bit key (``k1``, ``k2``) of its id and text.

    Columns of the input stay inside the struct, so no name of theirs can clash
    with a column that an operator adds. Repeated rows share a key; a NULL id or
    text is part of the key like any other value.
    """
    key = [F.col(id_col), F.col(text_col)]
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.xxhash64(*key).alias("k1"),
        F.xxhash64(*reversed(key)).alias("k2"),
    )

