"""Labelled texts to learn from: a bounded sample that leaves every fifth document out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, counts: dict[int, int], max_bytes: int = 20_000
) -> tuple[list[np.ndarray], np.ndarray]:
    """Texts (as bytes) and their labels: at most ``counts[value]`` documents for each label value.

    Documents are chosen by a hash of their id, so the choice is the same in each
    run. Texts of more than ``max_bytes`` bytes are left out of the sample. Of
    contradicting labels the greatest counts.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = usable.groupBy("doc_id").agg(F.max(label).alias("label"))
    texts, values = [], []
    for value, count in counts.items():
        chosen = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
        rows = (
            docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .where(F.octet_length("text") <= max_bytes)
            .join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"])
            .select("doc_id", "text")
            .toArrow()
            .sort_by("doc_id")
        )
        found = [np.frombuffer(x, dtype=np.uint8) for x in rows.column("text").to_pylist()]
        texts += found
        values += [value] * len(found)
    return texts, np.array(values, dtype=np.int64)
