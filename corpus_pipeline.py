"""From raw documents to training tokens: filter, dedupe, decontaminate, encode.

``STAGES`` lists the stages in order. Each function takes the session, the
documents that the stage before kept, and the folder of the tables; all but the
last return the columns they were given. ``run`` applies them to the documents
table and saves what each stage keeps, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import drop_contaminated
from linetally.llm.line_dedup import dedupe_lines_of
from linetally.llm.near_duplicates import keep_one_of_each
from linetally.llm.piece_encoding import encode_documents, load_pieces
from linetally.llm.quality_rules import keep_passing
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word, repetition and compression rules."""
    return keep_passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of lines that occurred before; those that held nothing else go."""
    done = dedupe_lines_of(docs).where("lines_cut = 0 or row.text rlike '[^ \\t-\\r]'")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("lines_cut") > 0, F.char_length("row.text").cast(kind)).otherwise(columns["n_chars"])
    return done.select(*[column.alias(c) for c, column in columns.items()])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not quote benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as piece ids."""
    return encode_documents(docs, load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of the documents that all stages keep."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
