"""Free-text operators: tokens, word counts and the sensitive-line counter.

A line splits on the single space U+0020 as ``String.split(" ")`` does:
leading and inner empty tokens are kept as ``''``, trailing ones dropped, an
all-space line has no tokens and an empty line has one ``''`` token. Case,
tabs, punctuation and Unicode form stay as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import contains_term, line_tokens
from linetally.operators.ranking import top_k

DEFAULT_TERM = "never"
COUNTER_GROUP = "Sensitive Words:"


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: ``path``, ``offset``, ``pos`` (0-based) and ``word``."""
    keep = [c for c in ("path", "offset") if c in lines.columns]
    return lines.select(*keep, F.posexplode(line_tokens("line")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences per token: ``word``, ``n``. Pre-aggregated per task."""
    words = lines.select(F.explode(line_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the greater word."""
    return top_k(word_count(lines), k, key="word", value="n")


def flag_lines(lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Every line with ``flagged``: it holds ``term`` as a case-sensitive substring."""
    keep = [c for c in ("path", "offset") if c in lines.columns]
    return lines.select(*keep, "line", contains_term("line", term).alias("flagged"))


def sensitive_line_count(lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """One row: ``term`` and ``n_lines``, the lines holding it (0 if none)."""
    return lines.agg(F.count_if(contains_term("line", term)).alias("n_lines")).select(
        F.lit(term).alias("term"), F.col("n_lines").cast("bigint")
    )


def sensitive_lines_per_file(lines: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Per file: ``lines`` and ``flagged`` (lines holding ``term``)."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(contains_term("line", term)).cast("bigint").alias("flagged"),
    )


class SensitiveCounter:
    """The flagged-line counter of a word-count run."""

    def __init__(self, tally: DataFrame, term: str):
        self._tally = tally
        self.term = term
        self.group = COUNTER_GROUP

    def value(self) -> int:
        found = self._tally.where("word is null").first()
        return int(found["n"]) if found else 0

    def as_dict(self) -> dict:
        return {"group": self.group, "name": self.term, "value": self.value()}


def word_count_with_counter(lines: DataFrame, term: str = DEFAULT_TERM) -> tuple[DataFrame, SensitiveCounter]:
    """Word counts and the sensitive-line counter from one aggregate over one scan.

    Each line with the term adds a NULL to its words, which no token can be, so
    the count of NULL is the counter. It is part of the aggregate's result and
    stays right when Spark runs a stage again. The tally is checkpointed, so
    both results read it without a second scan.
    """
    marks = F.when(contains_term("line", term), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    words = lines.select(F.explode(F.concat(F.coalesce(line_tokens("line"), F.array().cast("array<string>")), F.coalesce(marks, F.array().cast("array<string>")))).alias("word"))
    tally = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    return tally.where("word is not null"), SensitiveCounter(tally, term)


def word_index(lines: DataFrame) -> DataFrame:
    """Per word and file: occurrences ``n``, ``files`` with the word, and ``weight`` = n * ln(all files / files).

    Repeated deliveries of a line count once. Files per word are counted, saved and
    joined back as a table of their own, so that adaptive execution can send them to
    all tasks or split the files of a very common word over several.
    """
    once = lines.select("path", "offset", "line").distinct()
    held = once.select("path", F.explode(line_tokens("line")).alias("word")).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("files")).checkpoint()
    all_files = lines.select("path").distinct().count()
    weight = F.col("n") * F.log(F.lit(float(all_files)) / F.col("files"))
    return held.join(spread, "word").select("word", "path", "n", "files", weight.alias("weight"))
