"""Free-text jobs over the ``text_lines`` line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import text
from linetally.plans.readback import split_last_tab
from linetally.sinks import fs
from linetally.sinks.text import write_tsv
from linetally.sinks.workspace import new_output_dir
from linetally.sources.lines import read_line_table

TEXT_LINES = "text_lines"
TERM = text.DEFAULT_TERM

# Tokens as DuckDB SQL: split on ' ' after removing trailing spaces; a line of
# only spaces has no tokens and an empty line has the single token ''.
WORDS_SQL = (
    "SELECT path, \"offset\", unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM text_lines "
    "WHERE line = '' OR rtrim(line, ' ') <> ''"
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, TEXT_LINES)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line position."""
    return text.tokenize(_lines(spark, tables_dir))


TOKENIZE_SQL = (
    "SELECT path, \"offset\", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM ("
    "SELECT path, \"offset\", string_split(rtrim(line, ' '), ' ') AS t FROM text_lines "
    "WHERE line = '' OR rtrim(line, ' ') <> '')"
)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token."""
    return text.word_count(_lines(spark, tables_dir))


WORD_COUNT_SQL = "SELECT word, count(*) AS n FROM (" + WORDS_SQL + ") GROUP BY word"


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens."""
    return text.top_words(_lines(spark, tables_dir), 10)


TOP_WORDS_SQL = WORD_COUNT_SQL + " ORDER BY n DESC, word DESC LIMIT 10"


def flag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with whether it holds the sensitive term."""
    return text.flag_lines(_lines(spark, tables_dir), TERM)


FLAG_LINES_SQL = "SELECT path, \"offset\", line, contains(line, '" + TERM + "') AS flagged FROM text_lines"


def sensitive_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines holding the sensitive term."""
    return text.sensitive_line_count(_lines(spark, tables_dir), TERM)


SENSITIVE_LINE_COUNT_SQL = (
    "SELECT '" + TERM + "' AS term, count(*) FILTER (WHERE contains(line, '" + TERM + "')) AS n_lines FROM text_lines"
)


def sensitive_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file: lines and lines holding the sensitive term."""
    return text.sensitive_lines_per_file(_lines(spark, tables_dir), TERM)


SENSITIVE_LINES_PER_FILE_SQL = (
    "SELECT path, count(*) AS lines, count(*) FILTER (WHERE contains(line, '" + TERM + "')) AS flagged "
    "FROM text_lines GROUP BY path"
)


def word_count_with_counter(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts and the sensitive-line counter from one scan.

    Saves ``word<TAB>n`` lines in word order, then records the counter as
    ``group<TAB>name<TAB>value`` in the hidden file ``_counters`` of the
    output folder, which text readers of the folder skip.
    """
    return save_word_counts(_lines(spark, tables_dir), out_dir or new_output_dir(spark, "word_count_with_counter"), TERM)


def save_word_counts(lines: DataFrame, out: str, term: str) -> DataFrame:
    """Write the words and the counter of ``lines`` to the new folder ``out``; returns the words."""
    spark = lines.sparkSession
    counts, counter = text.word_count_with_counter(lines, term)
    written = write_tsv(counts, out, ["word", "n"], order_by=["word"])
    c = counter.as_dict()
    fs.write_small_text(spark, f"{out}/_counters/part-00000", f"{c['group']}\t{c['name']}\t{c['value']}\n")
    return split_last_tab(written, "word", "n")


WORD_COUNT_WITH_COUNTER_SQL = WORD_COUNT_SQL


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counters saved by :func:`word_count_with_counter` in ``out_dir``."""
    from linetally.plans.readback import split_fields

    if not fs.exists(spark, f"{out_dir}/_counters"):
        raise FileNotFoundError(f"no counters in {out_dir}")
    lines = spark.read.text(f"{out_dir}/_counters").withColumnRenamed("value", "line")
    return split_fields(lines, ["group", "name", "value"], ["string", "string", "bigint"])


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A search index: for each word its files, how often it occurs there and how telling it is.

    Saved as Parquet in word order, so a filter on ``word`` reads only the files
    and row groups that can hold it.
    """
    out = out_dir or new_output_dir(spark, "word_index")
    text.word_index(_lines(spark, tables_dir)).orderBy("word", "path").write.parquet(out)
    return spark.read.parquet(out)


WORD_INDEX_SQL = (
    "SELECT word, path, n, files, n * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE / files) AS weight FROM ("
    "SELECT word, path, count(*) AS n, count(*) OVER (PARTITION BY word) AS files FROM ("
    "SELECT path, unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM (SELECT DISTINCT path, \"offset\", line FROM text_lines) "
    "WHERE line = '' OR rtrim(line, ' ') <> '') GROUP BY word, path)"
)
