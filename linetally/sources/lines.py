"""Line sources.

A line table has one row per stored line: ``path`` (the file's URI),
``offset`` (byte offset of the line in its file) and ``line`` (the text
without its ending). It is what a text reader delivers, kept as Parquet so
that later jobs can prune columns and push path predicates into the scan.
Raw text files are read with Spark's text source, which accepts LF, CRLF and
CR endings, drops a UTF-8 byte-order mark, reads compressed files and skips
names starting with ``_`` or ``.``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import read_table


def scan_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Read text files (a file, folder or glob, or a list of them) as lines.

    Returns ``path`` and ``line``. A path given twice is read twice, as a
    bag union. Empty lines are kept.
    """
    reader = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower())
    plist = [paths] if isinstance(paths, str) else list(paths)
    df = reader.text(plist)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored line table (``path``, ``offset``, ``line``, ...)."""
    return read_table(spark, tables_dir, name)


def glob_regex(pattern: str) -> str:
    """Translate a file-system glob into an anchored Java regular expression.

    ``*`` and ``?`` never cross a ``/``, ``{a,b}`` is an alternation and
    ``[...]`` a character class, as in Hadoop's globbing.
    """
    out = []
    i = 0
    depth = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("^") or body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + r"\z"


def glob_literals(pattern: str) -> tuple[str, list[str]]:
    """The literal prefix of a glob and the literal runs that any match must contain.

    Text inside ``{...}`` or ``[...]`` is not literal; a run ends at any
    wildcard.
    """
    runs, cur, prefix, depth, seen_wild = [], [], None, 0, False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if depth == 0 and ch not in "*?[{\\":
            cur.append(ch)
        elif ch == "\\" and i + 1 < len(pattern) and depth == 0:
            i += 1
            cur.append(pattern[i])
        else:
            if cur:
                runs.append("".join(cur))
                cur = []
            if not seen_wild:
                prefix = runs[0] if runs else ""
                seen_wild = True
            if ch == "{":
                depth += 1
            elif ch == "}" and depth:
                depth -= 1
            elif ch == "[":
                j = pattern.find("]", i + 1)
                i = j if j >= 0 else i
        i += 1
    if cur:
        runs.append("".join(cur))
    if not seen_wild:
        prefix = pattern
    return prefix or "", [r for r in runs if len(r) >= 2]


def path_matches(pattern: str, path: Column | str = "path") -> Column:
    """True for rows whose ``path`` matches a glob over the whole URI.

    Besides the anchored regex, the glob's literal prefix and literal runs are
    added as ``startswith``/``contains`` tests. They are implied by the match,
    so the result is the same, and Parquet filter pushdown can use them to
    skip row groups, which it cannot do with a regex.
    """
    c = F.col(path) if isinstance(path, str) else path
    prefix, runs = glob_literals(pattern)
    cond = c.rlike(glob_regex(pattern))
    hints = [c.startswith(prefix)] if prefix else []
    hints += [c.contains(r) for r in runs]
    for h in hints:
        cond = h & cond
    return cond


def select_paths(lines: DataFrame, pattern: str) -> DataFrame:
    """Rows of a line table whose file path matches the glob ``pattern``."""
    return lines.where(path_matches(pattern))


def lines_of_day(lines: DataFrame, day: str, prefix: str = "access.log-") -> DataFrame:
    """Rows of the files named ``<prefix><day>`` in any folder.

    Selection is by file, so a line whose own timestamp lies on another day
    stays in. The predicate is a suffix test on ``path``, which Parquet
    filter pushdown can evaluate against row-group statistics.
    """
    return lines.where(F.col("path").endswith("/" + prefix + day)).select("path", "offset", "line")


def scan_union(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of several line inputs: every copy of every row is kept."""
    if not frames:
        raise ValueError("scan_union needs at least one input")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
