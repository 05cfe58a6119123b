"""Secret scan: credentials in texts, by fixed forms and by how random a string looks.

Three forms always count: values assigned to words such as ``password``, cloud
access keys, and long runs of hexadecimal digits. Other long strings are judged by two
first-order Markov models of their characters, one of random strings and one of
ordinary identifiers. A string is reported as ``random`` if the first model explains
it better by a stated log-likelihood ratio.

Both models learn from labelled samples taken from every document: the values that the
three forms find and a Base64 digest of each text are random; long words are
ordinary. The counts grow with the documents, the model only with the alphabet.

Spans are in code points, the end exclusive. One string can be found in several ways.
NULL and empty texts hold no secrets; repeated rows are scanned alike, and other
columns are ignored. An empty table gives no rows. Without any sample the models agree, and no string is reported as random.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import read_table

#: kind: pattern, the group that holds the secret, its least length. The runs in the
#: last two patterns are maximal, so the length can be part of the pattern.
FORMS = {
    "assign": (r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*FORMS, "random"]

#: The names that values are assigned to, in small letters.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{9,}"

#: Matches summed up at a time, so that many matches in a text take linear time.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its inner functions use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_ends(lengths: Column) -> Column:
    """The running totals of an array of whole numbers, summed up in blocks."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def number(i: Column) -> Column:
        return F.floor(i / BLOCK).cast("int")

    def block_starts(x: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), number(F.size(x) - 1)), lambda b: total(F.slice(x, b * BLOCK + 1, F.lit(BLOCK))))
        return let(sums, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))

    def ends(x: Column, starts: Column) -> Column:
        return F.transform(x, lambda _, i: F.get(starts, number(i)) + total(F.slice(x, number(i) * BLOCK + 1, F.pmod(i, F.lit(BLOCK)) + 1)))

    return let(lengths, lambda x: let(block_starts(x), lambda starts: ends(x, starts)))


def holds(text: Column, kind: str, pattern: str) -> Column:
    """Whether ``pattern`` matches anywhere in the text. Most texts hold none of ``NAMES`` and are not searched for assigned values."""
    if kind != "assign":
        return text.rlike(pattern)
    small = F.lower(text)
    return reduce(or_, [small.contains(name) for name in NAMES]) & text.rlike(pattern)


def spans(text: Column, kind: str, pattern: str, group: int, accept: Callable[[Column], Column]) -> Column:
    """Where ``pattern`` matches and ``accept`` holds for the group's value: an array of (start, end, kind number).

    The text between the matches and the matches themselves alternate, so their
    lengths give every position.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.char_length(m).cast("long"))
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), accept)
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.char_length(g).cast("long"))

    def placed(x: Column) -> Column:
        ends = running_ends(F.zip_with(F.slice(x["gaps"], F.lit(1), F.size(x["found"])), x["found"], lambda g, m: g + m))
        each = F.zip_with(ends, x["found"], lambda end, m: F.struct((end - m).alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind")))
        return let(x["values"], lambda ok: F.filter(each, lambda _, i: F.get(ok, i)))

    result = let(F.struct(found.alias("found"), values.alias("values"), gaps.alias("gaps")), placed)
    return F.when(holds(text, kind, pattern), result).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,kind:int>>"))


def form_values(text: Column) -> Column:
    """The secrets that the fixed forms find, as strings."""
    def of(kind: str, pattern: str, group: int, least: int) -> Column:
        all_values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return F.when(holds(text, kind, pattern), F.filter(all_values, lambda v: F.char_length(v) >= least)).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of(kind, *form) for kind, form in FORMS.items()])


def neighbours(value: Column) -> Column:
    """The pairs of neighbouring characters of an ASCII string."""
    return F.regexp_extract_all(value, F.lit("(?s)(?=(..))"), F.lit(1))


def randomness(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """For each pair of characters, how much likelier the second follows the first in random strings (log ratio)."""
    body = F.coalesce(F.col(text), F.lit(""))
    digest = F.base64(F.unhex(F.sha2(body, 256)))
    words = F.filter(F.regexp_extract_all(body, F.lit(IDENTIFIER), F.lit(0)), lambda v: ~v.rlike("|".join(FORMS[k][0] for k in ("access", "hex"))))
    samples = docs.select(
        F.explode(F.array(
            F.struct(F.lit(True).alias("random"), F.concat(form_values(body), F.array(digest)).alias("values")),
            F.struct(F.lit(False).alias("random"), words.alias("values")),
        )).alias("s")
    ).select("s.random", F.explode("s.values").alias("value"))
    pairs = samples.select("random", F.explode(neighbours(F.col("value"))).alias("pair"))
    # All samples are ASCII, so there are few different pairs. Those with characters outside the alphabet are not looked up.
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    size = len(ALPHABET)
    ratio = {}
    for a in ALPHABET:
        total = [sum(counts.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False)]
        for b in ALPHABET:
            chance = [(counts.get((kind, a + b), 0) + 1) / (n + size) for kind, n in zip((True, False), total)]
            ratio[a + b] = math.log(chance[0] / chance[1])
    return ratio


def looks_random(ratio: dict[str, float], least: float) -> Callable[[Column], Column]:
    """A test of strings: the log-likelihood ratio of all their steps is at least ``least``."""
    table = ["0"] * 128 * 128
    for pair, x in ratio.items():
        table[ord(pair[0]) * 128 + ord(pair[1])] = f"{x:.6f}"
    steps = F.split(F.lit(",".join(table)), ",").cast("array<double>")

    def test(value: Column) -> Column:
        places = F.transform(neighbours(value), lambda p: F.ascii(p) * 128 + F.ascii(F.substring(p, 2, 1)))
        return F.aggregate(places, F.lit(0.0), lambda total, i: total + F.get(steps, i)) >= least

    return test


def at_least(length: int) -> Callable[[Column], Column]:
    return lambda value: F.char_length(value) >= length


def find_secrets(docs: DataFrame, ratio: dict[str, float], least: float = 10.0, text: str = "text") -> DataFrame:
    """Each row with ``secrets``: an array of (start, end, kind number) in order of start and kind.

    ``ratio`` comes from :func:`randomness`. ``least`` is the evidence, in natural
    logarithms, that a string needs to count as random.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = [spans(body, kind, pattern, group, at_least(n)) for kind, (pattern, group, n) in FORMS.items()]
    found.append(spans(body, "random", CANDIDATE, 0, looks_random(ratio, least)))
    in_order = F.array_sort(F.transform(F.concat(*found), lambda x: F.struct(x["start"], x["kind"], x["end"])))
    return docs.withColumn("secrets", F.transform(in_order, lambda x: F.struct(x["start"], x["end"], x["kind"])))


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of secrets of each form, a digest of their places, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, randomness(docs)).select("doc_id", "secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda x: x["kind"] < len(FORMS))
    return found.select(
        "doc_id", *[number(k) for k in FORMS],
        F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"), number("random"),
    )
