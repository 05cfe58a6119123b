"""What visitors do on a web site: pages in the order of their sessions, and what follows from it.

A page is the requested address up to its first ``?`` or ``&``. Only requests of
exactly three parts (method, address, protocol) name one. A pause of more than
``gap_seconds`` between two requests of a client ends its session.

Requests of one client in the same slot of ``gap_seconds`` always belong to one
session. So they are put in order slot by slot, and only short summaries of the
slots meet for each client, however busy it is.
"""

from __future__ import annotations

import itertools

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from linetally.operators.aggregates import checked_sum
from linetally.operators.requests import utc_day
from linetally.sinks.workspace import saved

SECONDS_OF_DAY = 86_400

#: Slots of a client that are put in order together: a day of half hours.
SLOTS_TOGETHER = 48

#: Links between pages that a task follows, and rounds of ranking between two looks at how much the ranks change.
LINKS_TOGETHER = 500_000
ROUNDS_TOGETHER = 4


def peak_sessions(sessions: DataFrame) -> DataFrame:
    """For each UTC day the greatest number of sessions open in one second, and the first such second.

    ``sessions`` has ``session_start`` and ``session_end``, both included. A session counts
    on each day that it touches. Starts and ends are first added up per second, so a day
    has at most 86,401 rows to sweep over.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    day = F.explode(F.sequence(F.floor(start / SECONDS_OF_DAY), F.floor(end / SECONDS_OF_DAY))).alias("day")
    parts = sessions.select(start.alias("start"), end.alias("end"), day)
    midnight = F.col("day") * SECONDS_OF_DAY
    changes = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("step")),
        F.struct((F.least("end", midnight + SECONDS_OF_DAY - 1) + 1).alias("at"), F.lit(-1).alias("step")),
    )
    seconds = parts.select("day", F.inline(changes)).groupBy("day", "at").agg(F.sum("step").alias("step"))
    opened = F.sum("step").over(Window.partitionBy("day").orderBy("at"))
    top = seconds.select("day", F.struct(opened.alias("peak"), (-F.col("at")).alias("earliest")).alias("best")).groupBy("day").agg(F.max("best").alias("best"))
    return top.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("best.peak").alias("peak"),
        F.timestamp_seconds(-F.col("best.earliest")).alias("peak_at"),
    )


def returning_clients(requests: DataFrame) -> DataFrame:
    """Of the clients first seen in a week, how many made a request in each later week.

    Weeks start on Monday, 00:00 UTC. Requests are first reduced to one row for each
    client and week.
    """
    week = F.floor((F.datediff(utc_day("requested"), F.lit("1969-12-29"))) / 7).cast("int").alias("week")
    weeks = requests.select("ip", week).distinct()
    first = F.min("week").over(Window.partitionBy("ip")).alias("first")
    counted = weeks.select("week", first).groupBy("first", "week").agg(F.count(F.lit(1)).alias("clients"))
    return counted.select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("first_week"), (F.col("week") - F.col("first")).alias("weeks_later"), "clients"
    )


def error_lead_ups(requests: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Each server error with the latest earlier request of the same client that worked (status below 400).

    An error first looks back within its own hour of its client. One summary row for
    each earlier hour answers for all the rest, so a busy client's log is never put in
    order as a whole. Both steps read the same rows, dealt out once by client and hour.
    """
    seen = F.struct("requested", "path", "offset", "request")
    # Requests without a time count as earlier than all others.
    slot = F.coalesce(F.floor(F.unix_seconds("requested") / slot_seconds), F.lit(-(2**63)))
    rows = requests.where((F.col("status") < 400) | F.col("status").between(500, 599)).select(
        "ip", slot.alias("slot"), F.when(F.col("status") < 400, seen).alias("worked"),
        F.when((F.col("status") >= 500) & F.col("requested").isNotNull(), seen).alias("error"),
    ).repartition("ip", "slot")
    at = F.unix_seconds(F.coalesce("worked", "error")["requested"])
    sooner = Window.partitionBy("ip", "slot").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    errors = rows.withColumn("near", F.max("worked").over(sooner)).where("error is not null")
    slots = rows.groupBy("ip", "slot").agg(F.max("worked").alias("worked"), F.max(F.col("error").isNotNull()).alias("failed"))
    before = Window.partitionBy("ip").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slots.withColumn("far", F.max("worked").over(before)).where("failed").select("ip", "slot", "far")
    last = F.coalesce("near", "far")
    return errors.join(earlier, ["ip", "slot"]).select(
        "error.path", "error.offset", "ip", "error.requested", "error.request", last["requested"].alias("last_requested"), last["request"].alias("last_request")
    )


def addresses(requests: DataFrame) -> DataFrame:
    """Requests of exactly three non-empty parts, with the second up to its first ``?`` or ``&`` as ``page``."""
    parts = F.split("request", " ", -1)
    whole = (F.size(parts) == 3) & ~F.array_contains(parts, "")
    return requests.where(whole).withColumn("page", F.regexp_extract(F.get(parts, F.lit(1)), "^[^?&]*", 0))


def page_slots(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The pages that a client requested in each slot, in order: ``ip``, ``span``, ``slot``, ``pages``, ``first`` and ``last``.

    The slots of a client in the same ``span`` of ``SLOTS_TOGETHER`` slots lie in one partition.
    """
    at = F.unix_seconds("requested")
    span = F.floor(at / (gap_seconds * SLOTS_TOGETHER))
    rows = addresses(requests).select("ip", span.alias("span"), at.alias("at"), "path", "offset", "page").repartition("ip", "span")
    slot = F.floor(F.col("at") / gap_seconds).alias("slot")
    return rows.groupBy("ip", "span", slot).agg(F.array_sort(F.collect_list(F.struct("at", "path", "offset", "page"))).alias("visits")).select(
        "ip", "span", "slot", F.transform("visits", lambda v: v["page"]).alias("pages"),
        F.get("visits", F.lit(0))["at"].alias("first"), F.element_at("visits", -1)["at"].alias("last"),
    )


def joined_pages(parts: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """``parts`` of sessions (``pages``, ``first``, ``last``) with equal ``keys``, put together where no longer pause lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    numbered = parts.withColumn("starts", F.when(pause <= gap_seconds, 0).otherwise(1)).withColumn("session", F.sum("starts").over(in_order))
    ordered = F.array_sort(F.collect_list(F.struct("first", "pages")))
    return numbered.groupBy(*keys, "session").agg(
        F.flatten(F.transform(ordered, lambda p: p["pages"])).alias("pages"), F.min("first").alias("first"), F.max("last").alias("last")
    )


def click_paths(requests: DataFrame, percent: int = 1, least: int = 5, gap_seconds: int = 1800) -> DataFrame:
    """Sequences of two or more pages that at least ``percent`` of all sessions, and ``least`` of them, request in this order.

    Other pages may come in between. Only sessions with two or more requests count.

    Sessions are put together span by span. Only those that reach the first or last slot
    of a span can go on in the next one, so only they are shuffled again, by client.
    """
    parts = joined_pages(page_slots(requests, gap_seconds), gap_seconds, "ip", "span")
    first, last = (F.pmod(F.floor(F.col(end) / gap_seconds), F.lit(SLOTS_TOGETHER)) for end in ("first", "last"))
    cut = F.coalesce((first == 0) | (last == SLOTS_TOGETHER - 1), F.lit(False))
    parts = saved(parts.withColumn("cut", cut).where("cut or size(pages) > 1"), "session-parts")
    rejoined = saved(joined_pages(parts.where("cut"), gap_seconds, "ip").where(F.size("pages") > 1).select("pages"), "rejoined-sessions")
    pages = parts.where("not cut").select("pages").unionByName(rejoined)
    sessions = pages.select(F.transform("pages", lambda p: F.array(p)).alias("sequence"))
    count = sessions.count()
    if not count:
        return sessions.sparkSession.createDataFrame([], "pages string, sessions long")
    needed = max(least, -(-count * percent // 100))
    # The middle between two whole numbers, so that rounding cannot change how many sessions are needed.
    miner = PrefixSpan(minSupport=(needed - 0.5) / count, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sessions).where(F.size("sequence") > 1)
    return found.select(F.array_join(F.flatten("sequence"), " ").alias("pages"), F.col("freq").alias("sessions"))


def page_moves(slots: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often visitors went from one page to another within a session: ``source``, ``target``, ``moves``."""
    before = F.lag(F.struct("last", F.element_at("pages", -1).alias("page"))).over(Window.partitionBy("ip").orderBy("slot"))
    carried = F.when(F.col("first") - before["last"] <= gap_seconds, F.array(before["page"])).otherwise(F.array().cast("array<string>"))
    walks = slots.select(F.concat(carried, "pages").alias("walk"))
    steps = F.zip_with(
        F.slice("walk", F.lit(1), F.size("walk") - 1), F.slice("walk", F.lit(2), F.size("walk")), lambda a, b: F.struct(a.alias("source"), b.alias("target"))
    )
    return walks.select(F.inline(steps)).where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def page_importance(requests: DataFrame, follow: float = 0.85, precision: float = 1e-3, gap_seconds: int = 1800) -> DataFrame:
    """The share of time that a visitor spends on each page who follows all visitors' moves, and starts anew now and then.

    With chance ``follow`` the visitor moves on as others did from the page; otherwise, and
    where nobody moved on, any page comes next. A round sends the ranks along all moves. Once
    no rank changes by more than ``precision`` times the least possible rank, what further
    rounds would add is at most ``precision`` of each rank.

    Pages are numbered, and the links stay where their source is, so that a round
    shuffles little more than a number and a rank for each link.
    """
    slots = saved(page_slots(requests, gap_seconds), "page-slots")
    named = slots.select(F.explode("pages").alias("page")).distinct()
    pages = saved(named.select(F.monotonically_increasing_id().alias("id"), "page"), "pages")
    count = pages.count()
    if not count:
        return pages.select("page", F.lit(0.0).alias("rank"))
    source, target = (pages.select(F.col("id").alias(f"{end}_id"), F.col("page").alias(end)) for end in ("source", "target"))
    moves = page_moves(slots, gap_seconds).join(source, "source").join(target, "target")
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("source_id"))
    links = saved(moves.select(F.col("source_id").alias("source"), F.col("target_id").alias("target"), share.alias("share")), "page-links")
    placed = links.repartition(-(-links.count() // LINKS_TOGETHER) or 1, "source").persist()
    try:
        # A rank is what the links bring (``part``, none for pages without links to them) and an ``even`` share of the rest.
        ranks, even = pages.select("id", F.lit(0.0).alias("part")), 1 / count
        for number in itertools.count(1):
            rank = F.coalesce("part", F.lit(0.0)) + F.lit(even)
            sent = placed.join(ranks.withColumnRenamed("id", "source"), "source", "left").select(F.col("target").alias("id"), (F.lit(follow) * F.col("share") * rank).alias("part"))
            sums = Observation()
            step = sent.groupBy("id").agg(F.sum("part").alias("part")).observe(sums, F.coalesce(F.sum("part"), F.lit(0.0)).alias("carried"))
            before, ranks = (ranks, even), saved(step, "page-ranks")
            # What no link carries on is spread evenly, so that the ranks add up to 1.
            even = (1 - sums.get["carried"]) / count
            if number % ROUNDS_TOGETHER == 0:
                # After the first round the same pages have a part in each.
                both = ranks.join(before[0].withColumnRenamed("part", "old"), "id")
                change = both.agg(F.max(F.abs(F.col("part") - F.col("old") + F.lit(even - before[1])))).first()[0] or 0.0
                if max(change, abs(even - before[1])) <= precision * (1 - follow) / count:
                    return pages.join(ranks, "id", "left").select("page", (F.coalesce("part", F.lit(0.0)) + F.lit(even)).alias("rank"))
    finally:
        placed.unpersist()


def endpoints(pages: DataFrame, limit: int = 20) -> DataFrame:
    """The endpoint of each distinct ``page`` that starts with '/': segments with many values become '*'.

    Works level by level. Among pages with equal endpoints so far, a next segment with
    more than ``limit`` values is variable. When no more than ``limit`` pages go on, no segment
    can have that many, and the rest is taken as it stands.
    """
    rest = F.split(F.expr("substring(page, 2)"), "/", -1)
    table, done = saved(pages.select("page", F.lit("").alias("endpoint"), rest.alias("rest")).distinct(), "endpoints"), []
    while table.count() > limit:
        segment = F.get("rest", F.lit(0))
        values = table.select("endpoint", segment.alias("segment")).distinct().groupBy("endpoint").agg(F.count(F.lit(1)).alias("values"))
        wide = values.where(F.col("values") > limit).select("endpoint", F.lit("*").alias("any"))
        named = table.join(wide, "endpoint", "left").select(
            "page", F.concat("endpoint", F.lit("/"), F.coalesce("any", segment)).alias("endpoint"), F.slice("rest", F.lit(2), F.size("rest")).alias("rest")
        )
        step = saved(named, "endpoints")
        done.append(step.where(F.size("rest") == 0))
        table = step.where(F.size("rest") > 0)
    for part in done:
        table = table.unionByName(part)
    left = F.transform("rest", lambda s: F.concat(F.lit("/"), s))
    return table.select("page", F.concat("endpoint", F.array_join(left, "")).alias("endpoint"))


def endpoint_report(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Requests, clients, server errors and bytes of each endpoint of the site."""
    visits = addresses(requests).where(F.startswith("page", F.lit("/")))
    server_error = F.count_if(F.col("status").between(500, 599))
    size = checked_sum(F.coalesce("bytes", F.lit(0)), "bytes")
    by_client = saved(visits.groupBy("page", "ip").agg(F.count(F.lit(1)).alias("requests"), server_error.alias("server_errors"), size), "page-clients")
    named = by_client.join(endpoints(by_client.select("page").distinct(), limit), "page")
    clients = named.groupBy("endpoint", "ip").agg(F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"), checked_sum("bytes"))
    return clients.groupBy("endpoint").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"), F.sum("server_errors").alias("server_errors"), checked_sum("bytes")
    )
