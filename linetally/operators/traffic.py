"""Mobile traffic operators: per-subscriber totals, routing and rankings.

Totals are two-phase sums: each task adds up its own records per subscriber
before the shuffle, so a shared gateway number with a large share of all
records costs one row per task. Sums are 64-bit and an overflow fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.columns import file_name, parent_folder, route_of, strip_bom
from linetally.operators.aggregates import checked_sum
from linetally.operators.ranking import top_k, top_k_per_group
from linetally.sources.records import MEASURES, scan_traffic


def traffic_totals(records: DataFrame, with_records: bool = False) -> DataFrame:
    """Per ``msisdn``: sums of up/down packets and up/down payload bytes."""
    aggs = [checked_sum(m) for m in MEASURES]
    if with_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return records.groupBy("msisdn").agg(*aggs)


def route_by_key_length(records: DataFrame, key: str = "msisdn", length: int = 11) -> DataFrame:
    """Add ``route``: 0 for keys of exactly ``length`` code points, else 1."""
    return records.withColumn("route", route_of(key, length))


def routed_traffic_totals(records: DataFrame, length: int = 11) -> DataFrame:
    """Subscriber totals with their ``route`` (0: ``length`` characters, 1: others)."""
    return route_by_key_length(traffic_totals(records), "msisdn", length)


def route_summary(records: DataFrame, length: int = 11) -> DataFrame:
    """Per route: subscribers, records and the four sums.

    Totals per subscriber first, then per route; the second aggregate is
    pre-aggregated per task, so the two route groups never gather raw rows.
    """
    per_sub = route_by_key_length(traffic_totals(records, with_records=True), "msisdn", length)
    return per_sub.groupBy("route").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("records").cast("bigint").alias("records"),
        *[checked_sum(m) for m in MEASURES],
    )


def with_total_bytes(totals: DataFrame) -> DataFrame:
    """Add ``total_bytes`` = up_bytes + down_bytes (overflow fails)."""
    total = F.try_add(F.col("up_bytes"), F.col("down_bytes"))
    check = F.when(total.isNull(), F.raise_error(F.lit("64-bit overflow in total_bytes"))).otherwise(total)
    return totals.withColumn("total_bytes", check.cast("bigint"))


def top_subscribers_by_bytes(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the most payload bytes, up plus down."""
    return top_k(with_total_bytes(totals), k, key="msisdn", value="total_bytes")


def top_subscribers_per_route(routed_totals: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k of subscribers by total bytes within each route."""
    ranked = top_k_per_group(with_total_bytes(routed_totals), "route", k, key="msisdn", value="total_bytes")
    return ranked.select("route", "msisdn", "total_bytes", "rank")


def traffic_totals_deduped(lines: DataFrame) -> DataFrame:
    """Totals counting each distinct record text once.

    A record is the line with one leading byte-order mark removed; rows with
    equal record text, in the same file or in a resend file, are one record.
    Every distinct text is still validated, so a malformed line fails.
    """
    records = lines.select(strip_bom("line").alias("line")).distinct()
    return traffic_totals(scan_traffic(records))


def probe_busy_hours(lines: DataFrame) -> DataFrame:
    """Per probe and UTC day: the hour with the most payload (ties: the earlier), its payload and the day's.

    The probe is the folder of the file. Records sent twice by a probe count
    once, in whichever file they come. Records whose first field is not a time in
    epoch milliseconds are left out; a malformed line fails the job.
    """
    record = strip_bom("line").alias("line")
    once = lines.select(file_name(parent_folder("path")).alias("path"), record).distinct()
    typed = scan_traffic(once, texts={"sent": 0})
    timed = typed.where(F.coalesce(F.col("sent").rlike(r"^[0-9]{13} *\z"), F.lit(False)))
    second = F.substring("sent", 1, 10).cast("bigint")
    payload = F.col("up_bytes").cast("decimal(20,0)") + F.col("down_bytes")
    hours = timed.groupBy(F.col("path").alias("probe"), (second - F.pmod(second, F.lit(3600))).alias("hour")).agg(
        checked_sum(payload, "hour_bytes")
    )
    day = F.date_from_unix_date(F.floor(F.col("hour") / 86400).cast("int")).alias("day")
    best = F.max(F.struct("hour_bytes", (-F.col("hour")).alias("earliest"))).alias("best")
    days = hours.groupBy("probe", day).agg(best, checked_sum("hour_bytes", "day_bytes"))
    return days.select(
        "probe", "day", F.timestamp_seconds(-F.col("best.earliest")).alias("busy_hour"), "best.hour_bytes", "day_bytes"
    )


def data_allowance(lines: DataFrame, allowance: int = 1_000_000) -> DataFrame:
    """Per subscriber and UTC month: the payload, and when it reached ``allowance`` bytes (NULL if it did not).

    Each distinct record text counts once. Records whose first field is no time in
    epoch milliseconds are left out; a malformed line fails the job. Payload is never negative.

    Days are added up first and show on which day the allowance ran out. Only the
    records of that day are then put in order.
    """
    typed = scan_traffic(lines.select(strip_bom("line").alias("line")).distinct(), texts={"sent": 0})
    timed = typed.where(F.coalesce(F.col("sent").rlike(r"^[0-9]{13} *\z"), F.lit(False)))
    at = F.rtrim("sent").cast("bigint")
    payload = F.col("up_bytes").cast("decimal(20,0)") + F.col("down_bytes")
    day = F.date_from_unix_date(F.floor(F.col("at") / 86_400_000).cast("int"))
    moments = timed.select("msisdn", at.alias("at"), payload.alias("payload")).withColumn("day", day)
    days = moments.groupBy("msisdn", F.trunc("day", "month").alias("month"), "day").agg(F.sum("payload").alias("payload"))
    upto = F.sum("payload").over(Window.partitionBy("msisdn", "month").orderBy("day"))
    running = days.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("payload"))
    months = running.groupBy("msisdn", "month").agg(
        checked_sum("payload", "month_bytes"), F.min(F.when(F.col("upto") >= allowance, F.struct("day", "before"))).alias("full")
    )
    full = months.where("full is not null").select("msisdn", "full.day", "full.before")
    in_order = Window.partitionBy("msisdn", "day").orderBy("at")
    spent = moments.join(full, ["msisdn", "day"]).withColumn("spent", F.col("before") + F.sum("payload").over(in_order))
    used_up = spent.where(F.col("spent") >= allowance).groupBy("msisdn", F.trunc("day", "month").alias("month")).agg(F.min("at").alias("at"))
    return months.join(used_up, ["msisdn", "month"], "left").select("msisdn", "month", "month_bytes", F.timestamp_millis("at").alias("used_up_at"))
