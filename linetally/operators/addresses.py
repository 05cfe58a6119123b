"""Traffic by client address and address block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.columns import client_key
from linetally.sinks.workspace import saved

_NUMBER = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = r"^(?i:::ffff:)?" + r"\.".join([_NUMBER] * 4) + r"\z"


def busy_address_blocks(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Addresses and blocks (/24, /16, /8) with at least ``percent`` of all lines that lie in no smaller busy block.

    ``lines`` has one row per line. ``requests`` counts all lines of a block, ``own`` those outside
    smaller busy blocks. Other client keys than IPv4 addresses do not count.

    Lines are added up per address; each wider block then adds up its at most 256 parts
    and takes over the list of busy blocks found in them, which has at most
    100 / ``percent`` entries in all.
    """
    key = client_key("line")
    parts = [F.regexp_extract(key, IPV4, i) for i in range(1, 5)]
    each = lines.where(key.rlike(IPV4)).select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).groupBy("p0", "p1", "p2", "p3").agg(F.count(F.lit(1)).alias("requests"))
    level = saved(each, "address-counts")
    total = level.agg(F.coalesce(F.sum("requests"), F.lit(0))).first()[0]
    nothing = F.array().cast("array<struct<block:string,requests:bigint,own:bigint>>")
    level = level.withColumns({"own": F.col("requests"), "busy": nothing})
    for size in (4, 3, 2, 1):
        names = [F.col(f"p{i}") for i in range(size)]
        if size < 4:
            level = level.groupBy(*names).agg(F.sum("requests").alias("requests"), F.sum("own").alias("own"), F.flatten(F.collect_list("busy")).alias("busy"))
        is_busy: Column = F.col("own") * 100 >= F.lit(total * percent)
        block = F.concat(F.concat_ws(".", *names, *[F.lit("0")] * (4 - size)), F.lit(f"/{8 * size}"))
        found = F.array_append("busy", F.struct(block.alias("block"), "requests", "own"))
        level = level.withColumns({"busy": F.when(is_busy, found).otherwise(F.col("busy")), "own": F.when(is_busy, 0).otherwise(F.col("own"))})
    return level.select(F.inline("busy"))
