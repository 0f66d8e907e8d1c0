"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into cells. Each shard stands at many of them; the rows of a
cell go to the next shard clockwise. A full shard passes what it cannot take on
to the next one with room. Shards hold the average, rounded down or up, so their
row counts differ by one at most.

Only rows per cell are counted before the ring is filled: the table of who takes
which rows of a cell depends on the ring's size, not on the documents.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 14
POINTS_PER_SHARD = 128


def ring_points(spark, shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    points = spark.range(shards * POINTS_PER_SHARD).select(
        F.pmod(F.xxhash64(F.lit("point"), "id"), F.lit(CELLS)).alias("cell"), F.expr(f"id div {POINTS_PER_SHARD}").alias("shard"))
    return sorted(tuple(r) for r in points.collect())


def fill_ring(counts: dict[int, int], points: list[tuple[int, int]], shards: int) -> list[dict[str, int]]:
    """Who takes which rows of each cell: ranks ``first`` up to ``last`` of a cell
    go to ``shard``, from its place ``slot`` on."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    out = []
    at = 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell:
            at += 1
        first, node = 1, at
        while first <= counts[cell]:
            shard = points[node % len(points)][1]
            take = min(room[shard] - used[shard], counts[cell] - first + 1)
            if take:
                out.append({"cell": cell, "first": first, "last": first + take - 1, "shard": shard, "slot": used[shard]})
                used[shard] += take
                first += take
            node += 1
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none), ``slot`` the
    row's place in its shard, without gaps from 0. Rows with equal doc_id stand at
    one place of the ring and are told apart by checksum and size.
    """
    spark = docs.sparkSession
    place = F.xxhash64("doc_id")
    cell = F.pmod(place, F.lit(CELLS)).cast("int")
    counts = dict(tuple(r) for r in docs.groupBy(cell.alias("cell")).count().collect())  # at most CELLS rows
    taken = json.dumps(fill_ring(counts, ring_points(spark, shards), shards))
    takers = spark.range(1).select(F.inline(F.from_json(
        F.lit(taken), "array<struct<cell:int,first:bigint,last:bigint,shard:int,slot:bigint>>")))
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), cell.alias("cell"), place.alias("place"))
    ranked = rows.selectExpr("*", "row_number() over (partition by cell order by place, doc_id, text_crc32, size) as rank")
    return (ranked.join(F.broadcast(takers), "cell").where("rank between first and last")
            .selectExpr("doc_id", "size", "text_crc32", "shard", "slot + rank - first as slot"))
