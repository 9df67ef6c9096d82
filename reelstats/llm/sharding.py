"""Shards of nearly equal size by Karmarkar-Karp differencing.

Equal texts stay together. Differencing needs all sizes in one place, so what it
gets is bounded: groups that are a notable part of a shard come as they are, all
others are first put into ``PARCELS`` parcels by hash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.stages import materialize

PARCELS = 4096
# A group is handled by itself if it has more of all bytes than one part in this.
LARGE = 2048
# Rows that are numbered in one go.
_CELL_ROWS = 20_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item. The two partial partitions with the largest spread
    are combined again and again, the fullest shard of one with the emptiest of
    the other."""
    heap = []
    for k, size in enumerate(sizes):
        heap.append((-size, k, [size] + [0] * (shards - 1), [(k, None, None)] + [None] * (shards - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, members = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        both = sorted(((a + b, (None, x, y)) for a, x, b, y in zip(sums, members, others[::-1], more[::-1], strict=True)),
                      key=lambda x: -x[0])
        heapq.heappush(heap, (both[-1][0] - both[0][0], k, [x[0] for x in both], [x[1] for x in both]))
    out = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3] if heap else []):
        stack = [tree]
        while stack:
            if node := stack.pop():
                if node[0] is not None:
                    out[node[0]] = shard
                stack += node[1:]
    return out


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row: shards have nearly
    equal sums of ``size`` (bytes of the text plus one), equal texts share one,
    and slots number the rows of a shard from 0 without a gap. A null text counts
    as empty."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("text_key"))
                       .withColumn("parcel", F.pmod(F.xxhash64("text_key"), F.lit(PARCELS)).cast("int")), "sizes")
    groups = materialize(rows.groupBy("text_key", "parcel").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")),
                         "groups")
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    large = F.col("size") * LARGE > total
    items = (groups.where(large).select("text_key", "parcel", "size").unionByName(
        groups.where(~large).groupBy("parcel").agg(F.sum("size").alias("size")).withColumn("text_key", F.lit(None).cast("string")))
        .orderBy("parcel", "text_key").collect())
    found = [(x["text_key"], x["parcel"], s) for x, s in zip(items, difference([x["size"] for x in items], shards), strict=True)]
    by_text = spark.createDataFrame([(x[0], x[2]) for x in found if x[0]], "text_key string, own int")
    by_parcel = spark.createDataFrame([x[1:] for x in found if not x[0]], "parcel int, common int")
    cells = max(1, count // (_CELL_ROWS * shards))
    placed = (rows.join(F.broadcast(by_text), "text_key", "left").join(F.broadcast(by_parcel), "parcel", "left")
              .select("doc_id", "size", "text_crc32", "text_key", F.coalesce("own", "common").alias("shard"),
                      F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
                        .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "bases")
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_key")
    return (placed.withColumn("slot", F.row_number().over(inside) - 1).join(bases, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("base")).alias("slot")))
