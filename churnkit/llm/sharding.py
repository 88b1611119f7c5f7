"""Shards of nearly equal size through fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, for good. A small,
versioned table maps slots to shards. To rebalance, only that table is edited:
slots move from the fullest shards to the emptiest, and all other records stay
where they are.

Records with equal texts share a slot, so copies stay together. A group of
copies that would fill much of a shard by itself is spread over all slots.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.session import keep, new_work_dir, path_exists
from churnkit.spec import read_table

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: A group of copies above this part of a shard's share of bytes or rows is spread.
SPREAD_ABOVE = 0.25
#: Each slot is numbered in so many parts, so that no task sorts a whole slot.
PARTS = 64


def virtual_slots(docs: DataFrame, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) per row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    rows = keep(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copies_of"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size"), F.count("*")).first()
    groups = rows.groupBy("copies_of").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    part = SPREAD_ABOVE / shards
    heavy = groups.where((F.col("bytes") > part * (total[0] or 0)) | (F.col("n") > part * total[1])).where("n > 1")
    # At most 2 / part groups can be that large, so this broadcast is bounded.
    marked = rows.join(F.broadcast(heavy.select("copies_of", F.lit(True).alias("spread"))), "copies_of", "left")
    key = F.when(F.col("spread"), F.xxhash64("doc_id")).otherwise(F.xxhash64("copies_of"))
    return marked.select("doc_id", "size", "text_crc32", F.pmod(key, F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def first_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A new slot-to-shard map: the largest slot left goes to the emptiest shard."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        size, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (size + max(1, sizes.get(slot, 0)), shard))
    return placed


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map: single slots move from the fullest to the emptiest shard while that evens them out."""
    placed = dict(current)
    load = {shard: 0 for shard in range(shards)}
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
    while True:
        full, empty = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[empty]
        movable = [s for s, shard in placed.items() if shard == full and 0 < sizes.get(s, 0) < gap]
        if not movable:
            return placed
        slot = min(movable, key=lambda s: abs(gap - 2 * sizes[s]))
        placed[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def save_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> None:
    """Write one version of the map. Earlier versions stay."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def shard_documents(docs: DataFrame, folder: str, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot, map_version) per row.

    ``law`` is always "bytes": shards get nearly equal bytes. ``slot`` numbers the
    rows of a shard from 0 without gaps. ``folder`` keeps the map's versions: a
    first call makes version 1, a later one with changed documents edits the
    latest into a new version. ``grown_shard`` is null, as sizes, not keys,
    decide. A null text counts as an empty one; extra columns are ignored.
    """
    spark = docs.sparkSession
    rows = keep(virtual_slots(docs, shards), "shard-slots")
    sizes = {r["virtual_slot"]: r["bytes"] for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}
    version = 1
    while path_exists(spark, f"{folder}/version={version}"):
        version += 1
    if version == 1:
        placed = first_map(sizes, shards)
    else:
        placed = rebalance({r[0]: r[1] for r in load_map(spark, folder, version - 1).collect()}, sizes, shards)
    save_map(spark, folder, version, placed)

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part")
    sharded = rows.join(F.broadcast(load_map(spark, folder, version)), "virtual_slot").select("*", part)  # SLOTS rows
    cell = ["shard", "virtual_slot", "part"]
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per cell: at most SLOTS * PARTS.
    offsets = sharded.groupBy(*cell).agg(F.count("*").alias("n")).select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("doc_id", "text_crc32"))
    return sharded.withColumn("row", inside).join(offsets, cell).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("offset") + F.col("row") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(version).alias("map_version"),
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table in 40 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents", ["doc_id", "text"]), new_work_dir(spark, "shard-map"))
