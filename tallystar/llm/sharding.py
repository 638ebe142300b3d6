"""Packing documents into shards of equal size without parting equal texts.

Best-fit decreasing: the largest group goes first, each into the shard with the
least room that still holds it, found in a balanced tree. Groups far smaller
than a shard are first poured together into bundles of graded sizes, so the
number of items to pack depends on the number of shards and not on the corpus.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.storage import stored
from tallystar.operators.ranking import chunked_running_sum
from tallystar.sources.extract import read_table

#: Groups of at least a shard's 64th part are packed one by one.
PARTS = 64
#: Bundles come in sizes that halve from level to level, this many of each for every shard.
LEVELS, BUNDLES = 8, 8
ROWS_PER_CHUNK = 50_000


class RoomTree:
    """Shards by remaining room, in a treap: a search tree kept balanced by fixed pseudo-random priorities."""

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (*node[:3], low), high
        low, high = self._split(node[2], key)
        return low, (*node[:2], high, node[3])

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return (*low[:3], self._join(low[3], high))
        return (*high[:2], self._join(low, high[2]), high[3])

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._join(self._join(low, ((room, shard), (room * 0x9E3779B1 + shard * 0x85EBCA6B) % 0xFFFFFFFB, None, None)), high)

    def take(self, room: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that is at least ``room``."""
        low, high = self._split(self.root, (room, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self.root = self._join(low, rest)
        return first[0]

    def take_widest(self) -> tuple[int, int]:
        """Remove and return the shard with the most room."""
        node = self.root
        while node[3] is not None:
            node = node[3]
        self.root, _ = self._split(self.root, node[0])
        return node[0]


def pack(sizes: list[int], capacity: int | None = None, shards: int | None = None) -> list[int]:
    """The shard of each item.

    With a capacity, as few shards as best-fit decreasing needs; an item larger
    than that has a shard of its own. With a number of shards, the capacity is
    an equal share of what items larger than a share leave, and an item that
    fits nowhere goes where most room is.
    """
    found, order = [0] * len(sizes), sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    used, at, left = 0, 0, sum(sizes)
    if shards:
        while at < len(order) and used < shards - 1 and sizes[order[at]] * (shards - used) >= left:
            found[order[at]] = used
            left -= sizes[order[at]]
            used, at = used + 1, at + 1
        capacity = ceil(left / (shards - used))
    tree = RoomTree()
    for shard in range(used, shards or 0):
        tree.add(capacity, shard)
    used = shards or used
    for i in order[at:]:
        room, shard = tree.take(sizes[i]) or (tree.take_widest() if shards else (capacity, used))
        used = max(used, shard + 1)
        found[i] = shard
        tree.add(room - sizes[i], shard)
    return found


def assign_shards(docs: DataFrame, group: str, size: str, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: sums of ``size`` are near equal, rows of one ``group`` stay together.

    ``group`` is a column of the documents' identity, null being a group; slots
    count the rows of each shard from 0. A group larger than an equal share is
    a shard by itself, with the others equal among themselves.
    """
    docs = docs.drop("shard", "slot").withColumn("_group", F.coalesce(F.col(group).cast("string"), F.lit("")))
    rows, total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    groups = docs.groupBy("_group").agg(F.sum(size).alias("n"))
    large = F.col("n") * shards * PARTS >= total
    alone = groups.where(large).orderBy("_group").collect()  # shards * PARTS at most
    chance = F.pmod(F.xxhash64("_group", F.lit("level")), F.lit(1 << 30)) + 1
    level = F.least(F.floor(30 - F.log2(chance)).cast("int"), F.lit(LEVELS - 1))
    bundle = level * shards * BUNDLES + F.pmod(F.xxhash64("_group"), F.lit(shards * BUNDLES)).cast("int")
    poured = groups.where(~large).groupBy(bundle.alias("b")).agg(F.sum("n")).orderBy("b").collect()  # LEVELS * BUNDLES * shards at most
    found = pack([r[1] for r in alone] + [r[1] for r in poured], shards=shards)
    homes = dict(zip((r[0] for r in poured), found[len(alone):]))
    home = F.split(F.lit(",".join(str(homes.get(b, 0)) for b in range(LEVELS * BUNDLES * shards))), ",").cast("array<int>")
    own = docs.sparkSession.createDataFrame([(r[0], s) for r, s in zip(alone, found)], "_group string, _own int")
    placed = docs.join(F.broadcast(own), "_group", "left").withColumn("shard", F.coalesce("_own", home[bundle]))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(max(1, rows // ROWS_PER_CHUNK))))
    return chunked_running_sum(placed, "shard", [key, "_group"], F.lit(1), "slot", chunk="_part").withColumn("slot", F.col("slot") - 1).drop("_group", "_own", "_part")


def stored_bytes(text: str) -> Column:
    """Bytes that a document takes in a shard: its text in UTF-8 and 16 more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Every document's place in shards of near equal bytes, equal texts together."""
    docs = read_table(spark, source_dir, "documents")
    table = stored(docs.select("doc_id", stored_bytes("text").alias("size"), F.crc32("text").alias("text_crc32"), F.md5("text").alias("digest")), "sizes")
    placed = assign_shards(table, "digest", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
