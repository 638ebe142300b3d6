"""Conversations as a tree of shared openings.

Conversations that begin with the same turns share the nodes of those turns, so
a model needs to read each shared opening only once. Whole conversations that
are identical collapse into one weighted sequence first; only one of each is cut
into its prefixes, and a node's figures are sums over the weighted sequences
that run through it.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.storage import stored
from tallystar.operators.ranking import chunked_running_sum

#: Conversations whose ids are listed in one piece, at most.
LIST_IDS = 10_000
NODE = ["depth", "name"]
NAME = "decimal(38,0)"


def _name(*parts: str | Column) -> Column:
    """A number of 95 bits for some values; the sum of its turns' numbers names a sequence."""
    low = F.xxhash64(F.lit(1), *parts).bitwiseAND(F.lit((1 << 31) - 1))
    return (F.xxhash64(*parts).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + low).cast("decimal(31,0)")


def prefixes(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(id, depth, name, parent, chars, before) for every turn: the sequences up to and before it, its length and that of all before it."""
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    placed = chunked_running_sum(said, "id", ["turn", "role", "text"], F.lit(1), "depth")
    own = placed.select("id", "depth", _name("depth", "role", "text").alias("own"), F.length("text").cast("long").alias("chars"))
    named = chunked_running_sum(stored(own, "turn-names"), "id", "depth", F.col("own"), "name")
    measured = chunked_running_sum(named, "id", "depth", F.col("chars"), "through")
    return measured.select("id", "depth", F.col("name").cast(NAME).alias("name"), (F.col("name") - F.col("own")).cast(NAME).alias("parent"),
                           "chars", (F.col("through") - F.col("chars")).alias("before"))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids that end there in ascending order, joined by commas.

    Ids are joined in pieces of at most ``LIST_IDS`` first, which then pass
    through the digest one after the other, so a list is never held whole.
    """
    piece = F.floor(F.col("id") / LIST_IDS).alias("piece")
    pieces = ends.groupBy(*NODE, piece).agg(F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, running = None, None
        for b in batches:
            done = []
            for depth, name, ids in zip(b["depth"], b["name"], b["ids"]):
                if (depth, name) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, name), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInPandas(digest, f"depth long, name {NAME}, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the tree: every distinct sequence of first turns, from the root without turns on.

    Turns follow ``turn``, null first, then role and text; null roles and texts
    count as empty; rows without a conversation are left out. ``conversations``
    may list further ids, which have no turns. Ids are integers.

    Columns: conv_id, the smallest id of a conversation that starts with the
    node's turns (its members), which names the node together with depth;
    parent_conv_id; n_convs, members; n_children; n_leaves, nodes without
    children in its subtree; saved_tokens, characters of its subtree that
    shared turns save; ends_sha256, digest of the ids that end at the node.
    No conversations give no rows.
    """
    steps = stored(prefixes(turns, conversation, turn, role, text), "conversation-prefixes")
    ids = steps.select("id").union(conversations.select(conversation).where(F.col(conversation).isNotNull())) if conversations else steps.select("id")
    last = steps.groupBy("id").agg(F.max(F.struct("depth", "name", (F.col("before") + F.col("chars")).alias("total"))).alias("end"))
    none = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast(NAME).alias("name"), F.lit(0).cast("long").alias("total"))
    ends = stored(ids.distinct().join(last, "id", "left").select("id", F.coalesce("end", none).alias("end")).select("id", "end.*"), "conversation-ends")

    # Identical conversations are one sequence, named by its smallest id and weighted by their number.
    sequences = stored(ends.groupBy(*NODE, "total").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "sequences")
    weighted = sequences.select("id", "weight", "total", F.col("depth").alias("length"))
    root = sequences.select("id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast(NAME).alias("name"), F.lit(None).cast(NAME).alias("parent"),
                            F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("before"))
    paths = stored(steps.unionByName(root).join(weighted, "id"), "sequence-prefixes")

    # A sequence owns the nodes whose smallest member it is: all from some depth on.
    proper = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(proper, NODE, "left_anti").select("id", F.lit(1).alias("leaf"))
    owners = paths.groupBy(*NODE).agg(F.min(F.struct("id", "total", "before")).alias("owner")).select("owner.*")
    owned = owners.groupBy("id").agg(F.max(F.col("total") - F.col("before")).alias("owned"))
    known = paths.join(leaves.join(owned, "id", "full"), "id", "left").fillna(0, ["leaf", "owned"])

    all_chars = F.sum(F.col("weight") * (F.col("total") - F.col("before")))
    first = F.min(F.struct("id", "owned", (F.col("total") - F.col("before")).alias("rest"))).alias("first")
    nodes = stored(known.groupBy(*NODE, "parent").agg(first, F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), all_chars.alias("all"), F.sum("owned").alias("owned"))
                   .withColumn("saved_tokens", F.col("all") - (F.col("owned") - F.col("first.owned") + F.col("first.rest"))), "prefix-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("first.id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = nodes.join(above, ["depth", "parent"], "left").join(below, NODE, "left").join(end_digests(ends), NODE, "left")
    return whole.select(F.col("first.id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
