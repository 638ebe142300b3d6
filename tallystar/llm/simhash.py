"""Near-duplicate documents by SimHash fingerprints, joined with pigeonring filtering.

Two fingerprints are linked if few bits differ. Their segments form a ring. If
at most d bits differ in all, the ring has a starting point from which every
chain of l consecutive segments holds at most l/m of d differing bits, for all
l up to the number m of segments. So chains begin with equal segments and allow
a differing one only once their budget has grown to a whole bit. Every way that
such a chain can go leaves some segments equal; those are the keys of an exact
join, and pairs that break a chain's budget never meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.components import connected_components
from tallystar.llm.storage import stored
from tallystar.sources.extract import read_table

FINGERPRINT_BITS, SEGMENTS = 64, 8
WIDTH = FINGERPRINT_BITS // SEGMENTS
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles, repeats included, with A-Z lower-cased; 0 without words.

    Words are separated by ASCII white space. A text with fewer words than a
    shingle is one shingle. A bit is set if more than half of the shingles'
    XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else (b" ".join(words),)
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.add.reduce(np.unpackbits(hashes, axis=1), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_of(text: str | Column, shingle_words: int) -> Column:
    """The SimHash of each whole text as a signed 64-bit integer; null texts count as empty."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(F.col(text) if isinstance(text, str) else text)


def open_segments(max_bits: int) -> list[tuple[int, ...]]:
    """The sets of segments that may differ on some chain within its budgets, largest sets only.

    On a chain from ``start``, the l-th segment may differ if the budget
    l * max_bits / SEGMENTS covers all differing segments so far.
    """
    found = set()
    for start in range(SEGMENTS):
        for steps in combinations(range(1, SEGMENTS + 1), max_bits):
            if all(n <= step * max_bits / SEGMENTS for n, step in enumerate(steps, 1)):
                found.add(tuple(sorted((start + step - 1) % SEGMENTS for step in steps)))
    return sorted(found)


def within_distance(values: np.ndarray, free_bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct fingerprints that differ in ``free_bits`` only: the lowest one reachable over links from each."""
    if len(values) <= 128:
        pairs = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= max_bits, 1))
    else:  # look each possible neighbour up, so that work doesn't grow with the square
        masks = [np.bitwise_or.reduce(c) for n in range(1, max_bits + 1) for c in combinations(free_bits, n)]
        near = values[:, None] ^ np.array(masks, np.uint64)
        at = np.minimum(np.searchsorted(values, near), len(values) - 1)
        rows, cols = np.nonzero(values[at] == near)
        pairs = np.stack((rows, at[rows, cols]), 1)
    lowest = np.arange(len(values))
    while len(pairs):
        new = lowest.copy()
        np.minimum.at(new, pairs[:, 0], lowest[pairs[:, 1]])
        np.minimum.at(new, pairs[:, 1], lowest[pairs[:, 0]])
        new = new[new]
        if (new == lowest).all():
            break
        lowest = new
    return values[lowest]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within ``max_bits`` of each other.

    A bucket holds the fingerprints that agree in all but ``max_bits``
    segments, so at most 2**(max_bits * WIDTH) distinct ones. It gives one link
    for each of its fingerprints at most: to the lowest one it can reach there.
    """
    choices = open_segments(max_bits)
    masks = [sum(((1 << WIDTH) - 1) << (WIDTH * s) for s in free) for free in choices]
    signed = [int(np.uint64(~m & (2**64 - 1)).view(np.int64)) for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("chain"), F.col("print").bitwiseAND(F.lit(keep)).alias("key")) for i, keep in enumerate(signed)])
    buckets = (prints.select("print", F.explode(keys).alias("k")).groupBy("k.chain", "k.key")
               .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))

    def join(batches):
        for b in batches:
            a, low = [], []
            for chain, found in zip(b["chain"], b["prints"]):
                values = np.sort(np.asarray(found, np.int64).view(np.uint64))
                bits = np.array([1 << i for i in range(64) if masks[chain] >> i & 1], np.uint64)
                reached = within_distance(values, bits, max_bits)
                a.append(values[values != reached])
                low.append(reached[values != reached])
            yield pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(low).view(np.int64)})

    return buckets.select("chain", "prints").mapInPandas(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fingerprint, component_id) per document: documents linked at ``max_bits`` or fewer differing bits share a component.

    component_id is the smallest key reachable over links, the document's own
    included. Equal texts are linked; so are all texts without a word.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint_of(text, shingle_words).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("first"))
    groups = connected_components(links(distinct, max_bits))
    member = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    found = member.join(lowest, "component").select("print", "component_id")
    return prints.join(found, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_bits: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The document with the smallest key of every group of near duplicates, and one of each repeated row."""
    columns = [F.col(key).alias("key"), F.xxhash64(text).alias("hash")]
    named = docs.select(F.struct(*columns).alias("id"), F.col(text).alias("text"), F.struct("*").alias("row"))
    first = near_duplicates(named, shingle_words, max_bits, "text", "id").where("id = component_id").select("id").distinct()
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id")).alias("copy")
    return named.select("id", "row").join(first, "id", "left_semi").select("row", copy).where("copy = 1").select("row.*")


def link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
