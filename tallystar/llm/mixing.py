"""Mixing sources of documents to target weights.

Each source is an endless stream: its documents in a random order, over and
over. The mix takes the first words of every stream, up to the source's target.
Streams are cut into blocks, and a splitting tree deals the blocks to the output
shards: at each node the number of blocks that go left is drawn for all sources
at once from the multivariate hypergeometric distribution, as if all blocks had
been shuffled together. Shards are then shuffled on their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil, gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.storage import stored
from tallystar.operators.ranking import chunked_running_sum
from tallystar.sources.extract import read_table

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_CHUNK = 50_000
#: Shards to deal to unless told otherwise: as many as keep each near this many words, and no fewer than the second figure.
WORDS_PER_SHARD, LEAST_SHARDS = 20_000_000, 64


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: shares of the total by weight, none above ``most_repeats`` times its size.

    What a source cannot give is shared among the others by weight.
    """
    left, free, targets = float(sum(sizes.values())), dict(weights), {}
    while free:
        unit = left / (sum(free.values()) or 1)
        full = [s for s, w in free.items() if w * unit > most_repeats * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in free.items()}
        for s in full:
            targets[s] = float(most_repeats * sizes[s])
            left -= targets[s]
            del free[s]
    return targets


def deal(blocks: np.ndarray, source: np.ndarray, place: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """The shard of the ``place``-th block of ``source``, for arrays of both; ``blocks`` counts each source's blocks.

    Every shard gets the same number of blocks, to within one. A node's draw
    depends on the seed and its shards only, so tasks agree without talking.
    """
    shard = np.zeros(len(source), np.int32)

    def split(rows: np.ndarray, place: np.ndarray, counts: np.ndarray, low: int, high: int) -> None:
        if high - low == 1 or not len(rows):
            shard[rows] = low
            return
        middle = (low + high) // 2
        n = int(counts.sum())
        left_size = (n * (middle - low) + (high - low) // 2) // (high - low)
        left = np.random.default_rng((seed, low, high)).multivariate_hypergeometric(counts, left_size, method="marginals")
        goes_left = place < left[source[rows]]
        split(rows[goes_left], place[goes_left], left, low, middle)
        split(rows[~goes_left], (place - left[source[rows]])[~goes_left], counts - left, middle, high)

    split(np.arange(len(source)), place, blocks, 0, shards)
    return shard


def mix(docs: DataFrame, size: str, weigh: Callable[[Iterable[str | None]], dict[str | None, float]], source: str = "source",
        key: str = "doc_id", most_repeats: int = 3, shards: int | None = None, block_words: int = 1 << 16, seed: int = 7) -> DataFrame:
    """The mixed documents, one row for each time a document is taken, shuffled within each shard.

    ``size`` names the column with a document's words, ``weigh`` gives each
    source's weight. Added columns: source_size, target, words (how many of the
    document's words are taken: all of them but for the last document of a
    source) and shard; columns of ``docs`` with these names are replaced. A null source is a source; documents without words are
    taken with their neighbours. Sources are the few named parts of a corpus:
    their sizes are held on the driver and number at most some thousands.
    """
    sizes = dict(docs.groupBy(source).agg(F.sum(size)).collect())
    if not sizes:
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "words": F.lit(0).cast("long"), "shard": F.lit(0)})
    targets = capped_targets(sizes, weigh(sizes), most_repeats)
    shards = shards or max(LEAST_SHARDS, ceil(sum(targets.values()) / WORDS_PER_SHARD))
    block_words = max(block_words, ceil(sum(targets.values()) / 5e8))  # numpy draws from fewer than a billion
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = np.array([max(1, ceil(round(targets[s]) / block_words)) for s in names])
    plan = docs.sparkSession.createDataFrame([(s, i, sizes[s], targets[s]) for i, s in enumerate(names)],
                                             f"_name {docs.schema[source].dataType.simpleString()}, _source int, source_size long, target double")

    chunks = max(1, docs.count() // ROWS_PER_CHUNK)
    placed = docs.drop("source_size", "target", "words", "shard").join(plan, F.col(source).eqNullSafe(F.col("_name"))).drop("_name")
    placed = placed.withColumn("_draw", F.xxhash64(key, F.lit(seed))).withColumn("_part", F.pmod("_draw", F.lit(chunks)))
    placed = chunked_running_sum(placed, "_source", ["_draw", key], F.col(size), "_end", chunk="_part")
    times = F.array(*[F.lit(i) for i in range(most_repeats)])
    taken = placed.withColumn("_time", F.explode(times)).withColumn("_start", F.col("_time") * F.col("source_size") + F.col("_end") - F.col(size))
    taken = taken.where((F.col("_start") < F.round("target")) | ((F.col("source_size") == 0) & (F.col("_time") == 0)))
    taken = taken.withColumn("words", F.least(F.col(size), F.round("target").cast("long") - F.col("_start")))

    steps = np.array([next(a for a in range(int(n * 0.618) + 1, 2 * int(n) + 2) if gcd(a, int(n)) == 1) for n in blocks])

    @F.pandas_udf("int")
    def shard_of(sources: pd.Series, starts: pd.Series) -> pd.Series:
        of = sources.to_numpy()
        block = np.minimum(starts.to_numpy() // block_words, blocks[of] - 1)
        return pd.Series(deal(blocks, of, (block * steps[of] + seed) % blocks[of], shards, seed))

    dealt = taken.withColumn("shard", shard_of("_source", "_start")).withColumn("_draw", F.xxhash64("_draw", "_time"))
    return dealt.repartition(shards, "shard").sortWithinPartitions("shard", "_draw").drop("_source", "_draw", "_end", "_time", "_start")


def five_two_one(sources: Iterable[str | None]) -> dict[str | None, float]:
    """Weights 5, 2, 1, 5, ... for the sources by code point, null last."""
    return {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2 and 1 takes."""
    docs = read_table(spark, source_dir, "documents")
    named = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("name"))
    copy = F.row_number().over(Window.partitionBy("name").orderBy("source", "size"))  # tells repeated rows apart
    sized = stored(named.withColumn("row", F.struct("name", copy.alias("copy"))).drop("name"), "sizes")
    mixed = mix(sized, "size", five_two_one, key="row")
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    names = {s: n for s, n in sources.collect()}
    targets = capped_targets(names, five_two_one(names), 3)
    plan = spark.createDataFrame([(s, names[s], targets[s]) for s in names], "name string, source_size long, target double")
    return (sized.join(taken, "row", "left").join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
