"""Grouping spelling variants: words that differ in one letter from a far more frequent word.

All words form two tries, one read forwards and one backwards, whose nodes are
numbered. A place in a word is then a pair of integers: the node of the letters
before it and the node of those after it. Two words differ in one replaced
letter if they share such a pair around one skipped letter each, and in one
inserted letter if the pair around a skipped letter of the longer word is the
pair at a place between two letters of the shorter one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import takewhile
from math import ceil, log, log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.storage import stored

#: Runs of Latin letters, accented ones included, once A to Z are lower-case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words whose trie nodes one task numbers at a time, on average.
WORDS_PER_RANGE = 50_000


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters with A to Z lower-cased and all other letters as they are."""
    return LETTERS.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def shared_letters(a: str, b: str) -> int:
    """Letters that two words have in common from their start on."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def number_nodes(words: Iterable[str], number: int, before: str = "", path: list[int] | None = None,
                 after: str = "", ahead: list[int] | None = None) -> Iterator[list[int]]:
    """For each of the ascending words, the numbers of the trie nodes on its path; new nodes count up from ``number``.

    Only the path to the last word is kept, as later words share no others.
    ``path`` and ``ahead`` are the known paths of a word before and one after.
    """
    path, ahead = path or [], ahead or []
    for word in words:
        known = path[: shared_letters(before, word)]
        known += ahead[len(known): shared_letters(after, word)]
        new = len(word) - len(known)
        before, path = word, known + list(range(number, number + new))
        number += new
        yield path


def trie_paths(words: DataFrame, backwards: bool) -> DataFrame:
    """(word, nodes): the node numbers after 0, 1, 2, ... letters of each word, read forwards or backwards.

    Words are numbered in ranges of their order. The few words that open a
    range are numbered beforehand, so that neighbouring ranges agree on the
    nodes they share.
    """
    read = F.reverse("word") if backwards else F.col("word")
    chosen = words.select(read.alias("word")).where(F.pmod(F.xxhash64("word"), F.lit(WORDS_PER_RANGE)) == 0)
    opening = ["", *sorted(r.word for r in chosen.collect())]
    paths = [*number_nodes(opening, 1), []]
    first = 1 + sum(map(len, paths))

    @F.pandas_udf("int")
    def range_of(found: pd.Series) -> pd.Series:
        return found.map(lambda word: bisect_right(opening, word) - 1).astype("int32")

    def number(rows: pd.DataFrame) -> pd.DataFrame:
        at, rows = int(rows["range"].iloc[0]), rows.sort_values("read")
        after = opening[at + 1] if at + 1 < len(opening) else ""
        nodes = number_nodes(rows["read"], first + (at << 32), opening[at], paths[at], after, paths[at + 1])
        return pd.DataFrame({"word": rows["word"], "nodes": [[0, *path] for path in nodes]})

    dealt = words.select("word", read.alias("read")).withColumn("range", range_of("read"))
    return dealt.groupBy("range").applyInPandas(number, "word string, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each word with near ones: how many, and (-n, word) of the most frequent.

    The words around one skipped letter differ in that letter only, so there
    are at most as many as there are letters. Each learns its figures from the
    two most frequent ones; no pairs are made.
    """
    tries = trie_paths(words, False).join(trie_paths(words, True).withColumnRenamed("nodes", "back"), "word").join(words, "word")
    after = F.slice(F.reverse("back"), 2, F.size("back"))  # the node after each letter; the last entry of "back" is the whole word
    places = F.transform("nodes", lambda node, i: F.struct(node.alias("prefix"), F.get(F.reverse("back"), i).alias("suffix"), F.lit(False).alias("skips"), F.lit(True).alias("opens")))
    # Skipping any letter of a run of equal ones leaves the same word; the run's first letter stands for it.
    skips = F.transform(after, lambda node, i: F.struct(F.get("nodes", i).alias("prefix"), node.alias("suffix"), F.lit(True).alias("skips"),
                                                        ((i == 0) | (F.get("letters", i) != F.get("letters", i - 1))).alias("opens")))
    keyed = tries.withColumn("letters", F.split("word", "")).select("n", "word", F.inline(F.concat(places, skips)))
    entry = F.struct((-F.col("n")).alias("less"), "word", "opens")
    groups = keyed.groupBy("prefix", "suffix").agg(
        F.array_sort(F.collect_list(F.when(F.col("skips"), entry))).alias("longer"), F.min(F.when(~F.col("skips"), entry)).alias("shorter"))
    groups = groups.where((F.size("longer") > 1) | ((F.size("longer") > 0) & F.col("shorter").isNotNull()))

    def best(*entries):
        return F.array_min(F.array_compact(F.array(*[F.when(e.isNotNull(), F.struct(e["less"].alias("less"), e["word"].alias("word"))) for e in entries])))

    top, second, shorter = F.get("longer", F.lit(0)), F.get("longer", F.lit(1)), F.col("shorter")
    inserted = F.filter("longer", lambda e: e["opens"])
    of_longer = F.transform("longer", lambda e: F.struct(
        e["word"].alias("word"), (F.size("longer") - 1 + (e["opens"] & shorter.isNotNull()).cast("int")).alias("near"),
        best(F.when(e["word"] == top["word"], second).otherwise(top), shorter).alias("best")))
    of_shorter = F.when(shorter.isNotNull() & (F.size(inserted) > 0), F.struct(shorter["word"].alias("word"), F.size(inserted).alias("near"), best(F.get(inserted, F.lit(0))).alias("best")))
    found = groups.select(F.inline(F.array_compact(F.array_append(of_longer, of_shorter)))).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word (word, n) that is long and frequent enough; counts of repeated rows add up.

    Near words differ by one inserted, deleted or replaced letter; n_near
    counts them. form is the most frequent near word (ties: the first by code
    point) if it is at least ``dominance`` times as frequent, and form_n its
    count. root is the end of the chain of forms, or the word itself. Null and
    empty words are left out.
    """
    counted = stored(words.where(F.length("word") >= max(1, least_letters)).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words")
    near = counted.join(near_words(counted), "word", "left").withColumn("form_n", -F.col("best.less"))
    dominated = F.col("form_n") >= dominance * F.col("n")
    found = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(dominated, F.col("best.word")).alias("form"),
                               F.when(dominated, F.col("form_n")).alias("form_n")), "word-forms")

    # Counts grow by ``dominance`` with every step of a chain, which bounds its length; each join doubles the steps taken.
    steps = log(max(2, counted.agg(F.max("n")).first()[0] or 0), dominance) + 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
