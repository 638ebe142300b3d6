"""Finding test items of benchmarks in training documents, edited copies included.

Short word n-grams that chance would hardly repeat in a corpus of this size
seed the search. Where one turns up in a document, Smith-Waterman alignment
compares the whole item with the words around it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from functools import cache
from heapq import heappop, heappush
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.ngrams import code_points
from tallystar.sources.extract import read_table

MATCH, MISMATCH, GAP = 2, -1, -1
#: Test items are searched for in blocks of this many bytes of text, each of which every task can hold.
BLOCK_BYTES = 16 << 20
MATCHES = "array<struct<item_id: long, score: double, first_word: int, last_word: int>>"


@cache
def _word_characters() -> np.ndarray:
    """Every code point that may stand in a word as itself, and all others as a space."""
    return code_points(re.sub(r"\W", " ", "".join(map(chr, range(sys.maxunicode + 1)))))


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    return _word_characters()[code_points((text or "").lower())].tobytes().decode("utf-32-le", "surrogatepass").split()


def word_counts(docs: DataFrame, vocabulary: set[str], text: str = "text") -> tuple[int, dict[str, int]]:
    """Words in the whole corpus, and how often each word of the vocabulary occurs in it."""

    def count(batches):
        seen = Counter()
        for b in batches:
            for t in b["text"]:
                seen.update(words_of(t))
                if len(seen) > 1_000_000:
                    yield totals(seen)
                    seen = Counter()
        yield totals(seen)

    def totals(seen: Counter) -> pd.DataFrame:
        known = {w: seen[w] for w in seen.keys() & vocabulary}
        return pd.DataFrame({"word": [None, *known], "n": [seen.total(), *known.values()]})

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(found.collect())
    return counts.pop(None, 0) or 0, counts


def rare_seeds(words: list[str], total: int, counts: dict[str, int], shortest: int = 3) -> list[tuple[int, int]]:
    """(start, end) of an item's seeds: from each word on, the shortest n-gram expected less than once in the corpus by chance.

    An item too common for that is one seed as a whole.
    """
    seeds, weight = [], [log(max(1, counts.get(w, 0)) / max(1, total)) for w in words]
    for start in range(len(words)):
        end = start + shortest
        while end <= len(words) and log(max(1, total)) + sum(weight[start:end]) >= 0:
            end += 1
        if end <= len(words):
            seeds.append((start, end))
    return seeds or [(0, len(words))] * bool(words)


def align(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in the window."""
    places = np.arange(len(window) + 1) * -GAP
    row, best, end = np.zeros(len(window) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(window == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + places) - places
        if (top := row.max()) > best:
            best, end = int(top), int(row.argmax())
    return best, end


def copies(item: list[str], words: list[str], starts: list[int], least: float) -> list[tuple[int, int, int]]:
    """(score, first word, last word) of every copy of an item that begins near one of the ascending starts, best first.

    Copies share no words: where two alignments do, the better one counts, and
    the words that it leaves free are searched again.
    """
    slack, enough = 3 + len(item) // 4, least * MATCH * len(item)
    code = {w: k for k, w in enumerate(dict.fromkeys(item))}
    wanted, used, waiting, found = np.array([code[w] for w in item]), np.zeros(len(words), bool), [], []

    def search(low: int, high: int) -> None:
        if (high - low) * MATCH < enough:
            return
        window = np.array([code.get(w, -1) for w in words[low:high]])
        score, end = align(wanted, window)
        if score and score >= enough:
            heappush(waiting, (-score, low + end - align(wanted[::-1], window[:end][::-1])[1], low + end - 1, low, high))

    covered = -len(item)
    for start in starts:
        if start > covered:
            covered = start + slack // 2
            search(max(0, start - slack), min(len(words), start + len(item) + slack))
    while waiting:
        score, first, last, low, high = heappop(waiting)
        if not used[first:last + 1].any():
            used[first:last + 1] = True
            found.append((-score, first, last))
        edges = (np.flatnonzero(np.diff(used[low:high], prepend=True, append=True)) + low).tolist()
        for free in zip(edges[::2], edges[1::2]):
            search(*free)
    return found


class ItemFinder:
    """Finds the items of one block of test items in texts."""

    def __init__(self, items: list[tuple[int, list[str]]], total: int, counts: dict[str, int]):
        self.items, self.anchors = items, defaultdict(list)
        for n, (_, words) in enumerate(items):
            for start, end in rare_seeds(words, total, counts):
                at = min(range(start, end), key=lambda i: counts.get(words[i], 0))  # looked for first: the seed's rarest word
                self.anchors[words[at]].append((n, at, start, end))

    def find(self, text: str | None, least: float) -> list[tuple[int, float, int, int]]:
        """(item_id, score, first word, last word) of each copy of an item in a text that scores at least ``least``."""
        words, anchors, offsets = words_of(text), self.anchors, defaultdict(set)
        for i in [i for i, w in enumerate(words) if w in anchors]:
            for n, at, start, end in anchors[words[i]]:
                if i >= at - start and words[i - at + start: i - at + end] == self.items[n][1][start:end]:
                    offsets[n].add(i - at)
        found = []
        for n, starts in offsets.items():
            item_id, item = self.items[n]
            found += [(item_id, score / MATCH / len(item), first, last) for score, first, last in copies(item, words, sorted(starts), least)]
        return found


def items_in(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, text: str = "text") -> Column:
    """For each document of ``docs``, the test items it holds: array of (item_id, score, first_word, last_word).

    score is the alignment score as a share of a perfect copy's; first_word
    and last_word are places among the text's words. Null and empty texts and
    items match nothing; repeated items are reported once for each, and so is
    every copy of an item that shares no word with a better one.
    """
    rows, size = benchmark.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, ceil(size / BLOCK_BYTES), ceil(rows / 1_000_000))
    found = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        items = [(i, w) for i, t in part.orderBy("item_id", "text").collect() if (w := words_of(t))]
        total, counts = word_counts(docs, {w for _, words in items for w in words}, text)
        found.append(_search(ItemFinder(items, total, counts), least_score)(F.col(text)))
    return F.concat(*found)


def _search(finder: ItemFinder, least_score: float):
    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "first_word", "last_word")
        return pd.Series([[dict(zip(names, m)) for m in finder.find(t, least_score)] for t in texts], dtype=object)

    return search


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document that holds a test item of the benchmark: doc_id, item_id, score and the place of the copy."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", items_in(docs, read_table(spark, source_dir, "benchmark")).alias("found"))
    return found.select("doc_id", F.inline("found"))
