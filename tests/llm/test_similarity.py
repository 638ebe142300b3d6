"""Near-duplicate operators against brute force over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tallystar.llm import fingerprints, simhash

SCHEMA = "doc_id long, text string, doc string, repeats int, line_no int"


def made_up(rng: random.Random, n: int) -> list[str]:
    """Texts of made-up words; later ones are often edited copies of earlier ones."""
    words, texts = [f"w{i}" for i in range(400)], []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            lines = [line.split(" ") for line in rng.choice(texts).split("\n")]
            for line in lines:
                if rng.random() < 0.5:
                    line[rng.randrange(len(line))] = rng.choice(words)
        else:
            lines = [[rng.choice(words[: rng.choice((20, 400))]) for _ in range(rng.choice((1, 4, 5, 9, 15, 16, 19, 20, 40, 90)))] for _ in range(rng.randrange(1, 6))]
        texts.append("\n".join(map(" ".join, lines)))
    return texts


def odd_rows(texts: list[str]) -> list[tuple]:
    """The texts with a null, empty and blank ones, a repeated row, a repeated key, a null key and a very long text."""
    rows = [(i, t, "a", 1, 1) for i, t in enumerate(texts)]
    return rows + [(500, None, None, None, None), (501, "", "a", 1, 1), (502, " \n\n ", "a", 1, 1), rows[0], (1, "other words here", "a", 1, 1), (None, texts[2], "a", 1, 1), (503, "long text " * 50_000, "a", 1, 1)]


def test_groups_equal_brute_force(spark):
    rows = odd_rows(made_up(random.Random(5), 150))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = simhash.near_duplicates(docs, 3, 2).collect()
    prints = np.array([simhash.simhash(r[1], 3) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    keys = np.array([np.inf if r[0] is None else r[0] for r in rows])
    while (new := np.array([keys[n].min() for n in near])).tolist() != keys.tolist():
        keys = new
    assert sorted((str(r[0]), int(k)) for r, k in zip(rows, keys)) == sorted((str(r.doc_id), r.component_id) for r in got)
    kept = simhash.keep_one_of_each(docs, 3, 2)
    assert kept.columns == docs.columns
    member = np.arange(len(rows))
    while ((new := np.array([member[n].min() for n in near])) != member).any():
        member = new
    assert kept.count() == len(set(member))


def test_simhash_counts_every_shingle():
    words = "The a\tb The a\tB c".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.simhash("The a\tb The a\tB c", 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0


def test_chains_cover_all_small_distances():
    free = simhash.open_segments(2)
    assert all(any({a, b} <= set(f) for f in free) for a in range(8) for b in range(8))


def test_large_bucket_is_linked_like_a_small_one():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 16, 3000).astype(np.uint64))
    bits = np.array([1 << i for i in range(16)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    lowest = values.copy()
    while ((new := np.array([lowest[n].min() for n in near])) != lowest).any():
        lowest = new
    assert (simhash.within_distance(values, bits, 2) == lowest).all()


def test_order_minhash_follows_edits(spark):
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(600))
    moved = text[len(text) // 2:] + " " + text[: len(text) // 2]
    rows = [(text, text), (text, text[:-300] + "x" * 300), (text, "unrelated " + "0123456789" * 90), (text, moved), (None, ""), ("", "a")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in pairs.coalesce(1).select(fingerprints.likeness(fingerprints.fingerprint_of("a"), fingerprints.fingerprint_of("b"))).collect()]
    assert got[0] == got[4] == 1.0 and got[5] < 1
    assert got[1] > 0.7 and got[2] < 0.1 and 0.3 < got[3]
