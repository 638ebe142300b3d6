"""Spelling variants and shared openings against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tallystar.llm import prefix_tree, spelling


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("words_per_range", [2, 50_000])
def test_variants_equal_brute_force(spark, monkeypatch, words_per_range):
    monkeypatch.setattr(spelling, "WORDS_PER_RANGE", words_per_range)
    rng = random.Random(words_per_range)
    counts = {"".join(rng.choices("aab", k=rng.randrange(3, 7))): rng.choice((1, 2, 3, 30, 400, 5000)) for _ in range(150)}
    counts |= {"ñandú": 50, "nandú": 4, "x" * 5000: 2, "x" * 4999: 40}
    rows = [*counts.items(), ("aaa", 1), (None, 5), ("", 9)]
    counts["aaa"] = counts.get("aaa", 0) + 1
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"), least_letters=3).collect()
    assert {tuple(r) for r in got} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert len(got) == len(counts) and any(root(w) != form[w] for w in counts if form[w])


def test_words_keep_accented_capitals():
    assert spelling.words_of("Árbol's ÑANDÚ, x2y_Z\n") == ["Árbol", "s", "ÑandÚ", "x", "y", "z"]
    assert spelling.words_of(None) == []


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "LIST_IDS", 7)
    rng = random.Random(1)
    said = {c: [(rng.choice("ua"), "x" * rng.randrange(4)) for _ in range(rng.randrange(6))] for c in range(-20, 130)}
    said |= {c: said[3] for c in range(200, 240)}
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in said.items() for i, (r, t) in enumerate(turns)] + [(None, 1, "u", "y", 1)]
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> tuple[int, int]:
        found = [below(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in found) or 1, own + sum(saved for _, saved in found)

    expected = {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *below(n)) for n, m in members.items()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name int")
    ids = spark.createDataFrame([(c,) for c in said] + [(None,)], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids).collect()
    assert {tuple(r)[:-1] for r in got} == expected and len(got) == len(expected)
    ends = {(r.conv_id, r.depth): r.ends_sha256 for r in got}
    for node, m in members.items():
        last = ",".join(str(c) for c in sorted(m) if len(said[c]) == len(node))
        assert ends[min(m), len(node)] == hashlib.sha256(last.encode()).hexdigest()


def test_empty_tables(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
