"""Personal data against plain regular expressions, and words that give an owner away. All data is made up for the test."""

from __future__ import annotations

import random
import re

from tallystar.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    found = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(found))]
        return 12 <= len(found) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(found) <= 15


def test_forms_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a.b", "@", "x-1.org", ".", "_", " ", "-", "+", "4111 1111 1111 1111", "0", "255", "256", "1.2.3.4", "+1 (555) 010-99", "99", "é", "😀", "\n", "\\", "0001"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(3000)]
    texts += ["", "a@b.c_d@e.f", "1" * 60_000, "1." * 60_000, "a" * 60_000, "a@" + "b." * 60_000, "+1" + " " * 60_000, "x@y.z " * 2000, None]
    got = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        if len(r.text or "") >= 50_000:
            continue  # only its time matters
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, r.text or "") if passes(kind, m[0])]
        assert [tuple(s)[:4] for s in r.personal_data if s.kind != privacy.TERM] == sorted(spans), r.text


def test_names_that_reveal_a_number_are_taken_out(spark):
    rng = random.Random(2)
    common = ["".join(rng.choices("abcdefghij", k=3)) for _ in range(40)]
    say = lambda n: " ".join(rng.choices(common, k=n))
    owned = [f"{say(30)} call Zuleika at +44 20 7946 0958 {say(30)}" for i in range(12)]
    copies = [f"{say(5)} Unique copied words a.b@example.org {say(5)}"] * 50
    clean = [say(40) for _ in range(300)] + ["Zuleika " + say(40)]
    rows = [(i, t, "x", 1) for i, t in enumerate(owned + copies + clean)] + [(None, None, None, None), (0, owned[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string, id int")
    cleaned = privacy.sanitise(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.count() == len(rows) and texts[None] is None
    for i, t in enumerate(owned):
        assert "[phone]" in texts[i] and "Zuleika" not in texts[i] and "+44" not in texts[i]
        assert texts[i].startswith(t[:80]) and texts[i].endswith(t[-80:])
    assert all(texts[i + 12] == t.replace("a.b@example.org", "[email]") for i, t in enumerate(copies))
    assert all(texts[i + 62] == t for i, t in enumerate(clean[:-1]))
    assert "Zuleika" not in texts[62 + 300]


def test_search_for_revealing_words_keeps_plans_small(spark):
    rows = [(i, f"Text {i} of Zuleika, a.b@example.org, number {i}") for i in range(5)]  # made-up address
    texts = spark.createDataFrame(rows, "id long, text string")
    terms = privacy.revealing_terms(privacy.entities_in(texts), texts, 0.0, 0.95, 3)
    assert {r.term for r in terms.collect()} >= {"zuleika"}
    assert len(terms._jdf.queryExecution().optimizedPlan().toString()) < 100_000


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert privacy.find_personal_data(none).count() == privacy.sanitise(none).count() == 0
