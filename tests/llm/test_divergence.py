"""The source audit against plain counting, with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ruleweave.llm import divergence

SCALE = 10**9


def plain_audit(rows, least, top):
    """``rows`` holds (text, lang, source)."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + SCALE * (c[t] + 1) // (total + len(kept)) for t in kept}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(whole)
        differ = lambda a, b: (a - b) ** 2 // b
        for s, c in groups.items():
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-differ(p[s][t], q[t]), t) for t in kept if c[t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", i, -v, n + 1) for n, (v, i) in enumerate(sorted(pairs))]
            terms.sort(key=lambda x: (x[0], x[1].encode()))
            out += [(lang, s, "term", i, -v, n + 1) for n, (v, i) in enumerate(terms[:top])]
    return Counter(out)


def test_audit_equals_plain_counting(spark):
    rng = random.Random(3)
    words = ["the", "Über", "漢字", "x1y", "a-b", "don't", "São", "THE", "z", "\x00q", "𝄞"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words[:6 + i % 25], k=rng.randrange(30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "ü", "", None])) for i in range(120)]
    rows += rows[:5] + [("12 34 --", "en", "numbers only"), (None, "fr", "a"), ("", "fr", "b"), ("one two", "it", "alone")]
    table = spark.createDataFrame([(*r, "kept", 1) for r in rows], "text string, lang string, source string, term string, count int")
    for top in (3, 200):
        found = divergence.audit_sources(table.repartition(3), top_terms=top).collect()
        assert Counter(map(tuple, found)) == plain_audit(rows, 3, top)
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_long_texts_are_split_piece_by_piece(monkeypatch):
    text = "ab cd  Ab\x00é cd efgh".encode()
    whole = divergence.count_terms(text)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 1)
    assert divergence.count_terms(text) == whole == {b"ab": 2, b"cd": 2, "é".encode(): 1, b"efgh": 1}


@pytest.mark.parametrize("limit", ["HELD_TERMS", "CELLS", "BLOCK_ROWS"])
def test_small_steps_give_the_same(spark, monkeypatch, limit):
    """Full counters and large languages are worked on in steps."""
    rows = [(f"alpha beta {'gamma ' * (i % 7)} {chr(97 + i % 5)}", "en", f"s{i % 4}") for i in range(40)]
    table = spark.createDataFrame(rows, "text string, lang string, source string")
    monkeypatch.setattr(divergence, limit, 5)
    assert Counter(map(tuple, divergence.audit_sources(table).collect())) == plain_audit(rows, 3, 200)
