"""The target-like draw against a plain version, with odd rows."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from ruleweave.llm import resampling


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain_draw(docs, target, percent, least, longest, buckets):
    bucket = lambda run: crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for text in texts for r in runs_of(text, longest)) for texts in ([x for _, x in docs], target))
    n, m = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, text in docs:
        runs = runs_of(text, longest)
        weight = sum(floor(1000 * log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in map(bucket, runs))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(runs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), len(words_of(text)) >= least))
    fitting = sorted([r for r in rows if r[4]], key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = fitting[:len(fitting) * percent // 100]
    return Counter([(*r[:4], k + 1) for k, r in enumerate(drawn)] + [(*r[:4], None) for r in fitting[len(drawn):]]
                   + [(*r[:4], None) for r in rows if not r[4]])


@pytest.mark.parametrize("longest, buckets", [(1, 50), (3, 100_000)])
def test_draw_equals_plain_version(spark, longest, buckets):
    rng = random.Random(1)
    words = ["The", "x1", "Über", "漢字", "a-b", "don't", "𝄞 z", "\x00", "[]"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words[i % 20:], k=rng.randrange(25)))) for i in range(150)]
    docs += docs[:4] + [(None, "one two three four five six"), (None, None), (500, ""), (501, " \n-- "), (502, "w1 " * 3000)]
    target = ["w1 w2 The x1", None, "", "w30 w31 a-b"]
    table = spark.createDataFrame([(*d, "kept", 7) for d in docs], "doc_id long, text string, filled string, n_words int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    options = dict(percent=40, least_words=5, run_words=longest, buckets=buckets)
    found = resampling.resample(table.repartition(4), wanted, **options).collect()
    assert Counter(map(tuple, found)) == plain_draw(docs, target, 40, 5, longest, buckets)
    assert resampling.resample(table.limit(0), wanted, **options).count() == 0
    assert resampling.resample(table, wanted.limit(0), **options).count() == len(docs)


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_pieces_lose_no_run(monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIECE_CHARS", 3)
    for text in ("a bb  ccc--dddddddddd e f g", "one", "", " - ", "é ü " * 9, "abcdefgh i"):
        n_words, found = resampling.RunBuckets(longest, 1000).of(text)
        assert n_words == len(words_of(text))
        assert Counter(found.tolist()) == Counter(crc32(r.encode()) % 1000 for r in runs_of(text, longest))
