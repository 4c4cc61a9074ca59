"""Likeness scores and the weighted draw against plain Python on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from lapsewise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, bucket string"


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target, percent=5):
    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([d[1] for d in docs], target))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    out, able = [], []
    for doc_id, text, *_ in docs:
        n_words, buckets = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        out.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n_words >= 20:
            able.append(out[-1])
    order = lambda r: (-r[3], r[0] is not None, r[0] or 0)
    for i, row in enumerate(sorted(able, key=order)[: percent * len(able) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, out), key=str)


def rows(n: int) -> list[tuple]:
    pick = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "Δέλτα", "e1", "zz", "naïve", "7"]
    texts = [pick.choice([" ", "--", "\n"]).join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(n)]
    odd = [(None, " ".join(words * 3)), (n, None), (n + 1, ""), (n + 2, "?!"), (3, texts[3]), (3, texts[3]), (n + 3, " ".join(pick.choices(words, k=90_000)))]
    return [(*r, "clash", "clash", "clash") for r in [*enumerate(texts), *odd]]


def test_draw_matches_a_plain_sort(spark):
    docs, target = rows(400), ["alpha beta alpha beta", None, "zz zz zz"]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 60, 100):
        found = resampling.resample(frame, wanted, percent=percent).collect()
        assert sorted(map(tuple, found), key=str) == expected(docs, target, percent)


def test_empty_tables_and_nothing_to_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).count() == 0
    few = spark.createDataFrame([(1, "one two", "", "", "")], SCHEMA)
    assert [r["rank"] for r in resampling.resample(few, none, percent=100).collect()] == [None]


def test_selected_key_is_the_kth(spark):
    pick = random.Random(8)
    keys = [(pick.randrange(4), None if i % 50 == 0 else i) for i in range(300)]
    frame = spark.createDataFrame(keys, "a long, b long").repartition(4)
    ordered = sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or 0))
    for k in (1, 2, 150, 299, 300):
        assert resampling.select_key(frame, ["a", "b"], k) == ordered[k - 1]
    assert resampling.select_key(frame, ["a", "b"], 0) is None


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "c", "déf", "gg1"], k=500))
    monkeypatch.setattr(resampling, "PIECE", 20)
    pieces = list(resampling.feature_buckets(text.encode()))
    assert len(pieces) > 50
    assert (sum(n for n, _ in pieces), sorted(b for _, found in pieces for b in found.tolist())) == (500, sorted(features(text)[1]))
