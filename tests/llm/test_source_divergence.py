"""The audit of sources against plain Python on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lapsewise.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def expected(rows, min_docs=3, top=200):
    fold = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    docs = [(lang or "", source or "", TERM.findall(fold(text or ""))) for _, text, lang, source, *_ in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = Counter(t for d in own for t in set(d[2]))
        kept = sorted(t for t, n in seen.items() if n >= min_docs)
        counts = defaultdict(Counter)
        for _, source, terms in own:
            counts[source].update(t for t in terms if seen[t] >= min_docs)
        whole = sum(counts.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in counts.items()}, share(whole)
        distance = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(sum(distance(p[t], other[t]) for t in kept), o) for o, other in shares.items() if o != s]
            terms = [(distance(p[t], q[t]), t) for t in kept if counts[s][t] and p[t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def rows(n: int) -> list[tuple]:
    """Texts of a few sources with words of their own, and odd rows: NULLs, repeats, no terms."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("x", "É", "Zz", "語")]
    out = []
    for i in range(n):
        source = f"s{pick.randrange(7)}"
        text = " 1,".join(pick.choice(words[hash(source) % 3 :: pick.randint(1, 3)]) for _ in range(pick.randint(0, 40)))
        out.append((i, text, pick.choice(["en", "de", None]), source, "clash", 1))
    return [*out, *out[:5], (None, None, None, None, None, None), (-1, "12 34 !!", "xx", "s0", None, 0), (-2, None, "xx", "s1", None, 0), (-3, "", "en", "no terms", None, 0)]


@pytest.mark.parametrize("groups, terms, held", [(32, 8192, 150_000), (2, 5, 10)])
def test_audit_matches_plain_sums(spark, monkeypatch, groups, terms, held):
    for name, value in (("GROUP_BLOCK", groups), ("TERM_BLOCK", terms), ("HELD_TERMS", held)):
        monkeypatch.setattr(source_divergence, name, value)
    made = rows(150)
    found = source_divergence.audit(spark.createDataFrame(made, SCHEMA), top=9).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(made, top=9)


def test_no_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts_stay_exact(spark):
    n, total = 9_100_000_000_000, 10_000_000_000_007
    row = spark.createDataFrame([(n, total, 5)], "n long, total long, terms long")
    assert row.select(source_divergence.share(*[row[c] for c in row.columns])).first()[0] == 1 + 10**9 * (n + 1) // (total + 5)
