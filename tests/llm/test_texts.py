"""Text operators against plain Python on small, partly odd rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapsewise.llm import backoff_lm, line_quality, order_minhash, pii, token_store, toxicity, word_bpe, word_tables
from lapsewise.session import scratch_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _text string"


def prose(n: int, seed: int = 0) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n)) + "."


LONG = prose(300, 1)
TEXTS = [
    None, "", "   \n\t ", "a", "<|endoftext|> x  \n   y", LONG, LONG, LONG.replace(" a", " zz", 3), prose(20_000, 2),
    "one two three four five six " * 4, "a | b | c | d | e | f\n" + prose(60, 3), "©é😀 Σς İ don't we'll 12 345  !!! aaaa",
    "mail me@example.com or +1 (202) 555-0100, card 4111 1111 1111 1111, host 10.0.0.1", "\x00\x1c" + prose(12, 4) + "\n\n" + prose(12, 4),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", "s", len(t or ""), "clash") for i, t in enumerate(TEXTS)], SCHEMA)


def measures(text: str) -> tuple:
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(docs):
    for r in line_quality.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(TEXTS[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_quality_filter_cleans_lines(docs):
    kept = {r.doc_id: r for r in line_quality.filter_documents(docs).collect()}
    assert {5, 6, 7, 8, 10} <= set(kept) and not {0, 1, 2, 3, 9} & set(kept)
    assert kept[10].text == prose(60, 3) and kept[10].n_chars == len(kept[10].text) and kept[10]._text == "clash"
    assert line_quality.filter_documents(docs.limit(0)).columns == docs.columns


def test_long_lines_may_mention_page_furniture(spark):
    article, recipe = prose(400, 60) + " The privacy policy. " + prose(400, 61), "\n".join(f"{prose(15, k)} Cookie dough {prose(15, k + 30)}" for k in range(9))
    texts = [article, recipe, prose(60, 62) + "\nWe use cookies. Read our privacy policy."]
    kept = {r.doc_id: r.text for r in line_quality.filter_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert kept == {0: article, 1: recipe, 2: prose(60, 62)}


def backoff_scores(texts: dict[int, str]) -> dict[int, float]:
    words = {i: t.split() for i, t in texts.items()}
    pairs = {i: list(zip([None, *w], w)) for i, w in words.items()}
    single, double = Counter(x for w in words.values() for x in w), Counter(x for p in pairs.values() for x in p)
    single[None] = sum(map(bool, words.values()))
    total, spread = sum(map(len, words.values())), Counter(x for p in pairs.values() for x in set(p))
    value = lambda x, y: double[x, y] / single[x] if spread[x, y] > 1 else backoff_lm.ALPHA * single[y] / total
    return {i: sum(np.log(value(*x)) for x in p) for i, p in pairs.items()}


@pytest.mark.parametrize(("common", "listed"), [(1e-3, 1e-6), (0.02, 0.002), (0.9, 0.8)])
def test_backoff_scores_follow_the_definition(spark, monkeypatch, common, listed):
    monkeypatch.setattr(backoff_lm, "COMMON", common)
    monkeypatch.setattr(backoff_lm, "LISTED", listed)
    pick = random.Random(6)
    texts = {i: " ".join(str(int(pick.paretovariate(0.6))) for _ in range(100)) for i in range(40)} | {40: "", 41: "once", 42: "1 1 1"}
    got = {r.doc_id: r for r in backoff_lm.score(spark.createDataFrame([*texts.items(), (43, None)], "doc_id long, text string")).collect()}
    assert {i: got[i].log_score for i in texts} == pytest.approx(backoff_scores(texts))
    assert (got[43].n_words, got[43].log_score, got[43].perplexity) == (0, 0, None) and got[42].n_words == 3


def test_backoff_scores_of_texts_without_words_and_of_text_ids(spark):
    empty = spark.createDataFrame([("a", ""), ("b", None)], "doc_id string, text string")
    assert [tuple(r) for r in backoff_lm.score(empty).orderBy("doc_id").collect()] == [("a", 0, 0.0, None), ("b", 0, 0.0, None)]
    texts = {"a": "x y z x y", "b": "x y", "c": "z"}
    got = {r.doc_id: r.log_score for r in backoff_lm.score(spark.createDataFrame([*texts.items()], "doc_id string, text string")).collect()}
    assert got == pytest.approx(backoff_scores(texts))


def test_spans_equal_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def sound(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        return kind == "email" or (10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and pii.luhn(digits))

    pick, automaton = random.Random(5), pii.build_automaton()
    parts = ["1", "25", "0", "255", ".", ".", "-", " ", "+", "@", "a", "b.c", "4111 1111 1111 1111", "(", "é", "\n", "+1 202 555 0100"]
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        plain = sorted((m.start(), i, m.end()) for i, k in enumerate(patterns) for m in re.finditer(patterns[k], text) if sound(k, m[0]))
        assert [(a, pii.KINDS.index(k), b) for k, a, b in pii.find_spans(text, automaton) if k in patterns] == plain


def test_secrets_in_usual_forms():
    # All credentials here are made up for the test.
    found = {
        '{"api_key": "Zx81Qp04Lm77Tr29"}': "Zx81Qp04Lm77Tr29", "'token' : 'abcdefghij0123456789'": "abcdefghij0123456789",
        "password: sunny-42day.": "sunny-42day", '{"password": "Tr0ub4dor&3", "a": 1}': "Tr0ub4dor&3", "PASSWD=9lives!": None,
        "Passwd=19lives!x": "19lives!x", "password=jo.doe77": "jo.doe77", "password: required.": None, "password = abcdefghijklmnopqrst": "abcdefghijklmnopqrst", "token = short1234": None,
    }
    automaton = pii.build_automaton()
    for text, secret in found.items():
        assert [text[a:b] for kind, a, b in pii.find_spans(text, automaton) if kind == "secret"] == ([secret] if secret else []), text


def test_redaction(docs):
    masked = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert masked[12] == "mail <email> or <phone>, card <card>, host <ip>"
    assert masked[0] is None and masked[5] == LONG


def tokenizer(name: str) -> tuple[Tokenizer, str]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), word_bpe.read_spec(path)


def test_token_store_round_trip(spark, docs):
    plain, spec = tokenizer("byte_bpe_50k.json")
    path = scratch_path(spark, "test-store")
    token_store.write_store(docs, path, spec)
    index, start = {r.doc_id: r for r in token_store.store_index(spark, path).collect()}, 0
    ids = {r.doc_id: r.ids for r in token_store.read_store(spark, path).collect()}
    for i, text in enumerate(TEXTS):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids[i] == want
        assert (index[i].start, index[i].n_tokens, index[i].ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_starts_follow_the_files_where_ids_repeat(spark):
    """Each document is where its start says, in the ids of all files put one after the other."""
    rows = [(i * i % 97 if i % 5 else None, prose(i % 9, i)) for i in range(200)]
    path = scratch_path(spark, "repeated-ids")
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, tokenizer("byte_bpe_50k.json")[1])
    files = {}
    for r in token_store.read_store(spark, path).coalesce(1).collect():
        files.setdefault(r.file, []).append(r)
    ids = [x for _, rows in sorted(files.items()) for r in rows for x in r.ids]
    index = token_store.store_index(spark, path).collect()
    assert sum(r.n_tokens for r in index) == len(ids)
    for r in index:
        assert zlib.crc32(np.array(ids[r.start : r.start + r.n_tokens], "<u4").tobytes()) == r.ids_crc32


def test_packing_keeps_all_lengths():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    counts = np.array([*range(len(numbers) + 1), 0, 3])
    control, data = token_store.pack(np.concatenate([numbers[:n] for n in counts]), counts)
    for n, c, d in zip(counts, control.to_pylist(), data.to_pylist()):
        assert len(c) == -(-n // 4)
        assert (token_store.unpack(c, d, n) == numbers[:n]).all()


def test_pair_index_equals_the_tokenizer(docs):
    plain, spec = tokenizer("word_bpe_49k.json")
    for r in word_bpe.encode_documents(docs, spec).collect():
        ids = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_encoders_stay_within_their_memory(monkeypatch):
    """Tables shrink within one large batch, and the ids stay those of the library."""
    monkeypatch.setattr(word_tables, "TABLE_BYTES", 200_000)
    monkeypatch.setattr(word_tables, "SLICE_BYTES", 20_000)
    texts = [prose(900, i) for i in range(60)] + [None, "", "a  b\n c", " x", "x ", prose(9000, 99)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        spec = word_bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))
        encoder = token_store.Encoder(spec) if name.startswith("byte") else word_tables.ChunkTable(word_bpe.ChunkEncoder(spec))
        table = getattr(encoder, "table", encoder)
        found, held = [], []
        for part in word_tables.slices([pa.array(texts)]):
            sizes, ids = encoder.encode_texts(part)
            found += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
            held.append(table.held_bytes())
        assert found == [e.ids for e in Tokenizer.from_str(spec).encode_batch([t or "" for t in texts], add_special_tokens=False)]
        # A slice adds its own chunks before the table is looked at again; the last text is longer than a slice.
        assert len(held) > 15 and max(held[:-1]) < 200_000 + 20_000 * 50


def test_chunks_are_encoded_once_and_only_as_they_occur():
    """A text's first chunk has no blank before it, so it isn't encoded with one."""
    seen = []

    def encode(chunks):
        seen.extend(map(str, chunks))
        return np.ones(len(chunks), np.int64), np.arange(len(seen) - len(chunks), len(seen))

    table = word_tables.ChunkTable(encode, joint=" ")
    for texts in (["one two two", "two three", None], ["three two", "one"]):
        sizes, ids = table.encode_texts(pa.array(texts))
        assert sizes.tolist() == [len((t or "").split(" ")) for t in texts]
        assert "".join(seen[i] for i in ids) == "".join(t or "" for t in texts)
    assert sorted(seen) == ["", " three", " two", "one", "three", "two"]


def test_long_numbers_are_no_addresses():
    automaton = pii.build_automaton()
    zeros = "0" * 5000
    assert pii.find_spans(f"{zeros}.0.0.0", automaton)[0] == ("ip", 0, 5006)
    assert not [s for s in pii.find_spans(f"{'9' * 5000}.0.0.0", automaton) if s[0] == "ip"]


def test_texts_that_share_an_id_are_kept(spark):
    a, b, c = prose(80, 50), prose(80, 51), prose(80, 52)
    rows = [(0, a), (1, a), (1, b), (2, c), (2, c), (None, None)]
    kept = order_minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r["text"] for r in kept.collect()), key=str) == sorted([a, b, c, None], key=str)


def test_near_duplicates_and_odd_rows(docs):
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()}
    assert classes[5] == classes[6] == classes[7] == 5
    assert all(c == i for i, c in classes.items() if i not in (6, 7)) and len(classes) == len(TEXTS)
    assert order_minhash.drop_near_duplicates(docs).count() == len(TEXTS) - 2


def common_in_order(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for k, y in enumerate(b):
            row.append(before[k] + 1 if x == y else max(row[k], before[k + 1]))
    return row[-1]


def test_alignment_equals_the_longest_common_sequence():
    pick = random.Random(9)
    for _ in range(400):
        a = [pick.randrange(12) for _ in range(pick.randint(0, 40))]
        b = [x if pick.random() < 0.93 else pick.randrange(12) for x in a if pick.random() < 0.95] + a[: pick.randint(0, 3)]
        share = common_in_order(a, b) / max(len(a), len(b), 1)
        found = order_minhash.aligned_share(np.array(a, np.int64), np.array(b, np.int64))
        assert found == pytest.approx(share if share >= order_minhash.SIMILARITY else 0)


def test_drifting_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "CHUNK", 8)
    pick, texts = random.Random(9), [prose(60, k).split() for k in (50, 51, 52)]
    for _ in range(77):
        drifted = list(pick.choice(texts))
        for _ in range(pick.choice([0, 1, 2, 40])):
            drifted[pick.randrange(60)] = str(pick.random())
        texts.append(drifted)
    root = list(range(len(texts)))
    for i, a in enumerate(texts):
        for k in range(i):
            if root[i] != root[k] and common_in_order(a, texts[k]) >= order_minhash.SIMILARITY * 60:
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert 3 < len(set(root)) < 60
    assert {r.doc_id: r.class_id for r in order_minhash.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_copies_with_scattered_edits_are_found(spark):
    """One word in 50, 40, 25 or 15 is replaced, dropped or doubled; texts that share a long passage stay apart."""
    pick, rows = random.Random(4), []
    for k in range(80):
        words, every = prose(300, 100 + k).split(), (50, 40, 25, 15)[k % 4]
        edited = [pick.choice(["new", "", f"{w} {w}"]) if i % every == every // 2 else w for i, w in enumerate(words)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(edited))]
    passage = prose(150, 99)
    rows += [(1000 + k, f"{prose(150, 300 + k)} {passage}") for k in range(20)]
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(classes[2 * k + 1] == 2 * k for k in range(80)) >= 78
    assert all(classes[2 * k] == 2 * k for k in range(80)) and all(classes[i] == i for i in range(1000, 1020))


def test_alignment_needs_order():
    a = np.arange(1, 201)
    assert order_minhash.aligned_share(a, a) == 1
    assert order_minhash.aligned_share(a, np.concatenate([np.arange(101, 201), np.arange(1, 101)])) == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.train(docs, labels.filter("doc_id % 3 != 0"))
    held = labels.filter("doc_id % 3 = 0").withColumnRenamed("toxic", "truth")
    rows = toxicity.score(docs, chain).join(held, "doc_id").toPandas()
    hits = (rows.toxic & (rows.truth == 1)).sum()
    assert hits / rows.toxic.sum() > 0.9 and hits / (rows.truth == 1).sum() > 0.8


def test_toxicity_without_labels(spark, docs):
    chain = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not any(r.toxic for r in toxicity.score(docs, chain).collect())
