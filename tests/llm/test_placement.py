"""Sharding, mixing and vector operators on small rows made up for the tests."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from lapsewise.llm import e8, hilbert_shards, lattice_dedup, mixing


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2)])
def test_curve_steps_to_neighbouring_cells(spark, dims, bits):
    rows = hilbert_shards.curve(spark, dims, bits).orderBy("_place").collect()
    at = [[r[0] >> bits * i & (1 << bits) - 1 for i in range(dims)] for r in rows]
    assert [r[1] for r in rows] == list(range(1 << dims * bits))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(at, at[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i == 3 else f"téxt {i % 7}", "en" if i % 2 else None, f"s{i % 5}", i % 11) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    got = hilbert_shards.assign_shards(docs, hilbert_shards.document_dims(docs), shards=16).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) and len(v) in (6, 7) for v in slots.values())
    for r in got:
        text = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert hilbert_shards.assign_shards(docs.limit(0), hilbert_shards.document_dims(docs.limit(0))).count() == 0


def test_shards_tell_long_source_names_apart(spark):
    rows = [(i, "x", "en", f"https://example.org/{'abcd'[i % 4]}", 5) for i in range(64)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    placed = hilbert_shards.assign_shards(docs, hilbert_shards.document_dims(docs), shards=4).collect()
    assert len({(r.shard, r.doc_id % 4) for r in placed}) == 4
    many = docs.selectExpr("doc_id", "text", "lang", "concat(source, doc_id % 16) as source", "n_chars")
    assert hilbert_shards.assign_shards(many, hilbert_shards.document_dims(many)).count() == 64


def test_schedule_stays_within_one_block(spark):
    rest = [0.5 * k / 190 for k in range(1, 20)]
    weights = {"big": 0.5} | {f"s{k}": w for k, w in enumerate(rest)}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, w in weights.items() for _ in range(round(38_000 * w)))], "doc_id long, source string")
    seen = Counter()
    for t, r in enumerate(mixing.mix_sources(docs, weights).orderBy("position").collect()[:37_000], 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - w * t) < 2 <= mixing.BLOCK_ROWS for s, w in weights.items())


def test_mix_keeps_every_document(spark):
    docs = spark.createDataFrame([(i, ("a", "b", None)[i % 7 % 3], "x") for i in range(500)] + [(7, "a", "x")], "doc_id long, source string, _at string")
    mixed = mixing.mix_sources(docs, {"a": 0.7, "b": 0.3}).orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(501)) and Counter(r.doc_id for r in mixed)[7] == 2
    assert sorted(mixing.mixed_documents(docs).collect(), key=str) == sorted(docs.collect(), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_of_many_sources_keeps_every_document(spark):
    docs = spark.createDataFrame([(i, f"s{i}" if i < 1200 else "big") for i in range(1800)], "doc_id long, source string")
    assert sorted(r.doc_id for r in mixing.mix_sources(docs).collect()) == list(range(1800))
    assert mixing.mixed_documents(docs).count() == 1800


def test_closest_lattice_points():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    found = e8.closest(x)
    shell = e8.neighbours()
    assert len({tuple(v) for v in shell.tolist()}) == 240 and ((shell**2).sum(axis=1) == 8).all()
    own = ((x - found / 2) ** 2).sum(axis=1)
    assert all((((row - (f + shell) / 2) ** 2).sum(axis=1) >= d - 1e-9).all() for row, f, d in zip(x, found, own))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "CHUNK", 16)
    turn = np.random.default_rng(2)
    base = turn.normal(size=(30, 64))
    near = np.concatenate([base, base[:20] + turn.normal(size=(20, 64)) * 0.2, np.repeat(base[:1], 40, 0) + turn.normal(size=(40, 64)) * 0.25])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    odd = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [], [1.0] * 3]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None)]
    got = {r.vec_id: r for r in lattice_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    label = np.arange(len(near)) % 2
    linked = (unit @ unit.T >= lattice_dedup.COSINE) & (label[:, None] == label[None])
    assert [got[i].n_links for i in range(len(near))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1007), 2000])
