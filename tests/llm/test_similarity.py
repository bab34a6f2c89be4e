"""The similarity joins and the nearest-neighbour search against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import embedding_dedup, ngram_join
from paddock.llm.components import connected
from paddock.llm.embedding_dedup import embedding_near_duplicates
from paddock.llm.nearest import nearest_neighbours
from paddock.llm.ngram_join import ngram_jaccard_join


def classes(ids, links):
    """Smallest reachable id of each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent, block", [(4, 85, None), (5, 80, None), (4, 60, 3000)])
def test_ngram_join_equals_all_pairs(spark, documents, invented_texts, monkeypatch, width, percent, block):
    if block:   # small blocks, so that families are cut and every pair of blocks is multiplied
        monkeypatch.setattr(ngram_join, "BLOCK_WEIGHT", block)
    sets = [shingles(t, width) for t in invented_texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = classes(range(len(sets)), links)
    got = ngram_jaccard_join(documents(spark, invented_texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    assert len(got) == len(sets)


def test_ngram_join_of_nothing(spark, documents):
    assert ngram_jaccard_join(documents(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    more = spark.createDataFrame([(1000, 1001), (1001, 1000), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected(links.unionByName(more)).collect()}
    assert got == {i: 0 for i in range(300)} | {1000: 1000, 1001: 1000}


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a tight group, copies, scaled copies, and ones that can't take part."""
    draw = np.random.Generator(np.random.PCG64(1))
    base = draw.standard_normal((40, 16))
    rows = [*base, *(base[0] + draw.normal(0, 0.05, (30, 16))), base[1], base[1], base[1] * 3]
    rows = [[float(x) for x in r] for r in rows]
    labels = [i % 2 for i in range(40)] + [0] * 30 + [1, 0, 1]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    data = [(i, r, g, "x") for i, (r, g) in enumerate(zip(rows + odd + [rows[1]], labels + [1] * len(odd) + [None]))]
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, component_id string"), rows, labels


def test_vector_links_equal_all_pairs(spark, vectors):
    frame, rows, labels = vectors
    unit = np.float32(rows).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(linked, False)
    want = classes(range(len(rows)), np.argwhere(linked).tolist())
    got = {r.vec_id: r for r in embedding_near_duplicates(frame).collect()}
    assert len(got) == frame.count()
    for i, r in got.items():
        assert (r.n_links, r.component_id) == ((linked[i].sum(), want[i]) if i < len(rows) else (0, i)), i
        assert r.kept == (r.component_id == i)


def test_vectors_meet_as_many_others_in_large_tables():
    assert embedding_dedup.hashing(5000, 0.98) == (16, 8)
    draw = np.random.Generator(np.random.PCG64(2))
    for count in (5_000, 20_000, 80_000):
        tables, cells = embedding_dedup.hashing(count, 0.98)
        unit = draw.standard_normal((count, 48))
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        buckets = embedding_dedup._buckets(unit, tables, cells)
        members = [np.unique(column, return_counts=True)[1] for column in buckets.T]
        assert sum((m * (m - 1)).sum() for m in members) / count < 100
        near = unit[:2000] + draw.standard_normal((2000, 48)) * 0.2 / 48 ** 0.5
        near /= np.linalg.norm(near, axis=1)[:, None]
        similar = (near * unit[:2000]).sum(axis=1) >= 0.98
        met = (embedding_dedup._buckets(near, tables, cells) == buckets[:2000]).any(axis=1)
        assert similar.sum() > 500 and met[similar].mean() > 0.998


def test_links_across_the_parts_of_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 50)
    draw = np.random.Generator(np.random.PCG64(3))
    centres = draw.standard_normal((3, 24))
    rows = np.float32(np.repeat(centres, 200, axis=0) + draw.normal(0, 0.12, (600, 24)))
    unit = rows / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_near_duplicates(frame).collect()}
    want = classes(range(600), np.argwhere(linked).tolist())
    assert {i: r.component_id for i, r in got.items()} == want
    assert 0.999 * linked.sum() <= sum(r.n_links for r in got.values()) <= linked.sum()


def test_nearest_neighbours_equal_brute_force(spark, vectors):
    frame, rows, _ = vectors
    able = {**dict(enumerate(rows)), frame.count() - 1: rows[1]}
    got = nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k=5, confidence=0.9999).collect()
    for query in (i for i in able if i % 10 == 0):
        away = sorted((float(np.linalg.norm(np.float32(able[i]).astype(float) - np.float32(able[query]))), i) for i in able if i != query)
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [m[1] for m in mine] == [i for _, i in away[:5]]
        assert np.allclose([m[2] for m in mine], [d for d, _ in away[:5]])
    assert {r.query_id for r in got} == {i for i in able if i % 10 == 0}


def test_fewer_candidates_than_asked(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, None)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.lit(True)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert nearest_neighbours(frame.limit(0), F.lit(True)).collect() == []
    assert embedding_near_duplicates(frame.limit(0).withColumn("label", F.lit(1))).collect() == []
