"""Document groups, vector groups and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from tunelake.llm import shingle_join, vector_dedup
from tunelake.llm.components import connected_components


def components(nodes, links):
    """Smallest reachable node of every node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 51), (51, 50)]
    found = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found} == components(nodes, edges)
    assert len(found) == len(nodes)


def shingles(text, words):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


@pytest.fixture(scope="module")
def texts():
    """Texts of few words with copies, edits, blanks and nulls; the last one is very long."""
    rng = random.Random(5)
    rows = [None, "", " \n", "one", "One", "one two three"]
    for _ in range(25):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(4, 90))]
        for _ in range(rng.randint(1, 5)):
            edited = list(words)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = "Élan"
            rows.append(" ".join(edited))
    return [*rows, "long " * 300_000 + "end"]


@pytest.mark.parametrize("block", [1500, 2])
def test_similar_documents_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block)  # 2 forces families into grids of blocks
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    sets = [shingles(t, 4) for t in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    expected = components(range(len(sets)), links)
    found = shingle_join.similar_documents(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(s), expected[i]) for i, s in enumerate(sets)
    }


def test_similar_documents_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert shingle_join.similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (1, "a b c d e")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (1, 1), (3, 1), (3, 1)]


@pytest.mark.parametrize("block", [2000, 7])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)  # 7 splits cells into many blocks
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_CELL", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    rows = [(c + rng.normal(scale=0.12, size=6)).tolist() for c in centres for _ in range(15)]
    rows += [rows[0], rows[0], [2 * v for v in rows[0]]]
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if linked[a, b]]
    expected = components(range(len(rows) + len(odd)), links)
    found = vector_dedup.similar_vectors(frame).collect()
    assert {tuple(r) for r in found} == {
        (i, int(linked[i].sum()) - 1 if i < len(rows) else 0, root, root == i) for i, root in expected.items()
    }


def test_similar_vectors_of_an_empty_table(spark):
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcd"}
    rows = [(5, text["a"]), (5, text["a"]), (5, text["b"]), (2, text["c"]), (None, text["c"]), (1, text["c"])]
    rows += [(None, text["d"]), (None, text["d"]), (9, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    expected = [(5, text["a"]), (5, text["b"]), (1, text["c"]), (None, text["d"]), (9, ""), (9, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_stages_keep_columns_whose_names_they_use(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    # a made-up address
    texts = ["one two three four five six a@b.example", None, "", "seven eight nine ten eleven twelve"]
    docs = spark.createDataFrame(
        [(i, 42.0, "own", t, i, -1) for i, t in enumerate(texts)],
        "doc_id long, score double, spans string, text string, _row long, n_chars long",
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        others = ["doc_id", "score", "spans", "_row"]
        assert sorted(kept.select(others).collect()) == sorted(docs.select(others).collect())
