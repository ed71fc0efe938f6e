"""Near-duplicate joins against brute force, and connected components."""

import itertools
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from optionledger.llm import text_duplicates
from optionledger.llm.components import connected_components
from optionledger.llm.text_duplicates import text_components
from optionledger.llm.vector_duplicates import link_vectors


def _smallest_reachable(nodes, links):
    """Component of each node by following links until nothing changes."""
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = root(a), root(b)
        parent[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    names = list(range(300))
    rng.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(120)] + [(names[130], names[i]) for i in range(131, 200)]
    links += [(names[210], names[210]), (names[211], names[212]), (names[212], names[211])]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [(a, b) for a, b in links if a != b]
    expected = _smallest_reachable({node for link in links for node in link}, links)
    assert {r.node: r.component for r in found} == expected


def _shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _made_up_texts():
    """Texts of made-up words: edited copies of varying closeness, a common passage and odd rows."""
    rng = random.Random(6)

    def words(count):
        return [f"w{rng.randint(0, 400)}" for _ in range(count)]

    passage, texts = words(60), []
    for size in (3, 5, 6, 9, 14, 30, 80, 300):
        base = words(size)
        for edits in (0, 0, 1, 2, size // 20, size // 10, size // 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 400)}"
            texts.append(" ".join(copy))
    texts += [" ".join(words(20) + passage + words(20)) for _ in range(20)]
    return texts + ["", " \n", None, "One two", "one TWO", "É x", "é x"]


def test_text_groups_equal_brute_force(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i * 7 % 1009, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id int")
    sets = {i * 7 % 1009: _shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _smallest_reachable(sets, links)
    found = text_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), expected[d]) for d in sets}
    assert len(found) == len(texts)


def test_repeated_rows_null_ids_and_empty_tables_of_texts(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in text_components(docs).collect()), key=str)
    assert found == sorted([(4, 2), (4, 2), (2, 2), (None, None), (9, 9)], key=str)
    assert text_components(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (7, "other words"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, rows[0][1]), (2, rows[0][1]), (7, rows[3][1])]


@pytest.mark.parametrize("size", [2, 7, 12, 40, 150, 700])
def test_similar_sets_share_a_key(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        added = rng.integers(0, 2**63, int(rng.integers(0, size // 3 + 1))).astype(np.uint64)
        b = np.unique(np.concatenate([a[int(rng.integers(0, size // 4 + 1)):], added]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 75 * (len(a) + len(b) - both):
            band = max(len(a), len(b)).bit_length() - 1
            keys = [text_duplicates.segment_keys(x, band)[0] for x in (a, b)]
            assert len(np.intersect1d(*keys))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.01, 0.1, 0.2])).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")],
                                   [1.0] * 15 + [None], [1.0, 2.0], [2.0, 4.0], [1e-30] * 16, [1e30] * 16]
    rows = [(i * 13 % 997, v, None if i % 50 == 49 else i % 2, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links string")

    def usable(v, label):
        return label is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)

    def cosine(a, b):
        a, b = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
        return a @ b / np.sqrt((a @ a) * (b @ b))

    links = [(a, b) for (a, v, x, _), (b, w, y, _) in itertools.combinations(rows, 2)
             if x == y and usable(v, x) and usable(w, y) and len(v) == len(w) and cosine(v, w) >= 0.98]
    expected = _smallest_reachable([r[0] for r in rows], links)
    degree = {r[0]: 0 for r in rows}
    for a, b in links:
        degree[a], degree[b] = degree[a] + 1, degree[b] + 1
    found = link_vectors(table, interval=40).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == \
        {i: (degree[i], expected[i], expected[i] == i) for i in degree}
    assert link_vectors(table.limit(0)).count() == 0


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (3, [1.0, 0.02], 1), (2, [1.0, 0.0], 1), (5, [0.0, 1.0], 1)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 0, None, None), (None, 0, None, None), (3, 1, 2, False), (2, 1, 2, True), (5, 0, 5, True)], key=str)
