"""Frequent lines against a plain count over all documents."""

import random
from collections import Counter

import pytest

from optionledger.llm.line_duplicates import drop_frequent_lines

SPACE = "\t\n\x0b\x0c\r "


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(rows, min_documents, min_chars, keep_first):
    lines = [(text or "").split("\n") for _, text in rows]
    holders, first = Counter(), {}
    for (doc_id, _), found in zip(rows, lines):
        for key in {_key(line) for line in found}:
            holders[key] += 1
            if doc_id is not None:
                first[key] = min(doc_id, first.get(key, doc_id))
    out = []
    for (doc_id, _), found in zip(rows, lines):
        kept, seen = [], set()
        for line in found:
            key = _key(line)
            spared = keep_first and doc_id is not None and first[key] == doc_id and key not in seen
            seen.add(key)
            if holders[key] < min_documents or len(key) < min_chars or spared:
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(found), len(found) - len(kept)))
    return out


def _made_up_rows():
    rng = random.Random(3)
    common = ["Accept  all", " accept  ALL\r", "É menu", "é menu", "x", "", " edge ", "Ünï" * 2000]
    rows = []
    for i in range(60):
        lines = [rng.choice(common) for _ in range(rng.randint(0, 5))] + [f"own {i} {j}" for j in range(3)]
        rng.shuffle(lines)
        rows.append((i * 17 % 101, "\n".join(lines)))
    return rows + [(200, None), (201, ""), (202, "\n\n"), (None, "x\nno id"), (None, "x"), rows[0], rows[0]]


@pytest.mark.parametrize("broadcast_lines", [1000, 0])
@pytest.mark.parametrize("min_documents, min_chars, keep_first", [(10, 1, False), (2, 3, True), (4, 0, False)])
def test_lines_equal_plain_count(spark, broadcast_lines, min_documents, min_chars, keep_first):
    rows = _made_up_rows()
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, n_lines string, key int")
    # With a repeated first document, each of its rows keeps a copy.
    found = drop_frequent_lines(docs.repartition(5), min_documents, min_chars, keep_first,
                                broadcast_lines=broadcast_lines)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        _expected(rows, min_documents, min_chars, keep_first), key=str)


def test_no_documents_and_no_frequent_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, "c")], "doc_id long, text string")
    assert drop_frequent_lines(docs.limit(0)).count() == 0
    assert {tuple(r) for r in drop_frequent_lines(docs).collect()} == {(1, "a\nb", 2, 0), (2, "c", 1, 0)}
