"""Token ids, counts, packing and sampled segmentations against the tokenizer libraries."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from optionledger.llm import queries, segmentations
from optionledger.llm.encoders import ByteBpeEncoder
from optionledger.llm.packing import pack_documents, pack_lengths
from optionledger.llm.token_counts import count_tokens, token_counts

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with white space, scripts and special strings in odd places.
ODD_TEXTS = ["", " ", "  a  b\n\n c ", "<|endoftext|>x <|endoftext|>", "\n\n \n x", "a  ", "é  b", "I'm  don't 's",
             "a 　b", "x" * 3000 + " y", "日本語 テスト 😀 a", "\x1c a \x1c b", "a \u0085b c", "²³ ½x 10²"]


@pytest.fixture(scope="module")
def encoder():
    return ByteBpeEncoder(BPE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BPE)


def _random_text(rng):
    parts = ["a", "b", " ", "  ", "\n", "the ", "<|endoftext|>", "é", "1", "!", "'s", "word ", "x" * 40, " " * 40]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 200)))


def test_ids_equal_the_library(encoder, library):
    rng = random.Random(1)
    for text in ODD_TEXTS + [_random_text(rng) for _ in range(300)]:
        ids = np.frombuffer(encoder.encode_bytes(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_spliced_counts_equal_whole_counts(encoder, library):
    rng = random.Random(2)
    for _ in range(500):
        text = _random_text(rng)
        count, _ = count_tokens(text, encoder, chunk_chars=100, overlap_chars=rng.choice([8, 70, 90]))
        assert count == len(library.encode(text, add_special_tokens=False).ids), text


def test_token_counts_of_a_table(spark, library):
    rows = [(i, text, "other") for i, text in enumerate([*ODD_TEXTS, None, "again"])]
    rows += [rows[-1], (None, "no id", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counts = sorted((r.doc_id is None, r.doc_id, r.n_bytes, r.n_tokens) for r in
                    token_counts(docs, BPE, chunk_chars=64, overlap_chars=16).collect())
    expected = sorted((i is None, i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                      for i, t, _ in rows)
    assert counts == expected
    assert token_counts(docs.limit(0), BPE).count() == 0


def test_every_token_is_packed_once():
    rng = random.Random(3)
    for _ in range(100):
        lengths = [rng.choice([0, 1, 5, 100, 1000, 1024, 3000, rng.randint(0, 2000)]) for _ in range(rng.randint(1, 60))]
        documents, sequences = defaultdict(list), defaultdict(list)
        for doc, start, length, sequence, offset in pack_lengths(lengths, 1024):
            documents[doc].append((start, length))
            sequences[sequence].append((offset, length))
        for pieces, total in [(documents[d], n) for d, n in enumerate(lengths)]:
            at = 0
            for start, length in sorted(pieces):
                assert start == at and length > 0
                at += length
            assert at == total
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 1024
        assert len(sequences) <= sum(lengths) // 1024 + 1


def test_packing_balances_costs():
    rng = random.Random(4)
    pieces = pack_lengths([rng.randint(20, 700) for _ in range(400)], 1024)
    costs = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        costs[sequence] += length + length * length / 4096
    assert max(costs.values()) < 1.25 * sum(costs.values()) / len(costs)


def test_packed_ids_spell_the_documents(spark, library):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = defaultdict(dict)
    for piece in pack_documents(docs, BPE, sequence_tokens=64, window_tokens=500).collect():
        assert len(piece.ids) == 4 * piece.length
        found[piece.doc_id][piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
    for doc, text in rows:
        ids = [i for start in sorted(found[doc]) for i in found[doc][start]]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert pack_documents(docs.limit(0), BPE).count() == 0


def _segmentations(lattices, word):
    """All segmentations of one word with their log probabilities, by trying every cut."""
    found = {}

    def cut(at, ids, score):
        if at == len(word):
            found[tuple(ids)] = score
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in lattices._scores:
                weight, piece = lattices._scores[word[at:end]]
                cut(end, [*ids, piece], score + weight)

    cut(0, [], 0.0)
    total = math.log(sum(map(math.exp, found.values())))
    return {ids: score - total for ids, score in found.items()}


def test_samples_are_distinct_and_follow_the_distribution():
    lattices = segmentations.Lattices(PIECES)
    expected = _segmentations(lattices, "▁often")
    starts = lattices.prepare(["often"])[0]
    draws, first = 3000, defaultdict(int)
    for seed in range(draws):
        drawn = segmentations.sample(lattices, starts, 3, seed)
        assert len({tuple(d[0]) for d in drawn}) == 3
        assert all(abs(log - expected[tuple(ids)]) < 1e-9 and 0 < inclusion <= 1 for ids, log, inclusion in drawn)
        first[tuple(drawn[0][0])] += 1
    for ids, log in expected.items():
        assert abs(first[ids] / draws - math.exp(log)) < 0.04
    everything = segmentations.sample(lattices, starts, len(expected) + 5, 1)
    assert {tuple(d[0]) for d in everything} == set(expected)


def test_samples_do_not_depend_on_other_texts():
    texts = ["often seen", "日本語 often 😀", "", "x" * 500 + " seen often"]
    lattices = segmentations.Lattices(PIECES)
    together = segmentations.draw_samples(lattices, lattices.prepare(texts), 4, [5, 6, 7, 8])
    ids = [[lattices.ids([d[0]])[0].tolist() for d in drawn] for drawn in together]
    for text, seed, expected in zip(texts, [5, 6, 7, 8], ids):
        alone = segmentations.sample(lattices, lattices.prepare([text])[0], 4, seed)
        assert [d[0] for d in alone] == expected


def test_only_one_group_of_lattices_is_kept():
    lattices = segmentations.Lattices(PIECES)
    lattices.prepare(["often seen"])
    edges = len(lattices.reach)
    lattices.prepare([f"word{i}" for i in range(1000)])
    lattices.prepare(["often seen"])
    assert len(lattices.reach) == edges


def test_segmentations_decode_to_the_text(spark):
    texts = ["Hello  world\nand so on", "", None, "日本語 😀 \x01", "again", "again"]
    rows = [(i // 2 or None, i, t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, text string")
    drawn = segmentations.sample_segmentations(turns, PIECES, ["conv_id", "turn"], samples=3)
    found = segmentations.decode(drawn, PIECES).collect()
    assert {(r.conv_id, r.turn, r.decoded) for r in found} == {(c, t, x or "") for c, t, x in rows}
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert all(pieces.decode(r.ids) == (texts[r.turn] or "") for r in drawn.collect())
    assert segmentations.sample_segmentations(turns.limit(0), PIECES, ["turn"]).count() == 0


def test_every_document_is_segmented(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: zlib.crc32(r.text.encode()) for r in queries.table(spark, folder, "documents").collect()}
    found = queries.sampled_segmentations(spark, folder).where("sample = 1").collect()
    assert sorted(r.doc_id for r in found) == sorted(docs)
    assert sum(r.text_crc32 == docs[r.doc_id] for r in found) > 0.9 * len(docs)
