"""Packing of tokenized documents into training sequences of equal cost.

Training time of a sequence grows with its tokens and, through attention,
with the square of each document in it. Documents are taken in descending
length and each goes to the sequence with the lowest cost so far that still
has room, so steps of a training run take about equally long.

Each task packs the documents it reads, a bounded window at a time, so tokens
are never shuffled and memory does not grow with the input. A window wastes
less than one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.llm.encoders import encoder

SEQUENCE_TOKENS = 1024
# Tokens packed together; more tokens balance costs better and take more memory.
WINDOW_TOKENS = 2_000_000
# Document length at which attention costs as much as everything else.
EQUAL_COST_TOKENS = 4096

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "cost double, ids binary")


def piece_cost(tokens: float) -> float:
    """Relative training cost of ``tokens`` that attend to each other: a linear and a quadratic part."""
    return tokens + tokens * tokens / EQUAL_COST_TOKENS


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of ``lengths`` tokens to sequences of ``capacity`` tokens.

    Returns ``(document, start, length, sequence, offset)`` per piece. A
    document longer than a sequence first fills whole sequences. The rests
    are placed longest first; only a rest that fits nowhere is cut.
    """
    pieces, rests, sequences = [], [], 0
    for doc, total in enumerate(lengths):
        whole = total // capacity
        for i in range(whole):
            pieces.append((doc, i * capacity, capacity, sequences, 0))
            sequences += 1
        if total > whole * capacity:
            rests.append((total - whole * capacity, doc, whole * capacity))
    open_count = -(-sum(r[0] for r in rests) // capacity)
    cost, room = np.zeros(open_count), np.full(open_count, capacity)

    def place(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, sequences + at, int(capacity - room[at])))
        cost[at] += piece_cost(length)
        room[at] -= length

    homeless = []
    for length, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        at = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[at] >= length:
            place(doc, start, length, at)
        else:
            homeless.append((length, doc, start))
    for length, doc, start in homeless:
        while length:
            at = int(np.argmax(room))
            part = min(length, int(room[at]))
            place(doc, start, part, at)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, separator_id: int = 0,
                   window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``sequence_tokens`` tokens.

    Returns one row per piece: its document, ``start`` and ``length`` in the
    document's tokens, ``doc_tokens`` in all (with the closing separator),
    ``sequence_id``, ``offset`` in the sequence, the piece's estimated
    ``cost`` and its token ``ids`` (little-endian unsigned 32-bit integers).

    A null or empty text is just the separator. Repeated rows are packed as
    often as they occur. A null document id stays null. Other columns are
    ignored; an empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode_bytes
        end = np.uint32(separator_id).tobytes()
        next_sequence = TaskContext.get().partitionId() << 32

        def packed(keys: list, tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            pieces = sorted(pack_lengths([len(t) // 4 for t in tokens], sequence_tokens), key=lambda p: (p[3], p[4]))
            for at in range(0, len(pieces), 5000):
                part = pieces[at:at + 5000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[p[0]] for p in part], pa.int64()),
                    pa.array([p[1] for p in part], pa.int64()),
                    pa.array([p[2] for p in part], pa.int64()),
                    pa.array([len(tokens[p[0]]) // 4 for p in part], pa.int64()),
                    pa.array([next_sequence + p[3] for p in part], pa.int64()),
                    pa.array([p[4] for p in part], pa.int64()),
                    pa.array([piece_cost(p[2]) for p in part], pa.float64()),
                    pa.array([tokens[p[0]][4 * p[1]:4 * (p[1] + p[2])] for p in part], pa.binary()),
                ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "cost", "ids"])
            next_sequence += pieces[-1][3] + 1

        keys, tokens, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                keys.append(key)
                tokens.append(ids)
                held += len(ids) // 4
                if held >= window_tokens:
                    yield from packed(keys, tokens)
                    keys, tokens, held = [], [], 0
        if keys:
            yield from packed(keys, tokens)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)
