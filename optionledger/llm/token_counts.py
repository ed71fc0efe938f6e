"""Token counts of whole texts, encoding huge documents in overlapping chunks.

One huge document would hold all its tokens in memory at once. It is encoded
chunk by chunk instead. Neighbouring chunks overlap, and their tokens are
spliced at a place where both have a token boundary and where the vocabulary
provably never merges across: a space before a character that is not white
space. Left of it the earlier chunk is right, from it on the later one. If an
overlap holds no such place, as in a long run without spaces, it is widened
until it does or the text ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.llm.encoders import ByteBpeEncoder, encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_chunks long"

_WORD_START = re.compile(r" (?=\S)")
# Characters at a chunk's edges that are not used for splicing: longer than any
# special string, so one cut by an edge cannot shift a boundary.
_EDGE_CHARS = 32


def _ends_at(ends: np.ndarray, place: int) -> bool:
    at = np.searchsorted(ends, place)
    return at < len(ends) and ends[at] == place


def _common_boundary(text: str, left: int, left_ends: np.ndarray, right: int, right_ends: np.ndarray,
                     after: int, before: int) -> tuple[int, int, int] | None:
    """First word start in ``text[after:before]`` at which both chunks end a token.

    The chunks start at ``left`` and ``right``. Returns the character position
    and its byte offsets in the two chunks.
    """
    at_left, at_right, seen = len(text[left:after].encode()), len(text[right:after].encode()), after
    for match in _WORD_START.finditer(text, after, before):
        step = len(text[seen:match.start()].encode())
        at_left, at_right, seen = at_left + step, at_right + step, match.start()
        if _ends_at(left_ends, at_left) and _ends_at(right_ends, at_right):
            return seen, at_left, at_right
    return None


def count_tokens(text: str, encode: ByteBpeEncoder, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> tuple[int, int]:
    """Tokens of ``text`` and the number of chunks it took."""
    if len(text) <= chunk_chars:
        return len(encode.encode_bytes(text)) // 4, 1

    def ends_of(start: int, stop: int) -> np.ndarray:
        return encode.token_ends(encode.encode_bytes(text[start:stop]))

    total, chunks = 0, 1
    left, stop = 0, chunk_chars
    ends = ends_of(left, stop)
    spliced, counted = 0, 0  # the last splice: its place in the text, and in bytes from the chunk's start
    overlap = overlap_chars
    while stop < len(text):
        right = max(spliced, stop - overlap)
        next_stop = min(len(text), right + chunk_chars + overlap)
        next_ends = ends_of(right, next_stop)
        found = _common_boundary(text, left, ends, right, next_ends,
                                 max(spliced + 1, right + _EDGE_CHARS), stop - _EDGE_CHARS)
        if found:
            total += int(np.count_nonzero((ends > counted) & (ends <= found[1])))
            left, stop, ends, (spliced, _, counted) = right, next_stop, next_ends, found
            chunks, overlap = chunks + 1, overlap_chars
        elif right > spliced:
            overlap *= 4
        else:
            # The chunk has no safe place after its last splice: go on from there, twice as far.
            left, counted, stop = spliced, 0, min(len(text), spliced + 2 * (stop - spliced))
            ends = ends_of(left, stop)
    return total + int(np.count_nonzero(ends > counted)), chunks


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and the chunks each was encoded in.

    A null or empty text has no bytes and no tokens. Repeated rows are counted
    as often as they occur, a null document id stays null, other columns are
    ignored and an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            found = [count_tokens(text.as_py() or "", encode, chunk_chars, overlap_chars) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2),
                pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens", "n_chunks"])

    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, COUNT_SCHEMA)
