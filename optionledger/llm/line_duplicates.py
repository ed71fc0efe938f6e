"""Lines that many documents share, such as menus, footers and licence texts.

Most lines occur once, so they should never be shuffled. Every task puts the
hashes of its lines into two Bloom filters: one of lines seen once and one of
lines seen again. Merged, the second holds every line that can be a repeat.
Only those lines are shuffled, to count their documents exactly and to choose
the first one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10
MIN_CHARS = 1
# Bits of a filter per distinct line of a task, and most bits in all (128 MB). A fuller filter lets more single
# lines through to the exact count; it never loses a repeat.
BITS_PER_LINE = 8
MAX_FILTER_BITS = 1 << 30
BLOCK_BYTES = 1 << 16
# Up to so many frequent lines are sent to all tasks (24 bytes each); beyond that they are joined by shuffle.
BROADCAST_LINES = 1_000_000

_HASH_KEYS = ("line-duplicates-", "second-line-hash")
_COUNTED = "key long, check long, documents long, first long"


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Number of lines per text, the row of each line, the lines, and their keys' lengths and two hashes."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    words = keys.to_numpy(zero_copy_only=False)
    hashes = [pd.util.hash_array(words, hash_key=k, categorize=False).view(np.int64) for k in _HASH_KEYS]
    table = np.stack([pc.utf8_length(keys).to_numpy(zero_copy_only=False), *hashes]) if len(words) \
        else np.zeros((3, 0), np.int64)
    return counts, np.repeat(np.arange(len(counts)), counts), lines, table


def _count_lines(min_chars: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, row, _, (length, key, check) = _split(batch.column(1))
            ids = batch.column(0).to_pandas().astype("Int64")
            found = pd.DataFrame({"key": key, "check": check, "row": row})[length >= min_chars].drop_duplicates()
            found["first"] = ids.to_numpy()[found["row"]]
            found["first"] = found["first"].astype("Int64")
            per_line = found.groupby(["key", "check"], sort=False).agg(
                documents=("row", "size"), first=("first", "min")).reset_index()
            yield pa.RecordBatch.from_pandas(per_line, preserve_index=False)

    return count


def _places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two places in a filter per key."""
    spread = keys.view(np.uint64)
    return [(spread % np.uint64(bits)).astype(np.int64), ((spread >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)]


def _add(bitmap: np.ndarray, keys: np.ndarray) -> None:
    for place in _places(keys, 8 * len(bitmap)):
        np.bitwise_or.at(bitmap, place >> 3, (1 << (place & 7)).astype(np.uint8))


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for place in _places(keys, 8 * len(bitmap)):
        found &= (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def _seen_again(counted: DataFrame, size: int) -> np.ndarray:
    """The merged filter of lines seen more than once, of ``size`` bytes."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            key, documents = (batch.column(i).to_numpy() for i in (0, 1))
            _add(again, key[(documents > 1) | _holds(once, key)])
            _add(once, key)
        for block, start in enumerate(range(0, size, BLOCK_BYTES)):
            part = slice(start, start + BLOCK_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"block": [block], "once": [once[part].tobytes()], "again": [again[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive sorted. A line is seen again if a task saw it twice or two tasks saw it once."""
        current = once = again = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pydict({"block": [current], "again": [again.tobytes()]})
                    current, once, again = row["block"], 0, 0
                seen = np.frombuffer(row["once"], np.uint8)
                again = again | np.frombuffer(row["again"], np.uint8) | (once & seen)
                once = once | seen
        if current is not None:
            yield pa.RecordBatch.from_pydict({"block": [current], "again": [again.tobytes()]})

    parts = counted.select("key", "documents").mapInArrow(fill, "block long, once binary, again binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, again binary")
    bitmap = np.zeros(size, np.uint8)
    for row in merged.toLocalIterator():
        start = row["block"] * BLOCK_BYTES
        bitmap[start:start + BLOCK_BYTES] = np.frombuffer(row["again"], np.uint8)
    return bitmap


def _frequent(counted: DataFrame, min_documents: int) -> tuple[DataFrame, Callable]:
    """Lines of at least ``min_documents`` documents, and a test of keys that passes all of them."""
    distinct = counted.count()
    bits = 1 << max(16, (BITS_PER_LINE * distinct).bit_length())
    again = counted.sparkSession.sparkContext.broadcast(_seen_again(counted, min(bits, MAX_FILTER_BITS) // 8))

    def suspected(keys: np.ndarray) -> np.ndarray:
        return _holds(again.value, keys)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(suspected(batch.column(0).to_numpy())))

    repeats = counted if min_documents <= 1 else counted.mapInArrow(suspects, _COUNTED)
    exact = repeats.groupBy("key", "check").agg(F.sum("documents").alias("documents"), F.min("first").alias("first"))
    return exact.where(F.col("documents") >= min_documents).select("key", "check", "first").checkpoint(), suspected


def _match(keys: np.ndarray, checks: np.ndarray, key: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Place of each line in the sorted ``keys``, -1 for those that are not there."""
    place = np.searchsorted(keys, key)
    found = np.full(len(key), -1)
    while True:
        inside = place < len(keys)
        inside[inside] = keys[place[inside]] == key[inside]
        if not inside.any():
            return found
        hit = inside.copy()
        hit[inside] = checks[place[inside]] == check[inside]
        found[hit] = place[hit]
        place = np.where(inside, place + 1, len(keys))


def _rewritten(batch: pa.RecordBatch, min_chars: int, listed: Callable) -> pa.RecordBatch:
    """Documents without their listed lines. ``listed`` gives, per line, whether it goes and whether its first stays."""
    counts, row, lines, (length, key, check) = _split(batch.column(1))
    gone, spared = listed(row, key, check)
    gone &= length >= min_chars
    if spared.any():
        # The first document keeps the first such line.
        places = pd.DataFrame({"row": row, "key": key, "check": check})[gone & spared]
        gone[places.index[~places.duplicated()]] = False
    dropped = np.bincount(row[gone], minlength=len(counts))
    offsets = np.concatenate([[0], np.cumsum(counts - dropped)]).astype(np.int32)
    kept = pa.ListArray.from_arrays(pa.array(offsets), lines.filter(pa.array(~gone)))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pc.binary_join(kept, "\n"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
        names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                        keep_first: bool = False, id_column: str = "doc_id", text_column: str = "text",
                        broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them contain.

    Lines end at line feeds and are compared without ASCII white space at both
    ends and with A-Z in lower case; those of fewer than ``min_chars``
    characters always stay. With ``keep_first``, the document with the
    smallest id keeps its first copy of each such line.

    Returns ``doc_id``, ``text`` (the other lines, unchanged), ``n_lines``
    (before) and ``n_dropped``. A null or empty text is one empty line.
    Repeated rows count as documents of their own; a row without an id is
    never the first. Very long texts are handled whole, other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    counted = rows.mapInArrow(_count_lines(min_chars), _COUNTED).checkpoint()
    frequent, suspected = _frequent(counted, min_documents)
    schema = "doc_id long, text string, n_lines long, n_dropped long"

    if frequent.count() <= broadcast_lines:
        table = frequent.toPandas().sort_values("key")
        shared = rows.sparkSession.sparkContext.broadcast(
            (table["key"].to_numpy(np.int64), table["check"].to_numpy(np.int64),
             table["first"].astype("float").isna().to_numpy(), table["first"].fillna(0).to_numpy(np.int64)))

        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, checks, no_first, first = shared.value
            for batch in batches:
                ids = batch.column(0)
                known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()

                def listed(row, key, check):
                    place = _match(keys, checks, key, check)
                    spared = np.zeros(len(row), bool)
                    if keep_first and len(keys):
                        spared = (place >= 0) & known[row] & ~no_first[place] & (first[place] == ids[row])
                    return place >= 0, spared

                yield _rewritten(batch, min_chars, listed)

        return rows.mapInArrow(drop, schema)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, row, _, (_, key, check) = _split(batch.column(1))
            places = pd.DataFrame({"key": key, "check": check, "row": row})[suspected(key)].drop_duplicates()
            yield pa.RecordBatch.from_arrays(
                [pa.array(places["key"], pa.int64()), pa.array(places["check"], pa.int64()),
                 batch.column(0).take(pa.array(places["row"].to_numpy()))], names=["key", "check", "doc_id"])

    found = rows.mapInArrow(occurrences, "key long, check long, doc_id long").join(frequent, ["key", "check"])
    per_document = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct(
        "key", "check", F.coalesce(F.col("first") == F.col("doc_id"), F.lit(False)).alias("spared"))).alias("listed"))

    def drop_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [{(e["key"], e["check"]): e["spared"] for e in listed or []} for listed in
                       batch.column(2).to_pylist()]

            def listed(row, key, check):
                hits = [entries[r].get((k, c)) for r, k, c in zip(row.tolist(), key.tolist(), check.tolist())]
                return (np.array([h is not None for h in hits], bool),
                        np.array([keep_first and bool(h) for h in hits], bool))

            yield _rewritten(batch, min_chars, listed)

    joined = rows.join(per_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select("doc_id", "text", "listed").mapInArrow(drop_listed, schema)
