"""Near-duplicate texts: an exact Jaccard join over word shingles.

Two sets of sizes r >= s with a Jaccard similarity of at least 3/4 differ in at
most (r + s) / 7 elements. Shingles are dealt into segments by hash, in a
number that depends on the size band of r. If a set fills more segments than
the pair may have differences, at least one of them is the same in both: equal
keys of segment contents find every similar pair. In bands of small sets,
where segments would hold single common shingles, segments are larger and
their contents with any one element left out are keys too, so each absorbs two
differences.

Keys shared by many texts, such as those of a common passage, are expensive.
A set that fills more segments than it needs leaves out its most frequent
keys. The remaining candidates are verified on their full sets. Texts known to
be connected are not compared with each other again: in rounds, every group
tries its few best candidates in others and groups that link are merged. Only
when that connects no more are all remaining candidates compared. A group of
thousands of copies thus costs about as many comparisons as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionledger.llm.components import connected_components
from optionledger.llm.lookups import sized
from optionledger.sinks.layers import materialize

SHINGLE_WORDS = 5
# Links need an intersection of at least this share of the union, in percent.
MIN_PERCENT = 75
# Standard deviations by which a band's segments exceed what its sets need.
MARGIN = 7
# Cost of a key of a single shingle, which many texts may share, beyond the one of its row.
COMMON_COST = 3

# Candidates that a group of linked texts tries in a round.
TRIES = 8
# Rounds go on while at least this share of them links groups.
WORTHWHILE = 0.3

# Numbers of 64 bits in a set's sketch.
SKETCH = 8

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20240229)
# A random number per byte; A-Z count as a-z.
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_WORD = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for places in a text."""
    if len(_powers[0]) < length:
        size = max(length, 1 << 16)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0][:length], _powers[1]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; of all its words if they are fewer than a shingle's."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    forward, backward = _powers_to(len(data))
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * forward)])
    words = _mix((totals[ends] - totals[starts]) * backward[starts] + (ends - starts).astype(np.uint64))
    if len(words) < SHINGLE_WORDS:
        whole = (words * _WORD[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return _mix(np.array([whole], np.uint64))
    count = len(words) - SHINGLE_WORDS + 1
    shingles = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += words[k:k + count] * _WORD[k]
    return np.unique(_mix(shingles))


def differences(size: int, other: int | None = None) -> int:
    """Most elements in which similar sets of these sizes differ; ``other`` defaults to ``size``."""
    return (100 - MIN_PERCENT) * (size + (size if other is None else other)) // (100 + MIN_PERCENT)


@cache
def allocation(band: int) -> tuple[int, bool]:
    """Segments of a size band, and whether contents with one element left out are keys as well.

    A band holds sizes from ``2**band`` up to twice that. Among the numbers of
    segments that leave every set of the band with enough filled ones, the
    cheapest is taken. A key costs a row; one of a single shingle, which many
    texts may share, costs more.
    """
    low, high = 1 << band, (2 << band) - 1
    best = (math.inf, 1 << 20, False)
    for one_left_out in (False, True):
        segments = 64.0
        while segments < 64 * high + (1 << 16):
            m = int(segments)
            segments *= 1.06
            enough, cost = True, 0.0
            for n in (low, (low + high) // 2, high):
                absorbed, spread, single, filled = _occupancy(n, m, 2 if one_left_out else 1)
                enough &= absorbed - MARGIN * spread >= differences(n) + 1 or m > 64 * n
                cost += filled + COMMON_COST * single + (n - single if one_left_out else 0)
            if enough:
                best = min(best, (cost, m, one_left_out))
    return best[1], best[2]


def _occupancy(n: int, m: int, most: int) -> tuple[float, float, float, float]:
    """Expected differences that ``n`` elements dealt into ``m`` segments absorb, and their deviation.

    A segment absorbs as many as it has elements, ``most`` at most. Also
    returns the expected segments with a single element and with any.
    """
    load = n / m
    empty = math.exp(-load)
    single = load * empty
    more = 1 - empty - single
    mean = single + most * more
    variance = single + most * most * more - mean * mean
    with_load = single + most * (load - single) - load * mean  # covariance with a segment's size
    return m * mean, math.sqrt(max(0.0, m * (variance - with_load * with_load / load))), m * single, m * (1 - empty)


def segment_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Keys of a set's filled segments in ``band``, and the differences they are sure to absorb."""
    segments, one_left_out = allocation(band)
    spread = _mix(shingles + np.uint64(band + 1))
    place = spread % np.uint64(segments)
    order = np.argsort(place, kind="stable")
    place, value = place[order], _mix(spread[order])
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sums = np.add.reduceat(value, starts)
    salt = np.uint64((band + 1) << 40)
    keys = _mix(sums + _mix(place[starts] + salt))
    if not one_left_out:
        return keys, len(keys)
    sizes = np.diff(np.append(starts, len(place)))
    inner = np.repeat(sizes > 1, sizes)
    without = _mix(np.repeat(sums, sizes)[inner] - value[inner] + _mix(place[inner] + salt))
    return np.concatenate([keys, without]), int(np.minimum(sizes, 2).sum())


def _sets(docs: DataFrame) -> DataFrame:
    """``n_shingles``, ``node`` and ``sketch`` of every row; equal sets are the same node."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) for s in sets], pa.int64()),
                 pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "sketch"])

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, node long, sketch array<long>")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit per bucket of shingles: whether their number is odd. Sets differ in at least as many elements as bits."""
    buckets = (shingles >> np.uint64(20)) % np.uint64(64 * SKETCH)
    odd = np.bincount(buckets.astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    return int(_mix(np.array([_mix(shingles + np.uint64(77)).sum(dtype=np.uint64)]) + np.uint64(len(shingles)))
               .astype(np.int64)[0])


def _keys(docs: DataFrame) -> DataFrame:
    """A row per set and key. ``spare``: keys the set may leave out; -1 in the band above its own."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # equal sets of this task are indexed once
        for batch in batches:
            parts = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                size, node = len(shingles), _node(shingles)
                if not size or node in seen:
                    continue
                seen.add(node)
                band = size.bit_length() - 1
                keys, absorbed = segment_keys(shingles, band)
                # With one element left out a segment has several keys, so none can be spared.
                spare = 0 if allocation(band)[1] else max(0, absorbed - differences(size) - 1)
                parts.append((keys, node, size, spare))
                if 100 * size >= MIN_PERCENT * (2 << band):
                    parts.append((segment_keys(shingles, band + 1)[0], node, size, -1))
                if len(parts) >= 2000:
                    yield _key_rows(parts)
                    parts = []
            if parts:
                yield _key_rows(parts)

    return docs.mapInArrow(index, "key long, node long, size int, spare int")


def _key_rows(parts: list[tuple[np.ndarray, int, int, int]]) -> pa.RecordBatch:
    counts = [len(p[0]) for p in parts]
    columns = [np.concatenate([p[0] for p in parts]).view(np.int64)]
    columns += [np.repeat(np.array([p[i] for p in parts], kind), counts)
                for i, kind in ((1, np.int64), (2, np.int32), (3, np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node", "size", "spare"])


def _verified(pairs: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of candidate pairs ``a``, ``b`` of nodes, those that are similar."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = sized(texts.join(nodes, "node").select("node", "doc_id"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())],
                names=["node", "shingles"])

    # A repeated document id may stand for several texts: its set is the one with the node's hash.
    sets = docs.join(wanted, "doc_id").select("node", "text").mapInArrow(load, "node long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y") \
        .mapInArrow(compare, "a long, b long")


def _similar_sizes(a: str, b: str) -> F.Column:
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _sketches_allow(a: str, b: str, a_size: str, b_size: str) -> F.Column:
    """Whether sketches differ in no more bits than similar sets of these sizes do in elements."""
    bits = sum(F.bit_count(F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i)))) for i in range(SKETCH))
    return (100 + MIN_PERCENT) * bits <= (100 - MIN_PERCENT) * (F.col(a_size) + F.col(b_size))


def text_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-duplicate texts.

    A text's set holds its distinct shingles of five words, separated by ASCII
    white space and with A-Z in lower case; of a shorter text, all its words
    as one. Texts are linked when the intersection is at least 3/4 of the
    union. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to.

    A text that is null or has no words has an empty set and is linked with
    nothing. Repeated rows are returned as often as they occur. A null id
    keeps a null component and links nothing else. Other columns are ignored;
    an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    members = _sets(rows).checkpoint()
    named = rows.where("doc_id is not null")
    # Exact copies are one row from here on; they are combined before any shuffle by node.
    texts = members.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")).checkpoint()
    by_key = Window.partitionBy("key")
    lowest = F.min(F.struct("node", "size")).over(by_key)
    shared = _keys(named).withColumns({
        "hub": lowest, "high": F.max("node").over(by_key), "holders": F.count(F.lit(1)).over(by_key)})
    shared = shared.where("hub.node < high").select("key", "node", "size", "spare", "hub", "holders").checkpoint()

    # A set's most frequent keys can be spared; if all its shared keys can, nothing resembles it.
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), "key"))
    probes = shared.where("spare >= 0").withColumn("rank", rank).where("rank > spare") \
        .select("key", "node", "size", "hub").checkpoint()

    # First each set is compared with the one it shares most keys with among the keys' lowest.
    first = probes.where("hub.node <> node").select("node", "size", F.col("hub.node").alias("b"),
                                                   F.col("hub.size").alias("b_size")).where(
        _similar_sizes("size", "b_size"))
    first = first.groupBy("node", "b").count().groupBy("node").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = _verified(first.select(F.col("node").alias("a"), "b").checkpoint(), named, texts).checkpoint()
    components = connected_components(links)

    # Keys whose holders are all connected are of no further use.
    open_keys = _placed(shared, components).groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_keys = materialize(open_keys.join(probes.select("key").distinct(), "key", "left_semi"), "open-keys")
    shared = materialize(shared.select("key", "node", "size").join(open_keys, "key", "left_semi"), "open-holders")
    probes = materialize(probes.select("key", "node", "size").join(open_keys, "key", "left_semi"), "open-probes")

    # Then each group is compared with its best candidates of other groups, over and over.
    attempt, tried, linked = 0, 1, 1
    while linked and linked >= WORTHWHILE * tried:
        attempt += 1
        candidates = materialize(_best_of_component(probes, shared, components, texts, attempt), "candidates")
        tried = candidates.count()
        links = _verified(candidates, named, texts).checkpoint() if tried else links.limit(0)
        linked = links.count()
        components = _merged(components, links) if linked else components

    # Last, all that share a key and are not connected yet.
    rest = _unconnected(probes, shared, components, texts).checkpoint()
    if rest.limit(1).count():
        components = _merged(components, _verified(rest, named, texts).checkpoint())

    groups = texts.join(components, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("group"))
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_node = groups.join(smallest, "group").select("node", "component_id")
    return members.join(of_node, "node", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


_HOLDER = ("node", "size", "component", "sketch")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links between nodes."""
    def component_of(side: str) -> DataFrame:
        return components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))

    between = links.join(component_of("a"), "a", "left").join(component_of("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    merged = connected_components(between)
    # Nodes that had no link before are their own component.
    every = components.union(merged.select("node", "node")).groupBy("node").agg(F.min("component").alias("component"))
    lowest = merged.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    labelled = every.join(lowest, "component", "left").select("node", F.coalesce("lowest", "component").alias("component"))
    # Read back from files: a checkpoint hands its plan's constraints on, and they multiply from round to round.
    return materialize(labelled, "components")


def _placed(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Key rows with the component of their node and its number of members."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return rows.join(components.join(sizes, "component"), "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("component"),
        F.coalesce("members", F.lit(1)).alias("members"))


def _best_of_component(probes: DataFrame, shared: DataFrame, components: DataFrame, texts: DataFrame,
                       attempt: int) -> DataFrame:
    """For each component a few pairs of nodes ``a``, ``b``: with nodes of others that it shares most keys with.

    A key offers one node of its largest component, another one at each attempt.
    """
    offer = F.max_by(F.struct("node", "size", "component"),
                     F.struct("members", "component", F.xxhash64("node", F.lit(attempt))))
    hubs = _placed(shared, components).groupBy("key").agg(
        offer.alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pairs = _placed(probes, components).join(hubs, "key").where("component <> hub.component").select(
        "component", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("hub.node").alias("b"),
        F.col("hub.size").alias("b_size")).where(_similar_sizes("a_size", "b_size"))
    pairs = pairs.groupBy(*pairs.columns).count()
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    best = pairs.where(_sketches_allow("a_sketch", "b_sketch", "a_size", "b_size")).groupBy(
        "component", F.pmod(F.xxhash64("a", "b"), F.lit(TRIES))).agg(
        F.max_by(F.struct("a", "b"), F.struct("count", "a", "b")).alias("pair"))
    return best.select("pair.a", "pair.b").distinct()


def _unconnected(probes: DataFrame, shared: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of nodes of different components that share a key and may be similar by their sketches.

    Per key, members of its largest component are not paired with each other:
    only the others meet all members.
    """
    holders = _placed(shared, components)
    largest = holders.groupBy("key").agg(F.max(F.struct("members", "component")).alias("top"),
                                         F.min("component").alias("low"), F.max("component").alias("high"))
    largest = largest.where("low < high").select("key", F.col("top.component").alias("top"))
    holders = holders.join(largest, "key").join(texts.select("node", "sketch"), "node").checkpoint()
    others = holders.where("component <> top").select("key", *[F.col(c).alias(f"a_{c}") for c in _HOLDER])
    every = holders.select("key", *[F.col(c).alias(f"b_{c}") for c in _HOLDER])
    pairs = others.join(every, "key").where(
        (F.col("a_component") != F.col("b_component")) & _similar_sizes("a_size", "b_size")
        & _sketches_allow("a_sketch", "b_sketch", "a_size", "b_size"))
    return pairs.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
