"""Near duplicates among vectors by an epsilon grid order join.

Two unit vectors with a cosine of at least t are at most e = sqrt(2 - 2t)
apart. Vectors are projected on a few leading principal directions, where
distances only shrink, and sorted by the grid cells of width e they fall in.
The sorted sequence is cut into intervals. Two intervals are joined only if
their bounds on those directions are within e of each other; inside a join,
intervals are halved and halves that are provably apart are skipped, until
they are small enough to compare all vectors exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optionledger.llm.components import connected_components

MIN_COSINE = 0.98
# Principal directions used for cells and bounds, and the vectors they are fitted on.
DIRECTIONS = 6
SAMPLE_VECTORS = 4000
# Vectors of an interval, and of a part that is compared without halving it further.
INTERVAL = 1024
LEAF = 128
# Slack for rounding in bounds; the exact test decides.
_SLACK = 1e-6


def _valid(column: str) -> F.Column:
    vector = F.col(column)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so neither squares of huge nor of tiny components are lost.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions per vector length, fitted on a bounded sample chosen by a hash."""
    sample = vectors.orderBy(F.xxhash64("vector"), "label").limit(SAMPLE_VECTORS).select("vector").collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row["vector"]), []).append(row["vector"])
    return {length: np.linalg.svd(_unit(np.array(rows, float)), full_matrices=False)[2][:DIRECTIONS]
            for length, rows in by_length.items()}


def _joined_pairs(a: np.ndarray, b: np.ndarray, low_a: np.ndarray, low_b: np.ndarray, same: bool, reach: float,
                  min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of pairs with at least ``min_cosine``; ``same``: each pair of one interval once."""

    def join(i: int, j: int, k: int, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        apart = np.maximum(low_a[i:j].min(axis=0) - low_b[k:m].max(axis=0),
                           low_b[k:m].min(axis=0) - low_a[i:j].max(axis=0))
        if math.sqrt(float(np.square(np.maximum(apart, 0)).sum())) > reach + _SLACK:
            return
        if j - i <= LEAF and m - k <= LEAF:
            left, right = np.nonzero(a[i:j] @ b[k:m].T >= min_cosine)
            left, right = left + i, right + k
            if same:
                once = left < right
                left, right = left[once], right[once]
            if len(left):
                yield left, right
            return
        halves_a = [(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > LEAF else [(i, j)]
        halves_b = [(k, (k + m) // 2), ((k + m) // 2, m)] if m - k > LEAF else [(k, m)]
        for x in halves_a:
            for y in halves_b:
                if not same or x[0] < y[1]:
                    yield from join(*x, *y)

    if len(a) and len(b):
        yield from join(0, len(a), 0, len(b))


def _forest(left: np.ndarray, right: np.ndarray, parent: dict[int, int]) -> Iterator[tuple[int, int]]:
    """The links that connect what no earlier link did; fewer than there are vectors."""

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(left.tolist(), right.tolist()):
        p, q = root(x), root(y)
        if p != q:
            parent[q] = p
            yield x, y


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", min_cosine: float = MIN_COSINE, interval: int = INTERVAL) -> DataFrame:
    """Direct links and component of every vector.

    Vectors are compared when their labels are equal and not null, and linked
    when their cosine in double precision is at least ``min_cosine``. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether that is its
    own).

    Vectors that are null, all zero or hold a null or non-finite component,
    and vectors of different lengths, link with nothing. Rows with equal
    vectors and labels are compared once and linked with each other. A
    repeated id keeps a row per row. A row with a null id links with nothing and
    gets a null component.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"),
                          F.col(label_column).alias("label"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _valid("vector"))
    # Equal vectors are one point; a hot one is counted before anything is shuffled by it.
    points = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))
    points = points.checkpoint()
    directions = _principal_directions(points)
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len)
            for length, part in batch.groupby(lengths):
                unit = _unit(np.stack(part["vector"].to_numpy()))
                axes = directions.get(length, np.zeros((1, length)))
                low = np.zeros((len(part), DIRECTIONS))
                low[:, :len(axes)] = unit @ axes.T
                yield pd.DataFrame({
                    "label": part["label"], "length": length, "point": part["point"], "copies": part["copies"],
                    "unit": list(unit), "low": list(low), "cell": list(np.floor(low / max(reach, 1e-3)).astype(int))})

    label_type = points.schema["label"].dataType.simpleString()
    placed = points.mapInPandas(place, f"label {label_type}, length int, point long, copies long, "
                                       "unit array<double>, low array<double>, cell array<int>")
    # Range partitioning cuts the grid order evenly, however many vectors a label or cell has.
    order = ["label", "length", "cell", "low", "point"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Number the intervals of the sorted sequence."""
        from pyspark import TaskContext

        number, filled, current = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            numbers = []
            for key in zip(batch["label"], batch["length"]):
                if key != current or filled == interval:
                    number, filled, current = number + 1, 0, key
                filled += 1
                numbers.append(number)
            yield batch.assign(interval=numbers)[["label", "length", "point", "copies", "unit", "low", "interval"]]

    cuts = ordered.mapInPandas(cut, f"label {label_type}, length int, point long, copies long, unit array<double>, "
                                    "low array<double>, interval long").checkpoint()
    pairs = _near_intervals(cuts, reach)
    found = _compare(cuts, pairs, reach, min_cosine).checkpoint()
    links = found.where("b is not null").select("a", "b")
    components = connected_components(links)
    counts = found.where("b is null").groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("n"))
    groups = points.join(counts, "point", "left").join(
        components.select(F.col("node").alias("point"), F.col("component")), "point", "left")
    groups = groups.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "point").alias("component_id"))
    joined = rows.join(groups, ["label", "vector"], "left")
    named = F.col("vec_id").isNotNull()
    component = F.when(named, F.coalesce("component_id", "vec_id"))
    return joined.select("vec_id", F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _near_intervals(cuts: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals whose bounds are within reach, each once, an interval with itself included.

    Intervals meet by the cells of the first direction that their bounds cover.
    """
    bounds = [F.struct(F.min(F.get("low", F.lit(d))).alias("low"), F.max(F.get("low", F.lit(d))).alias("high"))
              for d in range(DIRECTIONS)]
    boxes = cuts.groupBy("interval", "label", "length").agg(F.array(*bounds).alias("box"))
    width = max(reach, 1e-3)
    first = F.floor((F.col("box")[0]["low"] - _SLACK) / width)
    last = F.floor((F.col("box")[0]["high"] + _SLACK) / width)
    left = boxes.select("label", "length", F.col("interval").alias("i"), F.col("box").alias("p"),
                        F.explode(F.sequence(first, last)).alias("cell"))
    right = boxes.select("label", "length", F.col("interval").alias("j"), F.col("box").alias("q"),
                         F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    apart = F.lit(0.0)
    for d in range(DIRECTIONS):
        gap = F.greatest(F.col("p")[d]["low"] - F.col("q")[d]["high"], F.col("q")[d]["low"] - F.col("p")[d]["high"],
                         F.lit(0.0))
        apart = apart + gap * gap
    near = left.join(right, ["label", "length", "cell"]).where(
        (F.col("i") <= F.col("j")) & (F.sqrt(apart) <= reach + _SLACK))
    return near.select("i", "j").distinct()


def _compare(cuts: DataFrame, pairs: DataFrame, reach: float, min_cosine: float) -> DataFrame:
    """Compare the vectors of near intervals.

    Returns links that connect points (``a``, ``b``), a forest per pair of
    intervals, and the number of vectors linked to a point (``b`` null).
    """
    members = cuts.select("interval", "point", "copies", "unit", "low")
    left = pairs.join(members.withColumnRenamed("interval", "i"), "i").withColumn("side", F.lit(0))
    right = pairs.where("i <> j").join(members.withColumnRenamed("interval", "j"), "j").withColumn("side", F.lit(1))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a = group[group["side"] == 0]
        same = bool((group["i"] == group["j"]).iloc[0])
        b = a if same else group[group["side"] == 1]
        ids_a, ids_b = a["point"].to_numpy(), b["point"].to_numpy()
        copies_a, copies_b = a["copies"].to_numpy(), b["copies"].to_numpy()
        units = [np.stack(x["unit"].to_numpy()) for x in (a, b)]
        lows = [np.stack(x["low"].to_numpy()) for x in (a, b)]
        seen_a, seen_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        parent: dict[int, int] = {}
        links = []
        for x, y in _joined_pairs(*units, *lows, same, reach, min_cosine):
            np.add.at(seen_a, x, copies_b[y])
            np.add.at(seen_b, y, copies_a[x])
            links += _forest(ids_a[x], ids_b[y], parent)
        rows = [(int(x), int(y), 0) for x, y in links]
        rows += [(int(i), None, int(n)) for ids, seen in ((ids_a, seen_a), (ids_b, seen_b))
                 for i, n in zip(ids, seen) if n]
        return pd.DataFrame({"a": pd.array([r[0] for r in rows], "Int64"), "b": pd.array([r[1] for r in rows], "Int64"),
                             "n": pd.array([r[2] for r in rows], "Int64")})

    columns = ["i", "j", "side", "point", "copies", "unit", "low"]
    return left.select(columns).union(right.select(columns)).groupBy("i", "j").applyInPandas(
        compare, "a long, b long, n long")
