"""Hard negatives for contrastive training, found with cover trees.

For an anchor and one of its positives, good negatives carry another label but
score almost as high. Scores are inner products. Candidates get one more
component that brings all of them to the same norm, so a high score is a small
angle to the anchor. Each block of candidates is a cover tree over these
angles: a node's members lie within its covering radius, which bounds the
scores below it from both sides. A search visits nodes from the highest bound
down, leaves out those outside the wanted window of scores, and stops when no
bound can beat what it has found. Members of the leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates of a tree, members of a leaf and children of a node.
BLOCK = 4096
LEAF = 512
FANOUT = 8
# Anchors that search a tree together.
PACK = 2048
# Directions that candidates are sorted by, so that those of one tree lie close together.
PIVOTS = 64
PIVOT_SAMPLE = 4096

_SLACK = 1e-6


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b, -1.0, 1.0))


def _spread_out(rows: np.ndarray, first: int, most: int, near_enough: float) -> tuple[list[int], np.ndarray]:
    """Rows far from each other, and the nearest of them for each row. Farthest first, up to ``most``."""
    chosen, nearest, owner = [first], _angles(rows, rows[first]), np.zeros(len(rows), int)
    while len(chosen) < most and nearest.max() > near_enough:
        chosen.append(int(nearest.argmax()))
        angles = _angles(rows, rows[chosen[-1]])
        angles[chosen[-1]] = -1.0
        closer = angles < nearest
        owner[closer], nearest = len(chosen) - 1, np.minimum(angles, nearest)
    return chosen, owner


class CoverTree:
    """Candidates of one block, with bounds on their inner products by node."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors = vectors
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.norm = float(norms.max()) or 1.0
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - norms ** 2, 0))]) / self.norm
        self.members, self.children, centres, radii = [], [], [], []
        open_nodes = [(np.arange(len(vectors)), int((lifted @ lifted.mean(axis=0)).argmax()), None)]
        while open_nodes:
            rows, centre, parent = open_nodes.pop()
            radius = float(_angles(lifted[rows], lifted[centre]).max())
            if parent is not None:
                self.children[parent].append(len(centres))
            self.members.append(rows)
            self.children.append([])
            centres.append(centre)
            radii.append(radius)
            if len(rows) > leaf:
                # Half the radius per level, or as far as the fan-out reaches.
                at = int(np.flatnonzero(rows == centre)[0])
                chosen, owner = _spread_out(lifted[rows], at, FANOUT, max(radius / 2, _SLACK))
                if len(chosen) > 1:
                    open_nodes += [(rows[owner == i], int(rows[c]), len(centres) - 1) for i, c in enumerate(chosen)]
        self.centres, self.radii = vectors[centres], np.array(radii)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of each anchor with the members of each node."""
        reach = np.sqrt(np.einsum("ij,ij->i", anchors, anchors))[:, None] * self.norm
        angle = np.arccos(np.clip(anchors @ self.centres.T / np.where(reach > 0, reach, 1.0), -1.0, 1.0))
        slack = _SLACK * reach
        return (reach * np.cos(np.minimum(angle + self.radii, math.pi)) - slack,
                reach * np.cos(np.maximum(angle - self.radii, 0.0)) + slack)


def _best(tree: CoverTree, lowest: np.ndarray, highest: np.ndarray, scored, low: float, high: float,
          count: int) -> list[tuple[int, int]]:
    """The ``count`` members with the highest scores from ``low`` to ``high``, ties by smaller id.

    ``scored`` gives the negated scores and ids of a leaf's members that may be chosen, best first.
    """
    found: list[tuple[float, int]] = []  # a heap: the worst of the best comes first
    queue = [(-highest[0], 0)] if highest[0] >= low and lowest[0] <= high else []
    while queue:
        bound, node = heapq.heappop(queue)
        if len(found) == count and -bound < found[0][0]:
            break
        for child in tree.children[node]:
            if highest[child] >= low and lowest[child] <= high:
                heapq.heappush(queue, (-min(highest[child], high), child))
        if not tree.children[node]:
            negated, ids = scored(node)
            start = int(np.searchsorted(negated, -high))
            for score, i in zip((-negated[start:start + count]).tolist(), ids[start:start + count].tolist()):
                if score < low or (len(found) == count and (score, -i) < found[0]):
                    break
                (heapq.heappush if len(found) < count else heapq.heappushpop)(found, (score, -i))
    return [(int(score), -negated) for score, negated in found]


def _search(candidates: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For every anchor and window, the ``count`` highest scores of each tree.

    ``anchors`` has ``anchor_id``, ``label``, ``vector`` and ``windows``, an array of
    structs ``low`` and ``high``. Returns ``anchor_id``, ``window`` (its place), ``id`` and ``score``.
    """
    packs = max(1, math.ceil(anchors.count() / PACK))
    packed = anchors.groupBy((F.pmod(F.xxhash64("anchor_id"), F.lit(packs))).cast("int").alias("pack")).agg(
        F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("anchors"))
    every_pack = F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack")
    trees = candidates.select("block").distinct().select(F.col("block").alias("tree"), every_pack)
    searching = trees.join(packed, "pack").select("tree", F.col("pack").alias("tree_pack"), "anchors")

    def search(members: pd.DataFrame, packs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members) and len(packs):
            vectors = np.stack(members["vector"].to_numpy()).astype(float)
            ids, labels = members["id"].to_numpy(), members["label"].to_numpy()
            tree = CoverTree(vectors, LEAF)
            wanted = [a for row in packs["anchors"] for a in row if len(a["vector"]) == vectors.shape[1]
                      and ((labels == a["label"]) == same_label).any()]
            if wanted:
                queries = np.stack([a["vector"] for a in wanted]).astype(float)
                for anchor, query, lowest, highest in zip(wanted, queries, *tree.bounds(queries)):
                    leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}

                    def scored(node):
                        if node not in leaves:
                            rows = tree.members[node]
                            rows = rows[((labels[rows] == anchor["label"]) == same_label)
                                        & (ids[rows] != anchor["anchor_id"])]
                            negated = -(vectors[rows] @ query)
                            order = np.lexsort((ids[rows], negated))
                            leaves[node] = negated[order], ids[rows][order]
                        return leaves[node]

                    for place, window in enumerate(anchor["windows"]):
                        found += [(anchor["anchor_id"], place, i, score) for score, i in _best(
                            tree, lowest, highest, scored, window["low"], window["high"], count)]
        return pd.DataFrame(found, columns=["anchor_id", "window", "id", "score"])

    members = candidates.select("*", every_pack) if packs > 1 else candidates.withColumn("pack", F.lit(0))
    return members.groupBy("block", "pack").cogroup(searching.groupBy("tree", "tree_pack")).applyInPandas(
        search, "anchor_id long, window int, id long, score long")


def _first(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of all trees per anchor and window, numbered from 1 in ``rank``."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Candidates cut into blocks of neighbours: of one label as far as possible, and of similar direction."""
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(PIVOT_SAMPLE).select("vector").collect()
    pivots: dict[int, np.ndarray] = {}
    for length in {len(r["vector"]) for r in sample}:
        vectors = np.array([r["vector"] for r in sample if len(r["vector"]) == length], float)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1.0)[:, None]
        pivots[length] = vectors[_spread_out(vectors, 0, PIVOTS, 0.0)[0]]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                near = np.stack(part["vector"].to_numpy()).astype(float) @ pivots.get(length, np.zeros((1, length))).T
                yield part.assign(length=length, pivot=near.argmax(axis=1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number, filled, current = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            numbers = []
            for length in batch["length"]:
                if length != current or filled == BLOCK:
                    number, filled, current = number + 1, 0, length
                filled += 1
                numbers.append(number)
            yield batch.assign(block=numbers)[["id", "label", "vector", "block"]]

    order = ["length", "label", "pivot", "id"]
    columns = "id long, label long, vector array<long>"
    placed = rows.mapInPandas(place, f"{columns}, length int, pivot int")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(cut, f"{columns}, block long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                        low_percent: int = 80, high_percent: int = 100, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within a window of scores.

    Vectors hold whole numbers; a score is their inner product, exact up to
    2**53. ``is_anchor`` is an SQL condition on the table's columns. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. A negative's score lies between ``low_percent`` and
    ``high_percent`` of the positive's. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a
    null id, label or vector or a null component take no part, and vectors of
    different lengths never meet. Rows that repeat an id are candidates of
    their own, but never of an anchor with that id. Anchors without positives
    or negatives, and an empty table, give no rows.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<long>").alias("vector"), F.expr(is_anchor).alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                      & ~F.exists("vector", lambda x: x.isNull()))
    candidates = _in_blocks(rows.drop("is_anchor")).checkpoint()
    anchors = rows.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector") \
        .dropDuplicates(["anchor_id"]).checkpoint()

    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    found = _search(candidates, anchors.withColumn("windows", everything), True, positives)
    positive = _first(found, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("window")).checkpoint()
    # Whole scores, so the window's ends can be rounded inwards without losing one.
    low, high = (F.col("positive_score") * percent for percent in (low_percent, high_percent))
    window = F.struct("window", F.ceil(low / 100).cast("double").alias("low"), F.floor(high / 100).cast("double").alias("high"))
    windows = positive.groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    negative = _first(_search(candidates, anchors.join(windows, "anchor_id"), False, negatives), negatives)
    return negative.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
