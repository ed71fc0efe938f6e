"""Sampled subword segmentations with a SentencePiece vocabulary, and decoding.

Training on several segmentations of a text makes a model robust to how words
are cut. The best k of all segmentations by log probability plus Gumbel noise
are a sample without replacement. They are found without listing all: a set of
segmentations is represented by its best perturbed value, which is drawn from
the set's total probability. The set with the highest value is opened first:
its best segmentation is drawn, and what remains is split into one set per
place where another piece could have been taken.

Pieces never reach over the start of a word, so the lattice of a text is a row
of word lattices. Texts are handled in groups: each distinct word of a group
gets one lattice, and all texts of the group are drawn side by side, so the
steps run over arrays. Only one group's lattices are kept at a time.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 4
SPACE = "▁"
# Texts are grouped up to so many characters; a longer text is a group of its own.
GROUP_CHARS = 300_000

SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, inclusion double"

_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Lattices:
    """Word lattices of one vocabulary for one group of texts, stored one after the other.

    Each place of a word is a node. The edges of node ``n`` are those from
    ``first[n]`` up to ``first[n + 1]``, shortest piece first, and are taken with
    a probability such that whole segmentations have the vocabulary's
    distribution. ``reach[e]`` is the summed probability of the node's edges up
    to ``e``. ``target[e]`` is -1 at the end of a word.
    """

    def __init__(self, model_path: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.pieces.get_piece_size()
        plain = [i for i in range(size) if not (self.pieces.is_control(i) or self.pieces.is_unknown(i)
                                                or self.pieces.is_byte(i) or self.pieces.is_unused(i))]
        scores = {i: self.pieces.get_score(i) for i in plain}
        if scores and min(scores.values()) < -1000:
            # A merge vocabulary scores by rank. Frequencies fall about as one over the rank.
            scores = {i: -math.log(2 - score) for i, score in scores.items()}
        self._scores = {self.pieces.id_to_piece(i): (scores[i], i) for i in plain}
        self._bytes = [self.pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._unknown = self.pieces.unk_id()
        self._lowest = min(scores.values(), default=0.0) - 1
        self._index_prefixes()

    def _index_prefixes(self) -> None:
        """Number the prefixes of all pieces, shorter ones first, so that words are matched letter by letter.

        Prefix ``k + 1`` extends a shorter one by a letter; ``_steps[k]`` joins the two numbers and is sorted.
        """
        prefixes = sorted({p[:i] for p in self._scores for i in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        letters = sorted({p[-1] for p in prefixes})
        self._letters = np.zeros(0x110000, np.int64)
        self._letters[list(map(ord, letters))] = np.arange(1, len(letters) + 1)
        self._alphabet = len(letters) + 1
        number = {p: k + 1 for k, p in enumerate(prefixes)} | {"": 0}
        steps = [number[p[:-1]] * self._alphabet + int(self._letters[ord(p[-1])]) for p in prefixes]
        self._steps = np.array([*steps, np.iinfo(np.int64).max])
        found = [self._scores.get(p, (0.0, -1)) for p in prefixes]
        self._weights = np.array([f[0] for f in found])
        self._ids = np.array([f[1] for f in found], np.int64)

    def prepare(self, texts: list[str]) -> list[np.ndarray]:
        """First nodes of the words of each text; nodes of earlier calls are gone."""
        units = [_UNITS.findall(self.pieces.normalize(text)) for text in texts]
        words = list(dict.fromkeys(chain.from_iterable(units)))
        starts = dict(zip(words, self._build(words).tolist()))
        return [np.array(list(map(starts.__getitem__, u)), np.int64) for u in units]

    def _build(self, words: list[str]) -> np.ndarray:
        """Make the lattices of ``words`` and return their first nodes; a node without edges follows each word."""
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "replace"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        found = self._match(codes, inside)
        degree = np.zeros(len(codes), np.int64)
        ranks = []
        for part in found:
            ranks.append(degree[part[0]])
            degree[part[0]] += 1
        self.first = np.concatenate([[0], np.cumsum(degree)])
        columns = [np.concatenate(c) for c in zip(*found)]
        order = np.empty(len(columns[0]), np.int64)
        order[self.first[columns[0]] + np.concatenate(ranks)] = np.arange(len(order))
        source, target, weight, piece = [c[order] for c in columns]
        rest = self._summed(source, target, weight, np.repeat(ends, lengths + 1) - np.arange(len(codes)))
        self.log_probability = weight + rest[target] - rest[source]
        probability = np.exp(self.log_probability)
        reach = np.cumsum(probability)
        start = self.first[source]
        self.reach = reach - (reach - probability)[start]
        # Rounding must not leave a gap above the last edge of a node.
        self.reach[self.first[1:][inside] - 1] = np.inf
        self.source, self.piece = source, piece
        self.target = np.where(inside[target], target, -1)
        self.log_left = _log(1.0 - np.minimum(probability, 1.0))
        return ends - lengths

    def _match(self, codes: np.ndarray, inside: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Pieces at all places by length, shortest first: source (once per length), target, score and id."""
        letters = np.where(inside, self._letters[codes], 0)
        source = np.flatnonzero(inside)
        target, prefix, found = source, np.zeros(len(source), np.int64), []
        single = ~inside
        while len(source):
            wanted = prefix * self._alphabet + letters[target]
            at = np.searchsorted(self._steps, wanted)
            known = np.flatnonzero(self._steps[at] == wanted)
            at, source, target = at[known], source[known], target[known] + 1
            whole = np.flatnonzero(self._ids[at] >= 0)
            if not found:
                single[source[whole]] = True
            found.append((source[whole], target[whole], self._weights[at[whole]], self._ids[at[whole]]))
            prefix = at + 1
        # A character without a piece is spelled in bytes; its code is kept as a negative number.
        bare = np.flatnonzero(~single)
        found.append((bare, bare + 1, np.full(len(bare), self._lowest), -1 - codes[bare].astype(np.int64)))
        return found

    @staticmethod
    def _summed(source: np.ndarray, target: np.ndarray, weight: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways to end the word, per node, given the characters ``left``."""
        rest = np.zeros(len(left))
        if not len(source):
            return rest
        # Sorting is much faster for short integers.
        order = np.argsort(left[source].astype(np.int16 if left.max() < 2**15 else np.int64), kind="stable")
        source, target, weight = source[order], target[order], weight[order]
        heads = np.flatnonzero(np.diff(source, prepend=-1))
        counts = np.diff(heads, append=len(source))
        nodes = source[heads]
        levels = np.flatnonzero(np.diff(left[nodes], prepend=0)).tolist()
        for a, b in zip(levels, [*levels[1:], len(nodes)]):
            low, high = heads[a], heads[b - 1] + counts[b - 1]
            at = heads[a:b] - low
            ways = weight[low:high] + rest[target[low:high]]
            top = np.maximum.reduceat(ways, at)
            rest[nodes[a:b]] = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, counts[a:b])), at))
        return rest

    def walk(self, starts: list[np.ndarray], rngs: list[np.random.Generator]) -> list[np.ndarray]:
        """For each text, draw edges from each of its nodes to the end of the node's word, in the order of the words."""
        nodes = np.concatenate(starts).astype(np.int64)
        text = np.repeat(np.arange(len(starts)), list(map(len, starts)))
        word, steps, size = np.arange(len(nodes)), [], np.zeros(len(nodes), np.int64)
        while len(nodes):
            chance, at = np.empty(len(nodes)), 0
            for rng, count in zip(rngs, np.bincount(text[word], minlength=len(starts)).tolist()):
                if count:
                    rng.random(out=chance[at:at + count])
                    at += count
            taken = self.first[nodes]
            beyond = np.flatnonzero(chance >= self.reach[taken])
            while len(beyond):
                taken[beyond] += 1
                beyond = beyond[chance[beyond] >= self.reach[taken[beyond]]]
            steps.append((word, taken))
            size[word] += 1
            nodes = self.target[taken]
            going = np.flatnonzero(nodes >= 0)
            nodes, word = nodes[going], word[going]
        place = np.cumsum(size) - size
        edges = np.empty(int(size.sum()), np.int64)
        for step, (word, taken) in enumerate(steps):
            edges[place[word] + step] = taken
        ends = np.cumsum(np.bincount(text, weights=size, minlength=len(starts))).astype(np.int64)
        return np.split(edges, ends[:-1])

    def siblings(self, edge: int) -> range:
        """All edges of the node that ``edge`` leaves."""
        node = self.source[edge]
        return range(int(self.first[node]), int(self.first[node + 1]))

    def _spelled(self, code: int) -> list[int]:
        ids = [self._bytes[b] for b in chr(code).encode("utf-8", "replace")]
        return [self._unknown] if self._unknown in ids else ids

    def ids(self, paths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all paths one after the other, and where each path begins and ends."""
        pieces = self.piece[np.concatenate(paths)] if paths else np.zeros(0, np.int64)
        ends = np.cumsum([0, *map(len, paths)])
        spelled = pieces < 0
        if spelled.any():
            codes, which = np.unique(-1 - pieces[spelled], return_inverse=True)
            known = [self._spelled(c) for c in codes.tolist()]
            size = np.ones(len(pieces), np.int64)
            size[spelled] = np.array(list(map(len, known)))[which]
            ends = np.concatenate([[0], np.cumsum(size)])[ends]
            pieces, spelled = np.repeat(pieces, size), np.repeat(spelled, size)
            pieces[spelled] = [i for w in which.tolist() for i in known[w]]
        return pieces, ends


def _log(share: np.ndarray) -> np.ndarray:
    """Log of a share of the probability; what rounding leaves of nothing is nothing."""
    with np.errstate(divide="ignore"):
        return np.log(np.where(share > 1e-12, share, 0.0))


class _Draw:
    """The sample of one text while it grows: what was found and which sets are still closed."""

    def __init__(self, starts: np.ndarray, seed: int):
        self.starts, self.rng = starts, np.random.default_rng(seed)
        # Sets still closed: their best perturbed value, the path they branch off, where, and edges not to take there.
        self.closed: list[tuple] = [(-float(self.rng.gumbel()), 0, None, 0, ())]
        self.found: list[tuple[np.ndarray, float]] = []
        self.made = 0

    def open(self, lattices: Lattices) -> np.ndarray:
        """Open the best set up to its branch; returns the nodes from which its best segmentation goes on."""
        negative, _, parent, self.place, self.excluded = heapq.heappop(self.closed)
        self.value, self.prefix = -negative, None
        if parent is None:
            return self.starts
        place = self.place
        options = [e for e in lattices.siblings(parent[place]) if e not in self.excluded]
        weights = np.exp(lattices.log_probability[options])
        taken = options[int(self.rng.choice(len(options), p=weights / weights.sum()))]
        self.prefix = np.append(parent[:place], taken)
        word = np.count_nonzero(lattices.target[parent[:place]] < 0)
        target = lattices.target[taken]
        return np.append([target] if target >= 0 else [], self.starts[word + 1:])

    def close(self, lattices: Lattices, edges: np.ndarray, logs: np.ndarray, log_left: np.ndarray, count: int) -> None:
        """Keep the segmentation ``edges`` and split the rest of its set by the place of another choice."""
        place, excluded = self.place, self.excluded
        self.found.append((edges, float(logs.sum())))
        # What is left at each place from the branch on; at the branch itself, earlier choices are gone too.
        before = np.cumsum(logs) - logs
        mass = before[place:] + log_left[place:]
        if excluded:
            left = -np.expm1(min(logs[place], 0.0)) - np.exp(lattices.log_probability[list(excluded)]).sum()
            if len(lattices.siblings(edges[place])) == len(excluded) + 1:
                left = 0.0
            mass[0] = before[place] + _log(left)
        mass += self.rng.gumbel(size=len(mass))
        for _ in range(min(count - len(self.found) + 1, len(mass))):
            at = int(mass.argmax())
            if mass[at] == -np.inf:
                break
            self.made += 1
            gone = (*(excluded if at == 0 else ()), int(edges[place + at]))
            value = -float(np.logaddexp(-self.value, -mass[at]))
            heapq.heappush(self.closed, (-value, self.made, edges, place + at, gone))
            mass[at] = -np.inf

    def inclusion(self, log: float) -> float:
        if not self.closed:
            return 1.0
        return -math.expm1(-math.exp(min(50.0, log + self.closed[0][0])))


def draw_samples(lattices: Lattices, starts: list[np.ndarray], count: int,
                 seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``count`` distinct segmentations, best first: edges, log and inclusion probability.

    The inclusion probability is that of being in such a sample, given the
    perturbed value of the best segmentation that is not.
    """
    draws = [_Draw(s, seed) for s, seed in zip(starts, seeds)]
    for _ in range(count):
        going = [d for d in draws if d.closed]
        if not going:
            break
        nodes = [d.open(lattices) for d in going]
        paths = [w if d.prefix is None else np.concatenate([d.prefix, w])
                 for d, w in zip(going, lattices.walk(nodes, [d.rng for d in going]))]
        edges = np.concatenate(paths)
        logs, log_left, at = lattices.log_probability[edges], lattices.log_left[edges], 0
        for d, path in zip(going, paths):
            d.close(lattices, path, logs[at:at + len(path)], log_left[at:at + len(path)], count)
            at += len(path)
    return [[(edges, log, d.inclusion(log)) for edges, log in d.found] for d in draws]


def sample(lattices: Lattices, starts: np.ndarray, count: int,
           seed: int) -> list[tuple[list[int], float, float]]:
    """:func:`draw_samples` for one text, with piece ids in place of edges."""
    drawn = draw_samples(lattices, [starts], count, [seed])[0]
    ids, ends = lattices.ids([d[0] for d in drawn])
    return [(ids[a:b].tolist(), log, inclusion) for a, b, (_, log, inclusion) in zip(ends, ends[1:], drawn)]


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have up to ``GROUP_CHARS`` characters together, at most 500 rows each."""
    begin, chars = 0, 0
    for at, length in enumerate(pc.utf8_length(texts).to_pylist()):
        if at > begin and (chars + length > GROUP_CHARS or at - begin == 500):
            yield begin, at - begin
            begin, chars = at, 0
        chars += length
    if len(texts):
        yield begin, len(texts) - begin


_LATTICES: dict[str, Lattices] = {}


def _lattices(path: str) -> Lattices:
    if path not in _LATTICES:
        _LATTICES[path] = Lattices(path)
    return _LATTICES[path]


def sample_segmentations(texts: DataFrame, model_path: str, key_columns: list[str], text_column: str = "text",
                         samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every whole text.

    Returns ``key_columns``, ``sample`` (from 1, best perturbed value first),
    piece ``ids``, ``log_probability`` and ``inclusion``. The draw is seeded by
    the key columns and the text, so equal rows get equal samples. A text with
    fewer segmentations gets all of them; a null or empty one gets a single
    one without pieces. Null keys are fine and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keys = texts.select(*key_columns).schema
    rows = texts.select(F.xxhash64(*key_columns, text).alias("_seed"), text.alias("_text"), *key_columns)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(model_path)
        for whole in batches:
            for at, size in _groups(whole.column(1)):
                batch = whole.slice(at, size)
                starts = lattices.prepare(batch.column(1).to_pylist())
                drawn = draw_samples(lattices, starts, samples, [s % 2**64 for s in batch.column(0).to_pylist()])
                found = [(i, n + 1, *d) for i, several in enumerate(drawn) for n, d in enumerate(several)]
                owner, number, paths, logs, inclusions = zip(*found)
                ids, ends = lattices.ids(paths)
                kept = batch.select(range(2, batch.num_columns)).take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(number, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                     pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64())],
                    names=[*key_columns, "sample", "ids", "log_probability", "inclusion"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)
    return rows.mapInArrow(draw, f"{schema}, {SAMPLE_SCHEMA}")


def decode(segmented: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """``segmented`` with ``decoded``, the text its piece ids spell, in place of the ids.

    Null ids give null. A column of that name is replaced.
    """
    others = [c for c in segmented.columns if c not in (ids_column, "decoded")]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())],
                                                 names=[*others, "decoded"])

    rows = segmented.select(ids_column, *others)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(spell, f"{schema}, decoded string")
