"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over every byte of a document. Overlapping chunks cover
the whole text; each filter's strongest answer per chunk is kept, and the mean
and the maximum over the chunks are combined into one probability. A document
that is poor in one part only and one that is poor throughout differ in the
mean, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = 16
WIDTH = 6
CHUNK_BYTES = 512
# Labelled documents the network is fitted on, and the most characters of one that are read for it.
TRAIN_DOCUMENTS = 2000
TRAIN_CHARS = 20_000
TRAIN_EPOCHS = 10
TRAIN_BATCH = 48
DECISION = 0.3

# Bytes convolved at a time.
PASS_BYTES = 1 << 13

SCORE_SCHEMA = "doc_id long, score double"


@dataclass
class QualityModel:
    """Filters as one table per byte of their width, and the weights that combine their answers."""

    tables: np.ndarray   # (width, 256, filters)
    bias: np.ndarray     # (filters,)
    weights: np.ndarray  # (2 * filters,)
    offset: np.ndarray   # (1,)


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in a row, each followed by zeros as wide as a filter, and each text's start and length."""
    lengths = np.array([max(1, len(t)) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + WIDTH - 1)])
    joined = np.zeros(starts[-1] + WIDTH - 1, np.uint8)
    for text, start in zip(texts, starts):
        joined[start:start + len(text)] = text
    return joined, starts[:-1], lengths


def _chunks(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end position of every chunk and the text it belongs to; filters overlap into the next."""
    counts = -(-lengths // CHUNK_BYTES)
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[owner] + number * CHUNK_BYTES
    return first, np.minimum(first + CHUNK_BYTES, starts[owner] + lengths[owner]), owner


def _convolve(model: QualityModel, joined: np.ndarray) -> np.ndarray:
    count = len(joined) - WIDTH + 1
    places = joined.astype(np.intp)
    answers = np.take(model.tables[0], places[:count], axis=0, mode="clip")
    for k in range(1, WIDTH):
        answers += np.take(model.tables[k], places[k:k + count], axis=0, mode="clip")
    return answers


def _strongest(model: QualityModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer per chunk, and the chunk's text."""
    joined, starts, lengths = _padded(texts)
    first, end, owner = _chunks(starts, lengths)
    best = np.empty((len(first), FILTERS), np.float32)
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(first, first[at] + PASS_BYTES)))
        answers = _convolve(model, joined[first[at]:end[to - 1] + WIDTH - 1])
        # Between two texts lie positions of no chunk; they are reduced apart and left out.
        edges = np.stack([first[at:to], end[at:to]], axis=1).ravel() - first[at]
        best[at:to] = np.maximum.reduceat(answers, edges[:-1], axis=0)[::2]
        at = to
    return best, owner


def _pooled(model: QualityModel, best: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the mean and the maximum over its chunks, and the chunks it has."""
    active = np.maximum(best + model.bias, 0)
    starts = np.searchsorted(owner, np.arange(count))
    chunks = np.bincount(owner, minlength=count)[:, None]
    return np.concatenate([np.add.reduceat(active, starts, axis=0) / chunks,
                           np.maximum.reduceat(active, starts, axis=0)], axis=1), chunks


def scores(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """Probability that each whole text is of good quality."""
    if not texts:
        return np.zeros(0)
    best, owner = _strongest(model, [_bytes(t) for t in texts])
    features, _ = _pooled(model, best, owner, len(texts))
    return 1 / (1 + np.exp(-np.clip(features @ model.weights + model.offset, -30, 30)))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def train_model(examples: list[tuple[str, int]], seed: int = 5) -> QualityModel:
    """Fit filters and weights to ``(text, label)`` pairs; without pairs every score is one half."""
    rng = np.random.default_rng(seed)
    model = QualityModel((rng.normal(size=(WIDTH, 256, FILTERS)) * 0.3).astype(np.float32),
                         np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS, np.float32), np.zeros(1, np.float32))
    if not examples:
        return model
    model.weights += (rng.normal(size=2 * FILTERS) * 0.1).astype(np.float32)
    texts, labels = [_bytes(t) for t, _ in examples], np.array([y for _, y in examples], np.float32)
    # Both labels weigh the same, so the rarer one is learned too.
    share = np.clip(labels.mean(), 0.02, 0.98)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    parameters = [model.tables, model.bias, model.weights, model.offset]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step, steps = 0, TRAIN_EPOCHS * -(-len(texts) // TRAIN_BATCH)
    for _ in range(TRAIN_EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(texts), TRAIN_BATCH):
            step += 1
            chosen = order[at:at + TRAIN_BATCH]
            gradients = _gradients(model, [texts[i] for i in chosen], labels[chosen], weight[chosen])
            rate = 0.01 * (1 - step / (steps + 1))
            for p, g, m, v in zip(parameters, gradients, mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _gradients(model: QualityModel, texts: list[np.ndarray], labels: np.ndarray,
               weight: np.ndarray) -> list[np.ndarray]:
    joined, starts, lengths = _padded(texts)
    first, end, owner = _chunks(starts, lengths)
    answers = _convolve(model, joined)
    where = np.stack([first[i] + answers[first[i]:end[i]].argmax(axis=0) for i in range(len(first))])
    best = answers[where, np.arange(FILTERS)]
    features, chunks = _pooled(model, best, owner, len(texts))
    predicted = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.offset, -30, 30)))
    error = (predicted - labels) * weight / len(texts)
    d_features = error[:, None] * model.weights
    active = np.maximum(best + model.bias, 0)
    is_top = active == features[owner, FILTERS:]
    d_best = (d_features[:, :FILTERS] / chunks)[owner] + d_features[owner, FILTERS:] * is_top
    d_best = (d_best * (active > 0)).astype(np.float32)
    d_tables = np.zeros_like(model.tables)
    columns = np.broadcast_to(np.arange(FILTERS), where.shape)
    for k in range(WIDTH):
        np.add.at(d_tables[k], (joined[where + k], columns), d_best)
    return [d_tables, d_best.sum(axis=0), (error @ features).astype(np.float32), error.sum(keepdims=True)]


def learn_quality(labelled: DataFrame, text_column: str = "text", label_column: str = "quality",
                  documents: int = TRAIN_DOCUMENTS) -> QualityModel:
    """Fit the network on at most ``documents`` labelled rows, chosen by a hash of their text.

    Labels other than 0 and 1 and null labels are ignored; a null text counts
    as empty. Of a very long text, one passage chosen by the hash is read.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = labelled.select(text.alias("text"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(1))) + 1
    chosen = rows.select(F.xxhash64("text").alias("draw"), "label",
                         F.substring("text", place.cast("int"), F.lit(TRAIN_CHARS)).alias("text")) \
        .orderBy("draw", "label").limit(documents)
    return train_model([(row["text"], row["label"]) for row in chosen.collect()])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Score, 0 to 1, of every whole text: the probability that it is of good quality.

    A null text is scored as an empty one. Repeated rows are scored alike, a
    null id stays null, other columns are ignored and an empty table gives no
    rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores(model, batch.column(1).to_pylist()), pa.float64())],
                names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(judge, SCORE_SCHEMA)
