"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions and gives every
position a probability per language. A document's probabilities are the mean
over all its positions. It is trained here, in numpy, by backpropagation
through time on a bounded number of labelled windows per language.

A network is sure of some language on any text, also on one in a language it
never saw. Whether a text is in learned languages at all is therefore told by
how familiar its letter sequences are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Labelled windows taken per language, and their length in characters.
WINDOWS_PER_LANGUAGE = 600
WINDOW_CHARS = 160
HIDDEN = 8
EMBEDDING = 6
# Mean of the best language's probability at each position that a recognised text reaches.
MIN_SCORE = 0.5
# Bits of the hash of three bytes in a row, and how many familiar ones a text is given beforehand: a few words say
# little about whether their language is known.
SEQUENCE_BITS = 16
GIVEN_SEQUENCES = 80
TRAIN_BYTES = 48
TRAIN_STEPS = 260
TRAIN_BATCH = 192

# Positions read together, and how many such windows are in one pass.
SPAN = 128
SPANS_PER_PASS = 2048

PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"


@dataclass
class Direction:
    """Weights of one gated recurrent layer: update gate, reset gate and candidate, stacked."""

    inputs: np.ndarray     # (3 * hidden, embedding)
    recurrent: np.ndarray  # (3 * hidden, hidden)
    bias: np.ndarray       # (3 * hidden, 1)


@dataclass
class Familiarity:
    """Log frequencies of three bytes in a row in learned text, by their hash.

    ``learned`` is their mean in that text, ``scrambled`` in the same text with
    its characters in random order.
    """

    frequencies: np.ndarray
    learned: float
    scrambled: float

    def knows(self, text: str) -> bool:
        """Whether the whole text is more like learned than like scrambled text."""
        found = self.frequencies[_sequences(text)]
        mean = (found.sum(dtype=np.float64) + GIVEN_SEQUENCES * self.learned) / (len(found) + GIVEN_SEQUENCES)
        return bool(2 * mean >= self.learned + self.scrambled)


@dataclass
class LanguageModel:
    """A trained network: ``languages`` in the order of its outputs."""

    languages: list[str]
    embedding: np.ndarray  # (256, embedding)
    forward: Direction
    backward: Direction
    output: np.ndarray     # (languages, 2 * hidden)
    output_bias: np.ndarray
    familiar: Familiarity | None = None

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.output, self.output_bias,
                *(w for d in (self.forward, self.backward) for w in (d.inputs, d.recurrent, d.bias))]


def new_model(languages: list[str], seed: int = 7) -> LanguageModel:
    rng = np.random.default_rng(seed)

    def weights(rows: int, columns: int) -> np.ndarray:
        return (rng.normal(size=(rows, columns)) / np.sqrt(columns)).astype(np.float32)

    def direction() -> Direction:
        return Direction(weights(3 * HIDDEN, EMBEDDING), weights(3 * HIDDEN, HIDDEN),
                         np.zeros((3 * HIDDEN, 1), np.float32))

    return LanguageModel(languages, weights(256, EMBEDDING) * 2, direction(), direction(),
                         weights(len(languages), 2 * HIDDEN), np.zeros((len(languages), 1), np.float32))


def _step(layer: Direction, embedded: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One position for all texts at once: new state, both gates, candidate and its recurrent part."""
    n = state.shape[0]
    from_input = layer.inputs @ embedded.T
    from_input += layer.bias
    from_state = layer.recurrent @ state
    # The logistic function of both gates, by way of tanh.
    gates = from_input[:2 * n]
    gates += from_state[:2 * n]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[n:] * from_state[2 * n:]
    candidate += from_input[2 * n:]
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= gates[:n]
    new += candidate
    return new, gates[:n], gates[n:], candidate, from_state[2 * n:]


def position_scores(model: LanguageModel, texts: np.ndarray) -> np.ndarray:
    """Probabilities (position, language, text) of byte windows ``texts`` (position, text)."""
    length, count = texts.shape
    texts = texts.astype(np.intp)
    split = model.forward.recurrent.shape[1]
    scores = np.empty((length, len(model.languages), count), np.float32)
    for layer, weights, order in ((model.forward, model.output[:, :split], range(length)),
                                  (model.backward, model.output[:, split:], range(length - 1, -1, -1))):
        state = np.zeros((split, count), np.float32)
        for t in order:
            state = _step(layer, np.take(model.embedding, texts[t], axis=0, mode="clip"), state)[0]
            if layer is model.forward:
                np.matmul(weights, state, out=scores[t])
            else:
                scores[t] += weights @ state
    scores += model.output_bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(model: LanguageModel, texts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, in the order of ``parameters``."""
    length, count = texts.shape
    n = model.forward.recurrent.shape[1]
    embedded = model.embedding[texts]
    runs = []
    for layer, order in ((model.forward, range(length)), (model.backward, range(length - 1, -1, -1))):
        state, steps = np.zeros((n, count), np.float32), {}
        for t in order:
            before = state
            state, *inner = _step(layer, embedded[t], before)
            steps[t] = (before, state, *inner)
        runs.append((layer, order, steps))
    states = np.stack([np.concatenate([runs[0][2][t][1], runs[1][2][t][1]]) for t in range(length)])
    scores = model.output @ states + model.output_bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    scores /= scores.sum(axis=1, keepdims=True)
    scores[:, labels, np.arange(count)] -= 1
    scores /= length * count
    d_output = np.einsum("tlc,thc->lh", scores, states)
    d_output_bias = scores.sum(axis=(0, 2))[:, None]
    d_states = model.output.T @ scores
    d_embedded = np.zeros_like(embedded)
    layers = []
    for at, (layer, order, steps) in enumerate(runs):
        d_inputs, d_recurrent = np.zeros_like(layer.inputs), np.zeros_like(layer.recurrent)
        d_bias, carried = np.zeros_like(layer.bias), np.zeros((n, count), np.float32)
        for t in reversed(order):
            before, _, update, reset, candidate, from_state = steps[t]
            d_state = d_states[t, at * n:(at + 1) * n] + carried
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * from_state * reset * (1 - reset)
            d_in = np.concatenate([d_update, d_reset, d_candidate])
            d_rec = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_inputs += d_in @ embedded[t]
            d_recurrent += d_rec @ before.T
            d_bias += d_in.sum(axis=1, keepdims=True)
            d_embedded[t] += d_in.T @ layer.inputs
            carried = d_state * update + layer.recurrent.T @ d_rec
        layers += [d_inputs, d_recurrent, d_bias]
    d_embedding = np.stack([np.bincount(texts.ravel(), weights=d_embedded[..., k].ravel(), minlength=256)
                            for k in range(embedded.shape[2])], axis=1).astype(np.float32)
    return [d_embedding, d_output, d_output_bias, *layers]


# ASCII characters that are no letters count as spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _sequences(text: str) -> np.ndarray:
    """Hashes of all three bytes in a row of a text in lower case, runs of other characters than letters as one space."""
    read = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_LETTERS), np.uint8)
    if len(read) < 3:
        return np.zeros(0, np.uint32)
    letters = read != 32
    letters[1:] |= letters[:-1]
    read = read[letters].astype(np.uint32)
    mixed = ((read[:-2] << 16) | (read[1:-1] << 8) | read[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - SEQUENCE_BITS)


def learn_familiarity(texts: list[str], seed: int = 7) -> Familiarity:
    rng = np.random.default_rng(seed)
    hashes = np.concatenate([_sequences(text) for text in texts])
    counts = np.bincount(hashes, minlength=1 << SEQUENCE_BITS) + 0.1
    frequencies = np.log(counts / counts.sum()).astype(np.float32)
    scrambled = np.concatenate([_sequences("".join(rng.permutation(list(text)))) for text in texts])
    means = [float(frequencies[h].mean()) if len(h) else 0.0 for h in (hashes, scrambled)]
    return Familiarity(frequencies, *means)


def train_model(examples: list[tuple[str, str]], seed: int = 7) -> LanguageModel | None:
    """Train on ``(text, language)`` windows; ``None`` without examples."""
    examples = [(text, lang) for text, lang in examples if text and lang]
    if not examples:
        return None
    languages = sorted({lang for _, lang in examples})
    model = new_model(languages, seed)
    model.familiar = learn_familiarity([text for text, _ in examples], seed)
    examples = [(_bytes(text), lang) for text, lang in examples]
    rng = np.random.default_rng(seed)
    by_language = [[b for b, lang in examples if lang == name] for name in languages]
    parameters = model.parameters()
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, TRAIN_STEPS + 1):
        labels = rng.integers(0, len(languages), TRAIN_BATCH)
        texts = np.zeros((TRAIN_BYTES, TRAIN_BATCH), np.uint8)
        for i, label in enumerate(labels):
            window = by_language[label][rng.integers(len(by_language[label]))]
            start = rng.integers(max(1, len(window) - TRAIN_BYTES + 1))
            part = window[start:start + TRAIN_BYTES]
            texts[:len(part), i] = part
        rate = 0.02 * min(1.0, 2 * (1 - step / (TRAIN_STEPS + 1)))
        for p, g, m, v in zip(parameters, _gradients(model, texts, labels), mean, square):
            np.clip(g, -1, 1, out=g)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _bytes(text: str) -> np.ndarray:
    """UTF-8 bytes in lower case; case says little about the language."""
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def _pool(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """Probabilities of each whole text, summed over its positions: a column per language.

    The last column sums the highest probability at every position. A text
    that is null or has no letter has zeros only.
    """
    pooled = np.zeros((len(texts), len(model.languages) + 1))
    held: list[tuple[int, np.ndarray]] = []
    spans = 0

    def read() -> None:
        # Long texts fill whole windows; each text's last one is padded and the padding not pooled.
        rows = np.concatenate([np.pad(b, (0, -len(b) % SPAN)).reshape(-1, SPAN) for _, b in held])
        counts = np.array([-(-len(b) // SPAN) for _, b in held])
        used = np.full(len(rows), SPAN)
        used[np.cumsum(counts) - 1] = [(len(b) - 1) % SPAN + 1 for _, b in held]
        owner = np.repeat([i for i, _ in held], counts)
        for at in range(0, len(rows), SPANS_PER_PASS):
            part = slice(at, at + SPANS_PER_PASS)
            scores = position_scores(model, np.ascontiguousarray(rows[part].T))
            short = np.flatnonzero(used[part] < SPAN)
            for i in short:
                scores[used[part][i]:, :, i] = 0
            np.add.at(pooled, owner[part], np.vstack([scores.sum(axis=0), scores.max(axis=1).sum(axis=0)]).T)

    for i, text in enumerate(texts):
        if text and any(map(str.isalpha, text)):
            held.append((i, _bytes(text)))
            spans += -(-len(held[-1][1]) // SPAN)
            if spans >= SPANS_PER_PASS:
                read()
                held, spans = [], 0
    if held:
        read()
    return pooled


def predict(model: LanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and mean probability of each whole text."""
    names, values = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if model is None:
        return names, values
    for i, sums in enumerate(_pool(model, texts)[:, :-1]):
        if sums.any():
            best = int(sums.argmax())
            names[i], values[i] = model.languages[best], min(1.0, float(sums[best] / sums.sum()))
    return names, values


def recognised(model: LanguageModel | None, texts: list[str | None], min_score: float = MIN_SCORE) -> list[bool]:
    """Whether each whole text is familiar and its positions are, on average, surely in one language or another.

    A text that changes between known languages is recognised, though no
    single language has a high score.
    """
    if model is None:
        return [False] * len(texts)
    pooled = _pool(model, texts)
    return [bool(sums.any() and sums[-1] >= min_score * sums[:-1].sum() and model.familiar.knows(text))
            for text, sums in zip(texts, pooled)]


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    per_language: int = WINDOWS_PER_LANGUAGE,
                    window_chars: int = WINDOW_CHARS) -> LanguageModel | None:
    """Train on about ``per_language`` labelled texts of each language, one window of ``window_chars`` of each.

    Texts and the places of their windows are chosen by a hash of the text, so
    the model depends only on the rows. Copies of a text count once. Rows without text or language are
    ignored.
    """
    text, lang = F.col(text_column).cast("string"), F.col(lang_column).cast("string")
    rows = labelled.select(text.alias("text"), lang.alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, per_language / size))).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - window_chars, F.lit(1))) + 1
    chosen = rows.where(draw < share * 1_000_003).select(
        F.substring("text", place.cast("int"), F.lit(window_chars)).alias("text"), "lang").distinct()
    return train_model(sorted((row["text"], row["lang"]) for row in chosen.collect()))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Language and its score, 0 to 1, of every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Repeated rows are judged alike, a null id stays
    null, other columns are ignored and an empty table gives no rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, values = predict(model, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(values, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(judge, PREDICTION_SCHEMA)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                    min_score: float = MIN_SCORE) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text is in recognised languages.

    Rejects texts that are null or have no letter, long ones in a language that
    was not learned or of random letters, and those whose positions have a best
    language below ``min_score`` on average. Texts in several known languages
    stay, as do very short ones with a letter. Without a model nothing is kept.
    """
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(recognised(model, batch.column(place).to_pylist(), min_score), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
