"""Fitting the model to a bounded sample of labelled texts.

Labels belong to whole texts, while the network reads windows. Training therefore alternates between choosing each
text's most suspect word and learning from windows cut at random around those: the likeliest culprit of a toxic text,
the hardest case of a clean one.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from deedflow.llm.arrays import Ragged, lengths_to_offsets
from deedflow.llm.tasks import chunk_slices
from deedflow.llm.toxicity import inputs
from deedflow.llm.toxicity.model import Embedding, ToxicityModel
from deedflow.llm.toxicity.network import Weights, init_weights, sigmoid

_ENCODING_BATCH_SIZE = 1 << 18
_SHORT_WINDOW_FRACTION = 0.25
# The evidence for a feature is discounted by this many standard deviations.
_WILSON_Z_SCORE = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sizes and rates. At most ``max_rows`` labelled rows, with ``max_bytes`` of text in all, are learnt from."""

    max_rows: int = 5_000
    max_bytes: int = 24 << 20
    min_feature_texts: int = 3
    embedding_size: int = 8
    hidden_size: int = 8
    selections: int = 3
    steps_per_selection: int = 100
    batch_size: int = 64
    network_rate: float = 0.02
    embedding_rate: float = 0.25
    seed: int = 0


def fit(texts: pa.Array, toxic: np.ndarray, training: TrainingConfig) -> ToxicityModel:
    """Train a model; the same texts in the same order give the same one.

    Texts without words are ignored. With fewer than two kinds of label there is nothing to tell apart, and the
    model scores everything 0.
    """
    random = np.random.default_rng(training.seed)
    distinct, words = _build_vocabulary(texts)
    toxic = toxic[words.lengths > 0]
    words = Ragged(words.values, np.unique(words.offsets))
    weights = init_weights(2 * training.embedding_size, training.hidden_size, random)
    if toxic.all() or not toxic.any():
        nothing = Embedding(
            pd.Index([], np.uint64), np.zeros((1, training.embedding_size), np.float32)
        )
        return ToxicityModel(
            nothing, nothing, weights | {"output_bias": np.full(1, -np.inf, np.float32)}
        )

    model = ToxicityModel(*_init_embeddings(distinct, words, toxic, training), weights)
    optimizer = _Adam(weights)
    by_label = [np.flatnonzero(~toxic), np.flatnonzero(toxic)]
    rates = np.linspace(
        1, 0.1, training.selections * training.steps_per_selection
    ).reshape(training.selections, -1)
    for selection, selection_rates in enumerate(rates):
        suspects = _find_most_toxic_positions(
            model, distinct, words, by_network=selection > 0
        )
        for rate in selection_rates.tolist():
            batch = np.concatenate(
                [random.choice(rows, training.batch_size // 2) for rows in by_label]
            )
            windows = _sample_windows_around(words, batch, suspects[batch], random)
            gradients = _train_batch(
                model, distinct, windows, toxic[batch], rate * training.embedding_rate
            )
            optimizer.step(gradients, rate * training.network_rate)
    return model


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The distinct words, and each text as places among them."""
    parts = [inputs.tokenize(texts[rows]) for rows in chunk_slices(texts)] or [
        inputs.tokenize(texts)
    ]
    encoded = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
    offsets = lengths_to_offsets(np.concatenate([counts for _, counts in parts]))
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def _init_embeddings(
    distinct: pa.Array, words: Ragged, toxic: np.ndarray, training: TrainingConfig
) -> tuple[Embedding, Embedding]:
    """Embeddings of the words and n-grams that enough texts use, with their evidence in the first dimension.

    A few words in hundreds make a text toxic. From a blank start the network would memorise rare words long
    before it found those few.
    """
    uses = np.zeros((len(distinct), 2), np.int32)
    for text, label in enumerate(toxic):
        uses[words.row(text), int(label)] += 1
    by_word, by_gram = [], []
    for rows in chunk_slices(distinct, _ENCODING_BATCH_SIZE):
        spelled = inputs.encode_code_points(distinct[rows])
        by_word.append(pd.DataFrame(uses[rows], inputs.hash_words(spelled)))
        by_character = pd.DataFrame(uses[rows][spelled.owners()])
        by_gram += [
            by_character.groupby(hashes, sort=False).sum()
            for hashes in inputs.hash_ngrams(spelled)
        ]

    def embedding(partial_counts: list[pd.DataFrame]) -> Embedding:
        counts = pd.concat(partial_counts).groupby(level=0).sum()
        counts = counts[
            (counts.sum(axis=1) >= training.min_feature_texts)
            & (counts.index != inputs.NO_NGRAM)
        ]
        vectors = np.zeros((len(counts) + 1, training.embedding_size), np.float32)
        vectors[:-1, 0] = _compute_evidence(
            *counts.to_numpy().T, usual=uses[:, 1].sum() / uses.sum()
        )
        return Embedding(counts.index, vectors)

    return embedding(by_word), embedding(by_gram)


def _compute_evidence(clean: np.ndarray, toxic: np.ndarray, usual: float) -> np.ndarray:
    """From 0 to 1, how far the Wilson lower bound of a feature's toxic share lies above the ``usual`` share."""
    margin = _WILSON_Z_SCORE * np.sqrt(
        toxic * (clean / (clean + toxic)) + _WILSON_Z_SCORE**2 / 4
    )
    bound = (toxic + _WILSON_Z_SCORE**2 / 2 - margin) / (
        clean + toxic + _WILSON_Z_SCORE**2
    )
    return np.maximum(0, bound - usual) / (1 - usual)


def _find_most_toxic_positions(
    model: ToxicityModel, distinct: pa.Array, words: Ragged, by_network: bool
) -> np.ndarray:
    """The place of the word with the most evidence in each text or, once there is a network, in its worst window."""
    embedded = np.empty((len(distinct), model.weights["input"].shape[-1]), np.float32)
    for rows in chunk_slices(distinct, _ENCODING_BATCH_SIZE):
        embedded[rows] = model.embed(*model.look_up(distinct[rows]))
    evidence = np.append(
        embedded[:, 0] + embedded[:, embedded.shape[1] // 2], np.float32(-np.inf)
    )
    windows = inputs.build_windows(words.values, words.lengths)
    marks = (
        model.logits(embedded, windows.values)
        if by_network
        else evidence[windows.values].max(axis=1)
    )
    worst = np.lexsort((marks, windows.owners()))[windows.offsets[1:] - 1]
    return (worst - windows.starts) * inputs.STRIDE + evidence[
        windows.values[worst]
    ].argmax(axis=1)


def _sample_windows_around(
    words: Ragged, texts: np.ndarray, places: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """A window of each text that holds the given place at any step; some are short, as at the end of a text."""
    is_short = random.random(len(texts)) < _SHORT_WINDOW_FRACTION
    lengths = np.where(
        is_short, np.ceil(inputs.WINDOW * random.random(len(texts)) ** 2), inputs.WINDOW
    ).astype(int)
    firsts = words.starts[texts] + np.maximum(0, places - random.integers(lengths))
    chosen = firsts[:, None] + np.arange(inputs.WINDOW)
    inside = chosen < np.minimum(firsts + lengths, words.offsets[texts + 1])[:, None]
    return np.where(
        inside, words.values.take(chosen, mode="clip"), inputs.PADDING_INDEX
    )


def _train_batch(
    model: ToxicityModel,
    distinct: pa.Array,
    windows: np.ndarray,
    toxic: np.ndarray,
    rate: float,
) -> Weights:
    """Lower the cross-entropy of one batch: move the embeddings, and return the gradients of the network.

    Embeddings take plain gradient steps, so that a feature moves only as far as its texts agree.
    """
    present = windows != inputs.PADDING_INDEX
    used, places = np.unique(windows[present], return_inverse=True)
    renumbered = windows.copy()
    renumbered[present] = places
    word_rows, gram_rows = model.look_up(distinct.take(used))
    embedded = model.embed(word_rows, gram_rows)
    run = model.read(embedded, renumbered, for_training=True)
    gradients, by_inputs = run.gradients((sigmoid(run.logits) - toxic) / len(toxic))

    by_embedded = np.zeros_like(embedded)
    np.add.at(by_embedded, places, by_inputs.transpose(2, 0, 1)[present])
    by_word, by_spelling = np.hsplit(by_embedded, 2)
    by_gram = (by_spelling * (1 - np.hsplit(embedded, 2)[1] ** 2))[gram_rows.owners()]
    _update_embedding(model.words, word_rows, rate * by_word)
    for rows in gram_rows.values.T:
        _update_embedding(model.grams, rows, rate * by_gram)
    return gradients


def _update_embedding(
    embedding: Embedding, rows: np.ndarray, steps: np.ndarray
) -> None:
    for dimension, step in zip(embedding.vectors.T, steps.T):
        np.subtract.at(dimension, rows, step)
    embedding.vectors[-1] = 0


class _Adam:
    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            square = self._squares[name] / (1 - 0.999**self._steps)
            self._weights[name] -= rate * mean / (np.sqrt(square) + 1e-8)
