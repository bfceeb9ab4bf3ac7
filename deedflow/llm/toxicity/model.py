"""A trained toxicity model: word and character n-gram embeddings, and the network weights."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from deedflow.llm.arrays import Ragged
from deedflow.llm.toxicity import inputs
from deedflow.llm.toxicity.network import ForwardPass, Weights, sigmoid

_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Embedding:
    """An embedding table keyed by hash. The last row is always zero and is used for out-of-vocabulary hashes."""

    hashes: pd.Index
    vectors: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or -1 (the last row) if it is unknown."""
        return self.hashes.get_indexer(hashes).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable model that scores texts using only their words."""

    words: Embedding
    grams: Embedding
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text with no words."""
        words, counts = inputs.tokenize(texts)
        encoded = words.dictionary_encode()
        windows = inputs.build_windows(encoded.indices.to_numpy(), counts)
        logits = self.logits(
            self.embed(*self.look_up(encoded.dictionary)), windows.values
        )
        scores = np.zeros(len(texts))
        scores[counts > 0] = sigmoid(
            np.maximum.reduceat(logits, windows.starts[counts > 0]).astype(float)
        )
        return scores

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return the embedding row indices of each word and of the n-grams starting at each of its characters."""
        code_points = inputs.encode_code_points(words)
        ngram_rows = np.column_stack(
            [self.grams.rows(hashes) for hashes in inputs.hash_ngrams(code_points)]
        )
        return self.words.rows(inputs.hash_words(code_points)), Ragged(
            ngram_rows, code_points.offsets
        )

    def embed(self, word_rows: np.ndarray, ngram_rows: Ragged) -> np.ndarray:
        """Return each word's embedding concatenated with the tanh of the sum of its n-gram embeddings."""
        char_vectors = sum(
            self.grams.vectors.take(rows, axis=0) for rows in ngram_rows.values.T
        )
        subword_vectors = np.tanh(np.add.reduceat(char_vectors, ngram_rows.starts))
        return np.hstack((self.words.vectors.take(word_rows, axis=0), subword_vectors))

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window. ``windows`` holds row indices into ``embeddings``."""
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            logits[batch] = self.read(embeddings, windows[batch]).logits
        return logits

    def read(
        self, embeddings: np.ndarray, windows: np.ndarray, for_training: bool = False
    ) -> ForwardPass:
        """Run a forward pass over a batch of windows."""
        mask = windows.T != inputs.PADDING_INDEX
        sequence = embeddings.take(windows.T, axis=0)
        sequence[~mask] = 0
        return ForwardPass(
            self.weights, sequence.transpose(0, 2, 1), mask, for_training
        )
