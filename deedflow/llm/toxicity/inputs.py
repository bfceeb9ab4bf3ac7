"""Feature extraction for the network: overlapping word windows, word hashes and character n-gram hashes."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedflow.llm.arrays import (
    CharacterClassTable,
    Ragged,
    decode_code_points,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WINDOW, STRIDE = 32, 24
NGRAM_SIZES = (3, 4, 5)
PADDING_INDEX = -1
NO_NGRAM = 0

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_is_word_char = CharacterClassTable(
    lambda character: unicodedata.category(character)[0] in "LMN"
)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words (runs of letters and digits), and the word count of each text."""
    utf8 = Ragged.of_bytes(pc.utf8_lower(texts))
    chars, byte_offsets = decode_code_points(utf8)
    in_word = _is_word_char(chars.values).view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[chars.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    gaps_and_words = Ragged(
        utf8.values, np.append(0, byte_offsets[np.column_stack((starts, ends))])
    ).to_binary()
    return gaps_and_words.take(np.arange(1, 2 * len(starts), 2)), np.diff(
        np.searchsorted(starts, chars.offsets)
    )


def build_windows(word_ids: np.ndarray, word_counts: np.ndarray) -> Ragged:
    """Return overlapping windows that cover all the words of each text, padding the last window."""
    offsets = lengths_to_offsets(word_counts)
    n_windows = np.where(
        word_counts > 0,
        1 + np.maximum(0, word_counts - WINDOW + STRIDE - 1) // STRIDE,
        0,
    )
    starts = np.repeat(offsets[:-1], n_windows) + STRIDE * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(word_ids, (0, WINDOW)), WINDOW
    )[starts]
    windows[
        np.arange(WINDOW) >= (np.repeat(offsets[1:], n_windows) - starts)[:, None]
    ] = PADDING_INDEX
    return Ragged(windows, lengths_to_offsets(n_windows))


def encode_code_points(words: pa.Array) -> Ragged:
    """Return the code points of each word, with a space added at both ends as a boundary marker."""
    chars, _ = decode_code_points(Ragged.of_bytes(words))
    padded = np.insert(chars.values, np.repeat(chars.offsets, 2)[1:-1], ord(" "))
    return Ragged(padded, chars.offsets + 2 * np.arange(len(chars) + 1))


def hash_words(code_points: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    positions = concat_ranges(np.zeros(len(code_points), np.int64), code_points.lengths)
    return np.add.reduceat(
        splitmix64(positions << 21 | code_points.values), code_points.starts
    )


def hash_ngrams(code_points: Ragged) -> Iterator[np.ndarray]:
    """Yield, per n-gram size, the hash of the n-gram at each character, or ``NO_NGRAM`` if it overruns the word."""
    remaining = np.repeat(code_points.offsets[1:], code_points.lengths) - np.arange(
        len(code_points.values)
    )
    hashes = code_points.values.astype(np.uint64)
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes *= _HASH_BASE
        hashes[: 1 - size] += code_points.values[size - 1 :]
        if size in NGRAM_SIZES:
            yield hashes * (remaining >= size)
