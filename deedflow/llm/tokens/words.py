r"""Pre-tokenization: splitting texts into the words within which BPE merges are applied.

Word boundaries are computed with vectorized operations and match the byte-level regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from deedflow.llm.arrays import (
    CharacterClassTable,
    Ragged,
    decode_code_points,
    concat_ranges,
)

LETTER, NUMBER, SYMBOL, SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def _classify(character: str) -> int:
    # Character classes vary with the Unicode version, so defer to the installed ``tokenizers`` library.
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(example + character)) == 1:
            return char_class
    return SPACE


classify_code_points = CharacterClassTable(_classify)


def split_words(
    utf8: Ragged, special_tokens: Collection[bytes]
) -> tuple[Ragged, np.ndarray]:
    """Return all words as bytes, and each text's offset into those words. A special token is a single word."""
    chars, byte_offsets = decode_code_points(utf8)
    special_starts, special_ends = np.searchsorted(
        byte_offsets, find_special_tokens(utf8, special_tokens)
    )
    is_boundary = word_boundary_mask(
        chars.values, np.concatenate((chars.offsets, special_starts, special_ends))
    )
    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    word_offsets = byte_offsets[is_boundary]
    return Ragged(utf8.values, word_offsets), np.searchsorted(
        word_offsets, utf8.offsets
    )


def find_special_tokens(utf8: Ragged, special_tokens: Collection[bytes]) -> np.ndarray:
    """Return the start and end byte offsets of special tokens as two rows, using leftmost-longest matching."""
    data, spans = utf8.values.tobytes(), []
    if any(token in data for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(utf8.offsets)
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def word_boundary_mask(
    code_points: np.ndarray, segment_bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of word boundaries before each code point and after the last. Segments are split independently."""
    classes = classify_code_points(code_points)
    is_segment_bound = np.zeros(len(code_points) + 1, bool)
    is_segment_bound[segment_bounds] = True
    is_boundary = is_segment_bound.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_segment_bound[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_segment_bound[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(suffix) + 1] = True
    return is_boundary
