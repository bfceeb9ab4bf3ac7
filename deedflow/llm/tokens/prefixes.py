"""Exact token counts for every prefix of a text, computed by dynamic programming.

Removing the last token from an encoding gives the encoding of the text before that token. So within a word,

    counts[end] = counts[end - length of last_tokens[end]] + 1

and ``last_tokens[end]`` is derived from earlier entries: start with the final byte and merge it with its left
neighbour for as long as BPE would. That neighbour is the last token of a shorter prefix, or an intermediate token
that was merged into it.
"""

import numpy as np
import pyarrow as pa

from deedflow.llm.arrays import (
    Ragged,
    decode_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from deedflow.llm.tokens.vocabulary import NO_MERGE, SHORT_WORD_BYTES, Vocabulary
from deedflow.llm.tokens.words import (
    LETTER,
    SPACE,
    classify_code_points,
    find_special_tokens,
    word_boundary_mask,
)

_NONE = -1


class PrefixCounter:
    """Counts prefix tokens. Each merged token must come from a single rule, ranked after the rules for its parts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = vocabulary.spellings.lengths
        ranks = np.arange(len(vocabulary.merged))
        self._made_at = np.full(vocabulary.size, _NONE, np.int64)
        self._made_at[vocabulary.merged] = ranks
        self._right_part = np.full(vocabulary.size, _NONE, np.int32)
        self._right_part[vocabulary.merged] = vocabulary.right
        max_part_ranks = np.maximum(
            self._made_at[vocabulary.left], self._made_at[vocabulary.right]
        )
        if (self._made_at[vocabulary.merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge rule, which ranks after those of its parts."
            )

    def count(self, texts: pa.Array) -> Ragged:
        """Return the token counts of each text's first 0, 1, 2, ... code points when encoded on their own."""
        utf8 = Ragged.of_bytes(texts)
        chars, byte_offsets = decode_code_points(utf8)
        # An incomplete special token is encoded as ordinary text; once complete, it counts as a single token.
        special_starts, special_ends = np.searchsorted(
            byte_offsets, find_special_tokens(utf8, self._vocabulary.special)
        )
        bounds = np.unique(np.concatenate((chars.offsets, special_ends)))
        counts = self._within_stretches(utf8.values, chars.values, byte_offsets, bounds)
        counts[special_ends] = (
            np.where(np.isin(special_starts, bounds), 0, counts[special_starts]) + 1
        )

        cumulative = lengths_to_offsets(counts[bounds[1:]])
        text_starts = chars.offsets[
            np.searchsorted(chars.offsets, bounds[:-1], side="right") - 1
        ]
        counts[1:] += np.repeat(
            cumulative[:-1] - cumulative[np.searchsorted(bounds, text_starts)],
            np.diff(bounds),
        )
        return Ragged(
            np.insert(counts[1:], chars.starts, 0),
            chars.offsets + np.arange(len(chars) + 1),
        )

    def _within_stretches(
        self,
        data: np.ndarray,
        code_points: np.ndarray,
        byte_offsets: np.ndarray,
        segment_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return, for each code point offset, the token count since the preceding segment boundary."""
        word_bounds = np.flatnonzero(word_boundary_mask(code_points, segment_bounds))
        unique_words, inverse = Ragged(data, byte_offsets[word_bounds]).distinct()
        counts = np.zeros(len(code_points) + 1, np.int32)
        counts[1:] = (
            self.within_words(unique_words).take(inverse).values[byte_offsets[1:] - 1]
        )
        tokens_before = lengths_to_offsets(counts[word_bounds[1:]])
        first_words = np.searchsorted(word_bounds, segment_bounds)
        tokens_before = tokens_before[:-1] - np.repeat(
            tokens_before[first_words[:-1]], np.diff(first_words)
        )
        starts = word_bounds[:-1]
        lengths = np.diff(word_bounds)
        counts[1:] += np.repeat(tokens_before.astype(np.int32), lengths)

        # Two kinds of prefix split differently from the full text. First, a truncated 're, 've or 'll is two words.
        contractions = np.flatnonzero(
            (code_points[starts] == ord("'")) & (lengths == 3)
        )
        contractions = contractions[
            classify_code_points(code_points[starts[contractions] + 1]) == LETTER
        ]
        counts[starts[contractions] + 2] = tokens_before[contractions] + 2

        # Second, a whitespace run keeps its last character when no word follows it.
        starts_with_space = classify_code_points(code_points[starts]) == SPACE
        starts_with_space[first_words[:-1]] = False
        run_tails = np.flatnonzero(
            starts_with_space & (classify_code_points(code_points[starts - 1]) == SPACE)
        )
        run_starts = byte_offsets[starts[run_tails - 1]]
        run_lengths = byte_offsets[starts[run_tails] + 1] - run_starts
        runs, inverse = Ragged(
            data[concat_ranges(run_starts, run_lengths)],
            lengths_to_offsets(run_lengths),
        ).distinct()
        run_counts = self.within_words(runs).values[runs.offsets[1:] - 1]
        counts[starts[run_tails] + 1] = (
            tokens_before[run_tails - 1] + run_counts[inverse]
        )
        return counts

    def within_words(self, words: Ragged) -> Ragged:
        """Return the token counts of each word's first 1, 2, ... bytes."""
        last_tokens = self._vocabulary.byte_tokens[words.values]
        counts = Ragged(np.ones(len(last_tokens), np.int32), words.offsets)
        lengths = words.lengths
        for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            counts.row(i)[:] = self._within_long_word(
                self._vocabulary.byte_tokens[words.row(i)].tolist()
            )

        active = np.flatnonzero(lengths <= SHORT_WORD_BYTES)
        for depth in range(1, int(lengths[active].max(initial=0))):
            active = active[lengths[active] > depth]
            ends = words.starts[active] + depth
            prev_ends = ends - 1
            while len(ends):
                counts.values[ends] = counts.values[prev_ends] + 1
                merged = self._absorb(last_tokens[prev_ends], last_tokens[ends])
                ends = ends[merged != _NONE]
                merged = merged[merged != _NONE]
                last_tokens[ends], counts.values[ends] = merged, 1
                token_lengths = self._lengths[merged]
                ends, prev_ends = (
                    ends[token_lengths <= depth],
                    (ends - token_lengths)[token_lengths <= depth],
                )
        return counts

    def _absorb(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the result of merging each token with its left neighbour, or ``_NONE`` if no merge applies.

        The candidates are the left token, its right part, that part's right part, and so on. The token merges with
        the deepest candidate whose rule ranks before the rule that would otherwise consume that candidate.
        """
        merged = np.full(len(tokens), _NONE, np.int32)
        rows = np.arange(len(tokens))
        rank_limit = NO_MERGE
        while len(rows):
            ranks = self._vocabulary.ranks(left_tokens, tokens[rows])
            mergeable = np.flatnonzero(ranks < rank_limit)
            merged[rows[mergeable]] = self._vocabulary.merged[ranks[mergeable]]
            right_parts = self._right_part[left_tokens]
            compound = np.flatnonzero(right_parts != _NONE)
            rows = rows[compound]
            rank_limit = self._made_at[left_tokens[compound]]
            left_tokens = right_parts[compound]
        return merged

    def _within_long_word(self, last_tokens: list[int]) -> list[int]:
        """Apply the ``within_words`` recurrence to the byte tokens of a single word of any length."""
        counts, merge_cache = [], {}
        for end, token in enumerate(last_tokens):
            prev_end = end - 1
            while prev_end >= 0:
                pair = (last_tokens[prev_end], token)
                if pair not in merge_cache:
                    merge_cache[pair] = self._absorb_one(*pair)
                if merge_cache[pair] == _NONE:
                    break
                token = merge_cache[pair]
                prev_end = end - self._lengths.item(token)
            last_tokens[end] = token
            counts.append(counts[prev_end] + 1 if prev_end >= 0 else 1)
        return counts

    def _absorb_one(self, left_token: int, token: int) -> int:
        merged, rank_limit = _NONE, NO_MERGE
        while left_token != _NONE:
            rank = self._vocabulary.rank_of.get((left_token, token), NO_MERGE)
            if rank < rank_limit:
                merged = self._vocabulary.merged.item(rank)
            rank_limit = self._made_at.item(left_token)
            left_token = self._right_part.item(left_token)
        return merged
