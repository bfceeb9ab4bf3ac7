"""The tokens and merge rules of a byte-level BPE tokenizer, and exact BPE merging of words."""

import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd

from deedflow.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

NO_MERGE = 2**32 - 1
# Words of up to this many bytes are vectorized with numpy; longer ones are processed one at a time.
SHORT_WORD_BYTES = 64


class Vocabulary:
    """A plain byte-level BPE vocabulary loaded from ``tokenizer.json``. Other tokenizer types raise ``ValueError``."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            token_id: token_bytes for token_bytes, token_id in self.special.items()
        }
        byte_by_char = {char: byte for byte, char in enumerate(alphabet)}
        for token, token_id in ids.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = bytes(byte_by_char[char] for char in token)

        self.size = max(bytes_by_id) + 1
        self.spellings = Ragged.of_rows(
            [bytes_by_id.get(token_id, b"") for token_id in range(self.size)], np.uint8
        )
        self.byte_tokens = np.array([ids[char] for char in alphabet], np.int32)
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in rules],
            np.int32,
        )
        # The rule of rank ``r`` merges ``left[r]`` and ``right[r]`` into ``merged[r]``.
        self.left, self.right, self.merged = merges.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(self._pair_keys(self.left, self.right))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if the pair has no rule."""
        return (
            self._pairs.get_indexer(self._pair_keys(left, right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    @cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """Merge ranks keyed by token pair, for scalar lookups."""
        return {
            pair: rank
            for rank, pair in enumerate(zip(self.left.tolist(), self.right.tolist()))
        }

    def merge(self, words: Ragged) -> Ragged:
        """Return each word's token ids, merging the lowest-rank pair (leftmost on ties) until no rule applies."""
        ids = self.byte_tokens[words.values]
        counts = words.lengths
        long_words = np.flatnonzero(counts > SHORT_WORD_BYTES)
        self._merge_short(ids, words.starts, counts)
        for i in long_words:
            merged = self._merge_long(self.byte_tokens[words.row(i)].tolist())
            ids[words.offsets[i] :][: len(merged)] = merged
            counts[i] = len(merged)
        return Ragged(
            ids[concat_ranges(words.starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short words in place, batched by length. After each merge, a word moves to the next shorter batch."""
        max_length = int(counts[counts <= SHORT_WORD_BYTES].max(initial=0))
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.uint32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(counts == length)
            # Pad both ends of each word with an unused sentinel id, so that every token has two neighbours.
            unmerged = np.full((len(new_words), length + 2), self.size, np.int32)
            unmerged[:, 1:-1] = ids[starts[new_words, None] + np.arange(length)]
            words = np.concatenate((words, new_words))
            tokens = np.concatenate((tokens, unmerged))
            ranks = np.concatenate(
                (ranks, self.ranks(unmerged[:, :-1], unmerged[:, 1:]))
            )

            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(positions)), positions]
            active = min_ranks != NO_MERGE
            ids[starts[words[~active], None] + np.arange(length)] = tokens[
                ~active, 1:-1
            ]
            counts[words[~active]] = length

            keep_mask = active[:, None] & (np.arange(length + 2) != positions[:, None])
            tokens = tokens[keep_mask].reshape(-1, length + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, length)
            words = words[active]
            positions = positions[active]
            rows = np.arange(len(tokens))
            tokens[rows, positions] = merged = self.merged[min_ranks[active]]
            ranks[rows, positions - 1] = self.ranks(tokens[rows, positions - 1], merged)
            ranks[rows, positions] = self.ranks(merged, tokens[rows, positions + 1])

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word in O(n log n) time, using a heap of pairs over a doubly linked list of tokens."""
        tokens: list[int | None] = [None, *word, None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def rank_at(pos: int) -> int | None:
            return self.rank_of.get((tokens[pos], tokens[next_pos[pos]]))

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := rank_at(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self.merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + 1) + right


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible in Latin-1, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
