"""A minimal acyclic finite-state transducer from words to token ids, in a format that can be memory-mapped.

Each arc consumes one byte or the end-of-word label, and emits the remaining common prefix of the ids of all words
reachable through it. Emitting ids as early as possible lets words with the same suffix share states (Mihov and
Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

from deedflow.llm.arrays import Ragged

_END_LABEL = 256
_NUM_LABELS = 257

TokenIds = tuple[int, ...]
Arc = tuple[int, TokenIds, int]


@dataclass(frozen=True)
class Lexicon:
    """Transducer arcs sorted by ``keys`` (``state * 257 + label``). State 0 is final; ``start`` is the last state."""

    start: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the transducer bottom-up, deduplicating states that have identical arcs."""
        states: dict[tuple[Arc, ...], int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, TokenIds]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                subtree = list(group)
                prefix = _common_prefix([ids for _, ids in subtree])
                label, target = (
                    (byte[0], build_state(subtree, depth + 1, len(prefix)))
                    if byte
                    else (_END_LABEL, 0)
                )
                arcs.append((label, prefix[n_emitted:], target))
            return states.setdefault(tuple(sorted(arcs)), len(states))

        start = build_state(
            sorted((word, tuple(ids)) for word, ids in ids_by_word.items()), 0, 0
        )
        keys = [
            state * _NUM_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ]
        targets = [target for arcs in states for _, _, target in arcs]
        outputs = Ragged.of_rows(
            [output for arcs in states for _, output, _ in arcs], np.int32
        )
        return cls(
            start, np.array(keys, np.int32), np.array(targets, np.int32), outputs
        )

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a lexicon file, so that all workers on a machine share its pages."""
        data = np.asarray(np.load(path, mmap_mode="r"))
        start, n_arcs = data[:2].tolist()
        keys, targets, offsets, ids = np.split(
            data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        return cls(start, keys, targets, Ragged(ids, offsets))

    def to_bytes(self) -> bytes:
        """Serialize the lexicon in the format that ``memory_map`` reads."""
        sections = (
            [self.start, len(self.keys)],
            self.keys,
            self.targets,
            self.outputs.offsets,
            self.outputs.values,
        )
        buffer = io.BytesIO()
        np.save(buffer, np.concatenate(sections).astype(np.int32))
        return buffer.getvalue()

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words in the lexicon, and their token ids. All words advance one byte per step."""
        labels = np.insert(words.values.astype(np.int32), words.offsets[1:], _END_LABEL)
        paths = Ragged(
            np.empty(len(labels), np.int64), words.offsets + np.arange(len(words) + 1)
        )
        accepted = np.zeros(len(labels), bool)
        positions = paths.starts
        states = np.full(len(words), self.start, np.int32)
        while len(positions) and len(self.keys):
            search_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys[:-1], search_keys)
            has_arc = self.keys[arcs] == search_keys
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            paths.values[positions], states = arcs, self.targets[arcs]
            active = states != 0
            accepted[positions[~active]] = True
            positions = positions[active] + 1
            states = states[active]
        is_known = accepted[paths.offsets[1:] - 1]
        paths = paths.take(np.flatnonzero(is_known))
        emitted = self.outputs.take(paths.values)
        return is_known, Ragged(emitted.values, emitted.offsets[paths.offsets])


def _common_prefix(sequences: list[TokenIds]) -> TokenIds:
    first, last = min(sequences), max(sequences)
    for length, (a, b) in enumerate(zip(first, last)):
        if a != b:
            return first[:length]
    return first
