"""Repetition quality filters, based on the fraction of a text's characters in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import double, first_matching_label
from deedflow.llm.arrays import splitmix64
from deedflow.llm.corpus import TEXT
from deedflow.llm.tasks import map_column

_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds on the share of word characters in duplicate lines and in duplicate n-grams of each size.

    An n-gram's first occurrence also counts, so a text that is repeated in full has a share of 1.
    """

    max_line_share: float = 0.30
    max_gram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.60, 5: 0.50, 8: 0.45, 10: 0.40}
    )

    def first_broken(self) -> Column:
        """Return the name of the first ``measure_repetition`` share column that exceeds its threshold, or null."""
        thresholds = {"dup_line_share": self.max_line_share}
        thresholds |= {
            f"dup_{size}gram_share": share
            for size, share in sorted(self.max_gram_shares.items())
        }
        return F.expr(
            first_matching_label(
                {
                    name: f"{name} > {double(threshold)}"
                    for name, threshold in thresholds.items()
                }
            )
        )


def measure_repetition(
    docs_df: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, repetition metrics and ``broken_rule`` for every input row, including duplicates.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols`` (occurrences of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines equal to an earlier line) and ``dup_line_share``, plus
    ``dup_Ngram_words`` and ``dup_Ngram_share`` for each n-gram size N in ``rules``. Texts are never truncated.
    A null or empty text has all-zero metrics and violates no rule. Other columns are ignored, and an empty input
    returns no rows.
    """
    ngram_sizes = sorted(rules.max_gram_shares)
    schema_fields = [
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_share double"
    ]
    schema_fields += [
        f"dup_{size}gram_words long, dup_{size}gram_share double"
        for size in ngram_sizes
    ]
    metrics_df = map_column(
        docs_df.selectExpr("doc_id", TEXT),
        lambda texts: _compute_metrics(texts, ngram_sizes),
        ", ".join(schema_fields),
    )
    return metrics_df.withColumn("broken_rule", rules.first_broken())


def _compute_metrics(texts: pa.Array, ngram_sizes: list[int]) -> list[np.ndarray]:
    lines, line_text_ids = _flatten(pc.split_pattern(texts, "\n"))
    words, word_line_ids = _flatten(pc.ascii_split_whitespace(lines))
    word_text_ids = line_text_ids[word_line_ids]
    word_lengths = pc.utf8_length(words).to_numpy()
    line_lengths = np.bincount(word_line_ids, word_lengths, len(lines))
    word_chars = np.bincount(word_text_ids, word_lengths, len(texts))

    def compute_count_and_share(
        text_ids: np.ndarray, lengths: np.ndarray, mask: np.ndarray
    ) -> list[np.ndarray]:
        share = np.bincount(text_ids[mask], lengths[mask], len(texts)) / np.maximum(
            word_chars, 1
        )
        return [np.bincount(text_ids[mask], minlength=len(texts)), share]

    is_duplicate_line = line_lengths > 0
    is_duplicate_line[
        np.unique(_encode_strings_per_text(lines, line_text_ids), return_index=True)[1]
    ] = False
    metrics = [
        np.bincount(word_text_ids, minlength=len(texts)),
        word_chars.astype(np.int64),
        pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy().astype(np.int64),
        *compute_count_and_share(line_text_ids, line_lengths, is_duplicate_line),
    ]
    for word_mask in _duplicate_ngram_masks(
        splitmix64(_encode_strings_per_text(words, word_text_ids)), ngram_sizes
    ):
        metrics += compute_count_and_share(word_text_ids, word_lengths, word_mask)
    return metrics


def _flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its non-empty strings and their parent list indices."""
    strings = lists.flatten()
    non_empty = pc.greater(pc.binary_length(strings), 0)
    return (
        strings.filter(non_empty),
        pc.list_parent_indices(lists).filter(non_empty).to_numpy(),
    )


def _encode_strings_per_text(strings: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    """Dictionary-encode strings so that two codes are equal only for equal strings in the same text."""
    return text_ids << 32 | strings.dictionary_encode().indices.to_numpy()


def _duplicate_ngram_masks(
    word_hashes: np.ndarray, ngram_sizes: list[int]
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield a mask of the words in n-grams that occur more than once in their text.

    ``ngram_sizes`` must be ascending. Rolling hashes are extended one word at a time, and only where the shorter
    n-gram was already a duplicate. Word hashes differ between texts, so an n-gram that crosses a text boundary
    never matches another.
    """
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    prev_size = 1
    for size in ngram_sizes:
        num_in_bounds = np.searchsorted(starts, len(word_hashes) - size, side="right")
        starts = starts[:num_in_bounds]
        hashes = hashes[:num_in_bounds]
        for offset in range(prev_size, size):
            hashes = hashes * _HASH_BASE + word_hashes[starts + offset]
        order = np.argsort(hashes)
        duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[order[duplicate_indices]] = is_duplicate[
            order[duplicate_indices + 1]
        ] = True
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        prev_size = size

        word_mask = np.zeros(len(word_hashes), bool)
        for offset in range(size):
            word_mask[starts + offset] = True
        yield word_mask
