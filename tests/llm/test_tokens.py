"""Test encoding, decoding and prefix token counts against the ``tokenizers`` library."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm import queries
from deedflow.llm.arrays import Ragged
from deedflow.llm.tokens import counts
from deedflow.llm.tokens.encoding import compile_lexicon, decode, encode, encode_texts
from deedflow.llm.tokens.lexicon import Lexicon
from deedflow.llm.tokens.prefixes import PrefixCounter
from deedflow.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpora import make_documents, random_text, read_texts
from tests.support import assert_same_rows, make_df

TEXT_FRAGMENTS = [
    *"'s 're 'll ' r e l a aa the é 日本 \U0001f600 ́ 1 000 ! <|endoftext|> <| |>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        " ",
        "\x00",
        "\x1c",
        "\x85",
        "=" * 70,
        "ab" * 40,
    ],
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=8).map(
        "".join
    ),
    min_size=1,
)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def encode_ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_corpus_round_trip_matches_reference_tokenizer(spark, corpus_dir, tokenizer):
    encoded = [
        (doc_id, encode_ids(tokenizer, text), text)
        for doc_id, text in read_texts(corpus_dir)
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_corpus_token_counts_match_reference_tokenizer(spark, corpus_dir, tokenizer):
    sizes = [
        (doc_id, len(text.encode()), len(encode_ids(tokenizer, text)))
        for doc_id, text in read_texts(corpus_dir)
    ]
    expected = [(*row, row[-1] > 1024) for row in sizes]
    assert_same_rows(
        queries.token_counts(spark, corpus_dir).drop("fitting_chars"), expected
    )


@deterministic_settings
@given(texts=text_batches)
def test_arbitrary_text_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    lexicon = Lexicon.compile(
        {
            word.encode(): encode_ids(tokenizer, word)
            for word in ("<|endoftext|>", "a", "aa", " é")
        }
    )
    actual = encode_texts(pa.array(texts), vocabulary, lexicon).to_lists().to_pylist()
    assert actual == [encode_ids(tokenizer, text) for text in texts]


@deterministic_settings
@given(texts=text_batches)
def test_prefix_counts_match_encoding_each_prefix_separately(
    vocabulary, tokenizer, texts
):
    actual = PrefixCounter(vocabulary).count(pa.array(texts)).to_lists().to_pylist()
    assert actual == [
        [len(encode_ids(tokenizer, text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]


def test_multi_megabyte_text_is_fully_counted(spark, vocabulary, tokenizer):
    text = random_text(1, 300_000)
    counts_df = counts.count_prefix_tokens(make_documents(spark, [text]), vocabulary)
    assert_same_rows(
        counts_df.select(counts.total_tokens()), [(len(encode_ids(tokenizer, text)),)]
    )


def test_token_budget_lookups_handle_non_monotonic_prefix_counts(
    spark, vocabulary, tokenizer
):
    text = "They're internationalising  everything\U0001f600"
    prefix_counts = [
        len(encode_ids(tokenizer, text[:end])) for end in range(len(text) + 1)
    ]
    assert prefix_counts != sorted(prefix_counts)
    budgets = range(prefix_counts[-1] + 2)
    prefix_lengths = (-1, 0, 9, 1000)
    result = counts.count_prefix_tokens(
        make_documents(spark, [text]), vocabulary
    ).select(
        *map(counts.longest_prefix, budgets),
        *map(counts.tokens_in_prefix, prefix_lengths),
    )
    max_lengths = [
        max(end for end, num_tokens in enumerate(prefix_counts) if num_tokens <= budget)
        for budget in budgets
    ]
    assert list(result.first()) == [
        *max_lengths,
        0,
        0,
        prefix_counts[9],
        prefix_counts[-1],
    ]


def test_lexicon_shares_suffix_states_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": [], b"ed": [3], b"ing": [4, 5]}
    words = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon.npy").write_bytes(Lexicon.compile(words).to_bytes())
    lexicon = Lexicon.memory_map(tmp_path / "lexicon.npy")
    # Ten states: the start state, one after each of w/t, a, l, k, e, i and n, one after a full suffix, and the final state.
    assert lexicon.start + 1 == 10
    assert not lexicon.keys.flags.writeable and not lexicon.keys.flags.owndata

    in_lexicon, ids = lexicon.look_up(
        Ragged.of_rows([b"wal", *words, b"walks", b"walkings"], np.uint8)
    )
    assert in_lexicon.tolist() == [False, *[True] * 6, False, False]
    assert ids.to_lists().to_pylist() == list(words.values())


@pytest.mark.parametrize(
    ("max_words", "held"),
    [(0, []), (2, [b" often"]), (3, [b" often", b" tied", b" too"])],
)
def test_lexicon_caches_frequent_words_without_changing_ids(
    spark, vocabulary, tokenizer, max_words, held
):
    text = " often often often tied tied too too once<|endoftext|>"
    path = compile_lexicon(make_documents(spark, [text]), vocabulary, max_words)
    words = [b" often", b" tied", b" too", b" once"]
    in_lexicon, _ = Lexicon.memory_map(path.removeprefix("file:")).look_up(
        Ragged.of_rows(words, np.uint8)
    )
    assert [word for word, found in zip(words, in_lexicon) if found] == held
    assert_same_rows(
        encode(make_documents(spark, [text]), vocabulary, path),
        [(0, encode_ids(tokenizer, text))],
    )


def test_decoding_malformed_and_unknown_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    emoji_ids = encode_ids(tokenizer, "\U0001f600")
    id_lists = [emoji_ids[:1], [*emoji_ids[1:], 64, *emoji_ids], [50256, 60000, 64], []]
    expected = [
        (tokenizer.decode(ids, skip_special_tokens=False),) for ids in id_lists
    ] + [("",), ("a",)]
    encoded_df = make_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id long, ids array<int>",
    )
    assert_same_rows(decode(encoded_df, vocabulary).select("text"), expected)


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, vocabulary, tokenizer
):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(
        encode(invalid_df, vocabulary), [(1, encode_ids(tokenizer, "a�b"))]
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
