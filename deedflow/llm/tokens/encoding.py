"""BPE encoding and decoding of a corpus, using a precompiled lexicon of its frequent words.

Spark counts the words across all documents. The most frequent are encoded once and compiled into a transducer, which
every worker memory-maps. Other words fall back to exact BPE merging, so the lexicon affects speed but never the ids.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.arrays import Ragged, lengths_to_offsets
from deedflow.llm.corpus import TEXT
from deedflow.llm.tasks import map_column
from deedflow.llm.tokens.lexicon import Lexicon
from deedflow.llm.tokens.vocabulary import SHORT_WORD_BYTES, Vocabulary
from deedflow.llm.tokens.words import split_words
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.workers import write_shared_file

MAX_LEXICON_WORDS = 50_000

_IDS_SCHEMA = "ids array<int>"


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(word, occurrences)`` across all texts, where each word is a pre-tokenized unit in UTF-8 bytes."""
    special_tokens = list(vocabulary.special)

    def count_chunk(texts: pa.Array) -> list[pa.Array]:
        counts = (
            split_words(Ragged.of_bytes(texts), special_tokens)[0]
            .to_binary()
            .value_counts()
        )
        return [counts.field("values").cast(pa.binary()), counts.field("counts")]

    partial_counts = map_column(
        docs.selectExpr(TEXT), count_chunk, "word binary, occurrences long"
    )
    return partial_counts.groupBy("word").agg(
        *aliased_columns(occurrences="sum(occurrences)")
    )


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = MAX_LEXICON_WORDS
) -> str:
    """Compile the special tokens and at most ``max_words`` of the most frequent short words into a file.

    Words tied on frequency are all included or all excluded. Returns the path, valid until the application ends.
    """
    counts = checkpoint(
        count_words(docs, vocabulary).filter(
            f"occurrences > 1 AND length(word) <= {SHORT_WORD_BYTES}"
        )
    )
    # Find the cutoff from a histogram, since a sort with a limit would collect the top rows of every partition.
    # The number of distinct counts is small: about the square root of the number of words in the corpus.
    histogram = counts.groupBy("occurrences").count()
    top = with_columns(
        histogram, words="sum(count) OVER (ORDER BY occurrences DESC)"
    ).filter(f"words <= {max_words}")
    (min_occurrences,) = top.selectExpr("min(occurrences)").first()
    words = (
        counts.filter(F.col("occurrences") >= min_occurrences)
        .toArrow()["word"]
        .to_pylist()
    )
    ids = vocabulary.merge(Ragged.of_rows(words, np.uint8)).to_lists().to_pylist()
    lexicon = Lexicon.compile(
        dict(zip(words, ids))
        | {word: [id_] for word, id_ in vocabulary.special.items()}
    )
    return write_shared_file(
        docs.sparkSession, f"lexicon-{uuid.uuid4().hex}.npy", lexicon.to_bytes()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_file: str | None = None
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, including duplicates. Other columns are ignored.

    No tokens are added and no truncation or padding is applied, regardless of length. A special token that appears
    literally in a text is encoded as its id, and a null or empty text gives no ids. If no ``lexicon_file`` from
    ``compile_lexicon`` is passed, one is compiled from ``docs``, which may be empty.
    """
    return _encode_and_apply(
        docs, vocabulary, lexicon_file, lambda ids, _: [ids], _IDS_SCHEMA
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_file: str | None = None
) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

    def with_decoded_text(
        ids: pa.Array, worker_vocabulary: Vocabulary
    ) -> list[pa.Array]:
        return [ids, decode_ids(ids, worker_vocabulary.spellings)]

    return _encode_and_apply(
        docs, vocabulary, lexicon_file, with_decoded_text, f"{_IDS_SCHEMA}, text string"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, ids, text)`` for each ``(doc_id, ids)`` row. Other columns are ignored.

    Special tokens are kept in the text, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    A null or empty list decodes to an empty string.
    """
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary.spellings)
    input_df = encoded.selectExpr("doc_id", "ids", "ids AS given")
    return map_column(
        input_df,
        lambda id_lists: [decode_ids(id_lists, token_bytes_bc.value)],
        "text string",
    )


def _encode_and_apply(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_file: str | None,
    postprocess: Callable[[pa.Array, Vocabulary], list[pa.Array]],
    schema: str,
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    lexicon_file = lexicon_file or compile_lexicon(docs, vocabulary)
    sc.addFile(lexicon_file)
    filename = lexicon_file.rpartition("/")[2]
    vocabulary_bc = sc.broadcast(vocabulary)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(
            texts, vocabulary_bc.value, Lexicon.memory_map(SparkFiles.get(filename))
        )
        return postprocess(ids.to_lists(), vocabulary_bc.value)

    return map_column(docs.selectExpr("doc_id", TEXT), encode_chunk, schema)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> Ragged:
    """Return the token ids of each text. Each distinct word is looked up once, with BPE merging as the fallback."""
    words, text_offsets = split_words(Ragged.of_bytes(texts), vocabulary.special)
    unique_words, inverse = words.distinct()
    is_known, lexicon_ids = lexicon.look_up(unique_words)
    merged_ids = vocabulary.merge(unique_words.take(np.flatnonzero(~is_known)))
    rows = (
        np.where(is_known, np.cumsum(is_known), len(lexicon_ids) + np.cumsum(~is_known))
        - 1
    )
    ids = lexicon_ids.followed_by(merged_ids).take(rows[inverse])
    return Ragged(ids.values, ids.offsets[text_offsets])


def decode_ids(id_lists: pa.Array, token_bytes: Ragged) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(token_bytes))
    tokens = Ragged.of_bytes(token_bytes.to_binary().take(ids[is_known]))
    offsets = lengths_to_offsets(is_known)[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    utf8 = Ragged(tokens.values, tokens.offsets[offsets]).to_binary().to_pylist()
    return pa.array([text.decode(errors="replace") for text in utf8], pa.string())
