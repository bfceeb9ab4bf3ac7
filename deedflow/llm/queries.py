"""Predefined queries that run each operator on a corpus directory. Each query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.sql import array, with_columns, double, aliased_columns
from deedflow.llm.corpus import repartition_if_small, read_table
from deedflow.llm.decontamination import find_contamination
from deedflow.llm.embeddings.dedup import find_near_duplicate_vectors
from deedflow.llm.embeddings.whitening import QuantizationGrid, fit_whitening, whiten
from deedflow.llm.licenses.scan import scan_licenses
from deedflow.llm.pages.extraction import extract_main_text
from deedflow.llm.pii import bootstrap, spans
from deedflow.llm.pii.detection import find_personal_data
from deedflow.llm.repetition import measure_repetition
from deedflow.llm.sharding import assign_shards
from deedflow.llm.simhash.dedup import near_duplicate_groups
from deedflow.llm.tokens import counts
from deedflow.llm.tokens.encoding import round_trip
from deedflow.llm.tokens.vocabulary import Vocabulary
from deedflow.llm.toxicity.scoring import (
    IS_HOLDOUT,
    DEFAULT_THRESHOLD,
    score_toxicity,
    train,
)

CONTEXT_TOKENS = 1024
SHARDS = 40
WHITENED_COMPONENTS = 16
WHITENING_GRID = QuantizationGrid(scale=64, offset=1_000_000)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labeled documents outside the holdout set."""
    model = train(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return score_toxicity(_read_documents(spark, data_dir), model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}) AS predicted",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir), load_default_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    return counts.count_prefix_tokens(
        _read_documents(spark, data_dir), load_default_vocabulary()
    ).select(
        "doc_id",
        "n_bytes",
        counts.total_tokens().alias("n_tokens"),
        (counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        counts.longest_prefix(CONTEXT_TOKENS).alias("fitting_chars"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter.

    A document is kept if it has at least 50 words, at most half of them in duplicate trigrams, and violates no rule.
    """
    metrics_df = measure_repetition(_read_documents(spark, data_dir)).withColumnRenamed(
        "dup_3gram_words", "n_repeat_words"
    )
    flagged_df = with_columns(
        metrics_df, base_failed="n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    share_cols = [name for name in metrics_df.columns if name.endswith("_share")]
    return flagged_df.selectExpr(
        *base_cols,
        "NOT base_failed AND broken_rule IS NULL AS kept",
        "broken_rule",
        *share_cols,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the recognizer spans, plus a list of all spans.

    The last two columns count the spans detected by a label and by a learned pattern.
    """
    kind_counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in spans.RECOGNIZERS
    }
    recognized = f"filter(spans, span -> span.kind != '{bootstrap.IDENTIFIER_KIND}')"
    span_cols = {
        "base_sha256": f"sha2({spans.format_spans(recognized)}, 256)",
        "spans": spans.format_spans("spans"),
    }
    basis_counts = {
        f"n_by_{basis}": f"bigint(size(filter(spans, span -> span.basis = '{basis}')))"
        for basis in ("label", "pattern")
    }
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id", *aliased_columns(**kind_counts, **span_cols, **basis_counts)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrases and labels. ``score`` is the highest template containment, or 0."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.word)) AS first_word",
        "bigint(array_max(phrases.word)) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0) AS score",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted_df = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_blocks",
        "n_markup_blocks",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains, either verbatim or with different parameters."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one would reassign the rows."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        *aliased_columns(grown_shard="int(NULL)"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading whitened coordinates of each finite embedding, one per row, with model diagnostics.

    A ``deviation`` that overflows 64 bits is null here; ``whiten`` returns the full value.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings_df, WHITENED_COMPONENTS, WHITENING_GRID)
    coordinates_df = whiten(embeddings_df, model).selectExpr(
        "vec_id",
        "try_cast(deviation AS bigint) AS deviation",
        "posexplode(whitened) AS (place, whitened)",
    )
    return coordinates_df.selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.count}L AS n",
        "deviation",
        "whitened",
        f"get({array(map(double, model.explained), 'double')}, place) AS explained",
        f"{double(model.identity_error)} AS identity_error",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest ID in its group, marking that one as ``kept``."""
    groups_df = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return with_columns(groups_df, kept="vec_id <=> component_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
