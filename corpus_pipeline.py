"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII masking, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``documents``,
``labels`` and ``benchmark``. All stages except the last preserve the input columns, whatever their names. Null text is
treated as empty but stays null, ids may be null or duplicated, text is never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.corpus import repartition_if_small, read_table
from deedflow.llm.decontamination import drop_contaminated
from deedflow.llm.pii.detection import mask_personal_data
from deedflow.llm.queries import load_default_vocabulary
from deedflow.llm.simhash.dedup import drop_near_duplicates
from deedflow.llm.tokens.encoding import round_trip
from deedflow.llm.toxicity.scoring import drop_toxic, train
from deedflow.scaling.checkpoints import store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Keep all if training data is lacking."""
    model = train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_if_small(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars`` if present. No rows are dropped."""
    masked = mask_personal_data(repartition_if_small(docs))
    return (
        masked.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)``. The decoded text's hash lets consumers verify the ids."""
    return round_trip(repartition_if_small(docs), load_default_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_identifiers),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
