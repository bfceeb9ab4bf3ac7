"""Training a toxicity model on a labelled corpus, and scoring documents with it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.corpus import TEXT
from deedflow.llm.tasks import release_memory, apply_text_udf
from deedflow.llm.toxicity.model import ToxicityModel
from deedflow.llm.toxicity.training import TrainingConfig, fit
from deedflow.scaling.joins import join_skewed, union_all

DEFAULT_THRESHOLD = 0.5
# Hold out a deterministic 20% of the documents from training, for measuring accuracy.
IS_HOLDOUT = "coalesce(crc32(cast(doc_id AS string)) % 5 = 0, false)"


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return a hash-based sample of distinct, untruncated texts as ``(text, toxic)``.

    Each class gets half of the row and byte limits in ``config``. ``labels`` has ``doc_id`` and ``toxic`` columns.
    Holdout ids, null ids and labels other than 0 and 1 are excluded. An id or text with conflicting labels is toxic.
    """
    eligible = labels.select("doc_id", "toxic").filter(
        f"doc_id IS NOT NULL AND toxic IN (0, 1) AND NOT {IS_HOLDOUT}"
    )
    doc_labels = eligible.groupBy("doc_id").agg(
        *aliased_columns(toxic="max(toxic) = 1")
    )
    matched = join_skewed(
        doc_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sampled = union_all(
        matched.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows // 2)
        for class_filter in ("toxic", "NOT toxic")
    )
    budget = config.max_bytes // 2
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .selectExpr(f"{TEXT} AS text", "toxic")
    )
    texts = labelled.groupBy("text").agg(*aliased_columns(toxic="max(toxic)"))
    # Exclude any text larger than the byte budget from the running total, so that it does not displace other texts.
    size = "octet_length(text)"
    window = "OVER (PARTITION BY toxic ORDER BY xxhash64(text), text)"
    ranked = with_columns(
        texts,
        place=f"row_number() {window}",
        used=f"sum(if({size} > {budget}, 0, {size})) {window}",
    )
    within_limits = (
        f"place <= {config.max_rows // 2} AND greatest(used, {size}) <= {budget}"
    )
    return ranked.filter(within_limits).select("text", "toxic")


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the output of ``sample_training_data``. If either class is missing, the model always scores 0."""
    sample = sample_training_data(docs, labels, config).toArrow().sort_by("text")
    model = fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)
    del sample
    release_memory()
    return model


def build_toxicity_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column that scores ``text`` from 0 to 1, as the maximum toxicity probability over its windows."""
    model_bc = spark.sparkContext.broadcast(model)
    return apply_text_udf(spark, lambda texts: model_bc.value.score(texts), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, including duplicates. Other columns are ignored.

    The score depends only on the text, which is never truncated. A null text or one with no words scores 0, and an
    empty input gives no rows.
    """
    return docs.select(
        "doc_id", build_toxicity_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, including null and empty texts. All columns are preserved."""
    return docs.filter(build_toxicity_column(docs.sparkSession, model) < threshold)
