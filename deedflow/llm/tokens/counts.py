"""Token counts for every prefix of every text, and token budget queries that use them without a tokenizer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.corpus import TEXT
from deedflow.llm.tasks import map_column
from deedflow.llm.tokens.prefixes import PrefixCounter
from deedflow.llm.tokens.vocabulary import Vocabulary


def count_prefix_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_bytes, prefix_tokens)`` for each row, including duplicates. Other columns are ignored.

    ``prefix_tokens[i]`` is the token count of the first ``i`` code points when encoded on their own, for every ``i``
    from 0 to the full length, with no length limit. The counts are not monotonic, since a whole word often has fewer
    tokens than its prefix. A null or empty text gives ``[0]``, and an empty input gives no rows.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(PrefixCounter(vocabulary))
    texts = docs.selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", TEXT
    )
    return map_column(
        texts,
        lambda chunk: [counter_bc.value.count(chunk).to_lists()],
        "prefix_tokens array<int>",
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def tokens_in_prefix(characters: Column | int) -> Column:
    """Return the token count of the text truncated to ``characters`` code points."""
    clamped_length = F.greatest(
        F.lit(0), F.least(F.lit(characters), F.size("prefix_tokens") - 1)
    )
    return F.get("prefix_tokens", clamped_length.cast("int")).cast("long")


def longest_prefix(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens."""
    lengths = F.transform(
        "prefix_tokens",
        lambda n_tokens, length: F.when(n_tokens <= budget, length).otherwise(0),
    )
    return (
        F.when(total_tokens() <= budget, F.size("prefix_tokens") - 1)
        .otherwise(F.array_max(lengths))
        .cast("long")
    )
