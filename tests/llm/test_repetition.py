"""Test repetition metrics against brute-force word n-gram counts."""

import re
from collections import Counter

from deedflow.llm import queries
from deedflow.llm.repetition import RepetitionRules, measure_repetition
from tests.llm.corpora import make_documents, random_text, read_texts
from tests.support import assert_same_rows, collect_rows, stored_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_repetition_stats(doc_id, text):
    words = WORD_PATTERN.findall(text)
    seen_lines = set()
    duplicate_lines = []
    for line in filter(WORD_PATTERN.search, text.split("\n")):
        duplicate_lines += [line] * (line in seen_lines)
        seen_lines.add(line)

    def char_fraction(selected_words):
        return sum(map(len, selected_words)) / max(1, sum(map(len, words)))

    def words_in_duplicate_ngrams(n):
        ngrams = list(zip(*(words[start:] for start in range(n))))
        counts = Counter(ngrams)
        positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        return [words[position] for position in positions]

    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(words_in_duplicate_ngrams(3)),
        "base_failed": len(words) < 50
        or 2 * len(words_in_duplicate_ngrams(3)) > len(words),
        "dup_line_share": char_fraction(
            WORD_PATTERN.findall(" ".join(duplicate_lines))
        ),
        **{
            f"dup_{n}gram_share": char_fraction(words_in_duplicate_ngrams(n))
            for n in RepetitionRules().max_gram_shares
        },
    }


def test_metrics_match_brute_force(spark, corpus_dir):
    result = queries.repetition_quality(spark, corpus_dir)
    assert_same_rows(
        result.drop("kept", "broken_rule"),
        [expected_repetition_stats(*row) for row in read_texts(corpus_dir)],
    )
    assert result.filter("kept AND base_failed").isEmpty()


def test_reports_first_violated_rule(spark):
    line = random_text(1, 20)
    texts = [
        random_text(2, 100),
        "\n".join([line, random_text(3, 40), line, line]),
        f"{line} {random_text(4, 55)} {line}",
        line,
        line,
    ]
    result = measure_repetition(make_documents(spark, texts).coalesce(1)).select(
        "doc_id", "broken_rule"
    )
    assert_same_rows(
        result,
        list(enumerate([None, "dup_line_share", "dup_10gram_share", None, None])),
    )


def test_rules_keep_nearly_all_high_quality_documents(spark, corpus_folders):
    high_quality_ids = {
        row["doc_id"]
        for row in stored_rows(corpus_folders["large"], "labels")
        if row["quality"]
    }
    rows = collect_rows(
        queries.repetition_quality(spark, corpus_folders["large"]).filter(
            "NOT base_failed"
        )
    )
    kept_flags = [row["kept"] for row in rows if row["doc_id"] in high_quality_ids]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)
