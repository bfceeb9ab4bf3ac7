"""Tests for license phrase and template matching, checked against comparing every token window with every template."""

import math
import random
import re

import pytest

from deedflow.llm import queries
from deedflow.llm.licenses.notices import PHRASES, TEMPLATES
from deedflow.llm.licenses.scan import MIN_CONTAINMENT, scan_licenses
from tests.llm.corpora import make_documents, random_text, read_texts
from tests.support import assert_same_rows, collect_rows


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )


def find_template_matches(words, templates, threshold):
    candidates = []
    for template, label in templates.items():
        template_words, window_size = set(split_words(template)), math.ceil(
            len(split_words(template)) * 1.25
        )
        starts = (pos for pos, word in enumerate(words) if word in template_words)
        candidates += [
            (
                pos,
                label,
                len(template_words & set(words[pos : pos + window_size]))
                / len(template_words),
            )
            for pos in starts
        ]
    return sorted(match for match in candidates if match[2] >= threshold)


def expected_license_row(doc_id, text):
    words = split_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    phrase_matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase_words, label in phrases
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    positions = [pos for pos, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    template_matches = find_template_matches(words, TEMPLATES, MIN_CONTAINMENT)
    position_range = min(positions, default=None), max(positions, default=None)
    joined_labels = (
        ",".join(sorted(label_set))
        for label_set in (labels, labels | {label for _, label, _ in template_matches})
    )
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *position_range,
        *joined_labels,
        max((containment for *_, containment in template_matches), default=0.0),
    )


def test_labels_match_brute_force(spark, corpus_dir):
    assert_same_rows(
        queries.license_labels(spark, corpus_dir),
        [expected_license_row(*row) for row in read_texts(corpus_dir)],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, as_on_a_cluster, threshold):
    rng = random.Random(1)

    def make_skewed_text(n_words, vocab_size):
        return " ".join(
            f"w{int(rng.random() ** 2 * vocab_size)}" for _ in range(n_words)
        )

    templates = {
        make_skewed_text(rng.randint(2, 12), 30): f"label {i}" for i in range(15)
    }
    texts = [make_skewed_text(rng.randint(0, 70), 40) for _ in range(150)]
    result_df = scan_licenses(
        make_documents(spark, texts), templates, threshold
    ).selectExpr("doc_id", "inline(matches)")
    expected = [
        (doc_id, *m)
        for doc_id, text in enumerate(texts)
        for m in find_template_matches(split_words(text), templates, threshold)
    ]
    assert expected
    assert_same_rows(result_df, expected)


def test_detects_reworded_notice_at_any_offset(spark):
    notice = """# Redistribution and use in source or binary form, with or without
                # modification, are permitted provided the following conditions are met:"""
    texts = [
        f"{random_text(1, n_before)}\n{notice}\n{random_text(2, n_after)}"
        for n_before in range(70)
        for n_after in (0, 50)
    ]
    rows = collect_rows(
        scan_licenses(make_documents(spark, texts)).selectExpr(
            "array_distinct(matches.label) AS labels"
        )
    )
    assert [row["labels"] for row in rows] == [["bsd"]] * len(texts)


def test_short_notice_requires_word_proximity(spark):
    cases = {
        "All the seats at the human rights lecture were reserved.": [],
        "Students at MIT under 21 were released after showing the officer a driver's license.": [],
        "The general public gave the lesser gnu no thought, nor did a hunting license.": [],
        "All rights are reserved.": ["all-rights-reserved"],
        "It was released under the permissive MIT license.": ["mit"],
    }
    result_df = scan_licenses(make_documents(spark, cases)).selectExpr(
        "doc_id", "array_distinct(matches.label)"
    )
    assert_same_rows(result_df, enumerate(cases.values()))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(make_documents(spark, []), {"...": "nothing"})
