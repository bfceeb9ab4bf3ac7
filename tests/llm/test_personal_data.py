"""Test PII detection against reference regexes, and context-based identifier discovery. All PII here is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from deedflow.llm import queries
from deedflow.llm.pii.bootstrap import (
    BootstrapConfig,
    extract_candidate_mentions,
    discover_identifiers,
)
from deedflow.llm.pii.detection import find_personal_data, mask_personal_data
from tests.llm.corpora import make_documents, read_texts
from tests.support import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "@", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        "",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, required_char, is_valid) in PII_RULES.items()
        if required_char in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_embedded_numbers(text):
    """Find card and phone numbers inside longer digit runs by scanning one digit group at a time."""
    spans = []
    for run in re.finditer(r"[0-9]++(?:[ -][0-9]++)*+", text):
        groups = [
            (run.start() + group.start(), run.start() + group.end())
            for group in re.finditer("[0-9]+", run[0])
        ]
        sizes, i = [end - start for start, end in groups], 0
        while i < len(groups):
            card_formats = [[size] for size in range(13, 20)] + [
                [4, 4, 4, 4],
                [4, 6, 5],
            ] * (text[groups[i][0]] in "3456")
            num_matched = next(
                (len(fmt) for fmt in card_formats if sizes[i : i + len(fmt)] == fmt), 0
            )
            start, end = groups[i][0], groups[i + num_matched - 1][1]
            if 0 < num_matched < len(groups) and passes_luhn(
                extract_digits(text[start:end])
            ):
                spans.append(("identifier", start, end))
            i += num_matched or 1
    for run in re.finditer(PII_RULES["phone"][0], text):
        prefixes = [
            run[0][: boundary.start() + 1]
            for boundary in re.finditer(r"[0-9][.)]? ", run[0])
        ]
        valid_prefixes = [
            prefix for prefix in prefixes if 9 <= len(extract_digits(prefix)) <= 15
        ]
        if valid_prefixes and len(extract_digits(run[0])) > 15:
            spans.append(
                ("identifier", run.start(), run.start() + len(valid_prefixes[-1]))
            )
    return spans


def expected_spans(text):
    """Return all expected PII spans, assuming token assignments are the only context cue in the corpus."""
    token_spans = [
        ("identifier", *match.span(1))
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    return find_rule_spans(text) + sorted(token_spans + find_embedded_numbers(text))


def collect_discovered_values(spark, texts, config=BootstrapConfig()):
    spans_df = find_personal_data(make_documents(spark, texts), config).selectExpr(
        "doc_id", "inline(spans)"
    )
    identifiers_df = (
        spans_df.filter("kind = 'identifier'")
        .orderBy("doc_id", "start")
        .select("doc_id", "start", "end")
    )
    return [texts[doc_id][start:end] for doc_id, start, end in identifiers_df.collect()]


def test_corpus_spans_match_reference_regexes(spark, corpus_dir):
    def build_expected_row(doc_id, *span_lists):
        rule_spans, all_spans = (
            ",".join(":".join(map(str, span)) for span in spans) for spans in span_lists
        )
        return (
            doc_id,
            *(rule_spans.count(kind) for kind in PII_RULES),
            sha256(rule_spans.encode()).hexdigest(),
            all_spans,
        )

    rows = [
        build_expected_row(doc_id, find_rule_spans(text), expected_spans(text))
        for doc_id, text in read_texts(corpus_dir)
    ]
    labelled_counts = [
        text.lower().count('token = "') for _, text in read_texts(corpus_dir)
    ]
    assert_same_rows(
        queries.personal_data_spans(spark, corpus_dir),
        [(*r, n, 0) for r, n in zip(rows, labelled_counts)],
    )


def test_fuzzed_text_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a@._+-( é\U0001f600\n",
        "b.c",
        "x@y.z",
        "1",
        "1.2",
        "25.6",
        "256",
        "4222222222222",
        "555 0100",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    for row in collect_rows(
        find_personal_data(make_documents(spark, texts), BootstrapConfig(iterations=0))
    ):
        actual = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert actual == expected_spans(texts[row["doc_id"]])


SEED_TEXTS = [f"Please reach me at user{number}@mail.example" for number in range(30)]


def test_discovered_identifiers_bootstrap_new_patterns(spark, as_on_a_cluster):
    handles = [f"@night_owl{i}" for i in range(6)]
    texts = (
        SEED_TEXTS
        + [f"REACH ME AT: {handle}." for handle in handles]
        + [f"my handle {handle}" for handle in handles]
    )
    texts += [
        "\U0001f600 my handle (555) 010-0199",
        "ask @night_owl0 why",
        "order A-1234567 of version 1.2.3-rc1",
    ]
    assert collect_discovered_values(spark, texts, BootstrapConfig(iterations=1)) == [
        *handles,
        *handles,
        "@night_owl0",
    ]
    assert collect_discovered_values(spark, texts) == [
        *handles,
        *handles,
        "(555) 010-0199",
        "@night_owl0",
    ]


def test_confidences_match_reference_graph_propagation(spark):
    rng = random.Random(1)
    phrases = ["alpha", "beta", "gamma", "delta", "omega"]
    values = [f"u{i}@mail.example" for i in range(12)] + [f"id_{i}" for i in range(20)]
    edges = [
        (phrase, value)
        for i, phrase in enumerate(phrases)
        for value in rng.sample(values[2 * i :][:15], 13)
    ]
    edges += [("alpha", "id_0")] * 2 + [("omega", "id_1")] * 30

    mention_counts, values_by_phrase, confidences, num_discovered = (
        Counter(value for _, value in edges),
        defaultdict(set),
        {},
        [],
    )
    for phrase, value in edges:
        values_by_phrase[phrase].add(value)
    for _ in range(3):
        error_probs = defaultdict(list)
        for phrase, phrase_values in values_by_phrase.items():
            known_scores = [
                1 if "@" in value else confidences[value]
                for value in phrase_values
                if "@" in value or value in confidences
            ]
            if (
                len(known_scores) >= 3
                and (pattern_confidence := sum(known_scores) / (len(phrase_values) + 1))
                >= 0.6
            ):
                for value in phrase_values:
                    if (
                        "@" not in value
                        and edges.count((phrase, value)) >= 0.05 * mention_counts[value]
                    ):
                        error_probs[value].append(1 - pattern_confidence)
        confidences = {
            value: 1 - math.prod(probs) for value, probs in error_probs.items()
        }
        num_discovered.append(len(confidences))

    docs = make_documents(spark, map(" ".join, edges))
    discovered_df = discover_identifiers(
        docs, extract_candidate_mentions(docs, BootstrapConfig()), BootstrapConfig()
    ).filter("basis = 'pattern'")
    assert 0 < num_discovered[0] < num_discovered[1] < num_discovered[2]
    assert {
        row["value"]: row["confidence"] for row in collect_rows(discovered_df)
    } == pytest.approx(confidences, abs=1e-8)


def test_phrase_rarely_adjacent_to_identifiers_is_not_a_pattern(spark):
    texts = [*SEED_TEXTS, "Please reach me at gate_22b"]
    assert collect_discovered_values(spark, texts) == ["gate_22b"]
    assert collect_discovered_values(spark, texts + ["meet me at noon " * 1000]) == []


def test_labelled_values_seed_new_patterns(spark):
    secrets = [f"made{i}up" for i in range(5)]
    templates = [
        'token = "{}"',
        "PASSWORD: {}",
        '{{"api_key": "{}"}}',
        "db_password={}",
        "Account number #{}",
    ]
    texts = [
        f"{template.format(secret)} expires soon"
        for template, secret in zip(templates, secrets)
    ]
    texts += [
        "fake9key expires soon",
        "password = read_password()",
        "betoken: verse12",
        "a token of 2000000",
    ]
    assert collect_discovered_values(spark, texts) == [*secrets, "fake9key"]
    assert (
        collect_discovered_values(
            spark, texts, BootstrapConfig(iterations=0, labels=())
        )
        == []
    )


def test_single_mention_does_not_flag_common_value_everywhere(spark):
    texts = [
        *SEED_TEXTS,
        "Please reach me at 2020-01-01",
        "password: 1234567",
        "Please reach me at gate_22b",
    ]
    assert collect_discovered_values(
        spark, texts + ["On 2020-01-01 we sold item 1234567"] * 50
    ) == ["1234567", "gate_22b"]


def test_duplicate_seeds_do_not_increase_pattern_support(spark):
    assert (
        collect_discovered_values(
            spark,
            SEED_TEXTS[:1] * 50 + [f"Please reach me at gate_{i}b" for i in range(3)],
        )
        == []
    )


def test_masking_replaces_spans_and_merges_overlaps(spark):
    expected_by_input = {
        "\U0001f600 a@b.example,10.0.0.1 é": "\U0001f600 <EMAIL>,<IP> é",
        "+4222222222222": "<PHONE>",
        "1.2.3.4@b.example and 4111 1111 1111 1112": "<EMAIL> and 4111 1111 1111 1112",
        "Please reach me at @night_owl!": "Please reach me at <IDENTIFIER>!",
        "4111 1111 1111 1111 5555 5555 5555 4444": "<IDENTIFIER> <IDENTIFIER>",
        "Please reach me at @bob1": "Please reach me at <IDENTIFIER>",
        "Please reach me at 0012 3456 7890 1234 5678 9012 345": "Please reach me at <IDENTIFIER>",
        "password: ab12x": "password: <IDENTIFIER>",
        "password: Tr0ub4dor&3!x works": "password: <IDENTIFIER> works",
        "use Password:swordfish today": "use Password:<IDENTIFIER> today",
        f"'secret'{' ' * 50}=> 'two \\' words', 1": f"'secret'{' ' * 50}=> '<IDENTIFIER>', 1",
        "account number: 1234 5678 9012 3456 7890 1234 567 is mine": "account number: <IDENTIFIER> is mine",
        "IBAN:\nXX29 MADE 6016 1331 9268 19": "IBAN:\n<IDENTIFIER>",
        "The secret: nobody knows. password = ''": "The secret: nobody knows. password = ''",
        "4111111111111111 12/30": "<IDENTIFIER> 12/30",
        "+1 (555) 010-0199 192.0.2.100": "<IDENTIFIER> <IP>",
        "1990 1991 1992 1993 1994 1995": "1990 1991 1992 1993 1994 1995",
        "": "",
        None: None,
    } | dict.fromkeys(SEED_TEXTS, "Please reach me at <EMAIL>")
    assert_same_rows(
        mask_personal_data(make_documents(spark, expected_by_input)),
        list(enumerate(expected_by_input.values())),
    )


def test_multi_megabyte_text_is_fully_masked(spark):
    template = "{} " + "mots répétés " * 250_000 + "password: {}"
    (row,) = collect_rows(
        mask_personal_data(
            make_documents(spark, [template.format("a@b.example", "made-up")])
        )
    )
    assert row["text"] == template.format("<EMAIL>", "<IDENTIFIER>")
