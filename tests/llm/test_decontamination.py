"""Tests for detecting verbatim and re-parameterised benchmark leaks. All questions are synthetic."""

import math
import random
import re

from deedflow.llm import decontamination, queries
from deedflow.llm.decontamination import find_contamination
from tests.llm.corpora import QUESTION, make_documents, random_text, read_texts
from tests.support import assert_same_rows, make_df, collect_rows, stored_rows

TRAIN_QUESTION = "A train leaves Paris at 80 km per hour and then runs for 3 hours without a stop. How far does it get?"
SHORT_QUESTION = "Which river flows through both deserts?"
BOXES_QUESTION = "Tom packs 12 boxes a day. How many in 3 weeks?"
CAPITAL_QUESTION = "What is the capital of France?"


def collect_leaks(spark, texts, items):
    benchmark_df = make_df(spark, list(enumerate(items)), "item_id long, text string")
    rows = collect_rows(
        find_contamination(make_documents(spark, texts), benchmark_df).orderBy("doc_id")
    )
    return [
        [(leak["item_id"], leak["reparameterised"]) for leak in row["leaks"]]
        for row in rows
    ]


def make_reference_matcher(folder):
    """Return a predicate that checks whether a text contains a complete item from the benchmark in `folder`."""

    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = [
        normalize(row["text"])
        for row in stored_rows(folder, "benchmark")
        if row["text"]
    ]

    def contains_item(text):
        text = normalize(text)
        return any(
            item in text if len(item.split()) > 1 else item == text for item in items
        )

    return contains_item


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus_dir):
    contains_item = make_reference_matcher(corpus_dir)
    expected = [
        (doc_id, contains_item(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_detects_questions_with_substituted_numbers_names_and_units(
    spark, as_on_a_cluster
):
    variant = (
        QUESTION.replace("Anna", "Zoé")
        .replace("Boris", "Max")
        .replace("12", "1,200.5")
        .replace(" 5 ", " nine ")
    )
    cases = {
        f"{random_text(1, 50)} {QUESTION} {random_text(2, 50)}": [(0, False)],
        QUESTION.lower().replace(" ", " *\n"): [(0, False)],
        QUESTION.title(): [(0, False)],
        variant: [(0, True)],
        f"{variant} {QUESTION.replace('Anna', 'Ida').replace('12', '7')}": [(0, True)],
        TRAIN_QUESTION.replace("Paris", "Lyon").replace(
            "80 km per hour", "2 miles per minute"
        ): [(1, True)],
        variant.lower(): [(0, True)],
        variant.upper().replace("NINE", "one hundred and twenty-five"): [(0, True)],
        variant.replace("Zoé", "Mary Ann"): [(0, True)],
        "Ida packs twenty five boxes a day. How many in 7 weeks?": [(3, True)],
        "What is the capital of New Zealand?": [(4, True)],
        f"{SHORT_QUESTION.upper()} {TRAIN_QUESTION}": [(1, False), (2, False)],
    }
    assert collect_leaks(
        spark,
        cases,
        [QUESTION, TRAIN_QUESTION, SHORT_QUESTION, BOXES_QUESTION, CAPITAL_QUESTION],
    ) == list(cases.values())


def test_ignores_inconsistent_slots_and_superficial_similarity(spark):
    template = "{} buys 30 apples at the market and gives 8 of them to {}. How many apples does {} have left over?"
    numeric_item = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
    texts = [
        template.format("Eve", "Max", "Max"),
        template.format("Eve", "Eve", "Eve"),
        "She gives 5 of them to Boris. How many apples are there in the market?",
        "9 8 7 6 5 4 3 2 1 0 20 30 40 50",
        template.format("eve", "max", "max"),
        "Canberra is the capital of Australia.",
        "What is the capital of the company?",
    ]
    assert collect_leaks(spark, texts, [QUESTION, numeric_item, CAPITAL_QUESTION]) == [
        []
    ] * len(texts)


def test_detects_items_of_any_length_or_script(spark):
    chinese_item = "一个农场里有一些鸡和兔子，它们一共有三十五个头和九十四只脚，请问鸡和兔子各有多少只？"
    slot_heavy_item = (
        "Compare 3 kg, 5 g, 2 lb, 7 oz, 9 mg and 4 tons. Which is heaviest?"
    )
    items = [
        "Who wrote Paradise Lost?",
        chinese_item,
        "Yes, it is.",
        "Entropy",
        slot_heavy_item,
    ]
    cases = {
        f"{random_text(1, 9)} who wrote Paradise Lost? {random_text(2, 9)}": [
            (0, False)
        ],
        "Who wrote Oliver Twist?": [],
        f"今天的作业{chinese_item}答案见下页": [(1, False)],
        "一个农场里有一些马": [],
        "Is it? Yes, it is.": [(2, False)],
        "entropy!": [(3, False)],
        "Entropy grows.": [],
        "Compare 1 km, 8 g, 2 ft, 6 cm, 9 mm and 4 miles. Which is heaviest?": [
            (4, True)
        ],
        "Stock: 1 km, 8 g, 2 ft, 6 cm, 9 mm and 4 miles, 5 kg, 6 kg": [],
    }
    assert collect_leaks(spark, cases, items) == list(cases.values())


def test_random_variants_match_brute_force_alignment(spark, as_on_a_cluster):
    rng = random.Random(1)
    names = ["Ann", "Bob", "Eve"]
    units = ["kg", "miles"]
    words = [*random_text(1, 5).split(), "the"]

    def slot_type(token):
        return (
            "number"
            if token.isdigit()
            else "name" if token in names else "unit" if token in units else None
        )

    def resample_token(token):
        candidates = {
            "number": "123",
            "name": [*names, "max", "the"],
            "unit": units,
        }.get(slot_type(token), [token])
        return rng.choice(candidates)

    def is_compatible(item_token, text_token):
        can_fill_name_slot = (
            slot_type(item_token) == "name"
            and not slot_type(text_token)
            and text_token != "the"
        )
        return (
            item_token == text_token
            or can_fill_name_slot
            or slot_type(item_token)
            and slot_type(item_token) == slot_type(text_token)
        )

    def find_covered_tokens(item, text, tokens_match):
        window_size, covered_positions = min(len(item), 8), set()
        for offset in range(-len(item), len(text)):
            starts = range(
                max(0, -offset), min(len(item), len(text) - offset) - window_size + 1
            )
            windows = (range(start, start + window_size) for start in starts)
            aligned = {
                pos
                for window in windows
                if all(tokens_match(item[pos], text[pos + offset]) for pos in window)
                for pos in window
            }
            slots = [
                (item[pos], text[pos + offset])
                for pos in aligned
                if slot_type(item[pos])
            ]
            name_slots = {slot for slot in slots if slot_type(slot[0]) == "name"}
            conflicts = (
                len(set(slots))
                - len(dict(slots))
                + len(name_slots)
                - len({text_token for _, text_token in name_slots})
            )
            covered_positions |= (
                aligned if len(slots) - conflicts >= 0.9 * len(slots) else set()
            )
        return [item[pos] for pos in covered_positions]

    def is_leak(item, text):
        fuzzy_tokens = find_covered_tokens(item, text, is_compatible)
        min_tokens = min(len(item), 13)
        has_enough_literals = sum(not slot_type(token) for token in fuzzy_tokens) >= 4
        has_enough_coverage = len(fuzzy_tokens) >= max(
            min_tokens, math.ceil(len(item) / 2)
        )
        return (
            len(find_covered_tokens(item, text, str.__eq__)) >= min_tokens
            or has_enough_coverage
            and has_enough_literals
        )

    def random_phrase(n_segments):
        slots = [
            [],
            [rng.choice(names)],
            [rng.choice(names)],
            [rng.choice("123"), rng.choice(units)],
        ]
        return [
            token
            for _ in range(n_segments)
            for token in [*rng.choices(words, k=3), *rng.choice(slots)]
        ]

    prefixes = [random_phrase(rng.randint(1, 4)) for _ in range(5)]
    items = [rng.choice(prefixes) + random_phrase(rng.randint(0, 5)) for _ in range(15)]
    texts = []
    for item in rng.choices(items, k=200):
        substitutions = {token: resample_token(token) for token in item}
        variant = [
            resample_token(token) if rng.random() < 0.2 else substitutions[token]
            for token in item
        ]
        texts.append(
            [
                "so",
                *(token if rng.random() < 0.97 else "other" for token in variant),
                "so",
            ]
        )
    actual = collect_leaks(spark, map(" ".join, texts), list(map(" ".join, items)))
    expected = [
        {item_id for item_id, item in enumerate(items) if is_leak(item, text)}
        for text in texts
    ]
    assert 40 < sum(map(bool, expected)) < 160 and list(map(bool, actual)) == list(
        map(bool, expected)
    )
    assert all(
        {item_id for item_id, _ in leaks} <= expected_ids
        for leaks, expected_ids in zip(actual, expected)
    )


def test_partial_match_of_long_item_requires_thirteen_tokens(spark):
    words = random_text(1, 100).split()
    texts = [
        " ".join(words[40:52]),
        " ".join(words[40:53]),
        " ".join([*words[:10], "edited", *words[11:20]]),
    ]
    assert collect_leaks(spark, texts, [" ".join(words)]) == [
        [],
        [(0, False)],
        [(0, False)],
    ]


def test_common_phrases_do_not_cause_join_explosion(spark, monkeypatch):
    candidate_dfs = []
    original_judge = decontamination._judge
    monkeypatch.setattr(
        decontamination,
        "_judge",
        lambda pairs_df, *args: candidate_dfs.append(pairs_df)
        or original_judge(pairs_df, *args),
    )
    common_phrase = "which of the following best describes the passage {}"
    template = "a tank holds {} buckets and is filled at {} buckets a time how long does it take to fill it"
    items = [
        f"{common_phrase.format(seed)} asked {random_text(seed, 20)}"
        for seed in range(50)
    ]
    items += [template.format(seed, seed + 1) for seed in range(50)]
    texts = [
        f"{random_text(seed + 50, seed)} {common_phrase.format(seed)}"
        for seed in range(200)
    ]
    texts += [template.format(seed % 50, seed // 2) for seed in range(200)]
    assert (
        list(map(bool, collect_leaks(spark, [items[7], *texts], items)))
        == [True] + [False] * 200 + [True] * 200
    )
    assert sum(
        pairs_df.select("excerpt", "item").distinct().count()
        for pairs_df in candidate_dfs
    ) < 2 * len(texts)


def test_detects_question_at_any_offset_in_multi_megabyte_text(spark):
    texts = [
        f"{'word ' * n_before}{SHORT_QUESTION}{' word' * n_after}"
        for n_before in range(16_376, 16_386)
        for n_after in (0, 9)
    ]
    texts.append(f"{'Some word ' * 300_000}{SHORT_QUESTION}")
    assert collect_leaks(spark, texts, [SHORT_QUESTION, QUESTION]) == [
        [(0, False)]
    ] * len(texts)
