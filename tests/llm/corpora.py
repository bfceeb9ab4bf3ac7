"""Small test corpora with edge-case rows. All texts, addresses, numbers, insults and chat turns are synthetic."""

import math
import random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

# Column names that collide with those the operators create or use internally.
COLLIDING_COLUMNS = (
    "row score fingerprint component_id identity leader text_key spans known discovered leaks ids words size shard "
    "slot hash host blocks count toxic point key node copies cell clique depth"
).split()

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

QUESTION = "Anna buys 12 apples at the market and gives 5 of them to Boris. How many apples does Anna have left over?"


def random_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne su té ro vi".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def make_documents(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "two words",
    "ÉTÉ été İ K ß \U0001f600 日本語のテキスト é   \x1c\x85 \x00",
    "it's  they'll\n\n'RE<|endoftext|> <|endoftext|><|endof",
    "a b c\na b c\n\n\n \n \na b c\r\n# | <$%&*>",
    "\U0001f600 x.y@mail.example.org_z@b.example 10.0.0.256 1.2.3.4.5 000000000000001.2.3.4 4111 1111 1111 1111",
    "+1 (555) 010-0199, +4222222222222. 4111-1111-1111-1112 +12345678",
    "CC-BY cc by by. The MIT\nLicense; mit licenses, GNU General Public License apache_license ccéby",
    f"{random_text(1, 30)}\n{QUESTION.upper()}",
    f"{random_text(2, 40_000)} last@end.example Released under the MIT License",
    "a" * 30_000,
    "1" * 30_000,
    "a@b." + "c." * 15_000 + " " * 5_000 + "7 " * 15_000,
    "a@b.example " * 3_000,
]


EDGE_CASE_VECTORS = [
    *enumerate(
        [
            None,
            [],
            [0, 0, 0],
            [1, None, 0],
            [math.nan, 1, 0],
            [1, math.inf, 0],
            [-math.inf, 1, 0],
        ]
    ),
    *enumerate(
        [
            [1, 0.1, 0],
            [1, 0.1, 0],
            [2, 0.2],
            [1e-30, 0, -0.0],
            [0, -1, 0.5],
            [0, -1, 0.4, 0.1],
            [-1, 0, 3],
        ],
        10,
    ),
    *[(20, [0.3, 1, -1])] * 2,
    (20, [-1, -1, -1]),
    (None, [0, -1, 0.45]),
    (None, [0, 0, 0, 1]),
    (None, None),
]

EDGE_CASE_TURNS = [
    *[(conv_id, 0, "user", "Hello") for conv_id in (-7, -5, 0, 1, 2, 3, 9)],
    *[
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (2, 1, "assistant", "a"),
        (2, 5, "assistant", "b"),
    ],
    *[(3, 1, "user", "again")] * 2,
    *[
        (4, None, None, None),
        (4, None, "user", "Hello"),
        (5, 7, "", ""),
        (6, 0, "use", "rHello"),
    ],
    *[(conv_id, 0, "user", "é\U0001f600" * 500_000) for conv_id in (7, 8)],
    *[
        (conv_id, turn, "user", str(turn % 3))
        for conv_id in (10, 11)
        for turn in range(300 + conv_id)
    ],
]


def make_edge_case_tables():
    texts = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [random_text(3, 80)] * 12
            + [random_text(seed, 60) for seed in range(10, 16)],
            start=-2,
        )
    )
    texts += [(100, random_text(4, 70))] * 2 + [
        (100, random_text(5, 70)),
        (None, random_text(3, 80)),
        (None, random_text(6, 55)),
        (None, None),
    ]
    extra_columns = dict.fromkeys(COLLIDING_COLUMNS, "clash")
    page = "<nav>Menu</nav><article><h1>Title</h1><p>Text</article>"
    pages = [(1, "http://a.example/", page)] * 2 + [
        (None, None, page),
        (2, "", None),
        (3, "::", ""),
        (4, "x", "<"),
    ]
    pages.append((5, "http://a.example/long", "<div>" * 5_000 + "<p>word" * 5_000))
    return {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": None} | extra_columns
            for doc_id, text in texts
        ],
        "labels": [
            (None, 1, 1),
            (1, None, None),
            (2, 1, 0),
            (2, 1, 0),
            (3, 0, 7),
            (4, 1, 1),
            (7, 1, 1),
            (999, 1, 1),
        ],
        "benchmark": [
            (1, QUESTION),
            (1, QUESTION),
            (2, None),
            (None, ""),
            (3, "one"),
            (4, "two"),
        ],
        "pages": [
            dict(zip(("page_id", "url", "html"), row)) | extra_columns for row in pages
        ],
        "embeddings": [
            dict(zip(("vec_id", "embedding"), row)) | extra_columns
            for row in EDGE_CASE_VECTORS
        ],
        "conversations": [
            dict(zip(("conv_id", "turn", "role", "text"), row)) | extra_columns
            for row in EDGE_CASE_TURNS
        ],
    }


def write_tables(folder, tables):
    for name, schema in _SCHEMAS.items():
        if name not in ("labels", "benchmark"):
            schema += "".join(f", {column} string" for column in COLLIDING_COLUMNS)
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_texts(folder):
    """Return (doc_id, text) for each document, replacing null text with an empty string."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"] or "") for row in table.to_pylist()]
