"""Tests for main-text extraction using markup rules and per-host template detection. All sites and pages are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm import queries
from deedflow.llm.pages.body import judge_blocks, main_text, dedup_content
from deedflow.llm.pages.extraction import extract_main_text
from deedflow.llm.pages.outline import parse_outline
from tests.llm.corpora import random_text
from tests.support import assert_same_rows, make_df, stored_rows


def make_pages(spark, rows):
    return make_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def test_extracts_full_article_from_sample_pages(spark, corpus_folders):
    def expected_row(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        return page | {"text": text, "n_chars": len(text)}

    result_df = queries.page_main_text(spark, corpus_folders["large"])
    expected = map(expected_row, stored_rows(corpus_folders["large"], "pages"))
    assert_same_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)
    assert not result_df.filter("n_template_blocks > 0").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark, corpus_folders, as_on_a_cluster):
    expected = [(page_id, "Title\nText") for page_id in (1, 1, None)] + [
        (2, ""),
        (3, ""),
        (4, "<"),
    ]
    expected.append((5, "\n".join(["word"] * 5_000)))
    assert_same_rows(
        queries.page_main_text(spark, corpus_folders["odd"]).select("page_id", "text"),
        expected,
    )
    assert queries.page_main_text(spark, corpus_folders["empty"]).isEmpty()


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<title>T</title><script>x='</p>'</script><style>p{}</style><!-- no -->A &amp;\n b&#233;",
            ["A & bé"],
        ),
        (
            "<p>un<b>bro</i>ken<br>line<p>next</b> one</p>tail<hr>end",
            ["unbroken line", "next one", "tail", "end"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            [*"abcdef"],
        ),
        (
            "<header><h1>S</h1></header><article><header><h1>T</h1></header>x<footer>f</footer></article>y",
            ["T", "x"],
        ),
        (
            "<main><h1>T</h1><article>x<aside>s</aside><form>f</form></article>y</main>",
            ["T", "x"],
        ),
        (
            "<div class='post has-sidebar'>x</div><div id=comments><article>c</article></div>",
            ["x"],
        ),
        (
            "<p>x<p class='cookie-notice'>c<div role=navigation>n</div><p hidden>h<p class=download>y",
            ["x", "y"],
        ),
        (
            "<form id=page><main><p>x<span style='display: none'>h</span></main><p>y</form>",
            ["x"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div><p>Read <a href=/c>this</a> first",
            ["Read this first"],
        ),
        (
            "<div class=content-sidebar-wrap><article><p>x<p>y</article><div class=sidebar>s</div></div>",
            ["x", "y"],
        ),
        ("<form><nav>n</nav><article><h1>T</h1><p>x</article></form>", ["T", "x"]),
        ("<form><div class=menu>Home</div><div><p>x<p>y</div></form>", ["x", "y"]),
        (
            "<article class='post comments-open'><p>x<div id=comments><p>a long remark</div></article>",
            ["x"],
        ),
        (
            "<div class=widget><h1>T</h1><p>x</div><div class=widget><p>Archive</div>",
            ["T", "x"],
        ),
        (
            "<article><h2 id=social-security>S</h2><section id=related-work><p>r</section></article>",
            ["S", "r"],
        ),
        (
            "<article><h2 id=cookies>C</h2><div class=social-history>h</div><div class=share>s</div></article>",
            [*"Ch"],
        ),
        (
            "<main><div><p>x<p>y</div><div class=related-work><p>r</div><div class=ad>a</div></main>",
            [*"xyr"],
        ),
        (
            "<article><p>A teaser for another story</article><main><h1>T</h1><p>x</main>",
            ["T", "x"],
        ),
        (
            "<article><p>x <span class=advert>Buy now</span> <span class=comment># y</span></article>",
            ["x # y"],
        ),
        ("<h1>The site's name</h1><article><h1>T</h1><p>x</article>", ["T", "x"]),
        ("<div><h1 class=logo>Site</h1><article><p>x</article></div>", ["x"]),
        (
            "<div><article>first</article></div><div><article>other</article></div>",
            ["first"],
        ),
        (
            "<article>one post</article><article>two</article><article class=teaser>t</article>",
            ["one post", "two"],
        ),
        (
            "<div class=cookie-banner>We use cookies</div><div id=comments><article>c</article></div>",
            [],
        ),
    ],
)
def test_extracts_main_text_from_single_page_markup(source, blocks):
    outline = parse_outline(source)
    assert (
        main_text(
            outline.texts, judge_blocks(outline.blocks, outline.subtrees)
        ).splitlines()
        == blocks
    )


TAGS = "<p> </p> <div> </div> <b> </b> <li> <article> </article> <svg> </svg> <script> <td> <h1> <br/> <![ <!-- & <"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAGS.split()) | st.text(max_size=3)).map("".join))
def test_outline_invariants_hold_for_malformed_html(source):
    texts, blocks, subtrees = parse_outline(source)
    assert all(text == " ".join(text.split()) != "" for text in texts)
    assert set(dedup_content(parse_outline(source)).split("\n")) <= {"", *texts}
    assert len(
        judge_blocks(blocks, subtrees, [subtree.hash for subtree in subtrees[::2]], [])
    ) == len(texts)
    assert all(0 <= subtree.first < subtree.stop <= len(blocks) for subtree in subtrees)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<a b="', "</b>", "<b><div></b>", "&#0", "9"]
)
def test_parses_long_runs_of_malformed_markup(piece):
    assert parse_outline(f"<p>first</p>&#{piece * 100_000}").texts[0] == "first"


def test_removes_unmarked_boilerplate_only_on_hosts_where_it_repeats(
    spark, as_on_a_cluster
):
    def make_html(seed):
        article = f"<div class=c><p>{random_text(seed, 30)}<p>Tell your friends!<p>{random_text(-seed - 99, 30)}</div>"
        return f"<div class=a{seed}><p>Welcome to us</div>{article}<div>Offer {seed % 2}</div>"

    rows = [
        (f"https://{'user@' * (seed % 2)}Big.example:80/{seed}", make_html(seed))
        for seed in range(12)
    ]
    result_df = extract_main_text(
        make_pages(spark, [*rows, ("https://small.example/", make_html(0))])
    )
    expected = [
        (f"{random_text(seed, 30)}\n{random_text(-seed - 99, 30)}", 3)
        for seed in range(12)
    ]
    expected.append(
        (
            f"Welcome to us\n{random_text(0, 30)}\nTell your friends!\n{random_text(-99, 30)}\nOffer 0",
            0,
        )
    )
    assert_same_rows(result_df.select("text", "n_template_blocks"), expected)


def test_preserves_duplicate_articles_and_shared_quotations(spark):
    articles = [["Copied", "story"]] * 40 + [
        [random_text(seed, 9), "A quotation" * (seed % 3 == 0)] for seed in range(21)
    ]
    rows = [
        (
            f"http://a.example/{page_id}",
            f"<article><p>{'<p>'.join(article)}</article><footer>{page_id}</footer>",
        )
        for page_id, article in enumerate(articles)
    ]
    expected = [("\n".join(filter(None, article)),) for article in articles]
    assert_same_rows(
        extract_main_text(make_pages(spark, rows)).select("text"), expected
    )


def test_preserves_repeated_headings_and_list_items_within_main_content(spark):
    def make_recipe(seed):
        return [
            random_text(seed, 3),
            "Ingredients",
            "Salt",
            random_text(-seed, 2),
            "Method",
            random_text(seed + 99, 20),
        ]

    layout = (
        "<h1>Our kitchen</h1><div class=content-sidebar-wrap><h1>{}</h1><article><h2>{}</h2><ul><li>{}<li>{}</ul>"
        "<h2>{}</h2><p>{}<h2>Follow us</h2><p>On all networks</article></div>"
    )
    rows = [
        (f"http://cook.example/{seed}", layout.format(*make_recipe(seed)))
        for seed in range(1, 21)
    ]
    expected = [("\n".join(make_recipe(seed)),) for seed in range(1, 21)]
    assert_same_rows(
        extract_main_text(make_pages(spark, rows)).select("text"), expected
    )


def test_template_detection_overrides_markup_when_selecting_body(spark):
    layout = f"<div><p>{random_text(0, 90)}<p>About us</div><div class=sidebar-layout><p>{{}}<p>{{}}</div>"
    articles = [
        (random_text(seed, 5), random_text(seed + 99, 5)) for seed in range(1, 9)
    ]
    rows = [
        (f"http://a.example/{page_id}", layout.format(*article))
        for page_id, article in enumerate(articles)
    ]
    assert_same_rows(
        extract_main_text(make_pages(spark, rows)).select("text"),
        [("\n".join(article),) for article in articles],
    )


def test_unmarked_boilerplate_removal_matches_per_host_counts(spark, as_on_a_cluster):
    rng, pages = random.Random(1), []
    for seed in range(150):
        widgets = {f"Box {int(rng.random() ** 3 * 40)}" for _ in range(3)}
        pages.append(
            (
                f"h{int(rng.random() ** 2 * 14)}",
                [random_text(seed, 20), random_text(seed + 999, 20)],
                sorted(widgets),
            )
        )
    counts = Counter((host, widget) for host, _, widgets in pages for widget in widgets)
    rows = [
        (f"//{host}", f"<div><p>{'<p>'.join(article)}</div><p>{'<p>'.join(widgets)}")
        for host, article, widgets in pages
    ]
    expected_lines = [
        article + [widget for widget in widgets if counts[host, widget] < 5]
        for host, article, widgets in pages
    ]
    assert len(set(map(len, expected_lines))) == 4
    result_df = extract_main_text(make_pages(spark, rows)).select(
        "page_id", "text", "n_markup_blocks"
    )
    assert_same_rows(
        result_df,
        [
            (page_id, "\n".join(lines), 0)
            for page_id, lines in enumerate(expected_lines)
        ],
    )
