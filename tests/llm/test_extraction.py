"""Tests for exact article extraction across page templates, including pages where single-page extraction fails."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtide.llm import jobs
from subtide.llm.extraction.consensus import extract_main_text
from subtide.llm.extraction.outline import Outline
from subtide.llm.extraction.page import Page
from subtide.operators.frames import create_local_df
from tests.llm.support import TextGenerator, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
MENU = "<ul>" + "<li><a href='/x'>Another section</a>" * 5 + "</ul>"
HTML_FRAGMENTS = [
    *"<>/='\"& x",
    *"<p> </p> <li> <td> <a href=1> </a> <svg> </div> <div <!-- <h1>".split(),
]
NOTICE = TextGenerator("sh").text(400)

TEMPLATES = {
    "semantic": """<header><h1>The Site</h1>{menu}</header><div role=dialog>{notice}</div><main><article><header>
        <h1>{title}</h1></header>{first}<aside>{aside}</aside><div class="adSlot">{aside}</div>{rest}
        <footer>{aside}</footer></article><section id=comments>{talk}</section></main><form>{aside}</form>""",
    "named": """<form id=page><div class="wrap has-sidebar"><div id="header">{aside}</div><div class="post post-{n}">
        <h1>{title}</h1><div class="entry">{first}<p class="share-links">{aside}</p>{rest}{menu}</div></div>
        <div class="sidebar"><p>{aside}</p></div><div class="comment-list">{talk}</div></div></form>""",
    "nameless": """<div class=c1>{menu}</div><div class=c2><p>{notice}</p></div><div class=c3><div class=c4>
        <h2>{title}</h2>{first}<div class=c5>Read us every day</div>{rest}</div><div class=c6>{talk}</div></div>""",
    "table": """<table><tr><td>{menu}<td class=text><h3>{title}</h3>{first}{rest}<tr><td class=end>{aside}</table>""",
    "split": """{menu}<div class=story><div class=top><h1>{title}</h1></div><div class=part>{first}</div>
        <div class=promo>{aside}</div><div class=part>{rest}</div></div><div class=z>{talk}</div>""",
}


def extract_article_text(markup: str) -> str:
    page = Page(markup)
    return page.text([Outline(page.nodes).best()])


def make_site_pages(template: str, host: str, first_id: int) -> list[tuple]:
    """Return 12 (id, url, html, article) rows. Every fourth page has a comment section far longer than its article."""
    generator, rows = TextGenerator(seed=first_id), []
    for page_id in range(first_id, first_id + 12):
        title, *blocks = [generator.text(5)] + [
            generator.text(generator.randint(20, 60))
            for _ in range(generator.randint(3, 6))
        ]
        first, *rest = [f"<p>{block}</p>" for block in blocks]
        comments = "".join(
            f"<div><p>{generator.text(40)}</p></div>"
            for _ in range(1 if page_id % 4 else 40)
        )
        fields = {
            "title": title,
            "first": first,
            "rest": "".join(rest),
            "talk": comments,
            "aside": generator.text(9),
        }
        markup = TEMPLATES[template].format(
            n=page_id, menu=MENU, notice=NOTICE, **fields
        )
        rows.append(
            (page_id, f"https://{host}/{page_id}", markup, "\n".join([title, *blocks]))
        )
    return rows


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#233;&#x41;&eacute; </p><p> </p><p>c",
            "a b &lt; éAé\nc",
        ),
        ("<p>un<b>bro</b>ken <a href=x>link</a>, 1 < 2", "unbroken link, 1 < 2"),
        ("<p>first<br>next<p><i>open<P>last", "first\nnext\nopen\nlast"),
        (
            "<title>t</title><style>p{}</style><SCRIPT>a='</p><p>'</SCRIPT>x<!-- <p>y -->z<img alt='a>b'>",
            "xz",
        ),
        (
            "<div>a<ul><li>b<li>c<ol><li>d</ol></ul>e<table><tr><td>f<td>g</table></div>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<p>a<span hidden>x</span><button>x</button><svg><text>x</text></svg><p style='display: none'>x",
            "a",
        ),
        (
            "<pre><span class=comment># kept</span></pre><h2 id=related-work>Related</h2>",
            "# kept\nRelated",
        ),
        ("<nav>x</nav><div class=ad>x</div><form>x</form><footer>x</footer>", ""),
        (
            "<header>x</header><div class=post><header><h1>Title</h1></header><p>body</div>",
            "Title\nbody",
        ),
        ("</div></p>plain<script>never closed", "plain"),
    ],
)
def test_converts_markup_to_text_blocks(markup, text):
    assert extract_article_text(markup) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_oversized_character_reference_decodes_to_replacement_character():
    assert extract_article_text(f"a&#{'9' * 5_000};b") == "a\N{REPLACEMENT CHARACTER}b"


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<a href='", "<!--", "<script ", "<p a=", "<", "<script/>"],
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    extract_article_text(piece * 50_000)
    assert time.process_time() - start < 5


def test_host_consensus_corrects_single_page_extraction_errors(at_scale):
    rows = [
        row
        for i, name in enumerate(TEMPLATES)
        for row in make_site_pages(name, f"{name}.example", 100 * i)
    ]
    rows += make_site_pages("nameless", "both.example", 1_000) + make_site_pages(
        "semantic", "WWW.Both.example:8080", 1_100
    )
    assert any(
        extract_article_text(markup) != article for _, _, markup, article in rows
    )
    extracted_df = extract_main_text(
        create_local_df(at_scale, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert_same_rows(
        extracted_df.select("page_id", "text").collect(),
        [(row[0], row[3]) for row in rows],
    )


def test_majority_dom_path_is_not_applied_to_rare_templates(spark):
    generator = TextGenerator()
    articles = [generator.text(60) for _ in range(10)]
    markups = [
        f"<div>{generator.text(3)}</div><div><p>{article}</div>"
        for article in articles[:8]
    ]
    markups += [f"<div>{generator.text(9)}</div><article>{articles[8]}</article>"]
    markups += [f"<div></div><main>{articles[9]}</main>"]
    pages_df = create_local_df(
        spark,
        [
            (page_id, "http://a.example/", markup)
            for page_id, markup in enumerate(markups)
        ],
        PAGE_SCHEMA,
    )
    assert [
        row.text for row in sorted(extract_main_text(pages_df).collect())
    ] == articles


def test_duplicates_of_misleading_page_do_not_bias_consensus(spark):
    rows = make_site_pages("nameless", "busy.example", 0)
    rows += rows[:1] * 1_200
    extracted_df = extract_main_text(
        create_local_df(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert_same_rows(
        extracted_df.select("page_id", "text").collect(),
        [(row[0], row[3]) for row in rows],
    )


def test_preserves_all_bodies_when_host_has_near_duplicates(at_scale):
    layouts = {
        "<div class=when>{day}</div><div class=entry><p>{body}<div class=c5>Read us every day</div></div>": "{body}",
        "<div class=top><h1>News</h1><p>{day}</div><div><p>{body}</div><div class=c2>{notice}</div>": "{body}",
        "<article><h1>News</h1><p>{day}<div class=entry><p>{body}</div></article>": "News\n{day}\n{body}",
    }
    generator, rows = TextGenerator(), []
    bodies = [generator.text(80) for _ in range(100)] + [generator.text(80)] * 400
    for host_id, (layout, text) in enumerate(layouts.items()):
        for day, body in enumerate(bodies):
            fields = {"day": f"Day {day}", "body": body, "notice": NOTICE}
            rows.append(
                (
                    len(rows),
                    f"http://h{host_id}.example/",
                    layout.format(**fields),
                    text.format(**fields),
                )
            )
    extracted_df = extract_main_text(
        create_local_df(at_scale, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    text_by_id = dict(extracted_df.select("page_id", "text").collect())
    assert sum(text_by_id[row[0]] == row[3] for row in rows) == 1_500


def test_only_repeated_text_at_a_dom_path_is_boilerplate(spark):
    generator = TextGenerator()
    bodies = [generator.text(80) for _ in range(42)]
    notes = ["A correction", "An update"] + [f"Slogan {i % 8}" for i in range(40)]
    markups = [
        f"<div class=entry><p>{body}<div class=c5>{note}</div></div>"
        for body, note in zip(bodies, notes)
    ]
    pages_df = create_local_df(
        spark,
        [
            (page_id, "http://a.example/", markup)
            for page_id, markup in enumerate(markups)
        ],
        PAGE_SCHEMA,
    )
    expected = [f"{body}\n{note}" for body, note in zip(bodies, notes[:2])] + bodies[2:]
    assert [
        row.text for row in sorted(extract_main_text(pages_df).collect())
    ] == expected


def test_host_with_only_near_duplicates_keeps_shared_and_unique_text(spark):
    body = TextGenerator().text(80)
    rows = [
        (
            i,
            "http://a.example/",
            f"<div class=c1>Day {i}</div><div class=c2>{body}</div>",
        )
        for i in range(8)
    ]
    extracted_df = extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA))
    assert [row.text for row in sorted(extracted_df.collect())] == [
        f"Day {i}\n{body}" for i in range(8)
    ]


def test_extracts_text_from_edge_case_rows(spark):
    url = "http://odd.example/"
    long_text = TextGenerator().text(100_000)
    rows = [
        (None, None, None),
        (1, url, ""),
        (2, None, "<p>a"),
        (2, "no url", "b"),
        (3, url, f"<p>{long_text}"),
    ]
    rows += [(4, url, "\ufeff<p>c")] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA))
    )
    expected = [
        (*row[:2], text)
        for row, text in zip(rows, ["", "", "a", "b", long_text, "c", "c"])
    ]
    assert_same_rows(extracted_df.drop("path").collect(), expected)
    assert extract_main_text(create_local_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_job_extracts_article_from_every_page(spark, sample):
    expected = []
    for row in read_table_rows(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample).drop("path").collect(), expected)
