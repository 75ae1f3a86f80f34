"""Tests for HTML extraction. All sites, ads and reader comments in this file are synthetic."""

import html
import re

import pytest
from corpora import LONG_TEXT, collect_by_id, prose
from hypothesis import given
from hypothesis import strategies as st

from seedcast.llm import html_extraction, jobs
from seedcast.llm.markup import parse_page
from seedcast.llm.templates import Template
from seedcast.operators.bounded import local_frame


def make_pages_df(spark, rows):
    df = local_frame(spark, rows, "page_id bigint, url string, html string").coalesce(3)
    return df.selectExpr("*", "1 AS host", "2 AS template", "3 AS text", "4 AS salt")


def article(page_id):
    return [
        prose(f"title{page_id}", 4),
        *[
            prose(f"{page_id} {i}", 3 if page_id == 0 else 50)
            for i in range(1 + page_id % 3)
        ],
    ]


def make_non_semantic_page(page_id):
    """Build a page with no semantic containers or class names. Page 0's article is much shorter than its boilerplate."""
    title, *paragraphs = article(page_id)
    replies = "".join(
        f"<div class=r><div>reader {n}</div><p>{prose(f'reply{page_id}{n}', 30)}</div>"
        for n in range(page_id % 5)
    )
    return (
        f"<div class=a><a href=/>Home</a> <a href=/b>News</a></div><div class='b{page_id} k{page_id}'><h1>{title}</h1>"
        f"<div class=c><p>{'<p>'.join(paragraphs)}<p>Tell a friend about us.</div><div class=d>{replies}</div></div>"
        f"<div class=e>{prose(f'teaser{page_id}', 25)}</div><div class=f>{prose('legal', 120)}</div>"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("plain  text", "plain text"),
        (
            "<p>a<b>b</b> &amp;lt; &#233;&nbsp;\n c<br>d<p>1 < 2",
            "ab &lt; é c\nd\n1 < 2",
        ),
        (
            "<title>t</title><SCRIPT>'</p>'</SCRIPT><!-- <p>x --><p title='a>b'>kept<style>p{",
            "kept",
        ),
        (
            "<nav>m</nav><header>h</header><article><header><h1>T</h1></header>b<aside>s</aside></article>f",
            "T\nb",
        ),
        ("<main><p>a<div class=adSlot>buy</div><form>f</form><p>b</main>", "a\nb"),
        ("<p>a<button>b</button><span hidden>c</span>d", "ad"),
        (
            "<div class='page has-sidebar'><p>a</div><div id=comments><article>a long reply</article></div>",
            "a",
        ),
        (
            "<form><div class=menu>m</div><ul><li>one<li>two</ul><p>three</form>",
            "one\ntwo\nthree",
        ),
        (
            "<article><section>a</section><section><table><tr><td>b<td>c</table></section></article>",
            "a\nb\nc",
        ),
        (
            "<div id=c><h1>T</h1><div id=a>lead</div><div id=b>longer body</div></div>x",
            "T\nlead\nlonger body",
        ),
        (
            "<table><tr><td><ul><li>left</ul><td><h1>T</h1><p>the story<td>right</table>",
            "T\nthe story",
        ),
        (
            "<article><p>see <a>this</a> too<div><p><a>One</a><p><a>Two</a></div></article>",
            "see this too",
        ),
        (
            "<header><h1>Site</h1></header><div class=post><header><h1>T</h1></header><p>story</div>",
            "T\nstory",
        ),
        ("<footer>only furniture</footer>", ""),
        (f"&#{'1' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_single_page_using_markup_only(markup, expected):
    assert Template().extract(parse_page(markup)) == expected


@pytest.mark.parametrize("wrapper", ["main", "div"])
@pytest.mark.parametrize("box", ["section", "div"])
def test_extracts_full_article_across_containers_with_different_classes(wrapper, box):
    sections = {"lead": prose(1, 10), "body": prose(2, 90), "end": prose(3, 20)}
    containers = "".join(
        f"<{box} class={name}><p>{text}</{box}>" for name, text in sections.items()
    )
    markup = f"<{wrapper}><h1>T</h1>{containers}<div class=ad>buy</div></{wrapper}><div class=z>elsewhere</div>"
    assert Template().extract(parse_page(markup)).split("\n") == [
        "T",
        *sections.values(),
    ]


@given(
    st.lists(
        st.sampled_from(
            "< > </ / p div li td h1 a form main script <!-- = ' & x".split() + [" "]
        )
    )
)
def test_malformed_markup_yields_trimmed_blocks(fragments):
    text = Template().extract(parse_page("".join(fragments)))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_inferred_template_extracts_article_from_non_semantic_markup(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    pages_df = make_pages_df(
        spark,
        [
            (i, f"https://Farm.example:8{i}/{i}", make_non_semantic_page(i))
            for i in range(15)
        ],
    )
    rows = collect_by_id(html_extraction.extract(pages_df), "page_id")
    assert [rows[i].text.split("\n") for i in range(15)] == [
        article(i) for i in range(15)
    ]
    assert Template().extract(parse_page(make_non_semantic_page(0))) != rows[0].text


def test_repeated_record_class_is_nested_in_page_class(spark):
    pages_df = make_pages_df(
        spark,
        [(i, f"http://farm.example/{i}", make_non_semantic_page(i)) for i in range(15)],
    )
    page_class, *nested_classes = Template.from_json(
        html_extraction.infer_templates(pages_df).first().template
    ).classes
    assert page_class.outer == []
    assert sorted(
        (len(token_class.tokens), token_class.outer) for token_class in nested_classes
    ) == [(1, [0]), (3, [0])]


def test_duplicates_and_frequently_quoted_lines_are_not_treated_as_boilerplate(spark):
    texts = [[prose("same"), f"seen {i} times"] for i in range(6)]
    texts += [[prose(i), *["A much quoted line."] * (i % 4 > 0)] for i in range(6, 18)]
    rows = [
        (i, f"//{'ab'[i > 5]}.example/", f"<div><p>{'<p>'.join(text)}</div>")
        for i, text in enumerate(texts)
    ]
    extracted = collect_by_id(
        html_extraction.extract(make_pages_df(spark, rows)), "page_id"
    )
    assert [extracted[i].text.split("\n") for i in range(18)] == texts


@pytest.mark.parametrize("box", ["blockquote", "section"])
def test_preserves_duplicate_text_with_distinct_markup_on_a_third_of_host_pages(
    spark, box
):
    def make_page_row(page_id, title, lead, body):
        body = f"<{box}>{body}</{box}>" if page_id < 5 else f"<p>{body}"
        return (
            page_id,
            f"//farm.example/{page_id}",
            f"<div class=c><h1>{title}</h1><p>{lead}{body}<p>Tell a friend.</div>",
        )

    texts = [
        [prose(f"{max(i, 4)} {n_words}", n_words) for n_words in (4, 20, 60)]
        for i in range(15)
    ]
    rows = collect_by_id(
        html_extraction.extract(
            make_pages_df(spark, [make_page_row(i, *texts[i]) for i in range(15)])
        ),
        "page_id",
    )
    assert [rows[i].text.split("\n") for i in range(15)] == texts


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (2, "", ""),
        (3, "no url", f"<p>{LONG_TEXT}"),
    ]
    rows.append((None, "//x", "\U0001f331"))
    assert sorted(
        map(tuple, html_extraction.extract(make_pages_df(spark, rows)).collect()),
        key=str,
    ) == [
        (1, None, "", 0),
        (1, None, "", 0),
        (2, "", "", 0),
        (3, "no url", LONG_TEXT, len(LONG_TEXT)),
        (None, "//x", "\U0001f331", 1),
    ]
    assert html_extraction.extract(make_pages_df(spark, [])).collect() == []


def test_job_extracts_full_text_of_every_article(spark, medium_dir):
    rows = collect_by_id(jobs.extract_articles(spark, medium_dir), "page_id")
    for page in jobs.read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert rows[page.page_id].text == "\n".join(expected)
