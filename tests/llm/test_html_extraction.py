"""Tests for wrapper inference and main-text extraction on synthetic sites."""

from functools import reduce

import pytest

from tallymart.llm import html_tokens, wrappers
from tallymart.llm.html_extraction import extract_main_text, infer_wrappers
from tallymart.llm.main_content import extract_article_text
from tests.llm.corpus import sort_rows, words

SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><script>var end = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul>{links}</ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>{title}</h1><p>By someone</p></header>{body}<div class="ad">{noise}</div></article>
<section id="comments"><article><p>{noise}</p></article></section></main><aside>{noise}</aside>
<form><button>Send</button></form><footer>&copy; {noise}</footer></body></html>"""
# This site's boilerplate can only be distinguished from its articles by comparing pages.
NON_SEMANTIC_TEMPLATE = """<div class=a><ul>{links}</ul></div><div class=b>Welcome to the oldest site on earth, read it daily</div>
<div class=c><div class=d><h2>{title}</h2>{body}<div class=e>Thanks for reading</div><div class=f>{links}</div></div>
<div class=g>{word}</div></div><div class=h>All rights reserved by us, and by nobody else in the whole world</div>"""
TABLE_LAYOUT_TEMPLATE = """<form><table><tr><td class=menu>{links}<td><div class="sidebar-layout"><h1>{title}</h1>{body}</div>
<tr><td class=footer>{word}</table></form>"""


def make_page(template, seed):
    """Return a synthetic page's HTML and its expected article text."""
    title = " ".join(words(4, seed))
    noise = " ".join(words(30, -seed - 1))
    paragraphs = [
        " ".join(words(1 + 30 * (seed % 3), 100 * seed + n))
        for n in range(1 + seed % 4)
    ]
    body = "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    ) + "<blockquote>Said</blockquote>" * (seed == 2)
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in words(2 + seed % 3, seed)
    )
    html = template.format(
        title=title, body=body, links=links, noise=noise, word=noise[:9]
    )
    return html, "\n".join([title, *paragraphs, *["Said"] * (seed == 2)])


def parse_wrapper_expression(html):
    return wrappers.build_expression(html_tokens.parse(html))


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (["<h1>Hi</h1><p>a", "<h1>Hi</h1><p>b"], "<h1>#literal</h1><p>#slot</p>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#literal</h1>)?<p>#slot</p>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</li>)+</ul>"),
        (["<ul><li>a<li>b</ul>", "<ul></ul>"], "<ul>(<li>#literal</li>)*</ul>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#slot</dt><dd>#slot</dd>)+"),
        (
            ["<div id=a1><p>a<p>b</div><div id=a2><p>c", "<div id=a3><p>d"],
            "(<div a>(<p>#slot</p>)+</div>)+",
        ),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, pattern):
    wrapper = reduce(
        wrappers.generalize, [parse_wrapper_expression(html)[0] for html in pages]
    )
    assert wrappers.format_pattern(wrappers.loads(wrappers.dumps(wrapper))) == pattern


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x1F642; &lt;p&gt;", "a &amp; b é🙂 <p>"),
        ("<P> un<B>closed\n\t<i>tags<BR>next<p><p>last ", "unclosed tags\nnext\nlast"),
        (
            '<p title="a > b">1 < 2<!-- <p>no --></p><style>p {}</style><script>"<p>no',
            "1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><p>d<ul><li>e</ul>f</article>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p><a href="/">Only a link</a></p><p hidden>no</p><div style="display: none">no</div>',
            "Only a link",
        ),
        ('<div class="post has-comments tag-social">kept</div>', "kept"),
        ("</div></p>plain text", "plain text"),
        ("<nav>nothing else</nav>", ""),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>line" * 20_000, "\n".join(["line"] * 20_000), id="long"),
    ],
)
def test_extracts_single_page_without_wrapper(html, text):
    assert extract_article_text(*parse_wrapper_expression(html), wrapper=[]) == text


@pytest.fixture(scope="module")
def site_rows():
    sites = {
        "semantic.test": SEMANTIC_TEMPLATE,
        "Unlabelled.test:80": NON_SEMANTIC_TEMPLATE,
        "tabular.test": TABLE_LAYOUT_TEMPLATE,
    }
    rows = [
        (f"https://{host}/{n}", *make_page(template, n))
        for host, template in sites.items()
        for n in range(12)
    ]
    rows += [("http://copies.test/", *make_page(SEMANTIC_TEMPLATE, 1))] * 5
    rows += [
        (None, *make_page(SEMANTIC_TEMPLATE, 5)),
        ("no url", *make_page(TABLE_LAYOUT_TEMPLATE, 5)),
        ("http://alone.test", *make_page(SEMANTIC_TEMPLATE, 7)),
    ]
    return rows + [
        ("https://semantic.test/null", None, ""),
        ("https://semantic.test/empty", "", ""),
        (None, None, ""),
    ]


def test_extracts_articles_from_multiple_sites_and_edge_case_rows(
    spark, site_rows, as_on_a_cluster
):
    pages_df = spark.createDataFrame(
        [row[:2] for row in site_rows], "url string, html string"
    )
    pages_df = pages_df.selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS wrapper", "4 AS page", "5 AS salt"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert sort_rows(extracted_df.select("url", "html", "text").collect()) == sort_rows(
        site_rows
    )


def test_tree_merge_matches_single_pass_merge(spark, site_rows):
    pages_df = spark.createDataFrame(
        [row[:2] for row in site_rows], "url string, html string"
    )
    single_pass_df = infer_wrappers(pages_df)
    tree_merged_df = infer_wrappers(pages_df.repartition(3), fan_in=2)
    assert sort_rows(tree_merged_df.collect()) == sort_rows(single_pass_df.collect())
    assert tree_merged_df.filter("host = 'unlabelled.test'").first().pages == 12


@pytest.mark.parametrize(
    ("blocks", "is_shared", "fan_in"),
    [(600, True, 2), (1100, True, 256), (150, False, 3)],
)
def test_aligns_all_pages_regardless_of_wrapper_size(spark, blocks, is_shared, fan_in):
    rows = []
    for page_id in range(12):
        html, article = make_page(NON_SEMANTIC_TEMPLATE, page_id)
        offset = 0 if is_shared else page_id * blocks
        class_names = (
            "".join(chr(ord("a") + int(digit)) for digit in str(offset + n))
            for n in range(blocks)
        )
        footer = "".join(f"<div class=x{name}>.</div>" for name in class_names)
        rows.append(
            (
                f"https://large.test/{page_id}",
                f"{html}<footer>{footer}</footer>",
                article,
            )
        )
    pages_df = spark.createDataFrame(
        [row[:2] for row in rows], "url string, html string"
    )
    wrappers_df = infer_wrappers(pages_df, fan_in)
    (host_row,) = wrappers_df.collect()
    assert (
        {term.pages for term in wrappers.loads(host_row.wrapper)}
        == {host_row.pages}
        == {12}
    )
    text_by_url = dict(
        extract_main_text(pages_df, wrappers_df).select("url", "text").collect()
    )
    assert text_by_url == {url: article for url, _, article in rows}


def test_aligns_long_sequences_with_few_distinct_labels():
    body = "<h2>a</h2><p>b</p><pre>c</pre><div>d</div>" * 60
    wrapper = wrappers.generalize(
        parse_wrapper_expression(body)[0],
        parse_wrapper_expression(f"<h1>e</h1>{body}")[0],
    )
    assert [term.pages for term in wrapper] == [1] + [2] * 240


def test_handles_empty_input(spark):
    assert extract_main_text(
        spark.createDataFrame([], "url string, html string")
    ).isEmpty()
