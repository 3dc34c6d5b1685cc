"""Tests for wrapper induction and article extraction on synthetic sites."""

from __future__ import annotations

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowage.llm.articles import extract_article_text
from stowage.llm.extraction import extract_articles, infer_wrappers
from stowage.llm.markup import parse
from stowage.llm.wrappers import Pattern, build_page_pattern
from stowage.session import create_small_dataframe
from tests.llm.texts import generate_prose, add_conflicting_columns
from tests.support import assert_rows_equal, collect_column

COOKIE_NOTICE = "We and our partners keep small files on your device. " * 8

TEMPLATES = {
    "semantic": "<head><title>{title}</title><style>p{{}}</style></head><body class=has-sidebar>"
    "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookie-bar'>{notice}</div><main>"
    "<article><h1>{title}</h1>{body}<div class=ad>{aside}</div></article><section id=comments>"
    "{comments}</section></main><aside><p>{aside}</aside><footer>{aside}</footer>",
    "opaque": "<div class=x1a>{menu}</div><div class=b><p>{notice}</p></div><div class=c>"
    "<div class=d><h1>{title}</h1><div class=e>{body}<div class=f>Tell your friends!</div></div>"
    "</div><div class=g>{comments}</div></div><div class=h><p>{aside}</p></div>",
    "bare": "<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div><p>{notice}</div>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td><ul>{menu}</ul>"
    "<td><h1>{title}</h1>{body}</table>",
    "in a form": "<form><div id=top>{menu}</div><div id=story><h1>{title}</h1>{body}<ul>{menu}</ul>"
    "</div></form><form><p>{aside}<button>Send</button></form>",
}


def generate_site_pages(template: str, num_pages: int = 12) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs from a site template."""
    pages = []
    for n in range(num_pages):
        title, paragraphs = generate_prose(n, 5), [
            generate_prose(100 * n + i, 40) for i in range(1 + n % 5)
        ]
        comment = (
            f"<div class=k><b>user{n}</b><p>{generate_prose(n + 50, 30)}</p></div>"
        )
        html = template.format(
            title=title,
            body="".join(
                f"<p>{paragraph}" + "</p>" * (n % 2) for paragraph in paragraphs
            ),
            menu="".join(
                f"<li><a href='/{i}'>{generate_prose(n + i, 3)}</a>"
                for i in range(2 + n % 3)
            ),
            comments=comment * (n % 4),
            notice=COOKIE_NOTICE,
            aside=generate_prose(n + 70, 10),
        )
        pages.append((html, " ".join([title, *paragraphs])))
    return pages


def induce_site_wrapper(pages) -> Pattern:
    wrapper, *other_patterns = (build_page_pattern(parse(html)) for html in pages)
    for pattern in other_patterns:
        wrapper.absorb(pattern)
    return Pattern.from_json(wrapper.to_json())


def extract_text(html: str, wrapper: Pattern | None = None) -> str:
    return extract_article_text(build_page_pattern(parse(html)), wrapper)


def test_mismatches_generalize_to_text_optional_and_repeated_nodes():
    wrapper = induce_site_wrapper(
        [
            "<h1>Shop</h1><p>A first and long text</p><dl><dt>a<dd>1</dl>",
            "<h1>Shop</h1><h2>Sale</h2><p>Another long text<p>More<dl><dt>b<dd>2<dt>c<dd>3</dl>",
        ]
    )
    assert str(wrapper) == (
        "<body><h1>#fixed</h1>(<h2>#text</h2>)?(<p>#text</p>)+"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_from_each_template(template):
    pages = generate_site_pages(TEMPLATES[template])
    wrapper = induce_site_wrapper(html for html, _ in pages)
    assert [extract_text(html, wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


def test_unmarked_boilerplate_is_retained_without_wrapper():
    html, article = generate_site_pages(TEMPLATES["opaque"])[4]
    assert extract_text(html) == f"{article} Tell your friends!"


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>{n}</div><div><h1>Title</h1><p>The same story."
        for n in range(5)
    ]
    assert extract_text(pages[0], induce_site_wrapper(pages)) == "Title The same story."


def test_pruned_wrapper_preserves_article_text():
    pages = generate_site_pages(TEMPLATES["semantic"])
    wrapper = induce_site_wrapper(html for html, _ in pages)
    wrapper.children = wrapper.children[-1:]
    assert len(list(wrapper.descendants())) <= 3
    assert [extract_text(html, wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;lt; &nosuch;",
            "a&b <i> é😀 &lt; &nosuch;",
        ),
        (
            "<P> un<B>broken</B>\n\tword<br>next </P><p></p><p>1 < 2",
            "unbroken word next 1 < 2",
        ),
        ('<script>s="</p><p>no"</script><p title="a>b">x<!-- <p>no -->y', "xy"),
        (
            "<article><p>a<span class=ad><span>no</span> no</span><table><td>b<td>c</table>",
            "a b c",
        ),
        (
            "<article><h2>A</h2><p>b<p>b<h2>C</h2><p>d<ul><li>e<li>f</ul>g",
            "A b b C d e f g",
        ),
        ("<nav>only a menu</nav><footer>and a footer", ""),
        (
            "<article class='post ads-on'><h1>A</h1><p>b</article><div class=ad>no</div>",
            "A b",
        ),
        ("<article><p>a<div id=comments><article><p>a much longer reply", "a"),
        ("plain text", "plain text"),
        ("<p>cut off <a href='", "cut off"),
        pytest.param(
            "<div>" * 5_000 + "deep<nav>no</nav><p>down", "deep down", id="deep"
        ),
        pytest.param("<p>word" * 20_000, " ".join(["word"] * 20_000), id="long"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_text(html) == text


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <h2> <a </a> <nav> <article> <!-- <script>".split()
)
HTML_FRAGMENTS += [">", '"', "=", "a", "b"]


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_markup_yields_normalized_text(pages):
    wrapper = induce_site_wrapper(pages)
    for text in (extract_text(html, wrapper) for html in pages):
        assert text == " ".join(text.split())


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_spark_extraction_handles_multiple_hosts_and_edge_case_rows(
    spark, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [
        (f"https://site{site_index}.example/{n}", html, article)
        for site_index, template in enumerate(TEMPLATES.values())
        for n, (html, article) in enumerate(generate_site_pages(template))
    ]
    rows += [
        rows[0],
        (None, "<p>no host", "no host"),
        (rows[0][0], None, ""),
        ("", "", ""),
    ]
    pages = create_small_dataframe(spark, rows, "url string, html string, text string")
    pages = add_conflicting_columns(pages, "host", "wrapper")
    wrappers = infer_wrappers(pages)
    assert collect_column(wrappers, "host") == [
        f"site{site_index}.example" for site_index in range(5)
    ]
    result = extract_articles(pages.withColumn("text", pages.url), wrappers)
    assert_rows_equal(
        result.select("url", "html", "text", "wrapper"),
        [(*row, "extra") for row in rows],
    )
    assert extract_articles(pages.limit(0), infer_wrappers(pages.limit(0))).isEmpty()


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_host_wrapper_retains_all_layouts(spark, settings, batch_rows):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    class_suffixes = ["".join(letters) for letters in product("qvwxyzj", repeat=3)]
    layouts = [
        f"<div class=n{x}><p>{COOKIE_NOTICE}</div><div class=s{x}>{{}}</div>"
        for x in class_suffixes
    ]
    # The last page has a unique layout, so its cookie notice must be learned from another layout.
    layouts = [
        *layouts,
        *layouts,
        f"{layouts[0]}<div class=once><a href=/>Back</a></div>",
    ]
    rows = [
        ("https://small.example/", "<p>a small host", "a small host"),
        ("https://large.example/", None, ""),
        (None, "<p>no host", "no host"),
    ]
    for n, layout in enumerate(layouts):
        article = generate_prose(n, 12)
        rows.append(
            (f"https://large.example/{n}", layout.format(f"<p>{article}"), article)
        )
    pages = create_small_dataframe(
        spark, [*rows, rows[-1]], "url string, html string, text string"
    )
    pages = add_conflicting_columns(pages, "host", "wrapper", "run")
    wrappers = infer_wrappers(pages)
    assert_rows_equal(
        extract_articles(pages.withColumn("text", pages.url), wrappers), pages
    )
    large_wrapper = Pattern.from_json(
        wrappers.filter("host = 'large.example'").first().wrapper
    )
    assert len(list(large_wrapper.descendants())) > 2_000
