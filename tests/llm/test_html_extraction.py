"""Test article extraction from HTML pages. Sites and reader comments are synthetic."""

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_multiset, generate_text, add_conflicting_columns
from tests.support import create_df
from tillhouse.llm.html_extraction import (
    extract_main_text,
    extract_site_texts,
    match_trees,
)
from tillhouse.llm.html_trees import parse_page

NOTICE = generate_text(1, 400)
LAYOUTS = {
    "named": """<header><h1>The Site</h1></header><nav>{menu}</nav><div class="adSlot">{ad}</div>
        <div class="sidebar-left"><article><h1>{title}</h1>{body}<div class="share-box">{ad}</div>
        </article><aside>{ad}</aside></div><section id="comments">{comments}</section>
        <form><label>Mail</label><input></form><footer>{notice}</footer>""",
    "unnamed": """<div>{menu}</div><div><p>{notice}</p></div><div><div><p>{ad}</p></div>
        <div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div><div>{comments}</div></div>""",
    "coded": """<div class="x7ad3"><div class="c1"><h1>{title}</h1>
        <div class="post-{n}">{body}</div></div><div class="c2"><p>{notice}</p>{menu}</div>
        <div class="c3">{comments}</div></div>""",
    "table": """<form><table><tr><td class="l">{menu}<p>{notice}<td class="m"><h1>{title}</h1>{body}
        <td class="r">{ad}</table></form>""",
}


def make_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML in the given layout and its expected article text."""
    title, *paragraphs = (
        generate_text(100 * page_id + n, 8 + 30 * n) for n in range(2 + page_id % 4)
    )
    html = LAYOUTS[layout].format(
        n=page_id,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu=f"<ul>{''.join(f'<li><a href=/>{generate_text(page_id + n, 2)}</a>' for n in range(9))}</ul>",
        ad=generate_text(9000 + page_id, 10),
        comments="".join(
            f"<div class=q><p>{generate_text(700 + page_id * n, 20)}</div>"
            for n in (1, 2, 3)
        ),
        notice=NOTICE,
    )
    return html, "\n".join([title, *paragraphs])


def pages(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def test_extracts_articles_across_site_layouts_and_sizes(spark):
    rows, expected = [], Counter()
    for layout, num_pages in zip(LAYOUTS, (150, 60, 2, 7)):
        for i in range(10, 10 + num_pages):
            url = f"{('http', 'https')[i % 2]}://{layout}.example:80/{i}?a=//b"
            html, article = make_page(layout, i)
            rows.append((len(rows), url, html))
            expected[rows[-1][0], url, article] += 1
    assert (
        collect_multiset(extract_main_text(pages(spark, rows), pages_per_wrapper=20))
        == expected
    )


@pytest.mark.parametrize("pages_per_wrapper", [1, 8, 64, 1000])
def test_rare_layout_is_inferred_from_all_pages_of_large_host(spark, pages_per_wrapper):
    site = [make_page("named" if i % 100 else "unnamed", i) for i in range(10, 610)]
    rows = [
        (page_id, "http://large.example/", html)
        for page_id, (html, _) in enumerate(site)
    ]
    result_df = extract_main_text(pages(spark, rows), pages_per_wrapper).select(
        "page_id", "text"
    )
    assert collect_multiset(result_df) == Counter(
        enumerate(article for _, article in site)
    )


def test_distributed_extraction_matches_in_memory_on_irregular_sites(spark):
    random = Random(1)

    def generate_element(depth: int) -> str:
        if not depth or random.random() < 0.3:
            text = random.choice(
                ["same", "same", "same", generate_text(random.randrange(40), 6)]
            )
            return random.choice(
                ["<p>{}</p>", "<h1>{}</h1>", "<a href=/>{}</a>"]
            ).format(text)
        tag = random.choice(["div", "div", "div", "section", "article", "li"])
        class_name = random.choice(["", "", "", "a", f"n{random.randrange(300)}"])
        inner_html = "".join(
            generate_element(depth - 1) for _ in range(random.randrange(4))
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    rows, expected = [], Counter()
    for num_pages in (1, 5, 40, 700):
        site = [generate_element(3) + generate_element(2) for _ in range(num_pages)]
        url = f"http://s{num_pages}.example/"
        for html, text in zip(site, extract_site_texts(site)):
            expected[len(rows), url, text] += 1
            rows.append((len(rows), url, html))
    random.shuffle(rows)
    assert (
        collect_multiset(extract_main_text(pages(spark, rows), pages_per_wrapper=2))
        == expected
    )


def test_template_detection_requires_multiple_pages():
    (first_html, article), (second_html, _) = make_page("unnamed", 12), make_page(
        "unnamed", 13
    )
    assert NOTICE in extract_site_texts([first_html])[0]
    assert extract_site_texts([first_html, second_html])[0] == article


def test_duplicated_article_is_not_treated_as_boilerplate():
    html, article = make_page("named", 11)
    edited_html = html.replace("</article>", "<p>Updated.</article>")
    assert extract_site_texts([html] * 9 + [edited_html]) == [article] * 9 + [
        f"{article}\nUpdated."
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b&#233;\n\t<b>c</b>d&nbsp;e<p>f<br>g", "a &lt; bé cd e\nf\ng"),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- c --><p>a',
            "a",
        ),
        ("<p>a<span hidden>b</span> c<p style='display: none'>d</p></div></b>", "a c"),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><h2>d</h2>e</article>",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>a</nav><article></article><footer>b", ""),
        ("<div class='post has-comments'><p>a<p class='comment'>b</div>", "a"),
        ("plain text", "plain text"),
        pytest.param(f"<![odd]>a&#{'9' * 5000};b", "a\ufffdb", id="endless reference"),
    ],
)
def test_converts_markup_to_text(html, text):
    assert extract_site_texts([html]) == [text]


@pytest.mark.parametrize(
    "skipped",
    [
        "<a class=ad href=/><div>buy</div> now</a>",
        "<span hidden><div><div>x</div></div></span>",
        "<form><label>Mail<input></form>",
        "<form><button>Send</form>",
        "<form><select><option>one<option>two</form>",
        "<noscript><div>Turn scripts on</div></noscript>",
        "<template></div>x</template>",
    ],
)
def test_preserves_article_text_around_skipped_element(skipped):
    before = generate_text(2, 50)
    after = generate_text(3, 10)
    html = f"<div class=story><p>{before}</p>{skipped}<p>{after}</p></div>"
    assert extract_site_texts([html]) == [f"{before}\n{after}"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article class='post tag-cookies category-social'><p>a</article>", "a"),
        (
            "<article><h2 id=related-work>a</h2><p>b<p id=cookie-notice>c</article>",
            "a\nb",
        ),
        ("<pre>a <span class=comment># b</span><span hidden>c</span></pre>", "a # b"),
    ],
)
def test_topic_and_code_attributes_are_not_treated_as_boilerplate(html, text):
    assert extract_site_texts([html]) == [text]


# Uppercase placeholders mark article content; lowercase placeholders mark everything else.
ARTICLE_TEMPLATES = {
    "sections": """<div><h1>{T}</h1><section class=a><p>{A}</section><section class=b><p>{BODY}
        </section><section class=c><p>{B}</section><section class=d><div class=q>{x}</div>
        <div class=q>{y}</div></section><div class=e>{z}</div></div>""",
    "lead": """<main><div class=a>{x}</div><h1>{T}</h1><div class=b>{A}</div>
        <div class=c><p>{BODY}</div><div class=d>{y}</div></main>""",
    "far headline": """<div class=a><h1>The Site</h1></div><div class=b><h1>{T}</h1></div>
        <div class=c><div class=d>{x}</div><div class=e><div class=f><p>{BODY}</div></div></div>""",
    "own header": """<header><h2>{x}</h2></header><article><header><h2>{T}</h2></header><p>{BODY}
        <header class=related><h3>{y}</h3></header></article>""",
    "header cells": """<article><h2 class=section-header>{T}</h2><p>{BODY}</p>
        <table><tr class=header><th>{A}<tr><td>{B}</table></article>""",
    "nested comments": """<article><h1>{T}</h1><p>{BODY}</p>
        <section><article><p>{x}</article><article><p>{y}</article></section></article>""",
    "nested story": "<article><h2>{T}</h2><article><p>{BODY}</article></article>",
    "teasers": """<main><article class=post><h1>{T}</h1><p>{BODY}</article>
        <article class=post><h3>{x}</h3><p>{y}</article></main>""",
    "roles": """<article><p>{BODY}<div role=dialog>{x}</div><div role=search>{y}</div>
        <div role=alert>{z}</div><div class=alert>{A}</div></article>""",
}


@pytest.mark.parametrize("shape", ARTICLE_TEMPLATES)
def test_extracts_full_article_without_boilerplate(shape):
    placeholders = re.findall(r"{(\w+)}", ARTICLE_TEMPLATES[shape])
    site = [
        {
            name: f"{name} {generate_text(seed, 90 if name == 'BODY' else 12)}"
            for name in placeholders
        }
        for seed in range(6)
    ]
    articles = [
        "\n".join(texts[name] for name in placeholders if name.isupper())
        for texts in site
    ]
    assert (
        extract_site_texts([ARTICLE_TEMPLATES[shape].format(**texts) for texts in site])
        == articles
    )


def test_keeps_template_heading_only_when_followed_by_content():
    recipe_template = "<article><h2>Method</h2><p>{}<h2>About us</h2><p>We cook.<h2>More</h2></article>"
    steps = [generate_text(seed, 30) for seed in range(6)]
    assert extract_site_texts(list(map(recipe_template.format, steps))) == [
        f"Method\n{step}" for step in steps
    ]


def test_tree_matching_preserves_order():
    left = parse_page("<h1>a</h1><ul><li>b</ul><p>c</p><h2>d</h2>")
    right = parse_page("<p>c</p><ul><li>b</ul><h2>d</h2><h1>a</h1>")
    matching = match_trees(left, right)
    assert matching.size == 4
    assert {node.tag for node, _ in matching.children.values()} == {"ul", "h2"}


MARKUP_FRAGMENTS = "<div> </div> <p> </p> <li> <td> <tr> <h1> <a> <svg/> <![ <!-- <? & &#x ; < > a".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_malformed_markup_returns_one_string_per_page(malformed_pages):
    assert [type(text) for text in extract_site_texts(malformed_pages)] == [str] * len(
        malformed_pages
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    cases = [
        (None, None, None, ""),
        (1, "http://a.example/", "", ""),
        (1, "http://a.example/", "<p>twice", "twice"),
        (1, "http://a.example/", "<p>twice", "twice"),
        (2, "not an address [", "<p>kept", "kept"),
        (3, None, "<p>no host", "no host"),
        (4, "http://long.example/", "<p>" + "<p>".join(lines), "\n".join(lines)),
        (5, "http://deep.example/", "<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert collect_multiset(result_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_handles_heavily_duplicated_row(spark):
    duplicates_df = pages(spark, [(1, "", "<p>same")] * 25_000)
    assert collect_multiset(extract_main_text(duplicates_df)) == {
        (1, "", "same"): 25_000
    }


def test_unique_class_names_require_no_comparisons():
    def make_unique_page(page_id: int) -> str:
        return "".join(
            f"<p class=n{page_id}x{line}>{page_id} {line}" for line in range(2000)
        )

    assert (
        extract_site_texts(list(map(make_unique_page, range(12))))[3].count("\n")
        == 1999
    )
