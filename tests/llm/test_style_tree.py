"""Tests for main-text extraction on synthetic sites."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from seafret import settings
from seafret.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    build_style_trees,
)
from seafret.session import create_local_dataframe
from tests.llm.corpus import generate_text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just  1 < 2 &amp; text", "just 1 < 2 & text"),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>b</STYLE><!-- <p>c -->d",
            "d",
        ),
        (
            "<h1> A\n b</h1><p><b>c<i>d</i><br>e<p>&lt;f&gt;&#233;&#x41;</p><p> ",
            "A b\ncd e\n<f>éA",
        ),
        ("<p title='>'>a<ul><li>b<li>c</ul>d</div></p><p", "a\nb\nc\nd"),
        ("<nav>a</nav><div class='top-ad'>b</div><article></article><footer>c", ""),
        (
            "<header>a</header><article><header>b</header>c<article>d</article></article>e",
            "b\nc",
        ),
        (
            "<div class=has-sidebar><p>a</p><aside>b</aside><form>c</form><p hidden>d</div>",
            "a",
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>About</a></div><div>Short text</div>",
            "Short text",
        ),
        (
            "<form><main>a<div id=comments><article>a longer comment</article></div></main></form>",
            "a",
        ),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", "deep �"),
        (
            "<form><nav>a</nav><div><p>b</div><div id=comments>c</div><footer>d</form>",
            "b",
        ),
        (
            "<div class=sidebar-left><nav>a</nav><article>b</article><p class=sidebar>c</div>",
            "b",
        ),
        (
            "<div>a</div><div id=comments><p>a much longer comment</p><nav>older</nav></div>",
            "a",
        ),
        (
            "<form><div class=menu>a</div><article>b</article><footer>c</footer></form>",
            "b",
        ),
        ("<p>a <span hidden>b <span>c</span> d</span> e <ins class=ad>f<p>g", "a e\ng"),
        (
            "<p>a <span class=comment>b</span> <i hidden />c<video>No player</video>",
            "a b c",
        ),
    ],
    ids=range(17),
)
def test_extracts_page_text_without_style_tree(markup, text):
    assert extract_page_text(markup, {}) == text


def make_non_semantic_page(article: str, page_number: int, site_name: str) -> str:
    """Build a page whose boilerplate is only detectable from other pages on the same host."""
    sidebar = f"<div>{site_name} is brought to you by the old harbour society.</div><div>{page_number}</div>"
    paragraphs = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return f"<div>Welcome to {site_name}</div><div><div>{paragraphs}</div><div>{sidebar}</div></div>"


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_learns_template_per_host(request, session):
    rng = random.Random(1)
    articles = [
        f"{generate_text(rng, 40)}\nA line that all have.\n{generate_text(rng, 30)}"
        for _ in range(12)
    ]
    articles += [articles[0]] * 5 + ["Tiny.", generate_text(rng, 30_000)]
    rows = [
        (
            f"http://{rng.choice((host, host.upper()))}/{n}",
            make_non_semantic_page(article, n, host),
            article,
        )
        for host in ("one.example", "two.example")
        for n, article in enumerate(articles)
    ]
    assert extract_page_text(rows[0][1], {}) != rows[0][2]
    semantic_page = "<article><header>Title</header><p>The same text.<ul><li>Item</ul></article><p>Motto"
    rows += [
        *[("http://mirror.example/", semantic_page, "Title\nThe same text.\nItem")] * 2,
        *[
            (
                "http://copies.example/",
                "<div><p>Same.</p><p>Again.</p></div>",
                "Same.\nAgain.",
            )
        ]
        * 3,
        (None, "<p>No host</p>", "No host"),
        ("http://one.example/", None, ""),
        (None, None, ""),
    ]
    pages = create_local_dataframe(
        request.getfixturevalue(session), rows, "url string, html string, tree string"
    )
    pages = pages.withColumns({"text": lit(1), "site": lit("own")})
    extracted_rows = extract_main_text(pages, build_style_trees(pages)).collect()
    assert [(row.text, row.site) for row in extracted_rows] == [
        (row.tree, "own") for row in extracted_rows
    ]
    assert len(extracted_rows) == len(rows)


@pytest.mark.parametrize(
    ("row_nodes", "broadcast_bytes"),
    [(1000, 1 << 20), (7, 1 << 20), (1, 1)],
    ids=["whole trees", "one tree joined", "all trees joined and nothing broadcast"],
)
def test_removes_template_from_small_section_of_large_host(
    spark, row_nodes, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.seafret.llm.treeRowNodes", row_nodes)
    session.conf.set(settings.BROADCAST_BYTES.key, broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    articles = [generate_text(rng, 20) for _ in range(4000)]
    # The section's banner is on 9% of pages, so its importance is 1 - ln 360 / ln 4000 = 0.29.
    html_pages = [
        make_non_semantic_page(article, n, "the quay")
        for n, article in enumerate(articles[:360])
    ]
    html_pages += [f"<section>{article}</section>" for article in articles[360:]]
    rows = [
        (f"http://large.example/{n}", *page)
        for n, page in enumerate(zip(html_pages, articles))
    ]
    rows += [
        rows[0],
        (rows[0][0], "<table><tr><td>A layout of its own", "A layout of its own"),
        (rows[0][0], None, ""),
        *[("http://small.example/", html_pages[n], articles[n]) for n in range(3)],
        ("http://alone.example/", html_pages[0], extract_page_text(html_pages[0], {})),
        (None, "<p>No host</p>", "No host"),
    ]
    pages = create_local_dataframe(
        session, rows, "url string, html string, digest string"
    )
    extracted_df = extract_main_text(pages, build_style_trees(pages))
    assert extracted_df.columns == [*pages.columns, "text"]
    assert Counter(map(tuple, extracted_df.collect())) == Counter(
        (*row, row[2]) for row in rows
    )
