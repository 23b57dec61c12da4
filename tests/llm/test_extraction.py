"""All pages in these tests are synthetic."""

import html
import itertools
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerkit.llm.extraction import (
    PageHashes,
    TemplateRule,
    extract_main_text,
    extract_host,
    page_census,
    detect_site_templates,
)

SINGLE_PAGES = {
    None: "",
    "": "",
    "plain  text &amp; a < b": "plain text & a < b",
    "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c</p> --><p title='a>b'>kept": "kept",
    "<p>un<b>bro</b>ken<br>line\n&eacute;&#x1F600;<p>next<li>item</li><td>a<td>b": "unbroken line é😀 next item a b",
    "<header>Site</header><nav>Menu</nav><div><h1>Title</h1><p>Body</div><form>Find</form><footer>c": "Title Body",
    "<p>Offer<article><header>Title</header><p>Body<aside>Also</aside><form>Mail</form></article><p>End": "Title Body",
    "<main><article><p>Body</article><section id='comments'><article>First!</article></section></main>": "Body",
    "<div class='has-sidebar'><p class='lead'>Body<span class='ad'>Buy</span><div class='cookieNotice'>OK": "Body",
    "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a href=/b>this</a> for more": "See this for more",
    "<form><article><p>Body<p hidden>No<p style='display: none'>No<p><a href=/>Link</a></article></form>": "Body Link",
    "<div class='sidebar-left'><article><h1>Title</h1><p>Body</article><div class='sidebar'>More": "Title Body",
    "<div>Hello</div><h1>Title</h1><div class='entry-content'><p>The whole body</div><div>Bye": "Title The whole body",
    "<div class='post-date'>May</div><p>A body that no class names": "May A body that no class names",
    "<main><header><h1>Title</h1></header><p>Lead<article><p>Body</article><div>Far longer remarks": "Title Lead Body",
    "<article><h1>Title</h1><p>Body<div class='ad-slot'>Buy</div></article><div id=comments><p>Long talk": "Title Body",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000: "deep",
    "<p>" + "word " * 200_000: " ".join(["word"] * 200_000),
}
# Markup that looks like boilerplate but contains some or all of the main content.
MISLEADING_PAGES = {
    "<article><h1>Title</h1><p>Body<section id='related-work'><p>Earlier</section></article>": "Title Body Earlier",
    "<article><h1>Title</h1><p>Body<section id='Social_Security'><p>Pensions</section>": "Title Body Pensions",
    "<p>Shares closed at <span class='share-price'>$41</span> today.": "Shares closed at $41 today.",
    "<h1>Title</h1><article class='post comments-open'>Body": "Title Body",
    "<div class='layout-sidebar'><h1>Title</h1><p>Body</div>": "Title Body",
    "<div class='sidebar'><h1>Title</h1><p>Body</div>": "Title Body",
    "<form><h1>Title</h1><p>Body</form>": "Title Body",
    "<main><h1>Title</h1><p>Story told at some length<article>Teaser": "Title Story told at some length",
    "<main><p>Story told at some length</main><article>Teaser</article>": "Story told at some length",
    "<main><h1>Title</h1><article>Body": "Title Body",
}


def make_pages_df(spark, pages):
    rows = [
        (page_id, url, markup, "clash", "clash")
        for page_id, (url, markup) in enumerate(pages)
    ]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string, text string, host string"
    )


def extract_texts(spark, pages, rule=TemplateRule()):
    return [
        row.text
        for row in extract_main_text(make_pages_df(spark, pages), rule)
        .orderBy("page_id")
        .collect()
    ]


def test_single_page_extraction_uses_markup_heuristics(spark):
    assert extract_texts(spark, [(None, page) for page in SINGLE_PAGES]) == list(
        SINGLE_PAGES.values()
    )
    assert extract_texts(spark, []) == []


def test_keeps_content_with_misleading_markup_on_single_pages_and_large_hosts(spark):
    def add_page_suffix(text, page_id):
        return re.sub(r"(?<![_'])\b([A-Z][a-z]+)", rf"\g<1>{page_id}", text)

    pages = {(None, page): text for page, text in MISLEADING_PAGES.items()}
    for host, (page, text) in enumerate(MISLEADING_PAGES.items()):
        pages |= {
            (f"//{host}.example", add_page_suffix(page, n)): add_page_suffix(text, n)
            for n in range(25)
        }
    assert extract_texts(spark, pages) == list(pages.values())


def test_boilerplate_id_is_removed_on_large_host_only_if_it_recurs(spark):
    def make_page(page_id, element_id):
        return f"<article><h1>Title {page_id}</h1><p>Body {page_id}<div id={element_id}>Extra {page_id}</div></article>"

    pages = [
        ("//a.example", make_page(page_id, "comments" if page_id else "cookies"))
        for page_id in range(20)
    ]
    assert extract_texts(spark, pages)[:2] == [
        "Title 0 Body 0 Extra 0",
        "Title 1 Body 1",
    ]


def test_extracts_content_next_to_longer_static_boilerplate(spark):
    pages = [
        (
            "//a.example",
            f"<div><p>Story {n}<p>More {n}</div><div>{'Terms apply. ' * 50}</div>",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, pages) == [f"Story {n} More {n}" for n in range(5)]


def test_removes_unmarked_subtrees_repeated_within_host(spark, as_on_a_cluster):
    def make_page(story_id, quote=""):
        return f"<div id=x{story_id}><p>Welcome</p><p>friends</div><div><p>Story {story_id}<p>{quote}</p><p>Follow us</div>"

    pages = {("https://a.example/", make_page(n)): f"Story {n}" for n in range(14)}
    pages |= {
        ("http://A.example:80/q", make_page(n, "Quote")): f"Story {n} Quote"
        for n in range(6)
    }
    pages |= {("https://b.example/", make_page(0)): "Welcome friends Story 0 Follow us"}
    pages |= {
        (f"https://c.example/{n}", f"<nav>{n}</nav><p>Copied story"): "Copied story"
        for n in range(9)
    }
    assert extract_texts(spark, [*pages, *pages]) == [*pages.values()] * 2


def test_extract_host(spark):
    urls = {
        "HTTP://me@Shop.Example:8080/a?b//c": "shop.example",
        "//[::1]:80": "[::1]",
        "no url": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert dict(urls_df.select("url", extract_host("url")).collect()) == urls


@pytest.fixture(scope="module")
def sample_pages(samples):
    return [
        (page["url"], page["html"])
        for page in pq.read_table(samples / "sf0.1" / "pages.parquet").to_pylist()
    ]


def extract_article_text(markup):
    article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def strip_semantic_markup(markup):
    return re.sub(
        r"<(/?)(?:article|nav|footer|h1|ul|li|div)\b[^>]*>", r"<\1div>", markup
    )


def test_extracts_full_sample_articles_and_removes_the_rest_as_template(
    spark, sample_pages
):
    rows = (
        extract_main_text(make_pages_df(spark, sample_pages))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        extract_article_text(markup) for _, markup in sample_pages
    ]
    assert all(row.template_chars and not row.markup_chars for row in rows)


def test_extraction_without_semantic_markup_requires_template_detection(
    spark, sample_pages
):
    pages = [(url, strip_semantic_markup(x)) for url, x in sample_pages]
    articles = [extract_article_text(x) for _, x in sample_pages]
    assert extract_texts(spark, pages) == articles
    markup_only_texts = extract_texts(spark, pages, TemplateRule(min_pages=len(pages)))
    assert not any(
        text == article
        for text, article in zip(markup_only_texts, articles, strict=True)
    )


def test_site_templates_match_reference_counts(spark, sample_pages, as_on_a_cluster):
    pages = sample_pages[:600] + sample_pages[:100]
    hashes_by_host = defaultdict(dict)
    expected = {}
    for url, markup in pages:
        fingerprint, page_hashes = page_census(markup)
        hashes_by_page = hashes_by_host[url.split("/")[2]]
        hashes_by_page[fingerprint] = min(
            page_hashes, hashes_by_page.get(fingerprint, page_hashes)
        )
    for host, host_pages in (
        (host, list(hashes_by_page.values()))
        for host, hashes_by_page in hashes_by_host.items()
        if len(hashes_by_page) >= 5
    ):
        counts = PageHashes(
            *(
                Counter(itertools.chain(*hash_lists))
                for hash_lists in zip(*host_pages, strict=True)
            )
        )
        text_counts, slot_counts = (
            counts.texts_within + counts.texts_beside,
            counts.slots_within + counts.slots_beside,
        )
        outside_counts, min_count = (
            counts.texts_beside + counts.slots_beside,
            0.02 * len(host_pages),
        )
        expected[host] = [
            {
                x
                for x, n in text_counts.items()
                if n >= 5 and n / len(host_pages) >= 0.6
            },
            {
                x
                for x, n in (text_counts + slot_counts).items()
                if n >= max(5, min_count) and 3 * outside_counts[x] >= 2 * n
            },
            (
                {x for x, n in counts.names.items() if n >= max(2, min_count)}
                if len(host_pages) >= 20
                else None
            ),
        ]
    actual = detect_site_templates(make_pages_df(spark, pages)).collect()
    assert {
        host: [None if x is None else set(x) for x in hash_lists]
        for host, *hash_lists in actual
    } == expected
