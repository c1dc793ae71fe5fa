"""Test that extraction preserves articles and removes site boilerplate. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, generate_text, table
from tests.support import by
from tradeassay.llm.batches import lengths_to_offsets
from tradeassay.llm.html_blocks import extract_candidate_blocks
from tradeassay.llm.main_text import BoilerplateConfig, extract_main_text
from tradeassay.llm.suffix_array import sort_suffixes, ngram_document_frequencies


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffixes_are_sorted_at_full_depth(tokens):
    suffixes, _ = sort_suffixes(np.array(tokens), len(tokens))
    first_occurrences = [tokens.index(token) for token in tokens]
    assert suffixes.tolist() == sorted(
        range(len(tokens)), key=lambda i: first_occurrences[i:]
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=15), min_size=1, max_size=6), st.integers(1, 6))
def test_ngrams_are_counted_once_per_document_and_do_not_cross_boundaries(
    texts, ngram_size
):
    tokens = np.frombuffer("".join(texts).encode(), np.uint8)
    ngrams = [text[i : i + ngram_size] for text in texts for i in range(len(text))]
    expected = [
        sum(ngram in text for text in texts) if len(ngram) == ngram_size else 0
        for ngram in ngrams
    ]
    assert (
        ngram_document_frequencies(
            tokens, lengths_to_offsets(list(map(len, texts))), ngram_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a&amp;b&nbsp;\n c&#233;&lt;p&gt;<b>d</b>e<br>f<p>g",
            ["a&b cé<p>de", "f", "g"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->x',
            ["x"],
        ),
        ('<P title="a>b">1 < 2</P><p class=', ["1 < 2"]),
        ("<nav><ul><li>a<li>b</nav>x<form><p>y</form><footer>z", ["x"]),
        (
            "out<article><header><h1>h</h1></header>x<aside>y</aside></article>",
            ["h", "x"],
        ),
        (
            "<article>x<div class='top-ad'>y</div><div id=userComments><p>z</div></article>",
            ["x"],
        ),
        ("<div class='has-sidebar shadow'>x</div><div role=navigation>y</div>", ["x"]),
        ("<article class='post comments-open'>x<p hidden>y</p></article>", ["x"]),
        ("<form><nav>y</nav><main><p>x</p></main><p>z</p></form>", ["x"]),
        (
            "<form><header>y</header><article>x</article><button>z</button></form>",
            ["x"],
        ),
        (
            "<FORM id=page><nav>y</nav><div><p>x</p></div><footer>z</footer></FORM>",
            ["x"],
        ),
        ("<form><label>y</label></form><nav>z</nav>", []),
        ("<p>x</p><form class=comments><article>y</article></form>", ["x"]),
        ("<article>x<form>y<nav>z</nav></form></article>", ["x"]),
        ("<p>x</p><section class=comments><article>y</article></section>", ["x"]),
        ("<article>x<article class=comment>y</article></article>", ["x"]),
        (
            "<div><a href=/a>Home</a> | <a href=/b>News</a></div><p>see <a>it</a>!",
            ["see it!"],
        ),
        ("</div></p>x<svg/>y", ["xy"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_candidate_blocks_from_markup(page, expected):
    assert [block.text for block in extract_candidate_blocks(page)[0]] == expected


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<div>", "<form>", "</i>", '<a b="', "<!--", "<script>", "&"]
)
def test_adversarial_markup_takes_linear_time(unit):
    assert extract_candidate_blocks("<p>kept</p>" + unit * 50_000)[0][0].text == "kept"


def make_non_semantic_page(page_number, *paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = generate_text("top", 12)
    advert = generate_text(f"advert {page_number // 2}", 8)
    return f"<div>{header}</div><div>{advert}</div><div>{body}</div><div>{generate_text('end', 9)}</div>"


@pytest.mark.parametrize("slice_pages", [3, 200])
def test_detects_boilerplate_across_host_slices(spark, slice_pages):
    articles = [
        [generate_text(n, 40), generate_text("quote", 20) if n < 3 else f"No. {n}"]
        for n in range(20)
    ]
    pages = [
        (n, f"http://a.org/{n}", make_non_semantic_page(n, *paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    pages.append(
        (20, "https://WWW.a.org/print", make_non_semantic_page(7, *articles[5]))
    )
    pages.append((21, "http://other.org/", pages[0][2]))
    actual = extract_main_text(
        table(spark, "pages", pages), BoilerplateConfig(slice_pages=slice_pages)
    )
    actual = by(actual, "page_id")
    assert [actual[n]["text"] for n in range(21)] == [
        *map(" ".join, [*articles, articles[5]])
    ]
    assert [actual[n]["n_repeated_words"] for n in (0, 21)] == [29, 0]


def test_removes_only_site_wide_boilerplate_from_article_elements(spark, as_if_huge):
    def make_page(*paragraphs):
        return f"<article>{'<p>'.join(paragraphs)}</article>"

    boilerplate = generate_text("plea", 10)
    quote = generate_text("quote", 10)
    story = generate_text("story", 50)
    pages = [
        (n, "//a.org", make_page(generate_text(n, 30), quote * (n < 7), boilerplate))
        for n in range(10)
    ]
    pages += [
        (n, "//near-copies.org", make_page(story, generate_text(n, 8)))
        for n in range(10, 20)
    ]
    pages += [
        (n, "//two-pages.org", make_page(generate_text(n % 2, 30), quote))
        for n in range(20, 80)
    ]
    actual = by(extract_main_text(table(spark, "pages", pages)), "page_id", "text")
    assert (actual[0], actual[9]) == (
        f"{generate_text(0, 30)} {quote}",
        generate_text(9, 30),
    )
    assert actual[10] == f"{story} {generate_text(10, 8)}"
    assert actual[20] == f"{generate_text(0, 30)} {quote}"


def test_duplicate_pages_do_not_prevent_article_boilerplate_detection(spark):
    notice = generate_text("notice", 10)
    articles = [
        f"<article>{generate_text(n, 30)}<p>{notice}</article>" for n in range(400)
    ]
    login_pages = [f"<div>{generate_text(f'login {n}', 8)}</div>" for n in range(100)]
    pages = [(n, "//a.org", html) for n, html in enumerate(articles + login_pages * 70)]
    actual = by(extract_main_text(table(spark, "pages", pages)), "page_id", "text")
    assert sum(actual[n] == generate_text(n, 30) for n in range(400)) == 400
    assert all(
        actual[n] == generate_text(f"login {n % 100}", 8)
        for n in range(400, len(pages))
    )


@pytest.mark.parametrize("slice_pages", [2, 200])
def test_site_wide_boilerplate_threshold_is_exact(spark, as_if_huge, slice_pages):
    notice = generate_text("notice", 10)
    pages = []
    expected = {}
    for site, notice_count in [("//enough.org", 30), ("//one-short.org", 29)]:
        for n in range(40):
            expected[len(pages)] = 10 * (n < notice_count == 30)
            pages.append(
                (
                    len(pages),
                    site,
                    f"<article>{generate_text(n, 30)}<p>{notice * (n < notice_count)}",
                )
            )
    actual = extract_main_text(
        table(spark, "pages", pages), BoilerplateConfig(slice_pages=slice_pages)
    )
    assert by(actual, "page_id", "n_repeated_words") == expected


@pytest.mark.parametrize("slice_pages", [20, 200])
def test_article_text_counts_towards_boilerplate_on_non_semantic_pages(
    spark, slice_pages
):
    teaser = generate_text("teaser", 10)
    unique_text = generate_text("own", 40)
    pages = [
        (n, "//a.org", f"<article>{generate_text(n, 30)}<p>{teaser * (n == 0)}")
        for n in range(60)
    ]
    pages.append((60, "//a.org", f"<div>{teaser}</div><div><p>{unique_text}</p></div>"))
    actual = extract_main_text(
        table(spark, "pages", pages), BoilerplateConfig(slice_pages=slice_pages)
    )
    actual = by(actual, "page_id", "text")
    assert (actual[0], actual[60]) == (f"{generate_text(0, 30)} {teaser}", unique_text)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    duplicate_page = (4, "http://a.org/", "one page that is there twice")
    pages = [
        (1, None, "x"),
        (2, "http://b.org", None),
        (3, "http://b.org", ""),
        duplicate_page,
        duplicate_page,
    ]
    pages += [(None, "http://a.org/long", long_text), (5, "::not a url", "y")]
    actual = (
        extract_main_text(table(spark, "pages", pages))
        .drop("n_repeated_words")
        .collect()
    )
    expected = [(page_id, url, html or "") for page_id, url, html in pages]
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)
