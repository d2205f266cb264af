import time
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidloom.llm.html_blocks import select_main_blocks, extract_text_blocks
from bidloom.llm.main_text import extract_main_text
from bidloom.llm.suffix_arrays import count_pages_per_substring, build_suffix_array
from tests.llm.support import generate_text, to_sorted_tuples, with_colliding_columns


def extract(spark, rows, **options):
    pages_df = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return to_sorted_tuples(
        extract_main_text(pages_df, **options).select("page_id", "text").collect()
    )


def make_non_semantic_page(page_id, paragraphs):
    """Build a page with no semantic tags or class names that identify its boilerplate."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f'<div class="a">{generate_text("slogan", 12)}</div><div class="b">{generate_text(f"offer{page_id % 4}", 15)}</div>'
        f'<div class="c">{body}<p>Tell your friends about this story</p></div><div class="d">{generate_text("legal", 30)}</div>'
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_array_is_sorted(tokens):
    suffix_array, _ = build_suffix_array(np.array(tokens), depth=len(tokens))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 5))
def test_counts_distinct_pages_per_substring(texts, length):
    page_tokens = [
        (page_id, token)
        for page_id, text in enumerate(texts)
        for token in [*map(ord, text), page_id]
    ]
    page_ids, tokens = np.array(page_tokens).T
    joined_text = "".join(map(chr, tokens))
    starts, counts = count_pages_per_substring(tokens, page_ids, length)
    actual = [
        (joined_text[start : start + length], count)
        for start, count in zip(starts, counts, strict=True)
    ]
    substrings = {
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    }
    expected = [
        (substring, sum(substring in text for text in texts))
        for substring in substrings
    ]
    assert sorted(pair for pair in actual if pair[0].isalpha()) == sorted(expected)


@pytest.mark.parametrize(
    "part_bytes", [10**6, 60_000], ids=["whole host", "split host"]
)
def test_detects_boilerplate_by_repetition_and_keeps_quotations(spark, part_bytes):
    articles = {
        n: [
            generate_text(n, 40),
            *[generate_text("quote", 20)] * (n % 5 == 0),
            generate_text(f"end{n}", 9),
        ]
        for n in range(150)
    }
    rows = [
        (n, f"https://Site.example:8080/{n}", make_non_semantic_page(n, article))
        for n, article in articles.items()
    ]
    expected = [
        (page_id, "\n\n".join(article)) for page_id, article in articles.items()
    ]
    assert extract(spark, rows, part_bytes=part_bytes) == to_sorted_tuples(expected)


@pytest.mark.parametrize("part_pages", [500, 10], ids=["whole host", "split host"])
def test_removes_block_shared_by_two_pages_of_a_host_regardless_of_partitioning(
    spark, part_pages
):
    def make_page(seed, ad_text):
        return f'<div class="a">{ad_text}</div><div class="b"><p>{generate_text(seed, 60)}</p></div>'

    ad_texts = [generate_text(f"advert{n // 2}", 4 + n // 2 % 9) for n in range(120)]
    rows = [
        (n, f"http://a.example/{n}", make_page(n, ad_text))
        for n, ad_text in enumerate(ad_texts)
    ]
    expected = [(n, generate_text(n, 60)) for n in range(120)]
    # Occurrences on duplicate pages or on other hosts do not count as repetition.
    for n in range(120, 140):
        caption = generate_text(f"caption{n}", 10)
        rows += [
            (n, f"http://a.example/{n}?copy={copy}", make_page(n, caption))
            for copy in range(2)
        ]
        rows += [(-n, f"http://b.example/{n}", make_page(f"b{n}", caption))]
        expected += [(n, f"{caption}\n\n{generate_text(n, 60)}")] * 2 + [
            (-n, f"{caption}\n\n{generate_text(f'b{n}', 60)}")
        ]
    assert extract(spark, rows, part_pages=part_pages) == to_sorted_tuples(expected)


def test_removes_template_inside_article_but_keeps_text_of_duplicate_pages(spark):
    template_text = "Please support our work with a small gift"
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<article><p>{generate_text(n, 30)}<p>{template_text}</article>",
        )
        for n in range(8)
    ]
    paragraphs = [generate_text(f"story{n}", 30) for n in range(3)]
    rows += [
        (n, "http://b.example/", f"<article><p>{'<p>'.join(paragraphs)}</article>")
        for n in range(8, 16)
    ]
    rows += [
        (
            n,
            "http://c.example/",
            f"<article><h1>No. {n}</h1><p>{'<p>'.join(paragraphs)}",
        )
        for n in range(16, 24)
    ]
    expected = [(n, generate_text(n, 30)) for n in range(8)] + [
        (n, "\n\n".join(paragraphs)) for n in range(8, 16)
    ]
    expected += [(n, "\n\n".join([f"No. {n}", *paragraphs])) for n in range(16, 24)]
    assert extract(spark, rows) == to_sorted_tuples(expected)


def test_detects_non_repeating_boilerplate_from_markup(spark):
    html = """<!DOCTYPE html><HTML><head><title>Title</title><style>p{}</style><script>a="</p><p>no"</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Home<li>More</ul></nav>
        <div id="cookieNotice">We use cookies</div><!-- <p>old</p> --><form><main><p>Trail</p>
        <article><header><h1>Fish &amp; <i>ch</i>ips</h1></header><p><b>One&nbsp; two<br>three
        <p>1 < 2 &#x263A; &lt;b&gt;<span hidden>unseen</span><button>Like</button></p><div class="ad">Buy</div>
        <ul><li>First<li>Second</ul><form><p>Sign up</p></form><footer>Filed under</footer></article></main></form>
        <section class="comments"><article><p>Nice post</p></article></section><aside>More</aside><footer>Legal"""
    assert extract(spark, [(1, "http://a.example", html)]) == [
        (1, "Fish & chips\n\nOne two three\n\n1 < 2 ☺ <b>\n\nFirst\n\nSecond")
    ]


def test_class_names_ids_and_tags_are_only_hints(spark):
    story = generate_text("story", 60)
    teaser = generate_text("teaser", 12)
    extra_text = generate_text("more", 20)
    cases = {
        f'<div class="content-sidebar-wrap"><article><p>{story}</article><div class="sidebar-left">x</div>': [
            story
        ],
        f'<div class="content-sidebar-wrap"><h1>Head</h1><p>{story}</div><p class="ad-skyscraper">x': [
            "Head",
            story,
        ],
        f'<main><article class="post comments-open"><p>{story}</article></main>': [
            story
        ],
        f'<article><p>{story}<section id="related-work"><p>{extra_text}</section><h2 id="social">Pensions</h2>'
        '<ul class="relatedPosts"><li>x</ul><p class="share-this"><a>x</a></article>': [
            story,
            extra_text,
            "Pensions",
        ],
        '<article>See <a class="share-price">the share price</a> today.</article>': [
            "See the share price today."
        ],
        f"<div><h1>Head</h1><p>{story}</div><article><p>{teaser}</article>": [
            "Head",
            story,
        ],
        f"<article><h1>Head</h1><p>Brief.</article><div><p>{story}</div>": [
            "Head",
            "Brief.",
        ],
        f"<main><div><p>{story}</div><article><p>{teaser}</article></main>": [story],
        f"<article><p>{story}<article><p>{teaser}</article></article><div><p>{extra_text}</div>": [
            story
        ],
    }
    rows = [
        (page_id, f"http://{page_id}.example/", html)
        for page_id, html in enumerate(cases)
    ]
    assert extract(spark, rows) == to_sorted_tuples(
        enumerate(map("\n\n".join, cases.values()))
    )


def test_selects_first_container_on_tie():
    blocks, zone = extract_text_blocks("<div><p>first</div><div><p>later</div>")
    assert select_main_blocks(
        blocks, zone, repeated=[True, True], template=[False, False]
    ) == ["first"]


def reference_main_texts(html_pages):
    """Yield the main text of each page of one host, using brute-force page counts for every six-token n-gram."""

    def get_ngrams(blocks):
        tokens = [
            (token, block.is_open)
            for block in blocks
            for token in (block.style, *block.text.split(), block.style)
        ]
        return [tuple(tokens[start : start + 6]) for start in range(len(tokens) - 5)]

    def flag_covered_blocks(blocks, min_pages):
        starts = (
            start
            for start, ngram in enumerate(get_ngrams(blocks))
            if page_counts[ngram] >= min_pages
        )
        covered_positions = {start + offset for start in starts for offset in range(6)}
        block_start = 1
        for n_words in (len(block.text.split()) for block in blocks):
            yield len(
                covered_positions.intersection(
                    range(block_start, block_start + n_words)
                )
            ) >= 0.8 * n_words
            block_start += n_words + 2

    pages = [extract_text_blocks(html) for html in html_pages]
    distinct_pages = {tuple(blocks) for blocks, _ in pages}
    page_counts = Counter(
        ngram for blocks in distinct_pages for ngram in set(get_ngrams(blocks))
    )
    for blocks, zone in pages:
        template_mask = list(
            flag_covered_blocks(blocks, max(5, 0.6 * len(distinct_pages)))
        )
        flagged_blocks = zip(
            blocks, flag_covered_blocks(blocks, 2), template_mask, strict=True
        )
        repeated_mask = [
            block.is_open and is_covered or is_template
            for block, is_covered, is_template in flagged_blocks
        ]
        yield "\n\n".join(
            select_main_blocks(blocks, zone, repeated_mask, template_mask)
        )


@pytest.mark.parametrize(
    "part_pages", [1000, 40, 2], ids=["whole host", "split host", "tiny parts"]
)
def test_matches_brute_force_regardless_of_host_partitioning(spark, part_pages):
    def make_page(seed):
        ad_text = f"{generate_text(f'advert{seed // 2}', 30)} only{seed}"
        shared_paragraphs = [generate_text("just template", 9)] * (seed < 60) + [
            generate_text("just not", 9)
        ] * (seed > 40)
        body = "".join(
            f"<p>{text}" for text in [generate_text(seed, 70), *shared_paragraphs]
        )
        return f'<article>{body}<div class="promo-slim">{ad_text}</div></article>'

    html_pages = [
        make_page(seed)
        for seed in [*range(100), *Random(1).choices(range(60, 100), k=150)]
    ]
    expected = list(reference_main_texts(html_pages))
    assert (
        expected[0] == generate_text(0, 70)
        and expected[99] == f"{generate_text(99, 70)}\n\n{generate_text('just not', 9)}"
    )
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    assert extract(spark, rows, part_pages=part_pages) == to_sorted_tuples(
        enumerate(expected)
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 60_000)
    rows = [(1, None, None), (2, "", ""), (3, "no url", "<nav>Menu</nav>")]
    rows += [(4, "http://x", "<p>a</p><article></article>")]
    rows += [
        (None, None, "plain"),
        (5, "http://y", f"<p>{long_text}"),
        (5, "http://y", f"<p>{long_text}"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, ""),
        (None, "plain"),
        (5, long_text),
        (5, long_text),
    ]
    assert extract(spark, rows) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>x</p>", "<a href='", "<!--", "<script>", "</i>", "<", "&#9999"],
)
def test_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start_time < 5
