import random
import time
from functools import cache
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundamill.llm import alignment
from fundamill.llm.alignment import find_lcs_positions
from fundamill.llm.html_extraction import (
    extract_main_text,
    main_text,
    find_reference_pages,
    outline,
)
from fundamill.llm.html_lines import extract_text_lines
from fundamill.llm.queries import extract_page_texts
from tests.helpers import arrow_table, create_dataframe, sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def build_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {site}",
        "Start | Shop",
        *paragraphs,
        "Thanks for reading",
        f"© {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract(html: str, *reference_pages: str) -> str:
    return main_text(
        extract_text_lines(html),
        [outline(extract_text_lines(page)) for page in reference_pages],
    )


@pytest.mark.parametrize("table_bits", [4, 1000])
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_returns_longest_common_subsequence(table_bits, left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    with patch.object(alignment, "_TABLE_BITS", table_bits):
        positions = sorted(find_lcs_positions(left, right))
        right_iter = iter(right)
    assert len(positions) == lcs_length(0, 0)
    assert all(left[pos] in right_iter for pos in positions)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>  c\n&amp;&nbsp;&#233;<br>d<p>1 < 2", "ab c & é d 1 < 2"),
        (
            "<title>t</title><script>'</p><p>x'</script><!-- <p>c --><style>p{}</style>a",
            "a",
        ),
        (
            "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            "<P CLASS='top-ad'>buy<P title=\"a>b\">a<div id=userComments><article>c</article>",
            "a",
        ),
        (
            "<body class='sidebar'><div class='has-sidebar'>a <span class=ad>buy</span> b",
            "a b",
        ),
        (
            "<p>x<article><header><h1>t</h1></header><p>a<footer>by</footer></article>y",
            "t a",
        ),
        ("<h1>t</h1><p>x<main><p>a</main>", "t a"),
        (
            "<ul><li><a href=/>Start</a> | <a href=/b>Shop</a><li>see <a>this</a></ul>",
            "see this",
        ),
        (
            "<ul><li class=promo>buy<li>a</ul><table><tr><td class=ad>buy<td>b<tr><td>c",
            "a b c",
        ),
        (
            "<p hidden>x<p style='display: none'>y</p><svg/><button>z</button></i></div>a",
            "a",
        ),
        ("<p>cut off <a href='/x", "cut off"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_extracts_text_without_reference_pages(html, text):
    assert extract(html) == text


def test_removes_shared_widgets_but_keeps_shared_paragraphs_in_article():
    def build_article(content: str) -> str:
        return f"<article><h1>News</h1><p>{content}<p>A proverb.<div>Tell a friend</div></article>"

    assert (
        extract(build_article("a"), build_article("b"), build_article("c"))
        == "News a A proverb."
    )


def test_keeps_header_heading_only_if_page_specific():
    def build_page(heading: str, story: str) -> str:
        return f"<header><h1>{heading}</h1>{story} ago</header><article><p>{story}</article>"

    assert (
        extract(build_page("Title", "a"), build_page("Other title", "b")) == "Title a"
    )
    assert (
        extract(build_page("Site", "a"), build_page("Site", "b"))
        == extract(build_page("Site", "a"))
        == "a"
    )


def test_keeps_content_when_one_reference_page_is_duplicate_or_similar():
    page = build_non_semantic_page("s", "story", "Monday")
    assert extract(page, page, build_non_semantic_page("s", "other")) == "story Monday"
    assert (
        extract(
            page,
            build_non_semantic_page("s", "story", "Friday"),
            build_non_semantic_page("s", "other"),
        )
        == "story Monday"
    )


def test_parses_pathological_markup_in_linear_time():
    start = time.process_time()
    for fragment in (
        "<a href=x>t",
        "<div>",
        "</b>",
        "<",
        "<a b='",
        "<!--",
        "<script ",
        "<li><p>x",
    ):
        extract_text_lines(fragment * 30_000)
    assert time.process_time() - start < 3


def test_reference_pages_are_nearest_paths_across_range_partitions(
    spark, many_partitions
):
    paths = [f"/{folder}/{number:03}" for folder in "ab" for number in range(150)]
    rows = [("big", path, path.encode()) for path in paths] + [("lone", "/", b"/")]
    outlines_df = create_dataframe(
        spark, rows, "host STRING, path STRING, outline BINARY"
    )
    actual = {
        row.path: row.partners for row in find_reference_pages(outlines_df).collect()
    }
    assert actual.pop("/") == []
    for i, path in enumerate(paths):
        offsets = {0: (1, 2), 149: (-1, -2)}.get(i % 150, (-1, 1))
        assert actual[path] == [paths[i + offset].encode() for offset in offsets]


def test_removes_boilerplate_per_host(spark):
    stories = {n: generate_text(n, 50_000 if n == 0 else 9) for n in range(12)}
    rows = [
        (
            n,
            f"https://s{n % 2}.test/{n}#x",
            build_non_semantic_page(f"s{n % 2}", stories[n]),
        )
        for n in stories
    ]
    rows += [rows[1], (12, "HTTP://S1.test/1?utm_source=feed", rows[1][2])]
    rows += [(13, "https://s0.test/null", None), (14, "https://s0.test/empty", "")]
    rows += [
        (15, None, "<p>é"),
        (None, "nonsense", "<p>é"),
        (16, "https://lone.test", "<p>é"),
    ]
    expected = stories | {12: stories[1], 13: "", 14: "", 15: "é", 16: "é", None: "é"}
    assert {row[:4] for row in sorted_rows(extract_main_text(pages(spark, rows)))} == {
        (page_id, url, expected[page_id], len(expected[page_id]))
        for page_id, url, _ in rows
    }


def test_preserves_row_count(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
    assert (
        len(extract_main_text(pages(spark, [(1, "http://a/", "x")] * 3)).collect()) == 3
    )


def test_large_duplicate_group_is_compared_with_non_duplicate_pages(
    spark, many_partitions
):
    story, cases = generate_text(1, 80), []
    for n in range(150):
        # The ads are synthetic test data.
        ad_text = f"Offer {n}"
        cases += [
            (f"equal.test/a?ref={n}", [story], story),
            (f"marked.test/a?ref={n}", [story, f"<aside>{ad_text}</aside>"], story),
            (f"plain.test/a?ref={n}", [story, ad_text], f"{story} {ad_text}"),
            (f"paths.test/a/{n}", [story, ad_text], f"{story} {ad_text}"),
        ]
    for host in ("equal", "marked", "plain", "paths"):
        cases += [
            (f"{host}.test/b{n}", [generate_text(n, 30)], generate_text(n, 30))
            for n in (2, 3)
        ]
    rows = [
        (n, f"http://{url}", build_non_semantic_page("s", *blocks))
        for n, (url, blocks, _) in enumerate(cases)
    ]
    actual = sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(n, text) for n, (*_, text) in enumerate(cases)]


def test_keeps_content_when_all_pages_on_host_are_similar(spark):
    story, cases = generate_text(9, 200), []
    for n in range(4):
        cases += [
            (
                f"copies.test/a?ref={n}",
                f"<main><p>{story}<p>{n}</main>",
                f"{story} {n}",
            ),
            (
                f"query.test/show?id={n}",
                build_non_semantic_page("s", generate_text(n, 9)),
                generate_text(n, 9),
            ),
            (
                f"template.test/{n}",
                build_non_semantic_page("s", generate_text(n, 9), story),
                generate_text(n, 9),
            ),
        ]
    rows = [(n, f"http://{url}", html) for n, (url, html, _) in enumerate(cases)]
    actual = sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(n, text) for n, (*_, text) in enumerate(cases)]


@pytest.mark.parametrize(
    "layout",
    [
        "<form><nav>Menu</nav><article><p>{}<p>{}</article></form>",
        "Skip<form><div>{}</div><div>{}</div></form>",
        "<div class='content-sidebar-wrap'><article><p>{}<p>{}</article><aside>More</aside></div>",
        "<div class='sidebar'><article><p>{}<p>{}</article></div>",
        "<article class='post comments-open'><p>{}<p>{}<ol class='comment-list'><li>Hi</article>",
        "<article><p>{}<section id='social-history'><p>{}</section></article>",
        "<main><p>{}<p>{}</main><article><p>Read this teaser too, which is longer.</article>",
        "<article><p>{}<p>{}</article><div id=comments><article>"
        + "Long comment. " * 50,
    ],
)
def test_keeps_main_content_regardless_of_wrapper(layout):
    page, *reference_pages = (
        layout.format(f"Story {n}.", f"End {n}.") for n in range(3)
    )
    assert extract(page, *reference_pages) == "Story 0. End 0."
    assert extract(page).endswith("Story 0. End 0.")


def test_removes_sitewide_notice_but_keeps_paragraph_shared_by_some_pages(spark):
    def build_content(n: int) -> list[str]:
        return [f"Title {n}", generate_text(n, 20), *["A proverb."] * (n < 4)]

    layout = "<article><h1>{}</h1><p>{}<p>This site uses cookies.</article>"
    html_pages = [
        layout.format(build_content(n)[0], "<p>".join(build_content(n)[1:]))
        for n in range(9)
    ]
    rows = [(n, f"http://news.test/{n}", html) for n, html in enumerate(html_pages)]
    actual = sorted_rows(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(n, " ".join(build_content(n))) for n in range(9)]


def test_aligns_long_repetitive_pages_within_time_limit():
    left, right = (random.Random(seed).choices(range(50), k=40_000) for seed in (1, 2))
    start = time.process_time()
    positions = sorted(find_lcs_positions(left, right))
    right_iter = iter(right)
    assert time.process_time() - start < 5
    assert len(positions) > 9000 and all(left[pos] in right_iter for pos in positions)


def test_job_matches_naive_pairing_and_alignment(inputs):
    rng, blocks = random.Random(2), {}
    for host, folder, number in (
        (h, f, n) for h in "ab" for f in "xyz" for n in range(10, 17)
    ):
        template = [
            f"{folder} box {i} of {host}" for i in range(8) if rng.random() < 0.8
        ]
        content = [generate_text(len(blocks), 30), f"Signed {host}{folder}{number}"]
        blocks[host, f"/{folder}/{number}"] = template[:3] + content + template[3:]

    def remove_shared_lines(host: str, path: str, lines: list[str]) -> list[str]:
        paths = sorted(
            other_path for other_host, other_path in blocks if other_host == host
        )

        def distance(other_path: str) -> tuple:
            return (
                other_path[:3] != path[:3],
                abs(paths.index(other_path) - paths.index(path)),
                other_path,
            )

        # Lines are unique and consistently ordered here, so the LCS contains every shared line.
        reference_pages = [
            blocks[host, other_path] for other_path in sorted(paths, key=distance)[1:3]
        ]
        return [
            line for line in lines if not all(line in page for page in reference_pages)
        ]

    cases = [
        (*page_key, lines, remove_shared_lines(*page_key, lines))
        for page_key, lines in blocks.items()
    ]
    # Add a different page with a duplicate URL, and a story along with its print version.
    variant = [line.replace("Signed", "Forged") for line in blocks["a", "/x/12"]]
    cases.append(("a", "/x/12", variant, remove_shared_lines("a", "/x/12", variant)))
    for path in ("/story", "/story/print"):
        cases.append(("c", path, *[[generate_text(99, 60), f"Views: {len(path)}"]] * 2))
    rows = [
        (n, f"http://{host}.test{path}", "<div>".join(lines))
        for n, (host, path, lines, _) in enumerate(cases)
    ]
    table = arrow_table(rows, "page_id BIGINT, url STRING, html STRING")
    pq.write_table(table, inputs.data_dir / "pages.parquet")
    result_df = extract_page_texts(inputs.spark, str(inputs.data_dir))
    assert sorted_rows(
        result_df, "page_id", "text", "n_shared_lines", "n_marked_lines"
    ) == [
        (n, " ".join(expected), len(lines) - len(expected), 0)
        for n, (*_, lines, expected) in enumerate(cases)
    ]
