"""Extract the main text of web pages by comparing each page with its neighbours on the same site.

Pages with adjacent URLs usually share a template. Each host's pages are therefore sorted by path,
and each page's lines are aligned by longest common subsequence with those of its two nearest
neighbours (its reference pages). Lines shared with both are removed. Consecutive duplicates count
as a single neighbour, however many there are, so they are compared with distinct pages.

The remaining lines are page-specific, and their largest group is the main text, regardless of the
enclosing element. Markup is only used to remove boilerplate that a comparison can't detect: the
surrounding adverts, comments and teasers, which differ from page to page.

Only line hashes are sorted and paired, partitioned by path range, so a host can be of any size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundamill.llm.alignment import find_lcs_positions
from fundamill.llm.arrays import compress, decompress, iter_rows
from fundamill.llm.frames import limit_arrow_batches, valid_utf8_text
from fundamill.llm.html_lines import Fence, Line, extract_text_lines
from fundamill.operators.ordered import number_rows, running_total, with_previous
from fundamill.operators.skew import join_lookup, salted_join, with_group_aggregates
from fundamill.sources.folders import materialize

N_REFERENCE_PAGES = 2

_URLS_PER_RANGE = 64
# Minimum fraction of body characters that near-duplicate pages share.
_NEAR_DUPLICATE_THRESHOLD = 0.75
# Minimum fraction of a host's adjacent page pairs that must share a body line to make it host-wide.
_HOST_WIDE_THRESHOLD = 0.8
# An untitled article is a teaser if the surrounding text is more than this many times as long.
_TEASER_RATIO = 4
_SKETCH_TYPE = pa.struct({"outline": pa.binary(), "body": pa.list_(pa.int64())})
_URL = r"(?s)://([^/?#]*)([^#]*)"
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAMS = r"[?&](?:utm_\w+|fbclid|gclid)=[^&]*"


def outline(lines: list[Line]) -> list[int]:
    """Return the CRC32 hash of each line."""
    return [crc32(line.text.encode()) for line in lines]


def _count_content_chars(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines if not line.only_links)


def _find_content_wrappers(
    candidate_lines: list[Line], all_lines: list[Line]
) -> set[Fence | None]:
    """Return the fences that enclose the main content and so should not be treated as boilerplate.

    Comments can be longer than the article, so an explicit boilerplate fence is overridden only for
    an article with no competing content.
    """
    lines_by_fence = defaultdict(list, {None: []})
    line_counts = Counter(line.fence for line in all_lines)
    for line in candidate_lines:
        lines_by_fence[line.fence].append(line)

    def has_content_zone(fence: Fence | None) -> bool:
        return any(
            line.zone not in ("page", "header") for line in lines_by_fence[fence]
        )

    def has_title(fence: Fence | None) -> bool:
        return any(
            line.tag == "h1" and line.zone != "header" for line in lines_by_fence[fence]
        )

    root_has_content_markup = has_content_zone(None) or has_title(None)
    is_root_empty = not _count_content_chars(lines_by_fence[None])

    def may_wrap_content(fence: Fence) -> bool:
        if has_content_zone(fence):
            return (
                is_root_empty
                or not fence.is_plain
                or (has_title(fence) and not has_title(None))
            )
        spans_page = has_title(fence) or 2 * line_counts[fence] > len(all_lines)
        return spans_page and not (fence.is_plain or root_has_content_markup)

    candidate_fences = [
        fence for fence in lines_by_fence if fence is None or may_wrap_content(fence)
    ]
    wrappers, fence = {None}, max(
        candidate_fences, key=lambda f: _count_content_chars(lines_by_fence[f])
    )
    while fence:
        wrappers.add(fence)
        fence = fence.outer
    return wrappers


def _remove_boilerplate(
    candidate_lines: list[Line], all_lines: list[Line], was_compared: bool
) -> list[Line]:
    """Filter out the `candidate_lines` that the markup places outside the main content."""
    wrappers = _find_content_wrappers(candidate_lines, all_lines)
    content_lines = [line for line in candidate_lines if line.fence in wrappers]
    has_main = any("main" in line.zone for line in content_lines)
    inner_zone, outer_zone = (
        ("main article", "main") if has_main else ("article", "page")
    )
    article, surrounding = (
        [line for line in content_lines if line.zone == zone]
        for zone in (inner_zone, outer_zone)
    )
    has_title = any(line.tag == "h1" for line in article)
    is_full_article = has_title or _TEASER_RATIO * _count_content_chars(
        article
    ) >= _count_content_chars(surrounding)
    zones = title_zones = {inner_zone} if is_full_article else {inner_zone, outer_zone}
    if not any(line.tag == "h1" and line.zone in zones for line in content_lines):
        # In a page header, only a comparison can distinguish the article title from the site name.
        title_zones = {"page", "main", "header"} if was_compared else {"page", "main"}

    def should_keep(line: Line) -> bool:
        if line.tag == "h1":
            return line.zone in title_zones
        return line.zone == inner_zone or (line.zone in zones and not line.only_links)

    return list(filter(should_keep, content_lines))


def _hash_line_with_length(line: Line) -> int:
    return len(line.text) << 32 | crc32(line.text.encode())


def _hash_body_lines(lines: list[Line]) -> list[int]:
    """Encode each distinct line that passes the markup filter as `length << 32 | hash`."""
    return sorted(
        set(
            map(
                _hash_line_with_length,
                _remove_boilerplate(lines, lines, was_compared=True),
            )
        )
    )


def _find_template_lines(
    lines: list[Line], alignments: list[set[int]], host_wide: set[int]
) -> set[int]:
    """Return the indices of the template lines that a page shares with all its reference pages.

    A few articles may quote the same paragraph, so an article body line counts as template only if
    it is also in `host_wide`.
    """
    shared_indices = set.intersection(*alignments) if alignments else set()
    article_indices = {i for i, line in enumerate(lines) if "article" in line.zone}
    body_tags = {
        "h1",
        "p",
        *(lines[i].tag for i in article_indices - shared_indices or article_indices),
    }
    body_indices = (
        i for i in article_indices & shared_indices if lines[i].tag in body_tags
    )
    return shared_indices - {
        i for i in body_indices if _hash_line_with_length(lines[i]) not in host_wide
    }


def _extract_text_with_stats(
    lines: list[Line], reference_outlines: list[list[int]], host_wide: set[int]
) -> tuple[str, int, int]:
    """Return the main text and the numbers of lines removed by comparison and then by markup."""
    hashes = outline(lines)
    # Skip exact duplicates, which give no information about the template.
    alignments = [
        find_lcs_positions(hashes, other)
        for other in reference_outlines
        if other != hashes
    ]
    template_indices = _find_template_lines(lines, alignments, host_wide)
    candidate_lines = [
        line for i, line in enumerate(lines) if i not in template_indices
    ]
    main_lines = _remove_boilerplate(
        candidate_lines, lines, was_compared=bool(alignments)
    )
    return (
        " ".join(line.text for line in main_lines),
        len(template_indices),
        len(candidate_lines) - len(main_lines),
    )


def main_text(lines: list[Line], reference_outlines: list[list[int]]) -> str:
    """Return a page's content lines joined by spaces, given its reference pages' line hashes."""
    return _extract_text_with_stats(lines, reference_outlines, host_wide=set())[0]


def _compute_sketches(pages: pa.Array) -> pa.Array:
    parsed = (extract_text_lines(html.as_py()) for html in pages)
    sketches = [
        (np.array(outline(lines), "<u4").tobytes(), _hash_body_lines(lines))
        for lines in parsed
    ]
    return pa.array(sketches, _SKETCH_TYPE)


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        (compress(html.as_py()) for html in pages.cast(pa.binary())), pa.binary()
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = (
            _extract_text_with_stats(
                extract_text_lines(decompress(html).decode()),
                [
                    np.frombuffer(packed, "<u4").tolist()
                    for packed in reference_outlines or []
                ],
                set(host_wide or []),
            )
            for html, reference_outlines, host_wide in iter_rows(
                [batch.select(["html", "partners", "host_wide"])]
            )
        )
        columns = dict(zip(("text", "n_shared_lines", "n_marked_lines"), zip(*results)))
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], **columns}
        )


def _count_common_path_segments(path: Column, other_path: Column) -> Column:
    """Count the leading segments that two paths have in common."""
    matches = F.zip_with(
        F.split(path, "/"), F.split(other_path, "/"), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def find_reference_pages(outlines: DataFrame) -> DataFrame:
    """Return the `outline`s of the nearest other paths for each `host` and `path` in `outlines`.

    Among the paths immediately before and after, those in the same directory rank first.
    """
    unique_pages = outlines.groupBy("host", "path").agg(
        F.max("outline").alias("outline")
    )
    numbered = number_rows(
        unique_pages.filter(F.length("outline") > 0), ["host", "path"]
    )

    def range_id_at(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / _URLS_PER_RANGE)

    # Replicate rows near a range boundary into the adjacent range so no neighbour is missed.
    range_ids = F.array_distinct(
        F.array(range_id_at(-N_REFERENCE_PAGES), range_id_at(N_REFERENCE_PAGES))
    )
    window = Window.partitionBy("range", "host").orderBy("position")
    offsets = [
        sign * step for step in range(1, N_REFERENCE_PAGES + 1) for sign in (-1, 1)
    ]
    neighbours = F.array(
        *(
            F.lead(F.struct("path", "outline"), offset).over(window)
            for offset in offsets
        )
    )

    def add_sort_key(neighbour: Column, rank: Column) -> Column:
        distance = -_count_common_path_segments(F.col("path"), neighbour["path"])
        return F.struct(
            distance.alias("apart"),
            rank.alias("rank"),
            neighbour["outline"].alias("outline"),
        )

    nearest = F.slice(
        F.sort_array(F.transform(F.array_compact("nearby"), add_sort_key)),
        1,
        N_REFERENCE_PAGES,
    )
    return (
        numbered.withColumn("range", F.explode(range_ids))
        .withColumn("nearby", neighbours)
        .filter(F.col("range") == range_id_at(0))
        .select("host", "path", nearest["outline"].alias("partners"))
    )


def _are_near_duplicates(body: Column, other_body: Column) -> Column:
    """Check whether two bodies have the same longest line and share most of their characters."""

    def count_chars(lines: Column) -> Column:
        return F.aggregate(
            lines, F.lit(0).cast("long"), lambda acc, line: acc + F.shiftright(line, 32)
        )

    min_shared_chars = _NEAR_DUPLICATE_THRESHOLD * F.greatest(
        count_chars(body), count_chars(other_body)
    )
    same_longest_line = F.array_max(body).eqNullSafe(F.array_max(other_body))
    return same_longest_line & (
        count_chars(F.array_intersect(body, other_body)) >= min_shared_chars
    )


def _compare_adjacent_pages(unique_pages: DataFrame) -> DataFrame:
    """Compare each page with the previous page on the same `host`, ordered by `path`."""
    page = F.struct(F.substring_index("path", " ", 1).alias("file"), "body").alias(
        "page"
    )
    pairs = with_previous(
        unique_pages.select("host", "path", page), ["host"], ["path"], "page"
    )
    body = F.col("page.body")
    previous_body = F.col("previous.body")
    differs = previous_body.isNull() | ~_are_near_duplicates(body, previous_body)
    is_url_variant = F.concat("page.file", F.lit("/")).startswith(
        F.concat("previous.file", F.lit("/"))
    )
    may_differ = ~is_url_variant & (body != previous_body)
    return pairs.select(
        "host",
        "path",
        differs.alias("differs"),
        may_differ.alias("may_differ"),
        F.when(differs, F.array_intersect(body, previous_body)).alias("common"),
    )


def _find_host_wide_lines(comparisons: DataFrame) -> DataFrame:
    """Find the lines shared by nearly all pages of each `host` with three or more distinct pages."""
    pairs = comparisons.dropna(subset="common")
    pair_counts = (
        pairs.groupBy("host").agg(F.count("*").alias("n_pairs")).filter("n_pairs > 1")
    )
    line_counts = (
        pairs.select("host", F.explode("common").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    return (
        salted_join(line_counts, pair_counts, ["host"], ["line"])
        .filter(F.col("count") >= _HOST_WIDE_THRESHOLD * F.col("n_pairs"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("host_wide"))
    )


def _group_adjacent_duplicates(comparisons: DataFrame) -> DataFrame:
    """Assign a `run` id to each group of consecutive duplicates; `opens` flags its first page."""
    aggregates = {"n_runs": F.count_if("differs"), "n_steps": F.count_if("may_differ")}
    with_counts = with_group_aggregates(comparisons, ["host"], ["path"], **aggregates)
    # Text shared by a whole host with three or more paths is template, however little else remains.
    is_single_template = (F.col("n_runs") == 1) & (F.col("n_steps") > 1)
    is_group_start = F.col("differs") | (is_single_template & F.col("may_differ"))
    flagged = with_counts.select("host", "path", is_group_start.alias("opens"))
    numbered = running_total(flagged, ["host"], ["path"], F.col("opens").cast("long"))
    return numbered.select("host", "path", "opens", F.col("running").alias("run"))


def _find_distinct_reference_pages(sketches: DataFrame) -> DataFrame:
    """Run `find_reference_pages` for all URLs, representing each duplicate group by its first page."""
    deduplicated = sketches.groupBy("host", "path").agg(F.max("sketch").alias("sketch"))
    unique_pages = materialize(
        deduplicated.select("host", "path", "sketch.*").filter(F.length("outline") > 0)
    )
    comparisons = materialize(_compare_adjacent_pages(unique_pages))
    groups = _group_adjacent_duplicates(comparisons)
    representatives = groups.filter("opens")
    outlines = unique_pages.drop("body").join(
        representatives, ["host", "path"], "left_semi"
    )
    group_references = (
        find_reference_pages(outlines)
        .join(representatives, ["host", "path"])
        .drop("path", "opens")
    )
    page_references = salted_join(groups, group_references, ["host", "run"], ["path"])
    page_references = page_references.select("host", "path", "partners")
    return join_lookup(
        page_references, _find_host_wide_lines(comparisons), "host", ["path"]
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each row of `pages(page_id, url, html)`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a single space in page order. `n_shared_lines` counts the lines removed by comparison, and
    `n_marked_lines` those removed based on markup. Pages are never truncated. Aligning two pages
    takes time proportional to the product of their line counts, about a second for 40,000 lines
    each.

    A null or empty page yields an empty text. A page whose URL is null or has no host, or that is
    the only page on its host, is filtered by markup only. Rows with the same path are never
    reference pages for each other, so duplicate rows get the same text. If different pages share a
    URL, each is extracted, and the one with the maximum outline is the reference page for their
    neighbours. Empty input yields an empty result.

    Adjacent duplicates and near-duplicates are not reference pages for each other either. If a host
    has no other pages they are filtered by markup, unless they span three or more unrelated paths,
    in which case they are treated as short pages in a large template.
    """
    limit_arrow_batches(pages.sparkSession)
    url = F.make_valid_utf8(F.col("url").cast("string"))
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL, group), F.lit("")) for group in (1, 2)
    )
    normalized = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.lower(host).alias("host"),
        # A space sorts first, which keeps a path adjacent to its query string variants.
        F.translate(F.regexp_replace(path, _TRACKING_PARAMS, ""), "?&", "  ").alias(
            "path"
        ),
        valid_utf8_text("html"),
    )
    sketch = F.arrow_udf(
        _compute_sketches, "struct<outline: binary, body: array<long>>"
    )("html")
    references = _find_distinct_reference_pages(
        normalized.filter(F.col("host") != "").withColumn("sketch", sketch)
    )
    compressed = normalized.withColumn(
        "html", F.arrow_udf(_compress_pages, "binary")("html")
    )
    joined = salted_join(compressed, references, ["host", "path"], ["page_id"], "left")
    counts_schema = "n_shared_lines LONG, n_marked_lines LONG"
    texts = joined.mapInArrow(
        _extract_batches, f"page_id LONG, url STRING, text STRING, {counts_schema}"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_shared_lines", "n_marked_lines"
    )
