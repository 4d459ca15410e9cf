"""Arrow UDFs that extract raw text from HTML columns."""

import sys
from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundamill.functions import markup
from fundamill.session import limit_batch_bytes

# Pickle these two small modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Company page layout: the statement section ids in validation order, the tab containing a
# section's annual table, and CSS selectors for the remaining elements.
SECTIONS = ("profit-loss", "balance-sheet", "cash-flow", "ratios", "shareholding")
SECTION_TABS = {"shareholding": "div#yearly-shp"}
STATEMENT_TABLE = "table.data-table"
EXCHANGE_LINKS = (
    "#top>div.company-info>div.company-profile"
    ">div.company-links.hide-from-tablet-landscape.margin-top-20"
)
PROFILE_TEXTS = {
    "name": "#top>div.flex.flex-space-between.flex-gap-8>div>h1",
    "about": "#top .company-info .company-profile p",
    "classification": "#peers .sub",
}
PROFILE_LINKS = {
    "link": "#top>div.company-links.show-from-tablet-landscape>a:nth-child(1)",
    "bse_link": f"{EXCHANGE_LINKS}>a:nth-child(2)",
    "nse_link": f"{EXCHANGE_LINKS}>a:nth-child(3)",
}
PEER_LINKS = "#peers a"

# Exact class attribute of the table in which publishers list endpoints.
ENDPOINT_TABLE_CLASS = "table table-striped table-bordered"

# A Python worker holds a batch of pages plus several copies of the extracted data, and a task can
# have two workers. With Spark's default batch size, that adds up to gigabytes per executor.
BATCH_BYTES = 2 << 20

_TABLES_SCHEMA = "array<struct<headers: array<string>, cell_rows: array<array<string>>, error: string>>"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap a session's Arrow batches at a few megabytes, unless a limit is already configured.

    Columns are not bound to a session, so this module can only configure the active one. Call this
    with the DataFrame's session, which differs after `newSession` or in a streaming micro-batch.
    """
    limit_batch_bytes(spark, BATCH_BYTES)


def _apply_page_udf(
    html: Column, parse_page: Callable[[str], object], result_type: str
) -> Column:
    limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def read_pages(pages: pa.Array) -> pa.Array:
        # Convert to Arrow in small chunks to avoid holding millions of cell strings in Python.
        results = (parse_page(markup.plain(page.as_py())) for page in pages)
        return pa.concat_arrays(
            [pa.array(chunk, arrow_type) for chunk in batched(results, 64)]
        )

    return F.arrow_udf(read_pages, spark_type)(html)


def _find_statement(html: str, section: str) -> tuple[str, str | None]:
    """Return (table HTML, None) for a section, or ("", error code) if the table is not found."""
    selectors_by_error = {
        "missing_section": f"section#{section}",
        "missing_tab": SECTION_TABS.get(section),
        "missing_table": STATEMENT_TABLE,
    }
    for error, selector in selectors_by_error.items():
        if selector:
            if not (element := markup.first(html, selector)):
                return "", error
            html = element.content
    return markup.flatten_nested_tables(html), None


def _extract_cell_texts(
    head: str, body: str
) -> tuple[list[str], list[list[str]], None]:
    headers = [
        markup.extract_stripped_text(cell) for cell in markup.HEADER_CELL.findall(head)
    ]
    rows = [markup.DATA_CELL.findall(row) for row in markup.ROW.findall(body)]
    return (
        headers,
        [[markup.extract_stripped_text(cell) for cell in row] for row in rows],
        None,
    )


def statement_tables(html: Column, sections: Sequence[str] = SECTIONS) -> Column:
    """Extract a page's statements as (headers, cell_rows, error) structs, in `sections` order."""

    def parse_section(page: str, section: str) -> tuple:
        table, error = _find_statement(page, section)
        head = markup.HEAD.search(table)
        body = markup.BODY.search(table)
        if head and body:
            return _extract_cell_texts(head[1], body[1])
        return None, None, error or "missing_table"

    return _apply_page_udf(
        html,
        lambda page: [parse_section(page, name) for name in sections],
        _TABLES_SCHEMA,
    )


def lenient_statement_tables(html: Column) -> Column:
    """Like `statement_tables`, but `thead`/`tbody` are optional and missing tables are empty."""

    def parse_page(page: str) -> list[tuple]:
        tables = [_find_statement(page, section)[0] for section in SECTIONS]
        return [_extract_cell_texts(table, table) for table in tables]

    return _apply_page_udf(html, parse_page, _TABLES_SCHEMA)


def extract_profile_fields(html: Column) -> Column:
    """Extract a company profile's text and link fields as a struct. Missing fields are null."""

    def parse_page(page: str) -> tuple:
        text_elements = [
            markup.first(page, selector) for selector in PROFILE_TEXTS.values()
        ]
        link_elements = [
            markup.first(page, selector) for selector in PROFILE_LINKS.values()
        ]
        return (
            *[element and markup.text(element.content) for element in text_elements],
            *[element and element.get("href") for element in link_elements],
        )

    fields = ", ".join(f"{name}: string" for name in (*PROFILE_TEXTS, *PROFILE_LINKS))
    return _apply_page_udf(html, parse_page, f"struct<{fields}>")


def extract_peer_links(html: Column) -> Column:
    """Extract the `href` of each link in a page's peer section."""

    def parse_page(page: str) -> list[str | None]:
        return [link.get("href") for link in markup.select(page, PEER_LINKS)]

    return _apply_page_udf(html, parse_page, "array<string>")


def extract_endpoint_rows(html: Column) -> Column:
    """Extract the text of the first two cells in each row of a publisher's endpoint table."""

    def parse_page(page: str) -> list[list[str]]:
        for table in markup.select(page, "table"):
            if table.get("class") == ENDPOINT_TABLE_CLASS:
                rows = markup.ROW.findall(markup.flatten_nested_tables(table.content))
                return [
                    list(map(markup.text, markup.DATA_CELL.findall(row)[:2]))
                    for row in rows
                ]
        return []

    return _apply_page_udf(html, parse_page, "array<array<string>>")
