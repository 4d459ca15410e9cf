"""Builders for synthetic company pages, financial statements and log rows used in tests."""

from datetime import datetime, timedelta
from html import escape

SITE = "https://example.com"
NOON = datetime(2024, 6, 10, 12)
HEADER = "SYMBOL,NAME OF COMPANY, SERIES, DATE OF LISTING, ISIN NUMBER"
SOURCES = [
    (1, "NORTH", "https://north.example/all.csv", "csv", "Northland"),
    (2, "SOUTH", "https://south.example/ALL.CSV", "CSV", None),
    (3, "WEST", "https://west.example/all.csv", "api", None),
]

# A lender's statements, with a TTM column, a blank cell and two periods in one year.
STATEMENTS = {
    "profit-loss": (
        ["", "Mar 2023", "Mar 2024", "TTM"],
        [
            ["Revenue+", "1,000", "1,200", "1,250"],
            ["Financing Margin %", "10%", "", "-2.5%"],
        ],
    ),
    "balance-sheet": (
        ["", "Mar 2022", "Mar 2023", "Sep 2023"],
        [["Reserves", "50", "60", "65"]],
    ),
    "cash-flow": (["", "Mar 2023", "Mar 2024"], [["Net Cash Flow", "-5", "7"]]),
    "ratios": (["", "Mar 2023", "Mar 2024"], [["ROCE %", "12%", "14%"]]),
    "shareholding": (["", "Mar 2021"], [["No. of Shareholders", "1,23,456"]]),
}
OUTDATED = {"cash-flow": (["", "Mar 2021", "Mar 2022"], [["Net Cash Flow", "-5", "7"]])}
NOT_A_NUMBER = {"ratios": (["", "Mar 2023", "Mar 2024"], [["ROCE %", "-", "14%"]])}


def with_sales(sales_2023: str, sales_2024: str) -> dict:
    """Return a `STATEMENTS` override with the given sales for 2023 and 2024."""
    return {
        "profit-loss": (
            ["", "Mar 2023", "Mar 2024"],
            [["Sales", sales_2023, sales_2024]],
        )
    }


def statements(overrides: dict | None = None) -> dict:
    """Return `STATEMENTS` with section overrides applied. A value of None removes the section."""
    return {
        name: table for name, table in (STATEMENTS | (overrides or {})).items() if table
    }


def statement_table_rows(
    stock_id: int, overrides: dict | None = None, variant: str = "consolidated"
) -> list:
    return [
        (stock_id, variant, name, *table)
        for name, table in statements(overrides).items()
    ]


def table_html(headers: list[str] | None, rows: list[list[str]] | None) -> str:
    def render_row(tag: str, cells: list[str]) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells)
            + "</tr>\n"
        )

    head = "" if headers is None else f"<thead>{render_row('th', headers)}</thead>"
    body = (
        ""
        if rows is None
        else f"<tbody>{''.join(render_row('td', cells) for cells in rows)}</tbody>"
    )
    return f'<table class="data-table wide">{head}{body}</table>'


def profile_html(sector: str = "Oil & Gas", peers: tuple[str, ...] = ()) -> str:
    links = "".join(f'<li><a href="{escape(peer)}">Peer</a></li>' for peer in peers)
    return f"""<div id="top">
  <div class="flex flex-space-between flex-gap-8"><div><h1> Acme Ltd </h1></div><br></div>
  <div class="company-links show-from-tablet-landscape"><a href="https://acme.example">S</a></div>
  <div class="company-info"><div class="company-profile">
    <p>Makes <b>anvils</b>. </p>
    <div class="company-links hide-from-tablet-landscape margin-top-20">
      <a href="https://acme.example">S</a><a href="https://b.example/?a=1&amp;b=2">B</a>
    </div>
  </div></div>
</div>
<section id="peers"><p class="sub">
  Sector:
  <a>{escape(sector)}</a>
  Industry:
  <a>Refineries</a>
</p><ul>{links}</ul></section>"""


def page(overrides: dict | None = None, **profile) -> str:
    """Build the full HTML of a company page containing `statements(overrides)`."""
    quarterly_table = table_html(["", "Dec 2023"], [["Decoy", "1"]])
    sections = []
    for name, table in statements(overrides).items():
        content = table_html(*table)
        if name == "shareholding":
            content = f'<div id="quarterly-shp">{quarterly_table}</div><div id="yearly-shp">{content}</div>'
        sections.append(f'<section id="{name}"><h2>{name}</h2>{content}</section>')
    return f"<html><body>{profile_html(**profile)}{''.join(sections)}</body></html>"


def consolidated(symbol: str) -> str:
    return f"{SITE}/company/{symbol}/consolidated/"


def standalone(symbol: str) -> str:
    return f"{SITE}/company/{symbol}/"


def search(term: str) -> str:
    return f"{SITE}/api/company/search/?q={term}"


def at(minutes: float = 0, **more: float) -> datetime:
    return NOON + timedelta(minutes=minutes, **more)


def log(*responses: tuple) -> list[tuple]:
    """Build response rows one minute apart from (url, body) or (url, body, status) tuples."""
    return [
        (response_id, url, status[0] if status else 200, body, at(response_id))
        for response_id, (url, body, *status) in enumerate(responses, 1)
    ]


def listing(
    file_id: int, *lines: str | None, index_id: int = 1, day: int = 0
) -> list[tuple]:
    return [
        (file_id, index_id, at(days=day), line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def security(
    stock_id: int, symbol: str | None = None, index_id: int = 1, **more
) -> dict:
    return {
        "stock_id": stock_id,
        "index_id": index_id,
        "symbol": symbol or f"S{stock_id}",
        **more,
    }


def year(stock_id: int, fiscal_year: int, **metrics: float | None) -> dict:
    return {"stock_id": stock_id, "year": fiscal_year, **metrics}
