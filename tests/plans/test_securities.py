import pytest
from fundamill.plans.securities import identity, upkeep
from tests.builders import (
    HEADER,
    SOURCES,
    at,
    consolidated,
    listing,
    log,
    page,
    search,
    security,
    standalone,
    year,
)
from tests.helpers import sorted_rows


def _search_response(symbol: str) -> str:
    return f'[{{"url": "/company/{symbol}/"}}, {{"url": "/company/WRONG/"}}]'


def _put_market(inputs):
    searches = [
        (search(symbol), _search_response(symbol))
        for symbol in ("GOOD", "NEW", "UNFETCHED", "BLANK", "KEPT")
    ]
    pages = [(standalone(symbol), page()) for symbol in ("GOOD", "NEW", "KEPT")]
    inputs.put(
        index_base=SOURCES,
        listing_lines=listing(1, HEADER, "NEW,New", ",Bad")
        + listing(2, "<html>", "Sorry"),
        stock_base=[
            security(1, "GOOD", about="Replaced"),
            security(2, "UNFETCHED", about="Stays"),
            security(3, "BLANK"),
            security(4, "UNKNOWN", index_id=2),
            security(5, "KEPT", sector=""),
        ],
        responses=log(*searches, *pages, (standalone("BLANK"), "")) * 2,
    )


def test_similar_names_match_only_across_exchanges(inputs):
    inputs.put(
        stock_base=[
            security(4, name="Acme Pumps Ltd.", isin_number="A"),
            security(3, name="ACME PUMPS LIMITED"),
            security(2, index_id=2, name="Acme-Pumps", isin_number="A"),
            security(1, index_id=2, name="Acmé Pump"),
            security(5, index_id=3, name="Acme Pumps Co"),
            security(6, index_id=3, name="Ltd"),
            security(7, index_id=1, name="Limited"),
            security(8, index_id=2),
        ]
    )
    assert sorted_rows(inputs.run(identity.similar_security_names)) == [
        (1, 3, 2, False),
        (1, 4, 2, False),
        (2, 3, 0, False),
        (2, 4, 0, True),
    ]


def test_issuer_groups_link_transitively_by_isin_and_name(inputs):
    inputs.put(
        stock_base=[
            security(4, name="Old Name", isin_number="XX0000000001"),
            security(2, name="New Name Ltd", isin_number=" xx0000000001"),
            security(3, index_id=2, name="NEW NAME", isin_number="XX0000000002"),
            security(1, index_id=2, isin_number="XX0000000002"),
            security(5, name="Ltd", isin_number="-"),
            security(6, name="Ltd", isin_number="-"),
        ]
    )
    assert sorted_rows(inputs.run(identity.issuer_groups)) == [
        *[(stock_id, 1, 4, 2) for stock_id in (1, 2, 3, 4)],
        (5, 5, 1, 1),
        (6, 6, 1, 1),
    ]


def test_search_is_misdirected_only_if_it_resolves_to_another_company(inputs):
    named_hit = '[{"url": "/company/BOLT/", "name": "BOLT LIMITED"}]'
    inputs.put(
        stock_base=[
            security(1, "ACME", name="Acme Ltd", sector="Metals"),
            security(2, "ACME-RE", name="Acme-RE"),
            security(3, "FORMER", name="ACME LIMITED"),
            security(4, "ACE", name="Ace Looms"),
            security(5, "RENAMED", name="Bolt Ltd"),
            security(6, "STRAY", name="Nut Ltd"),
            security(7, "VAGUE", name="Nut Ltd"),
        ],
        responses=log(
            *[
                (search(term), _search_response("ACME"))
                for term in ("ACME", "FORMER", "ACE")
            ],
            *[(search(term), named_hit) for term in ("RENAMED", "STRAY")],
            (search("VAGUE"), _search_response("BOLT")),
        ),
    )
    assert sorted_rows(inputs.run(upkeep.misdirected_searches)) == [
        (4, "ACE", "Ace Looms", "symbol", "ACME", "Acme Ltd", "other_company"),
        (6, "STRAY", "Nut Ltd", "symbol", "BOLT", "BOLT LIMITED", "other_company"),
        (7, "VAGUE", "Nut Ltd", "symbol", "BOLT", None, "undecided"),
    ]


def test_profile_drift_ignores_surrounding_whitespace(inputs):
    sectors = [" Oil & Gas", "Power", "", None]
    inputs.put(
        stock_base=[
            security(i, "A", i, sector=sector, industry="Refineries")
            for i, sector in enumerate(sectors)
        ],
        responses=log(
            (consolidated("A"), page(sector="Power")), (standalone("A"), page())
        ),
    )
    assert sorted_rows(inputs.run(upkeep.profile_drift), "stored_sector", "sector") == [
        ("", "Oil & Gas"),
        ("Power", "Oil & Gas"),
    ]


def test_symbol_is_dead_after_404s_on_two_days_since_last_success(inputs):
    daily_statuses = {
        "GONE": [404, 200, 404, 500, 404],
        "BACK": [404, 404, 200],
        "ONCE": [200, 404],
    }
    responses = [
        (consolidated(symbol), status, None, at(days=day))
        for symbol, statuses in daily_statuses.items()
        for day, status in enumerate(statuses)
    ]
    inputs.put(
        stock_base=[
            security(stock_id, symbol) for stock_id, symbol in enumerate(daily_statuses)
        ],
        responses=[(i, *response) for i, response in enumerate(responses)] * 2,
    )
    assert sorted_rows(inputs.run(upkeep.dead_symbols)) == [
        (0, 1, "GONE", at(days=1).date(), at(days=2).date(), 2, 2)
    ]
