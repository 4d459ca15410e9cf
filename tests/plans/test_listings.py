from datetime import date

from fundamill.plans.listings import files, history
from tests.builders import HEADER, SOURCES, listing, security
from tests.helpers import index_by_key, sorted_rows

OCTOBER = date(2008, 10, 6)


def test_sources_are_looked_up_by_uppercase_name(inputs):
    inputs.put(
        index_base=[
            *SOURCES,
            (7, "NORTH", "x.csv", "csv"),
            (8, "East", "x.csv", "csv"),
            (9,),
        ]
    )
    assert index_by_key(
        inputs.run(files.lookup_listing_sources), "request", "index_id", "is_csv"
    ) == {
        "NORTH": (1, True),
        "SOUTH": (2, True),
        "WEST": (3, False),
        "East": (None, False),
    }


def _put_listing_files(inputs):
    standard_header = listing(
        1,
        HEADER,
        'B&C,"B ""and"" C, Ltd",EQ,06-OCT-2008,X2',
        "NA, NULL ,EQ,31-FEB-2001",
        " ",
        None,
        'CUT,"Cut of',
        "LONG,a,b,c,d,e",
        '"",Nameless',
    )
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    reordered_header = listing(
        2,
        f'{bom}ISIN Number,"name",symbol ,Name of Company,date_of_listing\r',
        "X3,First,007310,Second,6-oct-2008\r",
        index_id=2,
    )
    missing_columns = listing(3, "SYMBOL,NAME OF COMPANY", "A,B")
    missing_header = listing(4, HEADER, "A,B")[1:]
    not_csv = listing(5, HEADER, "A,B", index_id=3) + listing(6, "<html>", index_id=99)
    inputs.put(
        index_base=SOURCES,
        listing_lines=(
            standard_header
            + reordered_header
            + missing_columns
            + missing_header
            + not_csv
        )
        * 2,
    )


def test_each_file_is_parsed_using_its_own_header(inputs):
    _put_listing_files(inputs)
    listings_df = inputs.run(files.read_listings)
    assert sorted_rows(
        listings_df, "symbol", "name", "date_of_listing", "isin_number"
    ) == [
        ("007310", "First", OCTOBER, "X3"),
        ("B&C", 'B "and" C, Ltd', OCTOBER, "X2"),
        ("NA", " NULL ", None, None),
    ]
    assert inputs.written(
        "skipped_listing_lines", "file_id", "line_no", "reason", "missing"
    ) == [
        (1, 4, "blank_line", None),
        (1, 5, "blank_line", None),
        (1, 6, "unclosed_quote", None),
        (1, 7, "too_many_fields", None),
        (1, 8, "empty_symbol", None),
        (3, 2, "missing_columns", "date_of_listing,isin_number"),
        (4, 2, "missing_columns", "date_of_listing,isin_number,name,symbol"),
    ]


def test_file_audit(inputs):
    _put_listing_files(inputs)
    assert sorted_rows(inputs.run(files.listing_file_audit)) == [
        (1, 1, "ok", None, 7, 2, 2, 1),
        (2, 2, "ok", None, 1, 1, 1, 0),
        (3, 1, "missing_columns", "date_of_listing,isin_number", 1, 0, 0, 0),
        (
            4,
            1,
            "missing_columns",
            "date_of_listing,isin_number,name,symbol",
            1,
            0,
            0,
            0,
        ),
        (5, 3, "not_csv", None, 1, 0, 0, 0),
        (6, 99, "not_csv", None, 0, 0, 0, 0),
    ]


def _put_three_days(inputs):
    """Write four daily snapshots, one of them empty, and return the three non-empty dates.

    OLD is renamed to NEW, BACK drops out and reappears, and T1 and T2 share an ISIN.
    """
    lines = listing(
        1, HEADER, "OLD,Old,,,R", "BACK,Back", "SAME,One", "T1,T,,,T", "T2,T,,,T"
    )
    lines += listing(2, HEADER, day=1)
    lines += listing(
        3, HEADER, "NEW,Old,,,R", "SAME,One", "SAME,Ignored", "T3,T,,,T", day=2
    )
    lines += listing(
        4, HEADER, "NEW,Old,,,R", "BACK,Back", "SAME,Two", "T3,T,,,T", day=3
    )
    inputs.put(index_base=SOURCES, listing_lines=lines)
    return [date(2024, 6, day) for day in (10, 12, 13)]


def test_detects_listing_changes_and_symbol_renames(inputs):
    _, second_date, third_date = _put_three_days(inputs)
    assert sorted_rows(
        inputs.run(history.listing_changes), "snapshot_date", "symbol", "change"
    ) == [
        (second_date, "BACK", "removed"),
        (second_date, "NEW", "added"),
        (second_date, "OLD", "removed"),
        (second_date, "T1", "removed"),
        (second_date, "T2", "removed"),
        (second_date, "T3", "added"),
        (third_date, "BACK", "added"),
        (third_date, "SAME", "changed"),
    ]
    assert sorted_rows(inputs.run(history.symbol_changes)) == [
        (1, second_date, "R", "OLD", "NEW")
    ]


def test_history_starts_new_version_on_change_or_relisting(inputs):
    first_date, second_date, third_date = _put_three_days(inputs)
    versions_df = inputs.run(history.listing_history).filter(
        "symbol IN ('BACK', 'SAME')"
    )
    assert sorted_rows(versions_df, "symbol", "version", "valid_from", "valid_to") == [
        ("BACK", 1, first_date, second_date),
        ("BACK", 2, third_date, None),
        ("SAME", 1, first_date, third_date),
        ("SAME", 2, third_date, None),
    ]


def test_detects_security_master_drift_from_latest_listing(inputs):
    _put_three_days(inputs)
    master_rows = [
        security(1, "OLD"),
        security(2, "BACK", name="Back"),
        security(3, "SAME", name="One", isin_number="S"),
        security(4, "ELSEWHERE", index_id=2),
    ]
    drift_df = inputs.put(stock_base=master_rows).run(history.master_listing_drift)
    assert index_by_key(drift_df, "symbol", "state", "differing") == {
        "OLD": ("delisted", None),
        "BACK": ("same", None),
        "SAME": ("differs", "name,isin_number"),
        "NEW": ("not_stored", None),
        "T3": ("not_stored", None),
    }


def test_file_with_single_invalid_line_is_reported_as_rejected(inputs):
    lines = listing(1, "<html>Access denied</html>") + listing(2, HEADER)
    inputs.put(
        index_base=SOURCES, listing_lines=lines + listing(3, HEADER, "A,B", index_id=3)
    )
    assert inputs.run(files.read_listings).isEmpty()
    assert inputs.written("refused_listing_files") == [
        (1, 1, "missing_columns", "date_of_listing,isin_number,name,symbol", 0),
        (3, 3, "not_csv", None, 1),
    ]


def test_header_is_applied_to_every_block_of_large_file(inputs):
    lines = listing(1, HEADER, *[f"S{i},Name" for i in range(45_000)])
    inputs.put(index_base=SOURCES, listing_lines=lines)
    assert inputs.run(files.read_listings).count() == 45_000
