"""URL helpers and search response parsing for the company site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundamill.functions.columns import bind
from fundamill.functions.text import is_full_match
from fundamill.settings import SITE

# The site's URL layout.
COMPANY_PATH = "/company/"
SEARCH_PATH = "/api/company/search/"
CONSOLIDATED_SUFFIX = "/consolidated/"

CONSOLIDATED = "consolidated"
STANDALONE = "standalone"
VARIANTS = (CONSOLIDATED, STANDALONE)


def consolidated_url(symbol: Column) -> Column:
    """Build the URL of a company's consolidated statements. The site expects unencoded symbols."""
    return F.concat(F.lit(SITE + COMPANY_PATH), symbol, F.lit(CONSOLIDATED_SUFFIX))


def standalone_url(url: Column) -> Column:
    """Convert a consolidated page URL to its standalone (parent company only) equivalent."""
    return F.replace(url, F.lit(CONSOLIDATED_SUFFIX), F.lit("/"))


def is_company_page(url: Column) -> Column:
    """Check whether the URL is under the company page path."""
    return url.startswith(SITE + COMPANY_PATH)


def page_variant(url: Column) -> Column:
    """Classify a company page URL as `consolidated` or `standalone`."""
    return F.when(url.endswith(CONSOLIDATED_SUFFIX), CONSOLIDATED).otherwise(STANDALONE)


def request_kind(url: Column) -> Column:
    """Classify a request URL as `search`, `consolidated` or `standalone`."""
    return F.when(url.contains(SEARCH_PATH), "search").otherwise(page_variant(url))


def page_address(url: Column, site: str = SITE) -> Column:
    """Parse a company page URL into (symbol, variant). Return null for other URLs.

    Pass an empty `site` to parse site-relative links.
    """
    prefix = site + COMPANY_PATH
    path = F.substr(url, F.lit(len(prefix) + 1))

    def match_variant(variant: str, suffix: str) -> Column:
        symbol = F.left(path, F.length(path) - len(suffix))
        parsed = F.struct(symbol.alias("symbol"), F.lit(variant).alias("variant"))
        return F.when(url.startswith(prefix) & path.endswith(suffix), parsed)

    return F.coalesce(
        match_variant(CONSOLIDATED, CONSOLIDATED_SUFFIX), match_variant(STANDALONE, "/")
    )


def search_term(text: Column) -> Column:
    """Truncate a symbol or name at `-RE`, since rights issues are looked up by their issuer."""
    return F.regexp_replace(text, "(?s)-[Rr][Ee].*", "")


def search_url(term: Column) -> Column:
    """Build the company search URL for a term."""
    return F.concat(F.lit(f"{SITE}{SEARCH_PATH}?q="), F.url_encode(term))


def is_search(url: Column) -> Column:
    """Check whether the URL is a company search request."""
    return url.startswith(SITE + SEARCH_PATH)


def found_nothing(body: Column) -> Column:
    """Check whether a search response is an empty JSON array."""
    return is_full_match(body, r"[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*")


def parse_first_search_result(body: Column) -> Column:
    """Extract the `url` and `name` of the first result in a search response.

    Return null unless the response is a JSON array whose first element has a string `url`.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Spark ignores input after the first JSON value, so wrap the body in an array and append a
    # sentinel: its own digest, which it can't contain. That is second only after exactly one value.
    sentinel = F.sha2(body, 256)
    wrapped_body = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    is_json = (
        F.get(F.from_json(wrapped_body, "array<string>", strict_options), 1) == sentinel
    )
    first_element = F.get(F.from_json(body, "array<string>", strict_options), 0)
    first_object = F.when(is_json & body.rlike(r"^\s*\[\s*\{"), first_element)

    def string_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def build_result(fields: Column) -> Column:
        url = F.concat(F.lit(SITE), string_or_null(fields["url"])).alias("url")
        return F.when(
            url.isNotNull(), F.struct(url, string_or_null(fields["name"]).alias("name"))
        )

    return bind(
        F.from_json(first_object, "url variant, name variant", strict_options),
        build_result,
    )
