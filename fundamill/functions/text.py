"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Legal forms are ignored in name matching because they don't identify a company.
LEGAL_FORMS = ("limited", "ltd")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove every occurrence of each substring."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def tokenize_company_name(name: Column) -> Column:
    """Split a company name into lowercase tokens, excluding legal forms."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.filter(tokens, lambda token: ~token.isin(*LEGAL_FORMS))


def name_form(name: Column) -> Column:
    """Normalize a company name for matching, returning null if no tokens remain."""
    return null_if_empty(F.array_join(tokenize_company_name(name), " "))
