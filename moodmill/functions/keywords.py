r"""Case-insensitive literal keyword matching, with no adjacent ASCII word character (`\w`)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    transform,
)


def whole_keyword_pattern(keyword: Column) -> Column:
    """Build a regex that matches a lowercase keyword as a whole word in lowercase text."""
    escaped = regexp_replace(keyword, r"\p{Punct}", r"\\$0")
    return concat(lit(r"(?<!\w)"), escaped, lit(r"(?!\w)"))


def contains_keyword(text: Column, keyword: Column) -> Column:
    """Return whether the text contains the keyword. An empty keyword never matches."""
    text, keyword = lower(text), lower(keyword)
    return (
        (keyword != "")
        & text.contains(keyword)
        & regexp_like(text, whole_keyword_pattern(keyword))
    )


def search_tokens(lower_text: Column) -> Column:
    """Extract distinct tokens: words, and non-word characters not preceded by a word character.

    Text that matches a keyword contains all of the keyword's tokens, so they work as join keys.
    """
    return array_distinct(regexp_extract_all(lower_text, lit(r"\w+|(?<!\w)\W"), 0))


def longest_token(lower_keyword: Column) -> Column:
    """Return the keyword's longest token, likely its most selective; null for an empty keyword."""
    tokens_with_length = transform(
        search_tokens(lower_keyword),
        lambda token: struct(length(token).alias("size"), token.alias("token")),
    )
    return array_max(tokens_with_length)["token"]
