"""HTML-to-text conversion using either fast fixed rules or lenient, browser-style parsing."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    when,
)

_SPACE = r" \t\n\f\r"

# Markup patterns in removal order, as (prefix after "<", remainder through the closing delimiter).
_MARKUP = (
    (r"!--", r".*?-->"),
    (r"script(?!\w)", rf".*?</script[{_SPACE}]*+>"),
    (r"style(?!\w)", rf".*?</style[{_SPACE}]*+>"),
    (r"!", r"[^>]*+>"),
    (r"/?[a-z]", r"[^>]*+>"),
)

# Entities common in posts. "&amp;" comes last to prevent double decoding.
COMMON_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&amp;": "&",
}
_UNCOMMON_ENTITY_START = (
    "&(?!" + "|".join(entity[1:] for entity in COMMON_ENTITIES) + ")"
)

# Placeholder for other named entities. Like the decoded character, it ends a word but not a link.
_UNKNOWN_CHARACTER = "\u00a0"

_NAME_END = rf"(?![^{_SPACE}/>])"
_ATTRIBUTE_VALUE = rf"""=[{_SPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_TAG_REST = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+>?"

# Matches what an HTML5 tokenizer treats as markup; unclosed markup extends to the end of the input.
# Group 3 captures the content of text-only elements (title and textarea).
_LENIENT_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style){_NAME_END}{_TAG_REST}.*?(?:</\1{_NAME_END}{_TAG_REST}|\z)",
            rf"(title|textarea){_NAME_END}{_TAG_REST}(.*?)(?:</\2{_NAME_END}{_TAG_REST}|\z)",
            rf"/?[a-z][^{_SPACE}/>]*+{_TAG_REST}",
            r"(?:[!?]|/(?!\z))[^>]*+>?",
        ]
    )
)


def strip_markup(text: Column) -> Column:
    """Remove comments, scripts, styles, declarations and tags without inserting separators.

    Unclosed markup is preserved. The regex captures and reinserts the remaining text, which avoids
    rescanning it for every unclosed "<".
    """
    stripped = text
    for prefix, remainder in _MARKUP:
        pattern = f"(?is)<(?:{prefix}{remainder}|(?={prefix})(?<=(<))(.*))"
        stripped = regexp_replace(stripped, pattern, "$1$2")
    return when(text.contains("<"), stripped).otherwise(text)


def decode_common_entities(text: Column) -> Column:
    """Decode common entities once and replace all other named entities with U+00A0."""
    decoded = regexp_replace(
        text, _UNCOMMON_ENTITY_START + "[A-Za-z][A-Za-z0-9]*+;", _UNKNOWN_CHARACTER
    )
    for entity, character in COMMON_ENTITIES.items():
        decoded = replace(decoded, lit(entity), lit(character))
    return when(text.contains("&"), decoded).otherwise(text)


def html_to_text(text: Column) -> Column:
    """Convert HTML to plain text using the fixed rules.

    Markup is stripped first so that decoded angle brackets are never treated as tags.
    """
    return decode_common_entities(strip_markup(text))


def decode_entities(text: Column) -> Column:
    """Decode all named and numeric HTML5 entities once.

    Only texts with an uncommon entity are sent to the pandas UDF; the rest are decoded in the JVM.
    """

    @pandas_udf("string")
    def unescape(texts: pd.Series) -> pd.Series:
        # Python rejects very long integer strings. Truncating is safe because eight significant
        # digits already exceed the largest code point.
        long_numeric_entity = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
        return texts.map(
            lambda value: html.unescape(long_numeric_entity.sub(r"&#\1", value)),
            na_action="ignore",
        )

    udf_input = when(
        text.contains("&") & text.rlike(_UNCOMMON_ENTITY_START + "[#A-Za-z]"), text
    )
    return coalesce(unescape(udf_input), decode_common_entities(text))


def lenient_html_to_text(text: Column) -> Column:
    """Convert HTML to plain text, handling malformed markup as a browser would.

    An unclosed comment, script, style or tag consumes the remaining text. A ">" in a quoted
    attribute does not close the tag. Nesting is ignored, and all entities are decoded.
    """
    # Replace markup with U+0000, which HTML ignores, so entities cannot form across tag boundaries.
    marked = regexp_replace(text, _LENIENT_MARKUP, "\x00$3\x00")
    stripped = when(text.contains("<"), marked).otherwise(text)
    return replace(decode_entities(stripped), lit("\x00"), lit(""))
