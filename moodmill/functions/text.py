r"""Text cleaning steps and tokenization functions.

In all patterns `\w` is ASCII only: a-z, A-Z, digits and the underscore. Steps use a cheap substring
check to skip their regex on rows where it cannot match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

Step = Callable[[Column], Column]

BYTE_ORDER_MARK = "\ufeff"
REPLACEMENT_CHARACTER = "\ufffd"

# Negative contractions to expand: regular verbs that take "n't", plus the irregular forms.
NEGATED_VERBS = (
    "is are was were have has had would do does did could should might must"
).split()
IRREGULAR_NEGATIONS = {"won't": "will not", "can't": "can not"}
EXPANDED_CONTRACTIONS = [
    *(f"{verb}n't" for verb in NEGATED_VERBS),
    *IRREGULAR_NEGATIONS,
]

# Patterns to remove: handles, plus links and "www" words up to the next space.
_HANDLE = r"@\w+"
_LINK = r"https?://[^ ]+"
_WWW_WORD = r"www[^\n][^ ]+"

# The first-character lookahead rules out most positions before either pattern is tried.
_HANDLE_OR_LINK = f"(?=[@h])(?:{_HANDLE}|{_LINK})"
# Matching runs of single-spaced words allocates far fewer strings than matching each word.
_SPACED_WORDS = r"[a-z][a-z]+(?: [a-z][a-z]+)*+"
_CONTRACTION = r"(?<!\w)[a-z]+n['’]t(?!\w)"
_WORD_OR_PUNCTUATION = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{IsWhite_Space}]+"


def replace_if_present(text: Column, old: str, new: str) -> Column:
    """Replace a rare substring, checking first because `contains` is far cheaper than `replace`."""
    return when(text.contains(old), replace(text, lit(old), lit(new))).otherwise(text)


def remove_handles_and_links(text: Column) -> Column:
    """Remove "@name" and "http(s)://..." in one case-sensitive pass, including inside words."""
    may_match = text.contains("@") | text.contains("://")
    return when(may_match, regexp_replace(text, _HANDLE_OR_LINK, "")).otherwise(text)


def remove_www_words(text: Column) -> Column:
    """Remove "www" followed by any non-newline character and the text up to the next space."""
    return when(text.contains("www"), regexp_replace(text, _WWW_WORD, "")).otherwise(
        text
    )


def lower_case(text: Column) -> Column:
    """Lowercase characters one-to-one, mapping dotted capital I to "i" to avoid splitting words."""
    return lower(replace_if_present(text, "İ", "i"))


def expand_negations(text: Column) -> Column:
    """Expand known negative contractions in lowercase text so that "not" is a separate token."""
    verbs = "|".join(NEGATED_VERBS)
    expanded = regexp_replace(text, rf"n't(?!\w)(?<=(?<!\w)(?:{verbs})n't)", " not")
    for contraction, expansion in IRREGULAR_NEGATIONS.items():
        pattern = rf"{contraction}(?!\w)(?<!\w{contraction})"
        expanded = regexp_replace(expanded, pattern, expansion)
    return when(text.contains("n't"), expanded).otherwise(text)


def keep_words(text: Column) -> Column:
    """Keep only runs of two or more letters a-z, joined by single spaces."""
    return array_join(regexp_extract_all(text, lit(_SPACED_WORDS), 0), " ")


# Steps applied in order after markup removal.
CLEANING_STEPS: tuple[Step, ...] = (
    remove_handles_and_links,
    remove_www_words,
    lower_case,
    expand_negations,
    keep_words,
)


def repair_encoding(text: Column) -> Column:
    """Strip a leading byte order mark and convert replacement characters to question marks."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return replace_if_present(without_bom, REPLACEMENT_CHARACTER, "?")


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of a character in the text."""
    removed_bytes = octet_length(text) - octet_length(
        replace(text, lit(character), lit(""))
    )
    return (removed_bytes / len(character.encode())).cast("int")


def word_punct_tokens(text: Column) -> Column:
    """Tokenize into runs of Unicode word characters and runs of other non-whitespace characters."""
    return regexp_extract_all(text, lit(_WORD_OR_PUNCTUATION), 0)


def negative_contractions(text: Column) -> Column:
    """Extract "n't" contractions from lowercase text, or return null if it contains no "n't".

    Both straight and curly apostrophes are matched.
    """
    may_match = text.contains("n't") | text.contains("n’t")
    return when(may_match, regexp_extract_all(text, lit(_CONTRACTION), 0))


def words(cleaned: Column) -> Column:
    """Split cleaned text into words, in order. Null or empty text yields an empty array."""
    return when(cleaned != "", split(cleaned, " ")).otherwise(
        array().cast("array<string>")
    )


def word_count(cleaned: Column) -> Column:
    """Count the words in cleaned text."""
    return when(cleaned == "", 0).otherwise(occurrences(cleaned, " ") + 1)


def word_pairs(cleaned: Column) -> Column:
    """Extract bigrams such as "not_good" from cleaned text. Null yields an empty array."""
    joined = replace(coalesce(cleaned, lit("")), lit(" "), lit("_"))
    return regexp_extract_all(joined, lit(r"\G(?=([a-z]++_[a-z]++))[a-z]++_"), 1)


def place_name(location: Column) -> Column:
    """Normalize a location to lowercase with single spaces; null if missing, blank or "none"."""
    normalized = trim(regexp_replace(lower(location), "  +", " "))
    return when(~normalized.isin("", "none"), normalized)
