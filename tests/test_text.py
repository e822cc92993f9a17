"""Tests for text cleaning and HTML parsing. All inputs, including malformed ones, are synthetic."""

import html
import random
import time
from html.entities import html5
from html.parser import HTMLParser

import pytest

from moodmill.functions import markup, text
from moodmill.operators.cleaning import with_cleaned_text
from moodmill.plans import text as queries
from moodmill.plans.text_sql import CLEANING_TRACE
from tests import brute_force
from tests.helpers import apply_column_function, assert_rows, make_df, collect_tuples
from tests.odd_tables import FRAGMENTS

CLEANED_TEXT_CASES = {
    "@bob isn't http://a.b/c here": "is not here",
    "@bob <b>Isn't</b> it GREAT? http://t.co/x": "is not it great",
    "WWW.X.com www.y.com wwwhat": "www com",
    "www": "www",
    "wwwx": "wwwx",
    "HTTPS://Up.com x": "https up com",
    "http://a\nnext word": "word",
    "www\nabc def": "www abc def",
    "www\rabc def": "def",
    "x\u2028www\u2028abc": "",
    "joe@example.com hi": "joe com hi",
    "@é handle @_a1b": "handle",
    "isn’t ok": "isn ok",
    "CAN'T WON'T shan't ain't needn't": "can not will not shan ain needn",
    "foo_isn't isn't_bar": "foo isn isn bar",
    "éisn't don'té": "is not do not",
    "İstanbul": "istanbul",
    "\ufeffBOM \ufffd x yy": "bom yy",
    "<b>do</b>n&#39;t &amp; go": "do not go",
    "": "",
    None: None,
}

HTML_TO_TEXT_CASES = {
    "<p>a</p><p>b</p>": "ab",
    "I <3 you > all": "I <3 you > all",
    "a<!-- <b>\n -->c": "ac",
    "a<SCRIPT x>if (1 < 2) go()</Script >c<style>p {}</style>": "ac",
    "<!DOCTYPE html>a": "a",
    "a<!-- open": "a<!-- open",
    "a<script>open": "aopen",
    "a <b": "a <b",
    "&amp;lt; &lt;b&gt; &quot;&apos;&#39;": "&lt; <b> \"''",
    "&copy; &LT; &#169; &copy &": "\xa0 \xa0 &#169; &copy &",
    "$1 \\ <": "$1 \\ <",
    None: None,
}

MALFORMED_HTML_CASES = {
    "a<!-- open <b>bold</b>": "a",
    "a<!-->b<!--->c<!-- x --!>d": "abcd",
    "a<script>if (1 < 2) '</p>'": "a",
    "a<style>p {}</style x>b<scripts>c": "abc",
    "<a title=\"1 > 0\" alt='>'>link</a>": "link",
    "<a href=it's>link</a> it's": "link it's",
    '<a title="open>never shown': "",
    "<b><i>mis</b>nested</i>": "misnested",
    "<title>1 <b> 2</title>x": "1 <b> 2x",
    "a<?php x ?>b</ x>c</>d": "abcd",
    "1 < 2 <3 </": "1 < 2 <3 </",
    "cut <b": "cut ",
    "caf&eacute; &#x27; &copy 2018": "café ' © 2018",
    "&am<b>p;": "&amp;",
    None: None,
}


class ReferenceHTMLParser(HTMLParser):
    """Extract text content, excluding script and style elements."""

    def __init__(self, page: str):
        super().__init__()
        self.text = ""
        self.feed(page)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.text += data


def cleaned(spark, texts, **options) -> list:
    df = make_df(spark, "place int, tweet string", enumerate(texts)).repartition(2)
    return [row[-1] for row in sorted(collect_tuples(with_cleaned_text(df, **options)))]


def test_cleaner_on_edge_cases(spark):
    assert (
        dict(zip(CLEANED_TEXT_CASES, cleaned(spark, CLEANED_TEXT_CASES)))
        == CLEANED_TEXT_CASES
    )


def test_negative_contractions_are_expanded_case_insensitively(spark):
    contractions = text.EXPANDED_CONTRACTIONS
    variants = [
        to_case(word)
        for to_case in (str.lower, str.upper, str.title)
        for word in contractions
    ]
    results = cleaned(spark, variants)
    assert len(set(contractions)) == len(set(results)) == 17
    assert results == [brute_force.words_of_plain_text(word) for word in variants]
    assert all(result.endswith(" not") for result in results)


def test_cleaner_matches_python_reference_on_random_texts(spark):
    fragments = [
        fragment
        for fragment in FRAGMENTS
        if "<" not in fragment and "&" not in fragment
    ] + [" "] * 20
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    assert cleaned(spark, texts) == list(map(brute_force.words_of_plain_text, texts))


@pytest.mark.parametrize("reader", [markup.html_to_text, markup.lenient_html_to_text])
def test_large_texts_are_cleaned_in_linear_time_without_truncation(spark, reader):
    fragments = [
        "go on ",
        "<!-- ",
        "<a ",
        "<script>",
        "<style ",
        "<!",
        "<a b='c' ",
        "&a",
        "n't",
        "w",
    ]
    start_time = time.monotonic()
    results = cleaned(
        spark, [fragment * 200_000 + " end" for fragment in fragments], markup=reader
    )
    assert results[0] == "go on " * 200_000 + "end"
    assert time.monotonic() - start_time < 60


def test_html_to_text(spark):
    assert (
        dict(
            zip(
                HTML_TO_TEXT_CASES,
                apply_column_function(spark, markup.html_to_text, HTML_TO_TEXT_CASES),
            )
        )
        == HTML_TO_TEXT_CASES
    )


def test_lenient_parser_on_malformed_html(spark):
    assert (
        dict(
            zip(
                MALFORMED_HTML_CASES,
                apply_column_function(
                    spark, markup.lenient_html_to_text, MALFORMED_HTML_CASES
                ),
            )
        )
        == MALFORMED_HTML_CASES
    )


def test_lenient_parser_matches_stdlib_on_well_formed_pages(spark, data_dir):
    parsed_df = queries.parse_broken_html(spark, data_dir)
    expected = [
        ("pages", str(page["page_id"]), ReferenceHTMLParser(page["html"]).text)
        for page in brute_force.rows_of("pages", data_dir)
    ]
    schema = "dataset string, id string, plain_text string"
    assert_rows(parsed_df.filter("dataset = 'pages'"), schema, expected)
    other_count = sum(
        len(brute_force.rows_of(name, data_dir))
        for name in ("broken_pages", "raw_posts")
    )
    assert len(parsed_df.collect()) == len(expected) + other_count


def test_named_entities_are_decoded_once(spark):
    texts = [f"x&{name}x &amp;{name}" for name in html5]
    assert apply_column_function(spark, markup.decode_entities, texts) == list(
        map(html.unescape, texts)
    )


def test_numeric_entity_edge_cases(spark):
    expected = {
        "&#x1F60A; &#128522 &#X41;": "😊 😊 A",
        "&#0; &#xD800; &#x110000;": "\ufffd \ufffd \ufffd",
        f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        "& &; &# &#x; &nothing; <b>\r\n": "& &; &# &#x; ¬hing; <b>\r\n",
    }
    assert (
        dict(
            zip(
                expected, apply_column_function(spark, markup.decode_entities, expected)
            )
        )
        == expected
    )


def test_decode_all_entities(spark, odd_dir):
    posts = brute_force.rows_of("raw_posts", odd_dir)
    expected = [
        (row["id"], row["tweet"] and html.unescape(row["tweet"])) for row in posts
    ]
    decoded_df = queries.decode_all_entities(spark, odd_dir)
    assert_rows(decoded_df, "id string, decoded_text string", expected)


def test_compare_markup_readers(spark, odd_dir):
    posts = [
        row
        for row in brute_force.rows_of(f"({CLEANING_TRACE})", odd_dir)
        if row["tweet"]
    ]
    plain_texts = apply_column_function(
        spark, markup.lenient_html_to_text, [row["tweet"] for row in posts]
    )
    expected = [
        (row["id"], row["tweet"], row["cleaned_tweets"], lenient_text)
        for row, lenient_text in zip(
            posts, map(brute_force.words_of_plain_text, plain_texts)
        )
        if lenient_text != row["cleaned_tweets"]
    ]
    assert 0 < len(expected) < len(posts)
    schema = "id string, tweet string, cleaned_tweets string, leniently_cleaned string"
    assert_rows(queries.compare_markup_readers(spark, odd_dir), schema, expected)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.words, {"to be to": ["to", "be", "to"], "": [], None: []}),
        (text.word_count, {"to be to": 3, "to": 1, "": 0, None: None}),
        (
            text.word_pairs,
            {"is not good": ["is_not", "not_good"], "good": [], "": [], None: []},
        ),
        (
            text.word_punct_tokens,
            {"isn't ok :)": ["isn", "'", "t", "ok", ":)"], "\xa0": []},
        ),
        (text.repair_encoding, {"\ufeff\ufeffa\ufffd": "\ufeffa?", "": "", None: None}),
        (
            text.place_name,
            {" Old   Town ": "old town", "\tA": "\ta", " NONE": None, " ": None},
        ),
    ],
)
def test_text_column_functions(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )
