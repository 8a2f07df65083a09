"""HTML cleaning, link domains, sentences, tokens and rounded shares on literal rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadlens.functions.text import (clean_html, extract_domain, half_up_share, normalize_token,
                                       sentences, tokens)

CLEAN_CASES = [
    (None, ""),
    ("<p> </p>", ""),
    ("<p>Hello <i>world</i></p>", "Hello world"),
    ("a<p>b", "a b"),
    ("It&#x27;s &quot;ok&quot;", "It's \"ok\""),
    ("x&#x2F;y &#x2f; &copy;", "x/y &#x2f; &copy;"),
    ("&lt;b&gt;hi&lt;&#x2F;b&gt;", "<b>hi</b>"),
    ("&amp;lt;", "<"),
    ("&amp;quot;", "&quot;"),
    ("1 < 2 and 3 > 2", "1 2"),
    ("a <> b", "a <> b"),
    ("tab\t\tand\nnew\x0bline", "tab and new line"),
    (" keep no-break ", " keep no-break "),
]

DOMAIN_CASES = [
    ("https://www.example.com/a", "example.com"),
    ("http://blog.example.org", "blog.example.org"),
    ("https://example.com:8443/x", "example.com:8443"),
    ("https://example.com?q=1", "example.com?q=1"),
    ("https://WWW.Example.com/", "WWW.Example.com"),
    ("HTTPS://example.com/", ""),
    ("ftp://example.com/", ""),
    ("", ""),
    (None, None),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", CLEAN_CASES)
def test_clean_html(spark, raw, expected):
    assert _one(spark, raw, clean_html) == expected


def test_cleaning_twice_can_differ(spark):
    once = _one(spark, "&amp;lt;b&amp;gt;", clean_html)
    assert once == "<b>"
    assert _one(spark, once, clean_html) == ""


@pytest.mark.parametrize("url,expected", DOMAIN_CASES)
def test_extract_domain(spark, url, expected):
    assert _one(spark, url, extract_domain) == expected


def test_sentences_join_back(spark):
    texts = ["One. Two! Three? Four", "No break.Here", "Ends with a mark.", "v1.2 is out. ok",
             "?! x", ". . x", "single"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", sentences(F.col("t")).alias("s")).collect()
    for r in rows:
        assert " ".join(r["s"]) == r["t"]
    assert rows[0]["s"] == ["One.", "Two!", "Three?", "Four"]
    assert rows[1]["s"] == ["No break.Here"]
    assert rows[2]["s"] == ["Ends with a mark."]


def test_tokens_and_normalising(spark):
    df = spark.createDataFrame([("Don't stop-it, Zürich 42 ünd emoji 🙂 a--b x'",)], "t string")
    toks = df.select(tokens(F.col("t")).alias("k")).first()["k"]
    assert toks == ["Don't", "stop-it", "Zürich", "42", "ünd", "emoji", "a", "b", "x"]
    norm = df.select(F.transform(tokens(F.col("t")), normalize_token).alias("n")).first()["n"]
    assert norm[:4] == ["dont", "stopit", "zürich", ""]
    again = spark.createDataFrame([(norm,)], "n array<string>").select(
        F.transform("n", normalize_token).alias("m")).first()["m"]
    assert again == norm


@pytest.mark.parametrize("part,total,places,expected", [
    (2, 3, 2, 66.67), (1, 3, 2, 33.33), (1, 8, 2, 12.5), (1, 200, 2, 0.5), (201, 20000, 2, 1.01),
    (1, 6, 1, 16.7), (1, 40, 1, 2.5), (0, 5, 2, 0.0), (5, 5, 2, 100.0)])
def test_half_up_share(spark, part, total, places, expected):
    df = spark.createDataFrame([(part, total)], "p long, n long")
    assert df.select(half_up_share("p", "n", places).alias("r")).first()["r"] == expected
