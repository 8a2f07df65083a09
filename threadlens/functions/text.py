"""Text rules: HTML cleaning, link domains, sentences, tokens and rounded shares.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same in batch jobs and in streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities decoded by the HTML cleaner, in the order they are applied, each once.
HTML_ENTITIES = (
    ("&#x27;", "'"),
    ("&#x2F;", "/"),
    ("&quot;", '"'),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
)

TAG_PATTERN = r"<[^>]+>"
# ASCII whitespace only: no-break spaces are kept as text.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Scheme, optional "www." and the host part up to the first slash.
DOMAIN_PATTERN = r"https?://(?:www\.)?([^/]+)"
# A sentence ends after '.', '!' or '?' followed by a space; the space is dropped.
SENTENCE_BREAK = r"(?<=[.!?]) "
# Letters and digits of any script, joined by single apostrophes or hyphens. The groups
# are possessive: the matcher never backs up, so a chain of any length needs no stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"
NON_LETTER = r"[^\p{L}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_html(c: Column | str, entities=HTML_ENTITIES) -> Column:
    """Strip tags, collapse whitespace, decode a few entities, trim; null gives ''.

    The order matters: tags go first, so escaped markup such as ``&lt;b&gt;``
    survives as real angle brackets, and ``&amp;lt;`` decodes all the way to ``<``.
    """
    out = F.regexp_replace(_col(c), TAG_PATTERN, " ")
    out = F.regexp_replace(out, WHITESPACE_RUN, " ")
    for entity, char in entities:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.coalesce(F.trim(out), F.lit(""))


def extract_domain(c: Column | str) -> Column:
    """Host of an http(s) link without one leading ``www.``; '' if none, null for null."""
    return F.regexp_extract(_col(c), DOMAIN_PATTERN, 1)


def sentences(c: Column | str) -> Column:
    """Array of the sentences of a cleaned text, in order."""
    return F.split(_col(c), SENTENCE_BREAK, -1)


def tokens(c: Column | str) -> Column:
    """Array of the tokens of a text in order, case kept."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def normalize_token(c: Column) -> Column:
    """Lower-case a token and drop every character that is not a letter."""
    return F.regexp_replace(F.lower(c), NON_LETTER, "")


def half_up_share(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """``100 * part / total`` rounded half up to ``places`` decimals, as a double.

    Integer arithmetic keeps the rounding exact: a double such as 1.005 would
    otherwise round differently from engine to engine.
    """
    scale = 10 ** places
    p, n = _col(part).cast("long"), _col(total).cast("long")
    numerator = F.lit(200 * scale) * p + n
    return (F.floor(numerator / (F.lit(2) * n)) / F.lit(scale)).cast("double")
