"""Column expressions shared by batch and streaming operators."""

from threadlens.functions.text import (
    HTML_ENTITIES, SENTENCE_BREAK, TOKEN_PATTERN, clean_html, extract_domain, half_up_share,
    normalize_token, sentences, tokens)
