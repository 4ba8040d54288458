"""Extract visible text, declared language and URL components from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, boilerplate elements, any other tag, and character entities.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>)"
    r"|&#?\w{1,10};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(/[^/?#]*/)?"


def extract_visible_text(html_col: str) -> Column:
    """Extract page text, replacing markup, scripts, styles, navigation and footers by newlines."""
    return F.regexp_replace(html_col, _MARKUP_PATTERN, "\n")


def extract_declared_language(html_col: str) -> Column:
    """Extract the primary language from the ``html`` tag's ``lang`` attribute; empty if absent."""
    return F.lower(F.regexp_extract(html_col, _HTML_LANG_PATTERN, 1))


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host without user info, port or a leading ``www.``; empty if absent."""
    return F.regexp_extract(F.lower(url_col), _URL_PATTERN, 1)


def extract_path_section(url_col: str) -> Column:
    """Extract the first directory of the path, such as ``/blog/``; empty for a top-level page."""
    return F.regexp_extract(F.lower(url_col), _URL_PATTERN, 2)
