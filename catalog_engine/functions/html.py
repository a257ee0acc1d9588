"""Markup expressions for the stored catalog crawl.

The pages are not well-formed XML, so elements are found with bounded regular
expressions over the fixed catalog markup. Class names are matched as whole
tokens of the class attribute (``courseblock`` is a prefix of
``courseblocktitle``), comments and scripts are removed before anything is
matched, and entities are decoded after tags are stripped, ``&amp;`` last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_engine.functions.codes import col_of

NBSP = "\u00a0"


def class_token(name: str) -> str:
    """Regex for a class attribute whose token list contains ``name``."""
    return rf"""class\s*=\s*["'](?:[^"']*\s)?{name}(?:\s[^"']*)?["']"""


def start_tag(tag: str, class_name: str) -> str:
    """Regex for an opening ``tag`` carrying the class token ``class_name``."""
    return rf"<{tag}\b[^>]*{class_token(class_name)}[^>]*>"


def without_comments_and_scripts(html: Column | str) -> Column:
    """Drop ``<!-- -->`` comments and ``<script>`` elements."""
    h = F.regexp_replace(col_of(html), r"(?s)<!--.*?-->", "")
    return F.regexp_replace(h, r"(?is)<script\b.*?</script\s*>", "")


def strip_tags(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"<[^>]*>", "")


def decode_entities(c: Column | str) -> Column:
    """Decode the entities used by the catalog; no-break spaces become spaces."""
    t = col_of(c)
    t = F.replace(t, F.lit("&#160;"), F.lit(" "))
    t = F.replace(t, F.lit("&nbsp;"), F.lit(" "))
    t = F.replace(t, F.lit("&lt;"), F.lit("<"))
    t = F.replace(t, F.lit("&gt;"), F.lit(">"))
    t = F.replace(t, F.lit("&amp;"), F.lit("&"))
    return F.translate(t, NBSP, " ")


def text_of(c: Column | str) -> Column:
    """Visible text of a markup fragment: tags stripped, entities decoded."""
    return decode_entities(strip_tags(c))


def inner_of(markup: Column | str, tag: str, class_name: str) -> Column:
    """Inner markup of the first ``tag`` element with class ``class_name``;
    NULL when there is none. The element must not nest its own tag."""
    pattern = rf"(?s){start_tag(tag, class_name)}(.*?)</{tag}\s*>"
    m = col_of(markup)
    return F.when(m.rlike(pattern), F.regexp_extract(m, pattern, 1))
