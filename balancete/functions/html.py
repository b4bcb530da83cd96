"""Extract link targets from HTML directory listings."""

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
    unhex,
    when,
)

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+"

# Comments, scripts, styles and other tags are matched only to skip anchor-like text inside them.
# Group 1 captures an anchor's attributes.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
    r"|<style(?=[\s/>]).*?(?:</style\s*>|\z)"
    rf"|<a([\s/]{_TAG_REST})>"
    rf"|<[a-z]{_TAG_REST}>?"
)

_OTHER_ATTRIBUTE = rf"(?!href\s*=)[^\s=]++(?:\s*+=\s*+(?:{_QUOTED}|\S*+))?+"
_HREF = rf"""(?is)\A(?:[\s/]++|{_OTHER_ATTRIBUTE})*+(?:href\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?.*"""

# Tokenizes text into entities and the literal text between them. As in browsers, the semicolon is
# optional, except where the name could be a query-string key.
_ENTITY_TOKEN_PATTERN = (
    r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++(?:;|(?!=))|&|[^&]++"
)

_NAMED_ENTITIES_JSON = json.dumps({f"&{name}": text for name, text in html5.items()})


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return when(
        is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    ).otherwise("\ufffd")


def _decode_entity(piece: Column) -> Column:
    digits = btrim(piece, lit("&#xX;"))
    named_entity = try_element_at(
        from_json(lit(_NAMED_ENTITIES_JSON), "map<string,string>"), piece
    )
    return (
        when(piece.rlike(r"\A&#[0-9]"), _decode_code_point(digits.try_cast("long")))
        .when(
            piece.rlike(r"\A&#[xX]\p{XDigit}{1,15};?\z"),
            _decode_code_point(conv(digits, 16, 10).cast("long")),
        )
        .when(piece.startswith("&"), coalesce(named_entity, piece))
        .otherwise(piece)
    )


def unescape(text: Column) -> Column:
    """Decode named and numeric character entities such as ``&amp;`` and ``&#46;``."""
    tokens = regexp_extract_all(text, lit(_ENTITY_TOKEN_PATTERN), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, _decode_entity), "")
    ).otherwise(text)


def anchor_targets(html: Column | str) -> Column:
    """Return the decoded, non-empty ``href`` values of a page's anchors in document order."""
    anchors = array_remove(regexp_extract_all(html, lit(_MARKUP), 1), "")
    targets = transform(
        anchors,
        lambda attributes: unescape(regexp_replace(attributes, _HREF, "$1$2$3")),
    )
    return array_remove(targets, "")


def links_with_suffix(page_url: Column, targets: Column, suffix: str) -> Column:
    """Return the URLs of the targets whose file extension is ``suffix``, ignoring case.

    Relative targets are appended to the page URL without normalization, to match the
    URL they were downloaded from.
    """
    matching_targets = F.filter(
        targets, lambda target: target.rlike(rf"(?i)\.{re.escape(suffix)}\z")
    )
    return transform(
        matching_targets,
        lambda target: when(target.startswith("http"), target).otherwise(
            concat(page_url, target)
        ),
    )
