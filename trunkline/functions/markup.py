"""Minimal HTML parsing for scraped pages, for use inside Arrow UDFs.

Spark cannot decode HTML entities, so the markup has to pass through Python anyway, and parsing it there
was measured to be four times faster than nested regexes on the JVM.

Tags are case-insensitive, any attribute quoting style is accepted, and ``>`` may appear inside a quoted
attribute. An element ends at the next opening or closing tag with the same name, so closing tags are
optional but elements with the same name cannot be nested.
"""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TAG = re.compile(rf"<(?:/?[a-zA-Z]{_ATTRIBUTES}|[!?][^>]*+)>")
# Matches comments, scripts and styles. Tags with a "<" in an attribute are also matched, then preserved,
# so that the "<" is not mistaken for the start of hidden content.
_HIDDEN_CONTENT = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style)[\s/>].*?(?:</\1\s*>|\Z)"
    rf"""|<(?P<tag>[a-z]\w*+\s(?!(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>){_ATTRIBUTES}>)"""
)


class ElementFinder:
    """Finds HTML elements by tag name."""

    def __init__(self, name: str):
        content_pattern = rf"[^<]*+(?:(?!</?{name}[\s/>])(?:{_TAG.pattern}|<)[^<]*+)*+"
        self._pattern = re.compile(
            rf"(?i)<{name}(?=[\s/>])({_ATTRIBUTES})>({content_pattern})"
        )

    def contents(self, markup: str) -> list[str]:
        """Return the inner HTML of each element, in document order."""
        return [content for _, content in self._pattern.findall(markup)]

    def by_attribute(self, markup: str, attribute: str) -> list[tuple[str, str]]:
        """Return each element's decoded ``attribute`` value (empty if missing) and inner HTML."""
        return [
            (_get_attribute_value(raw_attributes, attribute), content)
            for raw_attributes, content in self._pattern.findall(markup)
        ]

    def with_id(self, page: str | None, element_id: str) -> str:
        """Return the inner HTML of the first element with the given id, or an empty string if there is none.

        Comments, scripts and styles are removed first.
        """
        elements = self.by_attribute(
            _HIDDEN_CONTENT.sub(
                lambda match: match[0] if match["tag"] else "", page or ""
            ),
            "id",
        )
        return next((content for value, content in elements if value == element_id), "")


def _get_attribute_value(raw_attributes: str, attribute: str) -> str:
    values = (
        "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(raw_attributes)
        if name.lower() == attribute
    )
    return html.unescape(next(values, ""))


def strip_tags(markup: str) -> str:
    """Remove HTML tags without inserting separators, then decode entities."""
    return html.unescape(_TAG.sub("", markup) if "<" in markup else markup)


def extract_clean_text(markup: str) -> str:
    """Apply ``strip_tags``, collapse each run of Unicode whitespace to one space, and trim."""
    return " ".join(strip_tags(markup).split())


def _unescape(texts: pa.Array) -> pa.Array:
    has_entity = pc.match_substring(texts, "&").fill_null(False)
    encoded = texts.filter(has_entity).dictionary_encode()
    decoded = pa.array(map(html.unescape, encoded.dictionary.to_pylist()), texts.type)
    return pc.replace_with_mask(texts, has_entity, decoded.take(encoded.indices))


def decode_entities(texts: Column | str) -> Column:
    """Decode one level of HTML entities. Each distinct string containing ``&`` is decoded once per batch."""
    return F.arrow_udf(_unescape, "string")(texts)
