"""DuckDB expression builders for cleaning and parsing text, shared by the jobs' SQL queries."""

from html.entities import name2codepoint

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"
ATTRIBUTES_PATTERN = r"""(?:"[^"]*"|''[^'']*''|[^>])*"""
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def decoded(text: str) -> str:
    """Return SQL that decodes numeric and HTML 4 named entities."""
    names = list(name2codepoint)
    codepoints = list(name2codepoint.values())
    return rf"""coalesce(array_to_string(list_transform(regexp_extract_all({text}, '&#?\w+;|[^&]+|&'), lambda t:
        CASE WHEN t NOT LIKE '&%;' THEN t
             WHEN t ILIKE '&#x%' THEN chr(CAST('0x' || t[4:-2] AS INT))
             WHEN t LIKE '&#%' THEN chr(CAST(t[3:-2] AS INT))
             ELSE coalesce(chr(({codepoints})[list_position({names}, t[2:-2])]), t) END), ''), '')"""


def strip_html(markup: str) -> str:
    """Return SQL that removes HTML tags, decodes entities and collapses whitespace."""
    text = decoded(
        f"regexp_replace({markup}, '</?[a-zA-Z]{ATTRIBUTES_PATTERN}>', '', 'g')"
    )
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


def contents(markup: str, tag: str) -> str:
    """Return SQL that extracts the inner HTML of every ``tag`` element as a list."""
    return rf"regexp_extract_all({markup}, '(?is)<{tag}\b{ATTRIBUTES_PATTERN}>(.*?)</{tag}>', 1)"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Return SQL that casts ``text`` to ``data_type`` if it fully matches ``pattern``, and is null otherwise."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


def amount(text: str) -> str:
    """Return SQL that parses a currency amount such as ``R$ 1.234,56`` into a decimal."""
    normalized = f"""replace(replace({strip_whitespace(f"replace({text}, 'R$', '')")}, '.', ''), ',', '.')"""
    return cast_if_matches(normalized, DECIMAL_PATTERN, "DECIMAL(12,5)")
