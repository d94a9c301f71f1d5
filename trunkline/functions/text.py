"""Unicode-aware whitespace handling. Spark's ``trim`` and ``\\s`` do not match the no-break space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All whitespace characters. The ideographic space (U+3000) has the highest code point.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(ord("\u3000") + 1))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))
