"""Column expressions that format and parse CSV, for files whose columns or names depend on the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRLF = "\r\n"


def quote_field(text: Column) -> Column:
    """Wrap a string in double quotes, escaping embedded quotes by doubling them."""
    quote = F.lit('"')
    return F.concat(quote, F.replace(text, quote, F.lit('""')), quote)


def csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote or line break."""
    needs_quotes = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
    )
    return F.when(needs_quotes, quote_field(text)).otherwise(text)


def csv_line(fields: Column, num_fields: Column | None = None) -> Column:
    """Format an array of strings as a CSV line without a terminator. Nulls become empty fields.

    When ``num_fields`` is 1, an empty field is quoted so that readers don't skip it as a blank line.
    """
    line = F.array_join(F.transform(fields, csv_field), ",", "")
    return (
        line
        if num_fields is None
        else F.when((num_fields == 1) & (line == ""), '""').otherwise(line)
    )


def parse_csv_line(record: Column) -> Column:
    """Parse a CSV record with any number of fields into an array of strings. The inverse of ``csv_line``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit('((?:"[^"]*+")++|[^,]*+),')
    )
    return F.transform(raw_fields, unquote)


def join_lines(lines: Column, line_terminator: str = CRLF) -> Column:
    """Concatenate an array of lines, appending ``line_terminator`` to each."""
    return F.array_join(F.array_append(lines, ""), line_terminator)


def format_table_row(df: DataFrame) -> Column:
    """Format each row of ``df`` as a CRLF-terminated CSV line. Only string columns can need quoting."""
    fields = (
        csv_field(F.col(name)) if dtype == "string" else F.col(name).cast("string")
        for name, dtype in df.dtypes
    )
    return F.concat(
        F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields)),
        F.lit(CRLF),
    )
