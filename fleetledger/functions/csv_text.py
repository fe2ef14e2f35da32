"""Parse lines and fields from a column of CSV text.

``from_csv`` requires one schema for all rows, but each uploaded file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from fleetledger.functions import ColumnOrName, as_column

_FIRST_NON_BLANK_LINE = r"(?dm)^([^\S\n]*+\S.*?)(?:\r?\n|\z)"
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED = r'(?s)^".*"\z'

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?![^,\r\n])'
# Text after a closing quote is allowed as long as both quotes are on the same line.
_QUOTED_FIELD_WITH_TRAILING_TEXT = r'"[^"\r\n]*+(?:""[^"\r\n]*+)*+"[^,\r\n]++'
_FIELD = rf'(?>{_QUOTED_FIELD}|{_QUOTED_FIELD_WITH_TRAILING_TEXT}|(?!")[^,\r\n]*+)'
_STRICT_FIELD = rf'(?>{_QUOTED_FIELD}|[^",]*+)'


def has_unclosed_quote(value: ColumnOrName) -> Column:
    """Check whether a line or file has a quoted field that is not properly terminated."""
    text = as_column(value)
    return text.contains('"') & ~text.rlike(rf"^{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def is_strictly_quoted(line: ColumnOrName) -> Column:
    """Check whether all quotes in a line enclose a whole field or are doubled inside one."""
    return as_column(line).rlike(rf"^{_STRICT_FIELD}(?:,{_STRICT_FIELD})*+\z")


def split_csv_records(text: ColumnOrName) -> Column:
    """Split a file with no unclosed quotes into non-blank records, preserving quoted newlines."""
    record_pattern = rf"(?<![^\r\n])(?=[^\S\r\n]*+\S){_FIELD}(?:,{_FIELD})*+"
    return regexp_extract_all(text, lit(record_pattern), 0)


def csv_lines(text: ColumnOrName) -> Column:
    """Split a file on LF or CRLF and return the non-blank lines."""
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return F.filter(lines, lambda line: line.rlike(r"\S"))


def csv_header(text: ColumnOrName) -> Column:
    """Return the first non-blank line of a file, or an empty string if there is none."""
    return regexp_extract(text, _FIRST_NON_BLANK_LINE, 1)


def csv_fields(value: ColumnOrName) -> Column:
    """Split a line into fields and unquote them, preserving whitespace and quoted commas."""
    line = as_column(value)
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED), unquoted).otherwise(field)
