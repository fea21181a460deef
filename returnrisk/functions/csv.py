"""Column expressions for parsing CSV text stored in a string column.

Lines end in LF or CRLF. A double-quoted field may contain commas, line breaks and escaped
(doubled) quotes. All regex quantifiers are possessive, so the patterns never backtrack and match
input of any length without recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in an input file.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE_TAIL = r'(?:[^"]++|"")*+\z'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+"{_UNCLOSED_QUOTE_TAIL}'
_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def records(text: Column) -> Column:
    """Split CSV text into an array of records, skipping a leading BOM and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def extract_header_record(text: Column) -> Column:
    """Return the header record, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit(""))


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _ENDS_IN_QUOTES
    )


def closes_quotes(line: Column) -> Column:
    """Check whether a line would close a quoted field opened on an earlier line."""
    return ~line.rlike(rf"\A{_UNCLOSED_QUOTE_TAIL}")


def to_csv_record(values: Column) -> Column:
    """Format a string array as a CSV record, quoting as needed; nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return F.array_join(F.transform(values, quote_if_needed), ",", null_replacement="")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    unquoted = F.transform(raw_fields, _unquote_field)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def number(text: Column) -> Column:
    """Parse a finite decimal number; return null for anything else, such as ``inf`` or ``$4``."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)
