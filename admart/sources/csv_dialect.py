"""Column expressions for parsing the CSV dialect of the platform reports.

Spark's CSV reader is unsuitable for these reports. It provides no line numbers, supports only one
null token, accepts unclosed quotes, and parses "12,408" as a decimal. Built-in string functions
are used instead to implement the dialect exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from admart.functions.columns import ColumnOrName, as_column

# Field values parsed as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NULL", "null")

LINE_END = r"\r?\n"
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*|\.\d+)\z"
FLOAT_PATTERN = r"\A[+-]?(?i:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)\z"


def extract_header_line(content: ColumnOrName) -> Column:
    """Extract a file's header line, without the byte-order mark or line terminator."""
    pattern = rf"(?s)\A{BYTE_ORDER_MARK}?(.*?)(?:{LINE_END}|\z)"
    return regexp_extract(substring_index(content, "\n", 2), pattern, 1)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_values(line: ColumnOrName) -> Column:
    """Split a line with `split_fields` and convert null tokens to nulls."""
    return transform(
        split_fields(line), lambda field: when(~field.isin(*NULL_TOKENS), field)
    )


def parse_value(name: str, data_type: str, any_float: bool = False) -> Column:
    """Parse a string column as `data_type`, returning null for malformed values.

    A cast alone would be too lenient: it accepts "2024-2" as a date, and " 7" and "1e3" as numbers.
    With `any_float`, a double may also have an exponent or be NaN or infinite.
    """
    if data_type == "string":
        return col(name)
    patterns = {
        "date": DATE,
        "bigint": _INTEGER_PATTERN,
        "double": FLOAT_PATTERN if any_float else _DECIMAL_PATTERN,
    }
    pattern = patterns.get(data_type, _DECIMAL_PATTERN)
    return expr(
        f"CASE WHEN {name} RLIKE r'{pattern}' THEN try_cast({name} AS {data_type}) END"
    )
