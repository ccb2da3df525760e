"""Strict parsing of numbers, timestamps and CSV fields. Spark's casts alone are too lenient, accepting e.g. ``1.5d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.numbers import as_column, finite

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer. Return null if invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp with a space or T separator. Return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv`` this needs no schema, so schemas can vary by file."""
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
